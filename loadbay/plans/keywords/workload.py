"""Requeue searches that are due for a refresh, and balance the search workload across slices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    current_timestamp,
    desc,
    lit,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from loadbay.functions.times import DAY, shift_timestamp
from loadbay.operators.ordered import running_total
from loadbay.operators.responses import is_invalid_listing
from loadbay.runtime import materialize, scratch_folder
from loadbay.schemas import DATASET_SCHEMAS, SEARCH_KEY
from loadbay.sources.datasets import read_searches
from loadbay.sources.storage import make_folder, qualify_path


def find_due_searches(
    keywords: DataFrame, results: DataFrame, max_age_days: int = 14
) -> DataFrame:
    """Return the searches to rerun, with a ``reason`` of ``unanswered``, ``rejected`` or ``stale``.

    Age is measured against ``as_of``, the latest fetch time across all results, so the output does not
    depend on when the job runs.
    """
    searches = (
        keywords.dropna(subset=SEARCH_KEY)
        .groupBy(SEARCH_KEY)
        .agg(min_by("slice_index", "request_id").alias("slice_index"))
    )
    responses = (
        results.select(*SEARCH_KEY, "fetched_at", is_invalid_listing().alias("spoilt"))
        .groupBy(SEARCH_KEY)
        .agg(
            bool_or("spoilt").alias("spoilt"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    last_fetched_at = col("last_fetched_at")
    reason = (
        when(last_fetched_at.isNull(), "unanswered")
        .when(col("spoilt"), "rejected")
        .when(
            shift_timestamp(last_fetched_at, max_age_days * DAY) < col("as_of"), "stale"
        )
    )
    return (
        searches.join(responses, SEARCH_KEY, "left")
        .withColumn("as_of", results.agg(F.max("fetched_at")).scalar())
        .select(*searches.columns, reason.alias("reason"), "last_fetched_at", "as_of")
        .filter(col("reason").isNotNull())
    )


def requeue_searches(
    keywords: DataFrame, results: DataFrame, inbox: str, max_age_days: int = 14
) -> DataFrame:
    """Enqueue a message in ``inbox`` for each due search and return those searches.

    The message ID is a hash of the payload and ``as_of``. IDs already in the inbox are skipped,
    so reruns on the same input are idempotent.
    """
    spark = keywords.sparkSession
    due_searches = materialize(find_due_searches(keywords, results, max_age_days))
    request = struct(*SEARCH_KEY, col("slice_index").alias("index"))
    payload = to_json(request, {"ignoreNullFields": "false"})
    messages = due_searches.select(
        xxhash64(payload, "as_of").alias("message_id"),
        current_timestamp().alias("enqueued_at"),
        payload.alias("payload"),
    )
    make_folder(qualify_path(spark, inbox))
    queued_ids = (
        spark.read.schema(DATASET_SCHEMAS["keyword_queue"])
        .parquet(inbox)
        .select("message_id")
    )
    messages.join(queued_ids.distinct(), "message_id", "left_anti").write.mode(
        "append"
    ).parquet(inbox)
    return due_searches.drop("as_of")


def requeue_stale_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue the due searches from ``data_dir`` in a scratch inbox and return them."""
    return requeue_searches(
        *read_searches(spark, data_dir), scratch_folder(spark, "inbox").uri
    )


def balance_slices(
    keywords: DataFrame, results: DataFrame, n_slices: int = 8
) -> DataFrame:
    """Assign each search a ``new_slice`` so that the slices have nearly equal total ``weight``.

    A request costs one unit for the call plus one per listing. Searches are sorted by descending weight
    and bucketed into equal-width ranges by the cumulative weight preceding them. A slice therefore
    exceeds its target weight by less than the weight of its smallest search.
    """
    requests = (
        keywords.dropna(subset=SEARCH_KEY)
        .groupBy(SEARCH_KEY)
        .agg(count("*").alias("n_requests"))
    )
    listings = results.groupBy(SEARCH_KEY).agg(count("*").alias("n_listings"))
    weight = col("n_requests") * (1 + coalesce("n_listings", lit(0)))
    searches = requests.join(listings, SEARCH_KEY, "left").select(
        *SEARCH_KEY, weight.alias("weight")
    )
    cumulative_weights = running_total(
        searches, [], [desc("weight"), *SEARCH_KEY], col("weight")
    )
    new_slice = call_function(
        "div", col("before").cast("decimal(20)") * n_slices, col("total")
    )
    return cumulative_weights.select(*searches.columns, new_slice.alias("new_slice"))


def rebalance_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the searches in ``data_dir`` across eight slices."""
    return balance_slices(*read_searches(spark, data_dir))
