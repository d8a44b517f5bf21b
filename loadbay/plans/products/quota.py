"""Audit a crawl's recorded calls against the search service's rate limits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    shiftright,
    unix_micros,
)

from loadbay.functions.times import HOUR, MINUTE, SECOND, bucket_number, bucket_start
from loadbay.schemas import SEARCH_KEY
from loadbay.sources.datasets import read_dataset

# Each page's calls are sorted in buckets of 2 ** TIME_BUCKET_BITS reply IDs to bound the window partition size.
TIME_BUCKET_BITS = 16

_PAGE_KEY = [*SEARCH_KEY, "page"]


def rolling_call_counts(calls: DataFrame) -> DataFrame:
    """Count the calls in the 60-second window ending at each distinct ``replied_at``, as ``load``.

    Each timestamp is assigned to its own minute bucket and replicated to the next, so a window partition
    spans at most two minutes.
    """
    minute = bucket_number(col("replied_at"), MINUTE)
    rolling_window = (
        Window.partitionBy("minute")
        .orderBy(unix_micros("replied_at"))
        .rangeBetween(1 - MINUTE, 0)
    )
    return (
        calls.groupBy("replied_at")
        .count()
        .withColumn("minute", explode(array(minute, minute + 1)))
        .withColumn("load", F.sum("count").over(rolling_window))
        .filter(col("minute") == minute)
        .select("replied_at", "load")
    )


def find_backoff_violations(calls: DataFrame) -> DataFrame:
    """Return ``replied_at`` for each call that violated the ``retry_after`` of the previous call for its page."""
    bucket_key = [*_PAGE_KEY, "stretch"]
    bucket_window = Window.partitionBy(bucket_key).orderBy("reply_id")
    backoff_end = (
        unix_micros("replied_at") + col("retry_after").cast("decimal(19)") * SECOND
    )
    bucketed_calls = calls.select(
        *_PAGE_KEY,
        "reply_id",
        "replied_at",
        backoff_end.alias("free_from"),
        shiftright("reply_id", TIME_BUCKET_BITS).alias("stretch")
    )
    within_buckets = bucketed_calls.select(
        "replied_at", lag("free_from").over(bucket_window).alias("allowed")
    )
    bucket_boundaries = bucketed_calls.groupBy(bucket_key).agg(
        min_by("replied_at", "reply_id").alias("replied_at"),
        max_by("free_from", "reply_id").alias("free_from"),
    )
    page_window = Window.partitionBy(_PAGE_KEY).orderBy("stretch")
    across_buckets = bucket_boundaries.select(
        "replied_at", lag("free_from").over(page_window).alias("allowed")
    )
    return (
        within_buckets.union(across_buckets)
        .filter(unix_micros("replied_at") < col("allowed"))
        .drop("allowed")
    )


def audit_calls(calls: DataFrame) -> DataFrame:
    """Report total, throttled and failed calls, backoff violations and peak 60-second load per UTC hour."""
    events = (
        calls.select("replied_at", "status")
        .unionByName(
            find_backoff_violations(calls).withColumn("early", lit(True)),
            allowMissingColumns=True,
        )
        .unionByName(rolling_call_counts(calls), allowMissingColumns=True)
    )
    return events.groupBy(
        bucket_start(col("replied_at"), HOUR).alias("hour_start")
    ).agg(
        count("status").alias("n_calls"),
        count_if(col("status") == 429).alias("n_throttled"),
        count_if(~col("status").isin(200, 429)).alias("n_errors"),
        count("early").alias("n_early"),
        F.max("load").alias("peak_calls"),
    )


def service_quota_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly call metrics for the crawl recorded in ``data_dir``."""
    return audit_calls(read_dataset(spark, data_dir, "search_pages"))
