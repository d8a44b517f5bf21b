"""Fetch results for queued searches from the search service and upsert them into the results table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, max_by

from loadbay.operators.fetch import Connection, fetch_items
from loadbay.operators.skew import lookup_join
from loadbay.runtime import materialized
from loadbay.schemas import SEARCH_KEY
from loadbay.sources.tables import (
    load_table,
    open_table,
    partitions,
    quarantine_table_name,
    table_history,
    table_schema,
)
from loadbay.streaming.messages import deduplicate_messages, parse_messages, queue_job
from loadbay.streaming.sinks import (
    BATCH_ID,
    append_batch,
    read_before_batch,
    run_available_now,
)


def searches_table_name(results: str) -> str:
    """Return the name of the table that logs each search for ``results``: timestamp, ``n_items`` and ``error``."""
    return f"{results}_searches"


@queue_job
def answer_queue(
    deliveries_df: DataFrame,
    connection: Connection,
    results: str,
    checkpoint: str,
    ask_again_after: timedelta = timedelta(days=1),
) -> None:
    """Fetch each search requested by a pending message and replace its rows in ``results`` with the items.

    Requests are deduplicated across batches and restarts, so a search is not refetched until ``ask_again_after``
    has elapsed. A failed search keeps its existing rows. Invalid messages go to the quarantine table.

    Micro-batches only append to log tables. ``results`` is rewritten once, after the queue is drained, so
    an interrupted run leaves it unchanged and the next run completes the update.
    """
    spark = deliveries_df.sparkSession
    searches_table = searches_table_name(results)
    item_schema = table_schema(spark, results).toNullable()["item"].dataType

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            materialized(batch_df) as messages_df,
            materialized(
                _due_searches(messages_df, searches_table, batch_id, ask_again_after)
            ) as requests_df,
        ):
            progress_path = f"{checkpoint}/answers/{batch_id}"
            items_df, outcomes_df = fetch_items(
                requests_df,
                connection,
                fail_fast=False,
                item_schema=item_schema,
                progress=progress_path,
            )
            invalid_df = messages_df.filter("reject_reason IS NOT NULL").select(
                *deliveries_df.columns, "reject_reason"
            )
            append_batch(invalid_df, quarantine_table_name(results), batch_id)
            append_batch(items_df, _answers_table_name(results), batch_id)
            searches_df = requests_df.join(outcomes_df.drop("attempts"), "request_id")
            append_batch(
                searches_df.withColumn("asked_at", current_timestamp()),
                searches_table,
                batch_id,
            )

    run_available_now(
        parse_messages(deduplicate_messages(deliveries_df)),
        searches_table,
        checkpoint,
        process_batch,
    )
    _upsert_results(spark, results)


def _answers_table_name(results: str) -> str:
    return f"{results}_answers"


def _due_searches(
    messages_df: DataFrame,
    searches_table: str,
    batch_id: int,
    ask_again_after: timedelta,
) -> DataFrame:
    """Return the searches to fetch, each identified by its lowest message ID, which is stable across replays."""
    requests_df = (
        messages_df.filter("reject_reason IS NULL")
        .groupBy(SEARCH_KEY)
        .agg(F.min("message_id").alias("request_id"))
    )
    if batch_id == 0:
        return requests_df
    history_df = read_before_batch(messages_df.sparkSession, searches_table, batch_id)
    return requests_df.join(
        history_df.filter(col("asked_at") > current_timestamp() - ask_again_after),
        SEARCH_KEY,
        "left_anti",
    )


def _upsert_results(spark: SparkSession, results: str) -> None:
    """Replace the rows of searches fetched since the last upsert, recording the last applied batch ID in the commit."""
    last_applied_batch = max(
        (commit.get("answers_through", -1) for commit in table_history(spark, results)),
        default=-1,
    )
    last_logged_batch = max(partitions(spark, searches_table_name(results)), default=-1)
    if last_logged_batch <= last_applied_batch:
        return
    searches_df = open_table(spark, searches_table_name(results)).filter(
        col(BATCH_ID) > last_applied_batch
    )
    items_df = open_table(spark, _answers_table_name(results)).filter(
        col(BATCH_ID) > last_applied_batch
    )
    latest_df = (
        searches_df.filter("error IS NULL")
        .groupBy(SEARCH_KEY)
        .agg(max_by("request_id", "asked_at").alias("request_id"))
    )
    with materialized(latest_df) as succeeded_df:
        updates_df = lookup_join(items_df, succeeded_df, ["request_id"]).select(
            *SEARCH_KEY, "pos", "item", "fetched_at"
        )
        unchanged_df = lookup_join(
            open_table(spark, results),
            succeeded_df.select(SEARCH_KEY),
            SEARCH_KEY,
            "left_anti",
        )
        load_table(
            unchanged_df.unionByName(updates_df, allowMissingColumns=True),
            results,
            answers_through=last_logged_batch,
        )
