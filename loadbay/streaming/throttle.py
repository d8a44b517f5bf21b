"""Reduce search calls by throttling each search to at most one request per event-time interval."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from loadbay.functions.times import MINUTE, shift_timestamp, utc_date
from loadbay.operators.skew import lookup_join
from loadbay.operators.throttle import throttle
from loadbay.runtime import materialized
from loadbay.schemas import SEARCH_KEY
from loadbay.streaming.messages import MESSAGE_COLUMNS, queue_job, valid_messages
from loadbay.streaming.sinks import (
    BATCH_ID,
    changelog_table_name,
    read_before_batch,
    get_latest_records,
    filter_lookback_window,
    run_available_now,
    upsert_batch,
)

_KEY_COLUMNS = [*MESSAGE_COLUMNS, "day"]


@queue_job
def throttle_queue(
    deliveries: DataFrame, table: str, checkpoint: str, interval_minutes: int = 60
) -> None:
    """Upsert each valid message's throttling decision (``passed`` and the ``served_by`` message ID) into ``table``.

    The table doubles as the job's state. A late message can invalidate later decisions, so each batch
    re-evaluates its searches from their earliest new message onward and writes the decisions that changed.
    """
    interval = interval_minutes * MINUTE

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with materialized(
            _messages_to_evaluate(batch, table, batch_id, interval)
        ) as candidates:
            updates = (
                throttle(candidates, SEARCH_KEY, "enqueued_at", "message_id", interval)
                .filter(~col("served_by").eqNullSafe(col("decided")))
                .select(
                    *_KEY_COLUMNS,
                    expr("served_by = message_id").alias("passed"),
                    "served_by"
                )
            )
            upsert_batch(updates, table, _KEY_COLUMNS, batch_id)

    messages = valid_messages(deliveries).withColumn(
        "day", utc_date(col("enqueued_at"))
    )
    run_available_now(messages, table, checkpoint, process_batch)


def _messages_to_evaluate(
    batch: DataFrame, table: str, batch_id: int, interval: int
) -> DataFrame:
    """Return the deduplicated messages to evaluate, with any previous decision in ``decided``.

    For each search in the batch, these are the new messages, the stored messages since the earliest
    new one, and the previously passed message whose interval still covers it.
    """
    new_messages = batch.withColumn("decided", lit(None).cast("long"))
    if batch_id == 0:
        return new_messages.distinct()
    changes = read_before_batch(
        batch.sparkSession, changelog_table_name(table), batch_id
    )
    stored = filter_lookback_window(changes, batch, interval).selectExpr(
        *_KEY_COLUMNS, "served_by AS decided", BATCH_ID
    )
    start_times = batch.groupBy(SEARCH_KEY).agg(F.min("enqueued_at").alias("since"))
    enqueued_at = col("enqueued_at")
    since = col("since")
    versions = stored.unionByName(new_messages.withColumn(BATCH_ID, lit(-1)))
    recent = lookup_join(versions, start_times, SEARCH_KEY).filter(
        shift_timestamp(enqueued_at, interval) > since
    )
    return (
        get_latest_records(recent, [*_KEY_COLUMNS, "since"])
        .filter((enqueued_at >= since) | expr("decided = message_id"))
        .drop("since")
    )
