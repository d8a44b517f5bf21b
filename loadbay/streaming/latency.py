"""Match queued requests with incoming results to measure per-request latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, unix_micros, when

from loadbay.functions.times import MINUTE, SECOND, shift_timestamp, utc_date
from loadbay.operators.skew import lookup_join
from loadbay.operators.timeline import first_event_within
from loadbay.runtime import materialized
from loadbay.schemas import SEARCH_KEY
from loadbay.streaming.messages import MESSAGE_COLUMNS, queue_job, valid_messages
from loadbay.streaming.sinks import (
    BATCH_ID,
    append_batch,
    filter_lookback_window,
    run_available_now,
    upsert_batch,
)


@queue_job
def track_latency(
    deliveries: DataFrame,
    results: DataFrame,
    table: str,
    checkpoint: str,
    max_wait_minutes: int = 60,
) -> None:
    """Upsert ``answered_at`` and ``wait_seconds`` for each valid message; both are null until matched.

    Each request matches the earliest result with the same search key within ``max_wait_minutes`` of
    being enqueued. A stream-stream join would pair every request for a hot key with all of its results.
    Instead, both streams are appended to ``<table>_events``, and each micro-batch recomputes an as-of
    join for only the affected search keys and time range.
    """
    max_wait_micros = max_wait_minutes * MINUTE
    events_table = f"{table}_events"
    requests = valid_messages(deliveries).withColumnRenamed("enqueued_at", "at")
    result_events = results.select(*SEARCH_KEY, col("fetched_at").alias("at"))
    events = requests.unionByName(result_events, allowMissingColumns=True).withColumn(
        "day", utc_date(col("at"))
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.distinct(), events_table, batch_id)
        with materialized(
            _affected_events(
                batch.sparkSession.table(events_table), batch_id, max_wait_micros
            )
        ) as affected:
            upsert_batch(
                _compute_latencies(affected, max_wait_micros),
                table,
                MESSAGE_COLUMNS,
                batch_id,
            )

    run_available_now(events, table, checkpoint, process_batch)


def _affected_events(
    event_log: DataFrame, batch_id: int, max_wait_micros: int
) -> DataFrame:
    """Return the logged requests whose latency a batch may change, along with their candidate results."""
    event_time = col("at")
    is_request = col("message_id").isNotNull()
    # An event can affect requests enqueued between this lower bound and its own event time.
    affected_from = when(is_request, event_time).otherwise(
        shift_timestamp(event_time, -max_wait_micros)
    )
    batch_events = event_log.filter(col(BATCH_ID) == batch_id)
    affected_ranges = batch_events.groupBy(SEARCH_KEY).agg(
        F.min(affected_from).alias("since"), F.max(event_time).alias("until")
    )
    return (
        lookup_join(
            filter_lookback_window(event_log, batch_events, max_wait_micros),
            affected_ranges,
            SEARCH_KEY,
        )
        .filter((event_time >= col("since")) & (affected_from <= col("until")))
        .select("message_id", *SEARCH_KEY, "at")
        .distinct()
    )


def _compute_latencies(events: DataFrame, max_wait_micros: int) -> DataFrame:
    requests = events.filter("message_id IS NOT NULL").withColumnRenamed(
        "at", "enqueued_at"
    )
    result_events = events.filter("message_id IS NULL").withColumnRenamed(
        "at", "answered_at"
    )
    matched = first_event_within(
        requests,
        "enqueued_at",
        result_events,
        "answered_at",
        SEARCH_KEY,
        max_wait_micros,
    )
    wait_seconds = floor(
        (unix_micros("answered_at") - unix_micros("enqueued_at")) / SECOND
    )
    return matched.select(
        *MESSAGE_COLUMNS, "answered_at", wait_seconds.alias("wait_seconds")
    )
