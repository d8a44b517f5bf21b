"""Monitor the load on the keyword queue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from loadbay.functions.times import HOUR, MINUTE, bucket_start
from loadbay.operators.timeline import sessionize_slots, aggregate_time_slots
from loadbay.schemas import SEARCH_KEY
from loadbay.streaming.messages import (
    aggregate_with_new_flag,
    deduplicate_messages,
    parse_messages,
    queue_job,
    valid_messages,
)
from loadbay.streaming.sinks import merge_batch, run_available_now


@queue_job
def track_hourly_load(deliveries: DataFrame, table: str, checkpoint: str) -> None:
    """Count deliveries, messages, invalid messages and distinct searches per UTC hour of ``enqueued_at``.

    Streaming queries do not support distinct counts. Each delivery is therefore unpivoted into
    (hour, kind, subject) keys tracked in the state store, and each batch adds only its new keys to
    the distinct counts.
    """
    unpivoted = (
        parse_messages(deliveries)
        .withColumn("hour_start", bucket_start(col("enqueued_at"), HOUR))
        .withColumn("valid", col("reject_reason").isNull())
        .selectExpr(
            "hour_start",
            """stack(3,
                'delivery', '',
                if(valid, 'valid', 'invalid'), string(message_id),
                'search', if(valid, to_json(array(keywords, search_index)), NULL)
            ) AS (kind, subject)""",
        )
        .dropna()
    )
    key_counts = aggregate_with_new_flag(
        unpivoted, unpivoted.columns, [count("*").alias("times_stated")]
    )
    merge_exprs = {
        name: f"sum({name})" for name in ("n_messages", "n_invalid", "n_searches")
    }

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        metrics = updates.groupBy("hour_start").agg(
            expr("max(times_stated) FILTER (WHERE kind = 'delivery') AS n_deliveries"),
            expr("count_if(is_new AND kind IN ('valid', 'invalid')) AS n_messages"),
            expr("count_if(is_new AND kind = 'invalid') AS n_invalid"),
            expr("count_if(is_new AND kind = 'search') AS n_searches"),
        )
        merge_batch(
            metrics,
            table,
            merge_exprs | {"n_deliveries": "max(n_deliveries)"},
            batch_id,
        )

    run_available_now(key_counts, table, checkpoint, process_batch)


@queue_job
def track_bursts(
    deliveries: DataFrame, table: str, checkpoint: str, gap_minutes: int = 30
) -> DataFrame:
    """Return all bursts so far: sessions of two or more requests for a search, at most ``gap_minutes`` apart.

    ``table`` holds one summary per search and time slot rather than per burst, so a late message
    updates a single row even when it merges two bursts.
    """
    gap = gap_minutes * MINUTE
    merge_exprs = {
        "first_at": "min(first_at)",
        "last_at": "max(last_at)",
        "n": "sum(n)",
    }

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        merge_batch(
            aggregate_time_slots(messages, SEARCH_KEY, "enqueued_at", gap),
            table,
            merge_exprs,
            batch_id,
        )

    run_available_now(
        deduplicate_messages(valid_messages(deliveries)),
        table,
        checkpoint,
        process_batch,
    )
    bursts = sessionize_slots(deliveries.sparkSession.table(table), SEARCH_KEY, gap)
    return bursts.filter("n >= 2").withColumnRenamed("n", "n_messages")
