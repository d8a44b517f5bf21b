"""Per-key time series operators, partitioned by time bucket so no task processes a key's full history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    max_by,
    row_number,
    when,
)

from loadbay.functions.times import HOUR, bucket_number, shift_timestamp
from loadbay.operators.skew import lookup_join


def change_periods(
    df: DataFrame, keys: Sequence[str], time_col: str, state: Column
) -> DataFrame:
    """Collapse consecutive rows with equal ``state`` into ``valid_from``, ``valid_to``, ``state``.

    Expects one row per key and timestamp. Each key's last period is open-ended. Periods are first
    computed within each hour. Only an hour's first and last segments can extend into another hour,
    so only those two are compared across the key's history.
    """
    hour_window = Window.partitionBy(*keys, "hour").orderBy("valid_from")
    segments = (
        df.select(
            *keys,
            col(time_col).alias("valid_from"),
            state.alias("state"),
            bucket_number(col(time_col), HOUR).alias("hour"),
        )
        .withColumns(
            {
                "is_first": row_number().over(hour_window) == 1,
                "changed": _state_changed(hour_window),
            }
        )
        .filter("is_first OR changed")
        .withColumn("valid_to", lead("valid_from").over(hour_window))
    )
    # Each interior segment of an hour gets its own window partition; boundary segments share one per key.
    interior_key = when(
        ~col("is_first") & col("valid_to").isNotNull(), col("valid_from")
    )
    history_window = Window.partitionBy(*keys, "inside").orderBy("valid_from")
    starts_period = ~col("is_first") | _state_changed(history_window)
    return (
        segments.withColumn("inside", interior_key)
        .withColumns(
            {
                "starts_period": starts_period.cast("int"),
                "valid_to": coalesce(
                    "valid_to", lead("valid_from").over(history_window)
                ),
            }
        )
        .withColumn("period", F.sum("starts_period").over(history_window))
        .groupBy(*keys, "inside", "period", "state")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
        .select(*keys, "valid_from", "valid_to", "state")
    )


def _state_changed(window) -> Column:
    return ~col("state").eqNullSafe(lag("state").over(window))


def first_event_within(
    df: DataFrame,
    time_col: str,
    events: DataFrame,
    event_time_col: str,
    keys: Sequence[str],
    tolerance: int,
) -> DataFrame:
    """Add ``event_time_col``: the key's first event time from ``time_col`` to ``tolerance`` later, or null.

    This forward as-of join avoids generating candidate pairs. Timestamps from both inputs are sorted
    together in buckets of length ``tolerance``, and each bucket also gets the next bucket's first event.
    """

    def bucket_timestamps(source: DataFrame, column: str) -> DataFrame:
        bucket_columns = {
            "_at": col(column),
            "_bucket": bucket_number(col(column), tolerance),
        }
        return source.select(*keys, column).distinct().withColumns(bucket_columns)

    query_times = bucket_timestamps(df, time_col)
    event_times = bucket_timestamps(events, event_time_col)
    lookahead = event_times.groupBy(*keys, (col("_bucket") - 1).alias("_bucket")).agg(
        F.min("_at").alias("_at"), F.min(event_time_col).alias(event_time_col)
    )
    forward_window = Window.partitionBy(*keys, "_bucket").orderBy(desc("_at"))
    matches = (
        query_times.unionByName(
            event_times.unionByName(lookahead), allowMissingColumns=True
        )
        .select(
            *keys,
            time_col,
            F.min(event_time_col).over(forward_window).alias(event_time_col),
        )
        .filter(col(event_time_col) <= shift_timestamp(col(time_col), tolerance))
    )
    return lookup_join(df, matches, [*keys, time_col], "left")


def aggregate_time_slots(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: int
) -> DataFrame:
    """Compute ``first_at``, ``last_at`` and ``n`` per key and ``slot`` of length ``gap``. Supports streaming input.

    Rows in a slot are at most ``gap`` apart, so they always belong to the same session.
    """
    return df.groupBy(*keys, bucket_number(col(time_col), gap).alias("slot")).agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        count("*").alias("n"),
    )


def sessionize_slots(slots: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Merge :func:`aggregate_time_slots` output into sessions, split by inactivity longer than ``gap``."""
    history_window = Window.partitionBy(*keys).orderBy("slot")
    continues_session = col("first_at") <= shift_timestamp(
        lag("last_at").over(history_window), gap
    )
    return (
        slots.withColumn("starts", when(continues_session, 0).otherwise(1))
        .withColumn("session", F.sum("starts").over(history_window))
        .groupBy(*keys, "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n").alias("n"),
        )
        .drop("session")
    )
