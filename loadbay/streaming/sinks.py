"""Exactly-once table sinks for micro-batches.

Each batch is written to its own partition and committed when complete; a replayed batch overwrites
that partition. A keyed table is a merge-on-read view over a changelog written this way, so a batch
only writes the rows it changes.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, max_by

from loadbay.errors import LoadRejectedError
from loadbay.functions.times import DAY
from loadbay.runtime import session_defaults
from loadbay.sources.storage import exists, qualify_path
from loadbay.sources.tables import (
    create_view,
    sync_metastore,
    last_commit,
    open_table,
    partitions,
    replace_partitions,
    table_exists,
)

BATCH_ID = "batch_id"

# State is retained for as long as late rows can arrive, so it can grow too large for the JVM heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the stored rows would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_available_now(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Process all available data with ``process_batch``, which writes to ``table``, and then stop.

    Uses the RocksDB state store unless the session configures another provider.
    """
    spark = stream.sparkSession
    if table_exists(spark, table):
        if not exists(qualify_path(spark, checkpoint)):
            raise LoadRejectedError(
                f"{table} exists, but was not written with checkpoint {checkpoint}"
            )
        sync_metastore(spark, _resolve_backing_table(spark, table)[0])
    writer = stream.writeStream.foreachBatch(process_batch).trigger(availableNow=True)
    # A streaming query copies the session config when it starts.
    with session_defaults(spark, _ROCKSDB_STATE_CONF):
        query = writer.outputMode("update").start(checkpointLocation=checkpoint)
    query.awaitTermination()


def append_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write ``df`` as this batch's partition of ``table``. The first batch creates the table."""
    last_batch_id = max(partitions(df.sparkSession, table), default=-1)
    if batch_id not in (last_batch_id, last_batch_id + 1):
        raise LoadRejectedError(
            f"{table} ends at batch {last_batch_id}, but the checkpoint is at {batch_id}"
        )
    batch = df.withColumn(BATCH_ID, lit(batch_id).cast("long"))
    replace_partitions(batch, table, BATCH_ID, [batch_id])


def read_before_batch(spark: SparkSession, table: str, batch_id: int) -> DataFrame:
    """Read ``table`` as it was before ``batch_id``, even when that batch is being replayed."""
    return open_table(spark, table).filter(col(BATCH_ID) < batch_id)


def filter_lookback_window(
    history: DataFrame, batch: DataFrame, lookback: int
) -> DataFrame:
    """Filter ``history`` to rows on or after the batch's earliest day minus ``lookback``, rounded up to days.

    Both DataFrames need a date column ``day``. The lower bound is passed as a literal so the scan
    can skip the files of old batches.
    """
    first_day = batch.agg(date_sub(F.min("day"), math.ceil(lookback / DAY))).first()[0]
    return history.filter(col("day") >= lit(first_day))


def changelog_table_name(table: str) -> str:
    """Return the name of the changelog table that backs an upserted table."""
    return f"{table}_changes"


def upsert_batch(df: DataFrame, table: str, keys: Sequence[str], batch_id: int) -> None:
    """Upsert ``df`` into a keyed table. Rows must be unique on ``keys``."""
    merge_exprs = {
        name: f"max_by({name}, {BATCH_ID})" for name in df.columns if name not in keys
    }
    append_batch(df, changelog_table_name(table), batch_id)
    _create_view(df, table, changelog_table_name(table), merge_exprs)


def merge_batch(
    df: DataFrame, table: str, merge_exprs: Mapping[str, str], batch_id: int
) -> None:
    """Merge partial aggregates into a keyed table. ``merge_exprs`` maps each non-key column to its SQL aggregate."""
    append_batch(df, f"{table}_increments", batch_id)
    _create_view(df, table, f"{table}_increments", merge_exprs)


def _create_view(
    df: DataFrame, view: str, changelog: str, merge_exprs: Mapping[str, str]
) -> None:
    columns = ", ".join(
        f"{merge_exprs.get(name, name)} AS {name}" for name in df.columns
    )
    create_view(
        df.sparkSession,
        view,
        f"SELECT {columns} FROM {changelog} GROUP BY ALL",
        over=changelog,
        merges=dict(merge_exprs),
    )


def _resolve_backing_table(
    spark: SparkSession, table: str
) -> tuple[str, Mapping[str, str]]:
    """Return the backing table of ``table`` and its merge expressions (empty unless it is keyed)."""
    commit = last_commit(spark, table) or {}
    return commit.get("over", table), commit.get("merges", {})


def get_latest_records(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the record with the highest batch ID for each key."""
    value_columns = [name for name in changes.columns if name not in (*keys, BATCH_ID)]
    return changes.groupBy(*keys).agg(
        *(max_by(name, BATCH_ID).alias(name) for name in value_columns)
    )


def maintain_aggregate(
    aggregate: DataFrame, table: str, keys: Sequence[str], checkpoint: str
) -> None:
    """Keep a keyed table in sync with a streaming aggregate grouped by ``keys``."""

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        upsert_batch(updates, table, keys, batch_id)

    run_available_now(aggregate, table, checkpoint, process_batch)


def compact(spark: SparkSession, table: str) -> None:
    """Compact a sink table's batches into one partition to keep reads fast. Call this between streaming runs.

    A keyed table's changelog is reduced to one row per key; other tables keep all their rows.
    The latest batch is excluded because it may still be replayed.
    """
    backing_table, merge_exprs = _resolve_backing_table(spark, table)
    sync_metastore(spark, backing_table)
    batch_ids = sorted(partitions(spark, backing_table))[:-1]
    if len(batch_ids) < 2:
        return
    compacted = read_before_batch(spark, backing_table, batch_ids[-1] + 1)
    if merge_exprs:
        keys = [
            name for name in compacted.columns if name not in (*merge_exprs, BATCH_ID)
        ]
        compacted = compacted.groupBy(keys).agg(
            *(F.expr(expr).alias(name) for name, expr in merge_exprs.items())
        )
    renumbered = compacted.withColumn(BATCH_ID, lit(batch_ids[-1]))
    replace_partitions(
        renumbered, backing_table, BATCH_ID, batch_ids[-1:], superseding=batch_ids[:-1]
    )
