"""Skew-aware joins that keep partitions balanced when one key has a large share of the rows.

A side is broadcast if the planner's size estimate is within the session's broadcast threshold.
Otherwise hot keys are detected and salted. Adaptive query execution (AQE) alone is not enough: it skips
skew handling when one side is an aggregate on the join key, and it cannot detect fan-out.

Salting blocks predicate pushdown and nested column pruning, so filter and select beforehand.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType, TimestampType

from loadbay.runtime import materialize, shuffle_partitions

# A key with more rows than this is hot and is split into salt buckets of about this size.
ROWS_PER_PART = 2_000
MAX_SALT_BUCKETS = 10_000

# Caps the broadcast list of hot keys. Any key beyond the cap has less than 1/10,000 of the
# rows and is joined unsalted.
MAX_HOT_KEYS = 10_000

# A broadcast join repartitions a key only if its fan-out adds more than this many salt buckets' worth of rows.
_SALT_BUCKETS_PER_TASK = 100

# Hash tables cannot spill, so a shuffled hash join is forced only up to this size per partition.
_HASH_TABLE_BYTES = 16 << 20


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``frame`` is estimated to be within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to split. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    min_split_bytes = df.sparkSession._jconf.filesOpenCostInBytes()
    return (
        df.repartition(parallelism)
        if _estimated_bytes(df) < parallelism * min_split_bytes / 2
        else df
    )


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup``, which has few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If key counts are already available,
    pass their :func:`find_hot_keys` result as ``hot`` to avoid an extra scan of ``df``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    if fits_broadcast(df):
        return df.join(lookup, list(on), how)
    df, lookup = _salt(
        df, lookup, find_hot_keys(df, on) if hot is None else hot, on, "_salt"
    )
    return df.join(lookup, [*on, "_salt"], how).drop("_salt")


def payload_join(df: DataFrame, payloads: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join a narrow ``df``, which may have hot keys, to one large payload per key.

    Payloads are never broadcast, and are sorted only if ``df`` is too large for a hash join. They
    also avoid a shuffle if ``df`` can be broadcast, which requires it to be small and have no hot keys,
    since a hot key's output would all come from one task.
    """
    hot_keys = find_hot_keys(df, on)
    if fits_broadcast(df) and hot_keys.isEmpty():
        return broadcast(df).join(payloads, list(on))
    strategy = _choose_join_strategy(df)
    df, payloads = _salt(df, prefilter_by_keys(payloads, df, on), hot_keys, on, "_salt")
    return df.hint(strategy).join(payloads, [*on, "_salt"]).drop("_salt")


def bucket_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], bucket_col: str
) -> DataFrame:
    """Left join a large ``df``, bucketed by ``bucket_col``, to ``lookup`` without shuffling ``df``.

    Only its keys are shuffled, to determine which buckets need each ``lookup`` row.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), "left")
    bucketed_lookup = materialize(
        lookup_join(df.select(bucket_col, *on).distinct(), lookup, on)
    )
    return df.join(
        bucketed_lookup.hint(_choose_join_strategy(bucketed_lookup)),
        [bucket_col, *on],
        "left",
    )


def _choose_join_strategy(build_side: DataFrame) -> str:
    can_hash = _estimated_bytes(build_side) <= _HASH_TABLE_BYTES * shuffle_partitions(
        build_side.sparkSession
    )
    return "shuffle_hash" if can_hash else "merge"


def fan_out_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], sizes: DataFrame | None = None
) -> DataFrame:
    """Inner join two inputs that may both have hot keys; ``right`` is usually the smaller one.

    Each side gets its own salt, spreading a hot key's output over all salt pairs. If ``right`` can be
    broadcast, only keys with high fan-out are shuffled. Pass ``sizes``, the ``count`` of each key
    in ``left``, to avoid an extra scan.
    """
    sizes = left.groupBy(*on).count() if sizes is None else sizes
    if fits_broadcast(right):
        return _repartition_hot_keys(left, right, on, sizes).join(
            broadcast(right), list(on)
        )
    left_hot_keys = find_hot_keys(sizes, on, "count")
    right_hot_keys = find_hot_keys(right, on)
    left, right = _salt(left, right, left_hot_keys, on, "_row")
    right, left = _salt(right, left, right_hot_keys, on, "_column")
    # Without the hint, AQE could switch to a broadcast join and concentrate the salted output in a few tasks.
    return left.join(right.hint("merge"), [*on, "_row", "_column"]).drop(
        "_row", "_column"
    )


def _repartition_hot_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], sizes: DataFrame
) -> DataFrame:
    duplicate_keys = (
        right.groupBy(*on).agg((count("*") - 1).alias("_copies")).filter("_copies > 0")
    )
    has_high_fan_out = (
        col("count") * col("_copies") > ROWS_PER_PART * _SALT_BUCKETS_PER_TASK
    )
    hot_keys = (
        sizes.join(broadcast(duplicate_keys), list(on))
        .filter(has_high_fan_out)
        .select(*on)
    )
    if hot_keys.isEmpty():
        return left
    hot_keys = broadcast(materialize(hot_keys))
    n_partitions = shuffle_partitions(left.sparkSession)
    repartitioned = left.join(hot_keys, list(on), "left_semi").repartition(
        n_partitions, *_deterministic_columns(left)
    )
    return left.join(hot_keys, list(on), "left_anti").unionByName(repartitioned)


def prefilter_by_keys(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Semi-join ``df`` to the keys of ``other`` if they can be broadcast; otherwise return it unchanged.

    This is only an optimization ahead of a join with ``other``.
    """
    keys = other.select(*on)
    return (
        df.join(broadcast(keys), list(on), "left_semi") if fits_broadcast(keys) else df
    )


def find_hot_keys(
    df: DataFrame, on: Sequence[str], size: str | None = None
) -> DataFrame:
    """Return the hashes of the hottest keys, with the number of salt buckets for each.

    If ``df`` is pre-aggregated, ``size`` names its row count column.
    """
    return (
        df.groupBy(xxhash64(*on).alias("_key_hash"))
        .agg((F.sum(size) if size else count("*")).alias("count"))
        .filter(col("count") > ROWS_PER_PART)
        .orderBy(desc("count"), "_key_hash")
        .limit(MAX_HOT_KEYS)
        .select(
            "_key_hash",
            least(ceil(col("count") / ROWS_PER_PART), lit(MAX_SALT_BUCKETS)).alias(
                "_parts"
            ),
        )
    )


def flag_hot_keys(
    df: DataFrame, hot: DataFrame, on: Sequence[str], name: str
) -> DataFrame:
    """Add boolean column ``name``, true if the row's key is in ``hot``, a :func:`find_hot_keys` result."""
    return (
        _with_salt_bucket_count(df, hot, on)
        .withColumn(name, col("_parts") > 1)
        .drop("_parts")
    )


def with_salt(df: DataFrame, hot: DataFrame, on: Sequence[str], name: str) -> DataFrame:
    """Add column ``name`` with each row's zero-based salt bucket within its key.

    Hashing the partition ID spreads out duplicate rows. Unlike a random salt, it does not depend on
    row order, so a retried task assigns every row to the same bucket as before.
    """
    row_hash = xxhash64(spark_partition_id(), *_deterministic_columns(df))
    return (
        _with_salt_bucket_count(df, hot, on)
        .withColumn(name, pmod(row_hash, "_parts"))
        .drop("_parts")
    )


def _salt(
    cut: DataFrame,
    to_replicate: DataFrame,
    hot: DataFrame,
    on: Sequence[str],
    name: str,
) -> tuple[DataFrame, DataFrame]:
    all_salts = explode(sequence(lit(0), col("_parts") - 1))
    replicated = (
        _with_salt_bucket_count(to_replicate, hot, on)
        .withColumn(name, all_salts)
        .drop("_parts")
    )
    return with_salt(cut, hot, on, name), replicated


def _with_salt_bucket_count(
    df: DataFrame, hot: DataFrame, on: Sequence[str]
) -> DataFrame:
    return (
        df.join(broadcast(hot), xxhash64(*on) == col("_key_hash"), "left")
        .withColumn("_parts", coalesce("_parts", lit(1)))
        .drop("_key_hash")
    )


def _deterministic_columns(df: DataFrame) -> list[str]:
    """Return the columns that are cheap to hash and, unlike floating-point sums, stable across evaluations."""
    stable_types = (IntegralType, StringType, TimestampType)
    return [
        f"`{field.name}`"
        for field in df.schema
        if isinstance(field.dataType, stable_types)
    ]
