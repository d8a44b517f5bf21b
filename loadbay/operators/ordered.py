"""Running totals and exact medians over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, spark_partition_id

from loadbay.runtime import materialize


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], weight: Column
) -> DataFrame:
    """Add ``before``, the sum of ``weight`` over the group's preceding rows, and ``total``, the group's sum.

    A plain window would sort each group in a single task. Range partitioning spreads a large group
    across many partitions instead, and only the per-partition subtotals are combined. ``keys`` may be
    empty, and key columns must not contain nulls.
    """
    partitioned_df = materialize(
        df.withColumn("_weight", weight)
        .repartitionByRange(*keys, *order_by)
        .withColumn("_block", spark_partition_id())
    )
    partition_keys = [*keys, "_block"]
    group_window = Window.partitionBy(*keys)
    offsets_df = (
        partitioned_df.groupBy(partition_keys)
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *partition_keys,
            _preceding_weight_sum(group_window.orderBy("_block")).alias("_offset"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    local_running_sum = _preceding_weight_sum(
        Window.partitionBy(partition_keys).orderBy(*order_by)
    )
    # Apply the window first so the join can reuse its sort order.
    return (
        partitioned_df.withColumn("_within", local_running_sum)
        .join(offsets_df, partition_keys)
        .withColumn("before", col("_offset") + col("_within"))
        .drop("_block", "_offset", "_weight", "_within")
    )


def _preceding_weight_sum(window) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("_weight").over(running_window) - col("_weight")


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add the zero-based row number within each group as ``output_col`` and the group size as ``total``."""
    return running_total(df, keys, order_by, lit(1)).withColumnRenamed(
        "before", output_col
    )


def lower_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's lower ``median``: the value at one-based rank ceil(n/2) of its n sorted values."""
    histogram_df = df.groupBy(*keys, value_col).count()
    median_rank = shiftright(col("total") + 1, 1)
    return (
        running_total(histogram_df, keys, [value_col], col("count"))
        .filter(
            (col("before") < median_rank)
            & (median_rank <= col("before") + col("count"))
        )
        .select(*keys, col(value_col).alias("median"))
    )
