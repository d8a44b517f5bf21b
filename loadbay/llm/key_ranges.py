"""Range partitioning with explicit boundaries, so that rows can also be routed to adjacent ranges."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    expr,
    get,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from loadbay.runtime import shuffle_partitions

SAMPLES_PER_BLOCK = 128

_BOUNDARY_BYTES = 512


class KeyRanges:
    """Contiguous blocks of roughly equal size over a mostly unique binary ``key`` column.

    Boundaries are estimated from a fixed number of samples per block. They affect only partitioning,
    never results.
    """

    def __init__(self, df: DataFrame):
        per_block = SAMPLES_PER_BLOCK
        sample_size = shuffle_partitions(df.sparkSession) * per_block
        step = df.count() // sample_size + 1
        sampled_df = df.filter(pmod(xxhash64("key"), lit(step)) == 0)
        keys = sorted(
            bytes(key)
            for (key,) in sampled_df.select(_truncated_key())
            .distinct()
            .limit(2 * sample_size)
            .collect()
        )
        self._borders = [
            keys[i] for i in range(per_block, len(keys) - per_block // 2, per_block)
        ]

    def block_of(self, key: Column) -> Column:
        """Return the index of the block containing ``key``, using binary search."""
        if not self._borders:
            return lit(0)
        boundaries = _array_literal(self._borders)
        strides = [
            1 << power for power in reversed(range(len(self._borders).bit_length()))
        ]

        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(boundaries, index + stride - 1) <= key, index + stride
            ).otherwise(index)

        return aggregate(lit(strides), lit(0), advance)

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into one partition per value of the ``block`` column."""
        return df.repartitionById(len(self._borders) + 1, "block")


def _truncated_key() -> Column:
    return substring("key", 1, _BOUNDARY_BYTES)


def _array_literal(keys: Iterable[bytes]) -> Column:
    literals = ", ".join(f"X'{key.hex()}'" for key in keys)
    return expr(f"array({literals})")
