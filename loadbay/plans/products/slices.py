"""Ingest by slice, so that interrupted runs can resume and individual slices can be reprocessed.

The table has one partition per ``slice_index``, including null. A partition is added only when its
slice is complete, so the partition list also serves as the checkpoint.
"""

import math
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadbay.operators.products import Shop, normalize_products
from loadbay.operators.responses import ResponseValidator
from loadbay.sources.datasets import read_source
from loadbay.sources.tables import partitions, replace_partitions, table_exists

Slice = int | None

# Slice values are inlined in each pass's query plan, so cap them and run extra passes if needed.
SLICES_PER_PASS = 10_000


def ingest_slices(
    spark: SparkSession,
    keywords: str | DataFrame,
    results: str | DataFrame,
    table: str,
    shop: Shop = Shop(),
    redo: Collection[Slice] = (),
    passes: int = 2,
    on_finished: Callable[[Slice], None] | None = None,
) -> list[Slice]:
    """Ingest the slices missing from ``table``, or only those in ``redo`` if non-empty, and return them.

    Each pass scans the results once for a batch of slices: more ``passes`` lose less work on interruption,
    while fewer read less data. ``on_finished`` is called for each slice as it becomes visible.
    """
    requests = read_source(spark, keywords)
    validator = ResponseValidator(read_source(spark, results))
    pending = set(redo) or _distinct_slices(requests) - partitions(spark, table)
    sorted_slices = sorted(
        pending, key=lambda value: math.inf if value is None else value
    )
    batch_size = min(max(1, math.ceil(len(sorted_slices) / passes)), SLICES_PER_PASS)
    for start in range(0, len(sorted_slices), batch_size):
        batch = sorted_slices[start : start + batch_size]
        replace_partitions(
            _build_slice_products(batch, requests, validator, shop),
            table,
            "slice_index",
            batch,
            on_finished,
        )
    if not table_exists(spark, table):
        replace_partitions(
            _build_slice_products([], requests, validator, shop),
            table,
            "slice_index",
            [],
        )
    return sorted_slices


def _distinct_slices(requests: DataFrame) -> set[Slice]:
    return {
        row.slice_index
        for row in requests.select("slice_index").distinct().toLocalIterator()
    }


def _build_slice_products(
    slices: Sequence[Slice],
    requests: DataFrame,
    validator: ResponseValidator,
    shop: Shop,
) -> DataFrame:
    slice_filter = col("slice_index").isin(
        [value for value in slices if value is not None]
    )
    if None in slices:
        slice_filter |= col("slice_index").isNull()
    hits = validator.hits(requests.filter(slice_filter))
    return normalize_products(hits, shop, keep=["slice_index", "request_id", "pos"])
