"""Helpers for reading corpus tables and filtering documents by an operator's results."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from loadbay.runtime import materialize_with_cleanup, materialize
from loadbay.sources.datasets import dataset_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def select_and_cast(df: DataFrame, **types: str) -> DataFrame:
    """Select the named columns and cast them to the given types. Duplicate names resolve to the first column."""
    positional = _with_positional_column_names(df)
    return positional.select(
        *(
            positional[df.columns.index(name)].cast(dtype).alias(name)
            for name, dtype in types.items()
        )
    )


def select_texts(docs: DataFrame, **extra_columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns``, replacing null text with an empty string."""
    return select_and_cast(docs, doc_id="long", text="string", **extra_columns).fillna(
        {"text": ""}
    )


def filter_documents(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Return the rows of ``docs``, with all columns, whose result from ``operator`` satisfies ``condition``.

    Each row is evaluated separately, even if its id is null or duplicated. Only the rejected ids are
    retained from the operator's output, so the anti join shuffles the texts only if there are too many
    ids to broadcast.
    """
    positional = _with_positional_column_names(docs)
    doc_id_column = positional.columns[docs.columns.index("doc_id")]
    with_ids = _with_unique_id(positional, col(doc_id_column).cast("long"))
    rekeyed = (
        with_ids.withColumn(doc_id_column, col("id")).drop("id").toDF(*docs.columns)
    )
    rejected_ids = materialize_with_cleanup(
        lambda: operator(rekeyed).filter(~condition).select(col("doc_id").alias("id"))
    )
    return (
        with_ids.join(rejected_ids, "id", "left_anti")
        .select(*positional.columns)
        .toDF(*docs.columns)
    )


def _with_unique_id(df: DataFrame, doc_id: Column) -> DataFrame:
    """Add a unique ``id`` column that increases with ``doc_id``, nulls last.

    Reuses ``doc_id`` if it is unique and non-null. Otherwise, rows are sorted and given a surrogate key.
    Ties are broken by a content hash, then by source partition id so that identical rows do not cause skew.
    """
    if (
        df.groupBy(doc_id.alias("id"))
        .count()
        .filter("id IS NULL OR count > 1")
        .isEmpty()
    ):
        return df.withColumn("id", doc_id)
    hash_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (NumericType, StringType))
    ]
    sort_keys = doc_id.asc_nulls_last(), xxhash64(*hash_columns), "origin"
    sorted_df = (
        df.withColumn("origin", spark_partition_id()).orderBy(*sort_keys).drop("origin")
    )
    return materialize(sorted_df.withColumn("id", monotonically_increasing_id()))


def _with_positional_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
