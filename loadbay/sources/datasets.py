"""Batch and streaming readers for the input datasets."""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loadbay.schemas import DATASET_SCHEMAS
from loadbay.sources.tables import open_table

_QUERY_PATTERN = re.compile(r"[\s(]*(select|with|from|table|values)\s", re.IGNORECASE)


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(
        dataset_path(data_dir, name)
    )


def read_searches(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the search keywords and recorded search results from ``data_dir``."""
    return (
        read_dataset(spark, data_dir, "search_keywords"),
        read_dataset(spark, data_dir, "search_results"),
    )


def read_source(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Resolve a job input given as a DataFrame, SQL query, Parquet path, table name or table directory."""
    if isinstance(source, DataFrame):
        return source
    if _QUERY_PATTERN.match(source):
        return spark.sql(source)
    if "/" in source:
        # Try Spark's reader first, since the path may be accessible only through Spark.
        try:
            return spark.read.parquet(source)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
    return open_table(spark, source)


def read_inbox(
    spark: SparkSession,
    input_dir: str,
    dataset: str,
    file_format: str = "parquet",
    max_bytes_per_batch: int = 64 << 30,
) -> DataFrame:
    """Read a dataset's files as a stream as they arrive in ``input_dir``."""
    return (
        spark.readStream.schema(DATASET_SCHEMAS[dataset])
        .format(file_format)
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        .load(input_dir)
    )
