"""Encode tables as Example messages and report their sizes and checksums for byte-level comparison of runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, md5

from loadbay.functions.numbers import parse_cents
from loadbay.operators.examples import encode_examples
from loadbay.operators.manifest import join_blobs, parse_valid_entries
from loadbay.operators.skew import ensure_parallelism
from loadbay.plans.images.packing import image_examples, read_manifest_and_files
from loadbay.schemas import SEARCH_KEY
from loadbay.sources.datasets import read_dataset


def item_examples(results: DataFrame) -> DataFrame:
    """Add an ``example`` column encoding each non-null item's features (bytes), pos (int64) and price (float)."""
    features = {
        "features": col("item.features"),
        "pos": col("pos"),
        "price": parse_cents(col("item.price.amount")).cast("float"),
    }
    return encode_examples(
        ensure_parallelism(results).filter(col("item").isNotNull()), features
    )


def _example_digests(examples: DataFrame, *key_cols: str) -> DataFrame:
    return examples.select(
        *key_cols,
        length("example").cast("long").alias("example_bytes"),
        md5("example").alias("example_md5"),
    )


def encode_image_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Example size and checksum for each packable manifest line in ``data_dir``."""
    lines, blobs = read_manifest_and_files(spark, data_dir)
    return _example_digests(
        image_examples(join_blobs(parse_valid_entries(lines), blobs)), "line_id"
    )


def encode_item_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Example size and checksum for each search result item in ``data_dir``."""
    return _example_digests(
        item_examples(read_dataset(spark, data_dir, "search_results")),
        *SEARCH_KEY,
        "pos",
    )
