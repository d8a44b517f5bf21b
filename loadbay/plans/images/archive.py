"""Write raw files to a TFRecord archive, detect corrupt or missing shards, and compact the archive."""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    md5,
    nullif,
    regexp_extract,
    row_number,
)

from loadbay.runtime import scratch_output
from loadbay.sources.datasets import read_dataset
from loadbay.sources.tfrecord import (
    SUFFIX,
    read_tfrecords,
    verify_contents,
    write_tfrecords,
)


def write_record_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Write image files to scratch space as raw TFRecord payloads; return each record's size and checksums."""
    output_dir = scratch_output(spark, "shards")
    image_files = read_dataset(spark, data_dir, "image_files")
    write_tfrecords(
        image_files, "content", f"{output_dir}/files", num_shards=num_shards
    )
    return read_tfrecords(spark, output_dir).select(
        length("payload").cast("long").alias("n_bytes"),
        "length_crc",
        "payload_crc",
        md5("payload").alias("payload_md5"),
    )


def verify_record_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the integrity of each shard in ``data_dir`` and the position of its first corrupt record."""
    return verify_contents(read_dataset(spark, data_dir, "record_shards"))


def repack_shards(
    spark: SparkSession, root: str, prefix: str, num_shards: int | None = None
) -> list[str]:
    """Compact the files under ``root`` into a new set of shards, reading each up to its first corrupt record.

    Training jobs fail on corrupt records and are slowed by many small files; repacking fixes both.
    """
    return write_tfrecords(
        read_tfrecords(spark, root), "payload", prefix, num_shards=num_shards
    )


def check_shard_completeness(shards: DataFrame, suffix: str = SUFFIX) -> DataFrame:
    """Check for missing shards per prefix and declared shard count. ``shard_name`` values must be distinct.

    ``mixed`` is true if the prefix also has shards with a different declared count. Five-digit
    numbering limits the partitions of both windows to 100,000 rows.
    """
    pattern = rf"(?s)\A(.+)-([0-9]{{5}})-of-([0-9]{{5}}){re.escape(suffix)}\z"
    prefix, shard_index, shard_count = (
        regexp_extract("shard_name", pattern, group) for group in (1, 2, 3)
    )
    run_keys = ["prefix", "n_declared"]
    # A shard's index + 1 equals its row number if and only if no earlier shard is missing.
    before_gap = col("number") + 1 == row_number().over(
        Window.partitionBy(run_keys).orderBy("number")
    )
    return (
        shards.filter(col("shard_name").rlike(pattern))
        .select(prefix, shard_count.try_cast("long"), shard_index.try_cast("long"))
        .toDF(*run_keys, "number")
        .filter("number < n_declared")
        .withColumn("before_gap", before_gap)
        .groupBy(run_keys)
        .agg(
            count("*").alias("n_present"),
            nullif(count_if("before_gap"), col("n_declared")).alias("first_missing"),
        )
        .withColumn("mixed", count("*").over(Window.partitionBy("prefix")) > 1)
    )


def shard_run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each packing run in ``data_dir`` for missing shards and inconsistent shard counts."""
    return check_shard_completeness(read_dataset(spark, data_dir, "record_shards"))
