"""Validate a manifest and its image directory before packing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from loadbay.operators.manifest import (
    join_blobs,
    file_sizes,
    parse_valid_entries,
    parse_manifest,
)
from loadbay.operators.skew import lookup_join
from loadbay.plans.images.packing import read_manifest_and_files, with_digest
from loadbay.sources.datasets import read_dataset


def manifest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed fields or the validation error for each manifest line in ``data_dir``."""
    lines = read_dataset(spark, data_dir, "manifest_lines")
    return parse_manifest(lines).select("line_id", "filename", "label", "problem")


def labelled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each packable manifest line in ``data_dir`` with its file's size and checksum."""
    lines, blobs = read_manifest_and_files(spark, data_dir)
    images = join_blobs(parse_valid_entries(lines), blobs)
    return with_digest(images.select("line_id", "filename", "label", "content"))


def audit_manifest(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return a ``status`` for each filename in the manifest or in ``files`` (``filename``, ``n_bytes``).

    The status is the first of ``missing``, ``unlisted``, ``conflict``, ``empty`` and ``ok`` that applies.
    """
    manifest_counts = (
        parse_valid_entries(lines)
        .groupBy("filename")
        .agg(count("*").alias("n_lines"), count_distinct("label").alias("n_labels"))
    )
    status = (
        when(col("n_bytes").isNull(), "missing")
        .when(col("n_lines") == 0, "unlisted")
        .when(col("n_labels") > 1, "conflict")
        .when(col("n_bytes") == 0, "empty")
        .otherwise("ok")
    )
    joined = manifest_counts.join(files, "filename", "full").fillna(
        0, ["n_lines", "n_labels"]
    )
    return joined.withColumn("status", status)


def manifest_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit ``data_dir`` for missing files, unlisted files and conflicting labels."""
    lines, blobs = read_manifest_and_files(spark, data_dir)
    return audit_manifest(lines, file_sizes(blobs))


def estimate_packing(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Count manifest lines and expected output records and bytes per label (null for unlabelled lines)."""
    entry_counts = parse_manifest(lines).groupBy("filename", "label").count()
    file_size = when(col("label").isNotNull(), col("n_bytes"))
    n_records = when(file_size.isNotNull(), col("count")).otherwise(0)
    return (
        lookup_join(entry_counts, files, ["filename"], "left")
        .groupBy("label")
        .agg(
            F.sum("count").alias("n_lines"),
            F.sum(n_records).alias("n_records"),
            count(file_size).alias("n_files"),
            F.sum(n_records * coalesce(file_size, lit(0))).alias("total_bytes"),
            F.max(file_size).alias("max_bytes"),
        )
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input line counts and expected packing output per label for ``data_dir``."""
    lines, blobs = read_manifest_and_files(spark, data_dir)
    return estimate_packing(lines, file_sizes(blobs))
