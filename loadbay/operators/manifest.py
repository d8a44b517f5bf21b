"""Parse and validate image manifests: ``filename,label`` lines with no header or quoting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    split_part,
    substring_index,
    when,
)

from loadbay.functions.numbers import parse_integer
from loadbay.operators.skew import payload_join


def parse_manifest(lines_df: DataFrame) -> DataFrame:
    """Add ``filename`` (untrimmed), ``label`` and ``problem`` (``no_label``, ``bad_label`` or null) columns.

    Fields after the second are ignored.
    """
    line = col("line")
    parsed_df = lines_df.withColumns(
        {
            "filename": substring_index(line, ",", 1),
            "label": parse_integer(split_part(line, lit(","), lit(2))),
        }
    )
    reject_reason = when(~line.contains(","), "no_label").when(
        col("label").isNull(), "bad_label"
    )
    return parsed_df.withColumn("problem", reject_reason)


def parse_valid_entries(lines_df: DataFrame) -> DataFrame:
    """Parse manifest lines and return only the valid entries."""
    return parse_manifest(lines_df).filter(col("label").isNotNull()).drop("problem")


def file_sizes(blobs_df: DataFrame) -> DataFrame:
    return blobs_df.select("filename", length("content").cast("long").alias("n_bytes"))


def flag_missing(entries_df: DataFrame) -> DataFrame:
    """Set ``problem`` to ``missing_file`` for otherwise valid entries whose ``n_bytes`` is null."""
    reject_reason = when(col("n_bytes").isNull(), "missing_file")
    return entries_df.withColumn("problem", coalesce("problem", reject_reason))


def join_blobs(entries_df: DataFrame, blobs_df: DataFrame) -> DataFrame:
    """Join on ``filename`` to add each entry's ``content``, dropping entries with no matching file."""
    return payload_join(entries_df, blobs_df, ["filename"])
