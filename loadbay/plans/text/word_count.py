"""Count words in text files and report job metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from loadbay.operators.words import (
    METRICS_SCHEMA,
    count_words,
    format_counts,
    observe_text_metrics,
    text_counters,
    tokenize,
)
from loadbay.runtime import scratch_output
from loadbay.sources.datasets import read_dataset
from loadbay.sources.text import read_lines, write_lines

_log = logging.getLogger(__name__)


def write_word_counts(
    lines_df: DataFrame, output_prefix: str
) -> dict[str, int | float | None]:
    """Write ``word: n`` lines to shards at ``output_prefix`` and return the metrics observed during the write."""
    counts_df, observation = observe_text_metrics(lines_df)
    write_lines(format_counts(counts_df), output_prefix)
    metrics = observation.get
    _log.info(
        "empty lines: %(empty_lines)s; mean word length: %(reported_mean)s", metrics
    )
    return metrics


def count_file_words(
    spark: SparkSession, pattern: str, output_prefix: str
) -> dict[str, int | float | None]:
    """Run the word count on the text files that match ``pattern``."""
    return write_word_counts(read_lines(spark, pattern), output_prefix)


def text_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word counts for ``data_dir`` to scratch space and return the job metrics as a single row."""
    output_prefix = f"{scratch_output(spark, 'counts')}/counts"
    metrics = write_word_counts(
        read_dataset(spark, data_dir, "text_lines"), output_prefix
    )
    return spark.range(1, numPartitions=1).select(
        [
            lit(metrics[f.name]).cast(f.dataType).alias(f.name)
            for f in StructType.fromDDL(METRICS_SCHEMA)
        ]
    )


def line_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the ``text_lines`` dataset into one row per word, with its ``line_id``."""
    return tokenize(read_dataset(spark, data_dir, "text_lines")).select(
        "line_id", "word"
    )


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the ``text_lines`` dataset."""
    return count_words(line_words(spark, data_dir))


def word_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted word count lines for ``data_dir`` without writing them."""
    return format_counts(word_counts(spark, data_dir))


def text_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, word characters and empty lines in the ``text_lines`` dataset."""
    return text_counters(read_dataset(spark, data_dir, "text_lines"))


def exported_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ``text_lines`` dataset as text shards to scratch space and read them back."""
    export_dir = scratch_output(spark, "export")
    write_lines(
        read_dataset(spark, data_dir, "text_lines"), f"{export_dir}/lines", ".txt"
    )
    return read_lines(spark, f"{export_dir}/lines-*.txt").select("line")
