"""Word counts and text metrics over a ``line`` column."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    lit,
    try_divide,
    when,
)

from loadbay.functions.text import is_blank, words

METRICS_SCHEMA = (
    "words long, word_lengths long, empty_lines long, min_length long, max_length long, "
    "mean_length double, reported_mean long"
)


def tokenize(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per ``word``, preserving the other columns."""
    return lines.withColumn("word", explode(words(col("line")))).drop("line")


def count_words(tokens: DataFrame) -> DataFrame:
    """Return the exact, case-sensitive count ``n`` of each ``word``."""
    return tokens.groupBy("word").agg(count("*").alias("n"))


def format_counts(counts: DataFrame) -> DataFrame:
    """Format each word count as a ``line`` such as ``king: 12``."""
    return counts.select(concat_ws(": ", "word", "n").alias("line"))


def text_counters(lines: DataFrame) -> DataFrame:
    """Return one row of ``words``, ``word_lengths`` and ``empty_lines`` totals, without shuffling tokens."""
    per_line = lines.select(
        words(col("line")).alias("words"), is_blank(col("line")).alias("blank")
    )
    return per_line.agg(
        _sum_or_zero(array_size("words")).alias("words"),
        _sum_or_zero(F.length(array_join("words", ""))).alias("word_lengths"),
        count_if("blank").alias("empty_lines"),
    )


def observe_text_metrics(lines: DataFrame) -> tuple[DataFrame, Observation]:
    """Return word counts and an observation (``METRICS_SCHEMA``) that is populated when they are written.

    Spark double-counts observed metrics when a task upstream of a shuffle is rerun, but counts each
    final-stage task once. The metrics are therefore derived from the aggregated counts, in which
    blank lines are represented by an empty-string token.
    """
    line, n = col("line"), col("n")
    tokens = when(is_blank(line), array(lit(""))).otherwise(words(line))
    counts = count_words(lines.select(explode(tokens).alias("word")))

    is_word = col("word") != ""
    length = when(is_word, F.length("word").cast("long"))
    n_words = _sum_or_zero(when(is_word, n))
    total_length = _sum_or_zero(n * length)
    observation = Observation()
    observed = counts.observe(
        observation,
        n_words.alias("words"),
        total_length.alias("word_lengths"),
        _sum_or_zero(when(~is_word, n)).alias("empty_lines"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
        try_divide(total_length, n_words).alias("mean_length"),
        floor(try_divide(total_length, n_words)).alias("reported_mean"),
    )
    return observed.filter(is_word), observation


def _sum_or_zero(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))
