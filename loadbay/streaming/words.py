"""Streaming word counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    concat,
    count_if,
    expr,
    posexplode,
)

from loadbay.functions.text import words
from loadbay.streaming.sinks import maintain_aggregate


def track_word_counts(lines: DataFrame, table: str, checkpoint: str) -> None:
    """For each ``word``, maintain its total count ``n`` and the number of lines containing it, ``n_lines``."""
    # Append each line's distinct words to its words; the position after exploding separates the two counts.
    tokens = lines.select(words(col("line")).alias("words")).select(
        array_size("words").alias("n_words"),
        concat("words", array_distinct("words")).alias("tokens"),
    )
    counts = (
        tokens.select("n_words", posexplode("tokens").alias("index", "word"))
        .groupBy("word")
        .agg(
            count_if(expr("index < n_words")).alias("n"),
            count_if(expr("index >= n_words")).alias("n_lines"),
        )
    )
    maintain_aggregate(counts, table, ["word"], checkpoint)
