"""Vocabulary and word frequency reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    array_join,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    length,
    lit,
    min_by,
    pmod,
    rank,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from loadbay.functions.text import is_blank, words
from loadbay.operators.responses import accepted_listings
from loadbay.operators.skew import find_hot_keys, flag_hot_keys, with_salt
from loadbay.operators.words import count_words, tokenize
from loadbay.runtime import materialize
from loadbay.sources.datasets import read_dataset, read_searches

# Sketches are pre-aggregated into this many groups, so that no task merges one from every partition.
_SKETCH_GROUPS = 256


def metrics_per_file(lines: DataFrame) -> DataFrame:
    """Count lines, words, distinct words and words exclusive to each file, and find its most frequent word."""
    frequency = col("count")
    word_counts = materialize(tokenize(lines).groupBy("file_name", "word").count())
    line_metrics = lines.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count_if(is_blank(col("line"))).alias("empty_lines"),
    )
    word_metrics = word_counts.groupBy("file_name").agg(
        F.sum(frequency).alias("words"),
        F.sum(frequency * length("word")).alias("word_lengths"),
        count("*").alias("distinct_words"),
        min_by("word", struct(-frequency, "word")).alias("top_word"),
    )
    exclusive_word_counts = (
        word_counts.groupBy("word")
        .agg(count("*").alias("n_files"), any_value("file_name").alias("file_name"))
        .filter("n_files = 1")
        .groupBy("file_name")
        .agg(count("*").alias("own_words"))
    )
    metric_cols = ["words", "word_lengths", "distinct_words", "own_words"]
    return (
        line_metrics.join(word_metrics, "file_name", "left")
        .join(exclusive_word_counts, "file_name", "left")
        .select(*line_metrics.columns, *metric_cols, "top_word")
        .fillna(0, metric_cols)
    )


def file_text_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word count metrics for each text file in ``data_dir``."""
    return metrics_per_file(read_dataset(spark, data_dir, "text_lines"))


def length_distribution(lines: DataFrame) -> DataFrame:
    """Compute occurrences, distinct words and the cumulative share of occurrences by word length."""
    length_counts = (
        count_words(tokenize(lines))
        .groupBy(length("word").cast("long").alias("word_length"))
        .agg(F.sum("n").alias("occurrences"), count("*").alias("distinct_words"))
    )
    # An unpartitioned window is safe: there is one row per length, and k lengths require k * k / 2 input characters.
    running_total = F.sum("occurrences").over(Window.orderBy("word_length"))
    total = F.sum("occurrences").over(Window.partitionBy())
    return length_counts.withColumn("cumulative_share", running_total / total)


def word_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word length distribution of the text in ``data_dir``."""
    return length_distribution(read_dataset(spark, data_dir, "text_lines"))


def frequent_words(lines: DataFrame, inverse_threshold: int = 1_000) -> DataFrame:
    """Find all words with a relative frequency of at least ``1 / inverse_threshold``, using fixed memory.

    A frequent-items sketch tracks ``20 * inverse_threshold`` words, which keeps the error of ``estimate``
    below 20% of the threshold regardless of input order or partitioning. The cutoff is 75% of the threshold,
    so there are no false negatives and no word below half the threshold is returned.
    """
    max_items_tracked = 20 * inverse_threshold
    partial_sketches = (
        tokenize(lines)
        .groupBy(pmod(spark_partition_id(), lit(_SKETCH_GROUPS)))
        .agg(
            expr(f"approx_top_k_accumulate(word, {max_items_tracked}) AS sketch"),
            count("*").alias("n"),
        )
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {2 * inverse_threshold})"
    )
    return (
        # Group by an always-true key: without a grouping key, Spark's merge fails on partitions with no sketch.
        partial_sketches.groupBy(col("n") > 0)
        .agg(top_k.alias("top"), F.sum("n").alias("total_words"))
        .select(inline("top").alias("word", "estimate"), "total_words")
        .filter(col("estimate") >= col("total_words") * 0.75 / inverse_threshold)
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that make up at least 0.1% of the text in ``data_dir``, with estimated counts."""
    return frequent_words(read_dataset(spark, data_dir, "text_lines"))


def count_product_words(keywords: DataFrame, results: DataFrame) -> DataFrame:
    """Count word occurrences in the titles and features of the ingested products, per department.

    Listings are deduplicated and weighted first to avoid tokenizing duplicates. A product with a single
    distinct text adds 1 to the product count of each of its distinct words, so only partial sums are
    shuffled. Words from the remaining products are shuffled with their ASIN for a distinct count.
    """
    features = array_join("item.features", " ").alias("in_features")
    text_cols = ["in_titles", "in_features"]
    listings = accepted_listings(
        keywords, results, "item.asin", col("item.title").alias("in_titles"), features
    )
    is_only_text = col("is_only_text")
    distinct_words = array_join(array_distinct(words(concat_ws(" ", *text_cols))), " ")
    texts = (
        _deduplicate_product_texts(
            listings, find_hot_keys(results.select("item.asin"), ["asin"])
        )
        .withColumns(
            {
                "distinct_words": when(is_only_text, distinct_words),
                "asin": when(~is_only_text, col("asin")),
            }
        )
        .unpivot(
            ["search_index", "asin", "weight"],
            [*text_cols, "distinct_words"],
            "place",
            "line",
        )
    )
    weights = {
        name: when(col("place") == name, col("weight")).otherwise(0)
        for name in text_cols
    }
    return (
        tokenize(texts)
        .groupBy("search_index", "word")
        .agg(
            *(F.sum(weight).alias(name) for name, weight in weights.items()),
            (count_if(col("place") == "distinct_words") + count_distinct("asin")).alias(
                "n_products"
            ),
        )
    )


def _deduplicate_product_texts(listings: DataFrame, hot: DataFrame) -> DataFrame:
    """Deduplicate listings by department, product and text, summing their request counts into ``weight``.

    ``is_only_text`` is true if the product has an ASIN and no other text in that department. It is always
    false for ``hot`` keys, which are salted across tasks, so no single task can check for other texts.
    """
    partition_cols = ["search_index", "asin", "part"]
    text_cols = ["in_titles", "in_features"]
    window = Window.partitionBy(partition_cols).orderBy(text_cols)
    total = F.sum("n_requests").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        flag_hot_keys(
            with_salt(listings, hot, ["asin"], "part"), hot, ["asin"], "is_hot"
        )
        .withColumns(
            {
                "total": total,
                "is_first": row_number().over(window) == rank().over(window),
            }
        )
        .withColumn(
            "weight",
            F.sum("n_requests").over(Window.partitionBy(*partition_cols, *text_cols)),
        )
        .filter("is_first")
        .withColumn(
            "is_only_text", expr("weight = total AND asin IS NOT NULL AND NOT is_hot")
        )
    )


def product_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts for the products matched by the keywords in ``data_dir``."""
    return count_product_words(*read_searches(spark, data_dir))
