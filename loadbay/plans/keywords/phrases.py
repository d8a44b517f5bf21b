"""Measure the relevance of result titles to search phrases, and suggest new phrases."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    array_intersect,
    array_size,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    transform,
    try_divide,
    when,
    xxhash64,
)

from loadbay.functions.text import folded_words, word_pairs
from loadbay.operators import skew
from loadbay.operators.products import filter_listings_with_asin
from loadbay.operators.skew import find_hot_keys, flag_hot_keys, ensure_parallelism
from loadbay.schemas import SEARCH_KEY
from loadbay.sources.datasets import read_dataset, read_searches

# Target number of listings per task for bigram extraction. Spark would size tasks by the shuffled titles,
# but their bigrams take many times more space.
LISTINGS_PER_TASK = 200_000

_PRODUCT_KEY = ["search_index", "asin"]


def title_relevance(results: DataFrame) -> DataFrame:
    """Count the titles per search that contain all, or only some, of the words in the search phrase."""
    listings = results.select(
        *SEARCH_KEY, "pos", "item.title", col("item").isNotNull().alias("has_item")
    )
    query_terms = array_distinct(folded_words(col("keywords")))
    term_counts = {
        "n_wanted": array_size(query_terms),
        "n_found": array_size(array_intersect(query_terms, folded_words(col("title")))),
    }
    matches = (
        ensure_parallelism(listings).withColumns(term_counts).drop("title").distinct()
    )
    is_full_match = expr("n_found > 0 AND n_found = n_wanted")
    return matches.groupBy(SEARCH_KEY).agg(
        count_if("has_item").alias("n_items"),
        count_if(is_full_match).alias("n_full"),
        count_if(expr("n_found > 0 AND n_found < n_wanted")).alias("n_partial"),
        F.min(when(is_full_match, col("pos"))).alias("first_full_pos"),
        try_divide(count_if(is_full_match), count_if("has_item")).alias("full_share"),
    )


def keyword_title_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well the result titles in ``data_dir`` match their search phrases."""
    return title_relevance(read_dataset(spark, data_dir, "search_results"))


def suggest_phrases(
    keywords: DataFrame, results: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each department's ``top_n`` title bigrams by product count, excluding those in its keywords."""
    existing_bigrams = _explode_bigrams(keywords, "keywords", "search_index").distinct()
    titles = filter_listings_with_asin(results).select(
        "search_index", "asin", "item.title"
    )
    # Spark pushes the row_number limit down to each task before the window shuffle.
    rank_window = Window.partitionBy("search_index").orderBy(
        desc("n_products"), "phrase"
    )
    return (
        _product_phrases(titles)
        .groupBy("search_index", "phrase")
        .agg(count("*").alias("n_products"))
        .join(existing_bigrams, ["search_index", "phrase"], "left_anti")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("search_index", col("place").cast("long"), "phrase", "n_products")
    )


def _product_phrases(titles: DataFrame) -> DataFrame:
    """Return each product's distinct title bigrams, extracted after repartitioning by product.

    Titles are deduplicated in an earlier shuffle only when it is worth the cost: for hot products, which
    would overload their task, and for all products if map-side deduplication can drop most rows.
    """
    n_listings, n_after_local_dedup, n_products = _estimate_dedup_counts(titles)
    n_tasks = max(
        titles.sparkSession.sparkContext.defaultParallelism,
        -(-n_listings // LISTINGS_PER_TASK),
    )
    non_hot, hot = _split_hot_products(titles, n_listings)
    if n_after_local_dedup + n_products < n_listings:
        non_hot = non_hot.distinct()
    bigrams = flatten(transform(transform("titles", folded_words), word_pairs))
    return (
        non_hot.repartition(n_tasks, *_PRODUCT_KEY)
        .distinct()
        .groupBy(_PRODUCT_KEY)
        .agg(collect_list("title").alias("titles"))
        .select(*_PRODUCT_KEY, explode(array_distinct(bigrams)).alias("phrase"))
        # A hot product may have too many titles for collect_list.
        .unionByName(
            _explode_bigrams(
                hot.distinct().repartition(n_tasks, *_PRODUCT_KEY),
                "title",
                *_PRODUCT_KEY,
            ).distinct()
        )
    )


def _estimate_dedup_counts(titles: DataFrame) -> tuple[int, int, int]:
    """Return the row count and estimated counts after deduplicating by product per partition and globally."""
    keys = titles.select(
        xxhash64(*_PRODUCT_KEY).alias("product"), spark_partition_id().alias("split")
    )
    n_after_local_dedup = approx_count_distinct(xxhash64("product", "split"))
    return tuple(
        keys.agg(
            count("*"), n_after_local_dedup, approx_count_distinct("product")
        ).first()
    )


def _split_hot_products(
    titles: DataFrame, n_listings: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (non-hot, hot) by whether their product's hash bucket is oversized.

    Counting by bucket shuffles far less than counting by product. Buckets average a quarter of the hot threshold.
    """
    n_buckets = 1 + 4 * n_listings // skew.ROWS_PER_PART
    bucketed = titles.withColumn(
        "bucket", pmod(xxhash64(*_PRODUCT_KEY), lit(n_buckets))
    )
    bucketed = flag_hot_keys(
        bucketed, find_hot_keys(bucketed, ["bucket"]), ["bucket"], "is_hot"
    )
    return bucketed.filter("NOT is_hot").select(titles.columns), bucketed.filter(
        "is_hot"
    ).select(titles.columns)


def _explode_bigrams(df: DataFrame, text: str, *key_cols: str) -> DataFrame:
    tokenized = df.select(*key_cols, folded_words(col(text)).alias("words"))
    return tokenized.select(
        *key_cols, explode(word_pairs(col("words"))).alias("phrase")
    )


def keyword_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new search phrases for each department in ``data_dir``."""
    return suggest_phrases(*read_searches(spark, data_dir))
