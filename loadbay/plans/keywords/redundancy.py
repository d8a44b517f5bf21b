"""Find redundant searches that could be removed to reduce calls to the search service."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, isnotnull, least, lit

from loadbay.functions.text import normalize_phrase
from loadbay.operators.ordered import with_position
from loadbay.operators.products import search_product_pairs, parse_search_id
from loadbay.operators.responses import summarize_responses
from loadbay.operators.sets import find_similar_sets, greedy_set_cover
from loadbay.operators.skew import lookup_join
from loadbay.runtime import materialize
from loadbay.schemas import SEARCH_KEY
from loadbay.sources.datasets import read_dataset


def find_duplicates(keywords: DataFrame) -> DataFrame:
    """Return keyword rows that duplicate an earlier row's search, ignoring ASCII case and spacing."""
    dedup_key = ["phrase", "search_index"]
    phrases = keywords.select(
        "request_id", normalize_phrase(col("keywords")).alias("phrase"), "search_index"
    ).filter("phrase != '' AND search_index IS NOT NULL")
    duplicate_groups = (
        phrases.groupBy(dedup_key)
        .agg(
            F.min("request_id").alias("keep_request_id"), count("*").alias("group_size")
        )
        .filter("group_size > 1")
    )
    return (
        lookup_join(phrases, duplicate_groups, dedup_key)
        .filter("request_id != keep_request_id")
        .select("request_id", *duplicate_groups.columns)
    )


def duplicate_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keyword rows in ``data_dir``, each with the ID of the row to keep."""
    return find_duplicates(read_dataset(spark, data_dir, "search_keywords"))


def find_overlaps(
    results: DataFrame, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Return all pairs of searches whose product sets have a Jaccard similarity of at least ``threshold``."""
    pairs = find_similar_sets(search_product_pairs(results), threshold)
    pairs = pairs.withColumns({side: parse_search_id(col(side)) for side in "ab"})
    ordered_pair = {"a": least("a", "b"), "b": greatest("a", "b")}
    search_cols = (
        ordered_pair[side][name].alias(f"{name}_{side}")
        for side in "ab"
        for name in SEARCH_KEY
    )
    return pairs.select(*search_cols, "n_shared", "jaccard")


def overlapping_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of searches in ``data_dir`` that return largely the same products."""
    return find_overlaps(read_dataset(spark, data_dir, "search_results"))


def select_covering_searches(results: DataFrame) -> DataFrame:
    """Return searches with a valid response, flagging a greedy set cover of their products as ``chosen``."""
    valid_searches = materialize(
        summarize_responses(results).filter("reject_reason IS NULL").select(SEARCH_KEY)
    )
    # Integer IDs assigned in sort order break ties the same way as the search keys and are cheap to shuffle.
    searches = materialize(
        with_position(valid_searches, [], SEARCH_KEY, "set").drop("total")
    )
    pairs = (
        results.select(*SEARCH_KEY, col("item.asin").alias("element"))
        .dropna()
        .distinct()
    )
    members = materialize(
        lookup_join(pairs, searches, SEARCH_KEY).select("set", "element")
    )
    return (
        searches.join(members.groupBy("set").count(), "set", "left")
        .join(greedy_set_cover(members).withColumn("chosen", lit(True)), "set", "left")
        .select(
            *SEARCH_KEY,
            coalesce("count", lit(0)).alias("n_products"),
            isnotnull("chosen").alias("chosen"),
        )
    )


def keyword_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a small subset of the valid searches in ``data_dir`` that covers all of their products."""
    return select_covering_searches(read_dataset(spark, data_dir, "search_results"))
