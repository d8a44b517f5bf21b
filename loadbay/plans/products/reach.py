"""Approximate distinct product counts for search results, using mergeable sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from loadbay.functions.times import utc_date
from loadbay.operators.products import filter_listings_with_asin
from loadbay.operators.responses import join_listings
from loadbay.runtime import materialize, scratch_database
from loadbay.schemas import SEARCH_KEY
from loadbay.sources.datasets import read_dataset, read_searches
from loadbay.sources.tables import create_or_replace_table

# Log2 of the sketch sizes, giving standard errors of 0.6% (16 KB) and 0.4% (512 KB).
_HLL_BITS = 15
_THETA_BITS = 16


def _product_hash() -> Column:
    """Hash the ASIN so that empty strings, which sketches would otherwise ignore, are counted."""
    return xxhash64("asin")


def daily_sketches(results: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the products per ``search_index`` and UTC ``fetch_day``."""
    return (
        filter_listings_with_asin(results)
        .groupBy("search_index", utc_date(col("fetched_at")).alias("fetch_day"))
        .agg(hll_sketch_agg(_product_hash(), _HLL_BITS).alias("sketch"))
    )


def rolling_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct product counts for each day with one or more sketches."""
    same_day_sketch = when(col("days_later") == 0, col("sketch"))
    return (
        sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy("search_index", date_add("fetch_day", "days_later").alias("fetch_day"))
        .agg(
            hll_sketch_estimate(hll_union_agg(same_day_sketch)).alias("day_products"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_products"),
        )
        .filter("day_products > 0")
    )


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches for ``data_dir`` to a scratch table and estimate distinct product counts from them."""
    table = f"{scratch_database(spark)}.daily_sketches"
    create_or_replace_table(
        daily_sketches(read_dataset(spark, data_dir, "search_results")), table
    )
    return rolling_reach(spark.table(table))


def slice_overlap(keywords: DataFrame, results: DataFrame) -> DataFrame:
    """Estimate the number of products in the union and intersection of each pair of slices.

    Products are aggregated into one theta sketch per slice before the self-join.
    """
    searches = keywords.select("slice_index", *SEARCH_KEY).dropna().distinct()
    sketches = materialize(
        join_listings(
            searches, filter_listings_with_asin(results).select(*SEARCH_KEY, "asin")
        )
        .groupBy("slice_index")
        .agg(theta_sketch_agg(_product_hash(), _THETA_BITS).alias("sketch"))
    )
    left = sketches.toDF("slice_a", "sketch_a")
    right = sketches.toDF("slice_b", "sketch_b")
    union_size = theta_sketch_estimate(theta_union("sketch_a", "sketch_b", _THETA_BITS))
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return left.join(right, expr("slice_a < slice_b")).select(
        "slice_a",
        "slice_b",
        union_size.alias("n_either"),
        least(intersection_size, union_size).alias("n_both"),
    )


def approx_slice_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the product overlap between slices in ``data_dir``, as a measure of duplicated work."""
    return slice_overlap(*read_searches(spark, data_dir))
