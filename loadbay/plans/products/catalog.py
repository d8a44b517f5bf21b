"""Build the product catalog and product-level reports from search results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    min_by,
    struct,
    when,
)

from loadbay.operators.graph import bipartite_pagerank, connected_components
from loadbay.operators.products import (
    filter_listings_with_asin,
    recency_sort_key,
    product_departments,
    search_product_pairs,
)
from loadbay.operators.skew import lookup_join
from loadbay.runtime import materialize
from loadbay.schemas import PRICE_SCHEMA, PRICE_FIELDS
from loadbay.sources.datasets import read_dataset

_TEXT_FIELDS = [
    "asin",
    "title",
    "detail_page_link",
    "l_image.url",
    *(
        f"{price}.{subfield}"
        for price in PRICE_FIELDS
        for subfield in PRICE_SCHEMA.names
    ),
]


def consolidate_listings(results: DataFrame) -> DataFrame:
    """Return one record per product with its latest non-null title and image, main department and search stats."""

    def latest_non_null(field: str) -> Column:
        return min_by(field, when(col(field).isNotNull(), recency_sort_key()))

    # Count distinct searches separately to keep the titles out of the three shuffles that requires.
    return (
        filter_listings_with_asin(results)
        .groupBy("asin")
        .agg(
            latest_non_null("item.title").alias("title"),
            latest_non_null("item.l_image.url").alias("main_image"),
            F.min("pos").alias("best_pos"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .join(product_departments(results), "asin")
        .select(
            "asin",
            "title",
            "main_image",
            "n_searches",
            "department",
            "best_pos",
            "first_seen",
            "last_seen",
        )
    )


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one consolidated record per product in ``data_dir``."""
    return consolidate_listings(read_dataset(spark, data_dir, "search_results"))


def profile_item_fields(results: DataFrame) -> DataFrame:
    """Count null, empty and distinct values per department and item text field."""
    field_values = array(
        *(
            struct(lit(f).alias("field"), col(f"item.{f}").alias("value"))
            for f in _TEXT_FIELDS
        )
    )
    value, n = col("value"), col("count")
    return (
        results.filter(col("item").isNotNull())
        .select("search_index", inline(field_values))
        .groupBy("search_index", "field", "value")
        .count()
        .groupBy("search_index", "field")
        .agg(
            F.sum(n).alias("n_items"),
            F.sum(when(value.isNull(), n).otherwise(0)).alias("n_null"),
            F.sum(when(value == "", n).otherwise(0)).alias("n_empty"),
            count(value).alias("n_distinct"),
            F.max(length(value)).cast("long").alias("max_length"),
        )
    )


def item_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and empty item fields in the search results in ``data_dir``."""
    return profile_item_fields(read_dataset(spark, data_dir, "search_results"))


def find_variant_groups(results: DataFrame) -> DataFrame:
    """Group products that share an image or a title, directly or transitively.

    Products sharing a value are linked to the one with the smallest ASIN instead of pairwise,
    so a placeholder image on a million products creates only a million edges.
    """
    listings = filter_listings_with_asin(results)
    attribute_key = ["kind", "value"]
    attributes = materialize(
        listings.select("asin", "item.title", "item.l_image.url")
        .unpivot("asin", ["title", "url"], *attribute_key)
        .filter(col("value") != "")
        .distinct()
    )
    representatives = (
        attributes.groupBy(attribute_key)
        .agg(F.min("asin").alias("b"), count("*").alias("n_products"))
        .filter("n_products > 1")
    )
    edges = lookup_join(attributes, representatives, attribute_key).withColumnRenamed(
        "asin", "a"
    )
    non_root_nodes = connected_components(edges).toDF("asin", "group_asin")
    group_sizes = non_root_nodes.groupBy("group_asin").agg(
        (count("*") + 1).alias("group_size")
    )
    grouped = lookup_join(non_root_nodes, group_sizes, ["group_asin"]).unionByName(
        group_sizes.withColumn("asin", col("group_asin"))
    )
    return (
        listings.select("asin")
        .distinct()
        .join(grouped, "asin", "left")
        .select(
            "asin",
            coalesce("group_asin", "asin").alias("group_asin"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def product_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product in ``data_dir`` with its variant group."""
    return find_variant_groups(read_dataset(spark, data_dir, "search_results"))


def compute_product_pagerank(results: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each product's PageRank in the bipartite search-product graph, where the mean node score is 1."""
    return bipartite_pagerank(search_product_pairs(results), iterations).toDF(
        "asin", "n_searches", "score"
    )


def product_search_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product in ``data_dir`` by its PageRank across searches."""
    return compute_product_pagerank(read_dataset(spark, data_dir, "search_results"))
