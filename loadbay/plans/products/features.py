"""Product feature tagging, frequent itemset mining and parsing of serialized feature lists."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sort_array,
    try_divide,
)

from loadbay.functions.list_text import is_list, extract_list_elements, unquote
from loadbay.functions.text import strip_ascii_space
from loadbay.operators.products import filter_listings_with_asin
from loadbay.operators.skew import lookup_join
from loadbay.runtime import materialize, scratch_database
from loadbay.sources.datasets import read_dataset
from loadbay.sources.tables import load_table


def tag_products(results: DataFrame) -> DataFrame:
    """Return each product's trimmed features as tags, with their first position and product count."""
    tags = (
        filter_listings_with_asin(results)
        .select("asin", posexplode("item.features").alias("index", "feature"))
        .groupBy("asin", strip_ascii_space(col("feature")).alias("tag"))
        .agg((F.min("index") + 1).cast("long").alias("first_place"))
        .filter(col("tag") != "")
    )
    tags = materialize(tags)
    tag_counts = tags.groupBy("tag").agg(count("*").alias("tag_products"))
    return lookup_join(tags, tag_counts, ["tag"]).select(*tags.columns, "tag_products")


def product_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags of the products in ``data_dir``."""
    return tag_products(read_dataset(spark, data_dir, "search_results"))


def mine_feature_sets(results: DataFrame, min_support_percent: int = 1) -> DataFrame:
    """Find all frequent itemsets of two or more features using FP-growth.

    An itemset must occur in at least ``min_support_percent`` percent of products, and in at least two.
    Infrequent features are filtered out first, which bounds basket size by the number of frequent features.
    """
    product_features = materialize(
        filter_listings_with_asin(results)
        .select("asin", explode("item.features").alias("feature"))
        .filter(col("feature") != "")
        .distinct()
    )
    n_products = product_features.select("asin").distinct().count()
    min_count = max(2, -(-n_products * min_support_percent // 100))
    frequent_features = (
        product_features.groupBy("feature").count().filter(col("count") >= min_count)
    )
    baskets = materialize(
        lookup_join(
            product_features,
            frequent_features.select("feature"),
            ["feature"],
            "left_semi",
        )
        .groupBy("asin")
        .agg(collect_list("feature").alias("items"))
        .filter(array_size("items") >= 2)
        .select("items")
    )
    n_baskets = baskets.count()
    if n_baskets < min_count:
        itemsets = results.sparkSession.createDataFrame(
            [], "items array<string>, freq long"
        )
    else:
        # FP-growth converts minSupport to a count with ceil(); subtracting 0.5 guards against rounding error.
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / n_baskets,
            numPartitions=results.sparkSession.sparkContext.defaultParallelism,
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.filter(array_size("items") >= 2).select(
        array_join(sort_array("items"), " | ").alias("feature_set"),
        array_size("items").cast("long").alias("set_size"),
        col("freq").alias("n_products"),
        try_divide("freq", lit(n_products)).alias("support"),
    )


def frequent_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent feature sets of the products in ``data_dir``."""
    return mine_feature_sets(read_dataset(spark, data_dir, "search_results"))


def recover_features(products: DataFrame, table: str) -> None:
    """Parse the serialized ``features`` lists into ``table``, one row per element.

    Products with a malformed list are written to the corresponding quarantine table.
    """
    raw_features = col("features")
    features = products.filter(is_list(raw_features)).select(
        "product_no",
        posexplode(extract_list_elements(raw_features)).alias("index", "element"),
    )
    features = features.select(
        "product_no",
        (col("index") + 1).cast("long").alias("feature_no"),
        unquote(col("element")).alias("feature"),
    )
    malformed = products.filter(~is_list(raw_features)).withColumn(
        "reject_reason", lit("malformed_features")
    )
    load_table(
        features, table, create_as=features.schema.toNullable(), rejects=malformed
    )


def parse_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feature lists of the stored products in ``data_dir`` into a scratch table and return it."""
    table = f"{scratch_database(spark)}.features"
    recover_features(read_dataset(spark, data_dir, "stored_products"), table)
    return spark.table(table)
