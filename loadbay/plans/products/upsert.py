"""Upsert into the product table, or preview the changes a full run would make."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, least, lit, when

from loadbay.operators.conform import conform_to_schema
from loadbay.operators.products import Shop, get_latest_listings, normalize_products
from loadbay.operators.responses import accepted_listings
from loadbay.operators.skew import lookup_join
from loadbay.plans.products.ingest import create_scratch_target
from loadbay.runtime import materialize
from loadbay.sources.datasets import read_dataset, read_searches, read_source
from loadbay.sources.tables import open_table, replace_table, table_schema


def upsert_products(
    spark: SparkSession,
    keywords: str | DataFrame,
    results: str | DataFrame,
    target: str,
    shop: Shop = Shop(),
) -> DataFrame:
    """Upsert each product's latest accepted listing into ``target``, leaving unmatched rows unchanged.

    All existing rows for a matched product are replaced by a single row. Returns each upserted
    ``product_no`` with its ``action``, either ``updated`` or ``inserted``.
    """
    schema = table_schema(spark, target)
    existing = open_table(spark, target)
    requests = read_source(spark, keywords)
    search_results = read_source(spark, results)
    listings = accepted_listings(requests, search_results, "pos", "item", "fetched_at")
    existing_keys = (
        existing.select("product_no").distinct().withColumn("action", lit("updated"))
    )
    upserts = materialize(
        normalize_products(get_latest_listings(listings), shop)
        .join(existing_keys, "product_no", "left")
        .fillna({"action": "inserted"})
    )
    unchanged = lookup_join(
        existing, upserts.select("product_no"), ["product_no"], "left_anti"
    )
    replace_table(
        unchanged.unionByName(conform_to_schema(upserts.drop("action"), schema)), target
    )
    return upserts.select("product_no", "action")


def product_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the results in ``data_dir`` into a scratch table and return each row with its ``action``."""
    target = create_scratch_target(spark, data_dir)
    actions = upsert_products(spark, *read_searches(spark, data_dir), target)
    merged = spark.table(target).select(
        "product_no", "name", "main_image", col("price.amount").alias("price_amount")
    )
    return lookup_join(merged, actions, ["product_no"], "left").fillna(
        {"action": "kept"}
    )


def diff_products(
    existing: DataFrame, keywords: DataFrame, results: DataFrame
) -> DataFrame:
    """Classify the effect of a full run on each product as ``same``, ``changed``, ``added`` or ``dropped``.

    Existing and incoming rows are counted per version (name, image and price) in one aggregation. A
    product is ``same`` if all of its versions appear on both sides.
    """
    version_cols = ["product_no", "name", "main_image", "amount"]
    old = existing.selectExpr(
        *version_cols[:3], "price.amount", "1 AS old_rows", "0 AS new_rows"
    )
    new = accepted_listings(
        keywords,
        results,
        "item.asin",
        "item.title",
        "item.l_image.url",
        "item.price.amount",
    ).selectExpr("asin", "title", "url", "amount", "0", "n_requests")
    totals = F.sum("old_rows").alias("old_rows"), F.sum("new_rows").alias("new_rows")
    change_type = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "dropped")
        .when(col("all_on_both_sides"), "same")
        .otherwise("changed")
    )
    return (
        old.union(new)
        .filter(col("product_no").isNotNull())
        .groupBy(version_cols)
        .agg(*totals)
        .groupBy("product_no")
        .agg(
            *totals,
            bool_and(least("old_rows", "new_rows") > 0).alias("all_on_both_sides")
        )
        .select("product_no", change_type.alias("change"), "old_rows", "new_rows")
    )


def product_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the stored products in ``data_dir`` against the products a full run would load."""
    existing = read_dataset(spark, data_dir, "stored_products")
    return diff_products(existing, *read_searches(spark, data_dir))
