"""Rebuild the product table from keyword rows and recorded search results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadbay.operators.products import Shop, normalize_products
from loadbay.operators.responses import (
    ResponseValidator,
    join_accepted_listings,
    filter_keyword_slice,
    join_listings,
)
from loadbay.runtime import scratch_database
from loadbay.schemas import PRODUCT_SCHEMA, SEARCH_KEY
from loadbay.sources.datasets import (
    dataset_path,
    read_dataset,
    read_searches,
    read_source,
)
from loadbay.sources.tables import create_table, load_table


def ingest_products(
    spark: SparkSession,
    keywords: str | DataFrame,
    results: str | DataFrame,
    target: str,
    shop: Shop = Shop(),
    slice_index: int | None = None,
) -> None:
    """Join keywords to results, drop invalid responses, normalize the items and overwrite ``target``.

    ``keywords`` and ``results`` are tables, paths, queries or DataFrames. The target must exist and is
    left unchanged if the run fails. Rejected keyword rows are written to its quarantine table.

    With ``slice_index``, only that slice is processed, but the *entire* table is still overwritten. To
    refresh one slice and keep the others, see :mod:`loadbay.plans.products.slices`.
    """
    requests = read_source(spark, keywords)
    if slice_index is not None:
        requests = filter_keyword_slice(requests, slice_index)
    load_products(requests, read_source(spark, results), SEARCH_KEY, target, shop)


def load_products(
    requests: DataFrame,
    listings: DataFrame,
    response_key: Sequence[str],
    target: str,
    shop: Shop,
) -> None:
    """Validate the responses identified by ``response_key`` and overwrite ``target`` with the accepted products."""
    validator = ResponseValidator(listings, response_key)
    load_table(
        normalize_products(validator.hits(requests), shop),
        target,
        rejects=validator.rejected(requests),
    )


def create_scratch_target(spark: SparkSession, data_dir: str) -> str:
    """Create a scratch table over the stored products in ``data_dir``, without copying them, and return its name."""
    table = f"{scratch_database(spark)}.products"
    create_table(
        spark, table, PRODUCT_SCHEMA, dataset_path(data_dir, "stored_products")
    )
    return table


def flatten_products(products: DataFrame) -> DataFrame:
    """Flatten product rows for tools that cannot display nested columns."""
    return products.select(
        "product_no",
        "name",
        "main_image",
        "product_url",
        "features",
        col("price.amount").alias("price_amount"),
        col("price.currency_code").alias("price_currency"),
        col("lowest_price.amount").alias("lowest_amount"),
        col("highest_price.amount").alias("highest_amount"),
        "host_url",
        "host_name",
        "host_code",
        "host_group",
        "version_id",
        "nation",
    )


def product_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest products for all keywords in ``data_dir`` into a scratch table and return its rows."""
    target = create_scratch_target(spark, data_dir)
    ingest_products(spark, *read_searches(spark, data_dir), target)
    return flatten_products(spark.table(target))


def product_slice_ingest_job(
    spark: SparkSession, data_dir: str, slice_index: int = 1
) -> DataFrame:
    """Ingest products for one keyword slice into a scratch table and return its rows."""
    target = create_scratch_target(spark, data_dir)
    ingest_products(
        spark, *read_searches(spark, data_dir), target, slice_index=slice_index
    )
    return flatten_products(spark.table(target)).select(
        "product_no", "name", "main_image", "product_url", "price_amount"
    )


def all_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword rows processed by a full run."""
    return read_source(spark, dataset_path(data_dir, "search_keywords"))


def slice_keywords(
    spark: SparkSession, data_dir: str, slice_index: int = 1
) -> DataFrame:
    """Return the keyword rows processed by a single-slice run."""
    return filter_keyword_slice(
        read_dataset(spark, data_dir, "search_keywords"), slice_index
    )


def search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search hits for each keyword row, before response validation."""
    keywords, results = read_searches(spark, data_dir)
    hits = join_listings(keywords, results.select(*SEARCH_KEY, "pos", "item.asin"))
    return hits.select("request_id", "pos", "asin")


def product_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that a full run would load, without writing anything."""
    return flatten_products(
        normalize_products(join_accepted_listings(*read_searches(spark, data_dir)))
    )
