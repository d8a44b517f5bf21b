"""Transform search listings into product table rows."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    from_json,
    lit,
    min_by,
    struct,
    to_json,
    unix_micros,
    when,
)

from loadbay.functions.list_text import render_list
from loadbay.schemas import ANY_DEPARTMENT, SEARCH_KEY


@dataclass(frozen=True)
class Shop:
    """Constant metadata columns that an ingestion run adds to every product."""

    host_url: str = "https://www.amazon.com"
    host_name: str = "amazon"
    host_code: str = "aaa"
    host_group: str = "bbb"
    version_id: str = "version_xxx"
    nation: str = "us"


def normalize_products(
    listings: DataFrame, shop: Shop = Shop(), keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten the ``item`` struct into product columns, placed after the ``keep`` columns.

    All item fields are retained, with ``features`` rendered as a string in list notation. Four fields
    are also copied to their product table column names, and the shop metadata is appended.
    """
    items = listings.select(*keep, "item.*")
    derived = {
        "name": col("title"),
        "product_no": col("asin"),
        "main_image": col("l_image.url"),
        "product_url": col("detail_page_link"),
    }
    if "features" in items.columns:
        derived["features"] = render_list(col("features"))
    return items.withColumns(
        derived | {name: lit(value) for name, value in asdict(shop).items()}
    )


def filter_listings_with_asin(listings: DataFrame) -> DataFrame:
    """Extract the product code into an ``asin`` column and drop listings where it is null."""
    return listings.withColumn("asin", col("item.asin")).filter(col("asin").isNotNull())


def recency_sort_key() -> Column:
    """Return a key that sorts the latest listing first, breaking ties by search key and position."""
    return struct((-unix_micros("fetched_at")).alias("age"), *SEARCH_KEY, "pos")


def get_latest_listings(listings: DataFrame) -> DataFrame:
    """Return ``item`` and ``fetched_at`` from each product's latest listing. Supports streaming input."""
    latest = min_by(struct("item", "fetched_at"), recency_sort_key())
    return (
        filter_listings_with_asin(listings)
        .groupBy("asin")
        .agg(latest.alias("latest"))
        .select("latest.*")
    )


def product_departments(listings: DataFrame) -> DataFrame:
    """Return each ``asin`` with its search count, ``n_searches``, and most frequent ``department``, if any."""
    sort_key = when(
        col("search_index") != ANY_DEPARTMENT, struct(-col("n"), "search_index")
    )
    return (
        filter_listings_with_asin(listings)
        .groupBy("asin", "search_index")
        .agg(count_distinct("keywords").alias("n"))
        .groupBy("asin")
        .agg(
            F.sum("n").alias("n_searches"),
            min_by("search_index", sort_key).alias("department"),
        )
    )


def search_id() -> Column:
    """Serialize the search key to a JSON string, which sorts and hashes much faster than a struct."""
    return to_json(array(*SEARCH_KEY))


def parse_search_id(identifier: Column) -> Column:
    """Parse a :func:`search_id` into a struct of ``keywords`` and ``search_index``."""
    parts = from_json(identifier, "array<string>")
    return struct(*(parts[index].alias(name) for index, name in enumerate(SEARCH_KEY)))


def search_product_pairs(listings: DataFrame) -> DataFrame:
    """Return distinct pairs of search ID (``set``) and product code (``element``)."""
    pairs = filter_listings_with_asin(listings).select(*SEARCH_KEY, "asin").distinct()
    return pairs.select(search_id().alias("set"), col("asin").alias("element"))
