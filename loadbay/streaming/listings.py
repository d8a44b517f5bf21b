"""Streaming jobs over search results: latest listing per product and price drop alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from loadbay.functions.numbers import parse_cents
from loadbay.operators.products import Shop, get_latest_listings, normalize_products
from loadbay.operators.responses import is_invalid_listing
from loadbay.operators.skew import lookup_join
from loadbay.runtime import materialized
from loadbay.schemas import SEARCH_KEY
from loadbay.streaming.sinks import (
    append_batch,
    read_before_batch,
    maintain_aggregate,
    run_available_now,
)


def track_latest_listings(
    results: DataFrame, table: str, checkpoint: str, shop: Shop = Shop()
) -> None:
    """Upsert one row per product code from its latest valid listing, including ``fetched_at``."""
    latest = get_latest_listings(results.filter(~is_invalid_listing()))
    products = normalize_products(latest, shop, keep=["fetched_at"])
    maintain_aggregate(products, table, ["product_no"], checkpoint)


def alert_price_drops(
    results: DataFrame,
    stored: DataFrame,
    table: str,
    checkpoint: str,
    min_percent: int = 20,
) -> None:
    """Append one alert per listing that is ``min_percent`` or more below the stored product's price.

    The stored price is the product's lowest in the same currency. Repeated listings only need to be
    deduplicated against earlier alerts, so the output table doubles as the job's state.
    """
    price_keys = ["asin", "currency_code"]
    listing_keys = [*SEARCH_KEY, "pos", "fetched_at"]
    offers = results.select(
        *listing_keys, "item.asin", *_parse_price(col("item.price"))
    ).dropna()
    min_prices = (
        stored.select(col("product_no").alias("asin"), *_parse_price(col("price")))
        .dropna()
        .groupBy(price_keys)
        .agg(F.min("cents").alias("stored_cents"))
    )
    with materialized(min_prices) as stored_prices:

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            alerts = (
                lookup_join(batch, stored_prices, price_keys)
                .filter(col("cents") * 100 <= col("stored_cents") * (100 - min_percent))
                .select(*listing_keys, *price_keys, "cents", "stored_cents")
                .distinct()
            )
            if batch_id > 0:
                existing_alerts = read_before_batch(batch.sparkSession, table, batch_id)
                alerts = alerts.join(existing_alerts, listing_keys, "left_anti")
            append_batch(alerts, table, batch_id)

        run_available_now(offers, table, checkpoint, process_batch)


def _parse_price(price: Column) -> tuple[Column, Column]:
    cents = parse_cents(price.amount)
    return price.currency_code.alias("currency_code"), when(cents > 0, cents).alias(
        "cents"
    )
