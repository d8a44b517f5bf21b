"""Product price history (SCD Type 2), maintained incrementally from batches of search results.

A late-arriving observation can split a period, and the surrounding observations are needed to determine
when the previous price resumes. All observations are therefore retained in table ``<history_table>_sightings``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct

from loadbay.functions.numbers import parse_cents
from loadbay.operators.products import filter_listings_with_asin
from loadbay.operators.skew import lookup_join
from loadbay.operators.timeline import change_periods
from loadbay.runtime import materialized
from loadbay.schemas import SEARCH_KEY
from loadbay.sources.tables import create_or_replace_table, table_exists

_LISTING_KEY = [*SEARCH_KEY, "pos", "fetched_at", "asin"]


def price_observations(results: DataFrame) -> DataFrame:
    """Return the distinct listings that have an ASIN and a valid price."""
    cents = parse_cents(col("item.price.amount")).alias("cents")
    prices = filter_listings_with_asin(results).select(
        *_LISTING_KEY, cents, "item.price.currency_code"
    )
    return prices.filter(col("cents").isNotNull()).distinct()


def price_periods(observations: DataFrame) -> DataFrame:
    """Return ``asin``, ``valid_from``, ``valid_to``, ``cents`` and ``currency_code`` for each price period.

    When a product's observations share a timestamp, the first by search key and position is used.
    """
    price = min_by(struct("cents", "currency_code"), struct(*SEARCH_KEY, "pos"))
    prices = observations.groupBy("asin", "fetched_at").agg(price.alias("price"))
    periods = change_periods(prices, ["asin"], "fetched_at", col("price"))
    return periods.select("asin", "valid_from", "valid_to", "state.*")


def merge_price_history(results: DataFrame, history_table: str) -> None:
    """Merge a batch of results into ``history_table``, recomputing only the affected products.

    Batches may overlap and arrive out of order. The merge is idempotent and safe to retry after a failure.
    """
    spark = results.sparkSession
    log_table = f"{history_table}_sightings"
    with materialized(price_observations(results)) as observations:
        if table_exists(spark, log_table):
            new_observations = observations.join(
                spark.table(log_table), _LISTING_KEY, "left_anti"
            )
            new_observations.select(observations.columns).write.insertInto(log_table)
        else:
            create_or_replace_table(observations, log_table)

        if table_exists(spark, history_table):
            affected_asins = observations.select("asin").distinct()
            recomputed = price_periods(
                lookup_join(
                    spark.table(log_table), affected_asins, ["asin"], "left_semi"
                )
            )
            unchanged = lookup_join(
                spark.table(history_table), affected_asins, ["asin"], "left_anti"
            )
            create_or_replace_table(unchanged.unionByName(recomputed), history_table)
        else:
            create_or_replace_table(
                price_periods(spark.table(log_table)), history_table
            )
