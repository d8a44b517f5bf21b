"""Price parsing, quantiles and outlier detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, percentile_approx, when

from loadbay.functions.numbers import parse_cents, parse_integer
from loadbay.operators.ordered import lower_median
from loadbay.operators.skew import lookup_join
from loadbay.runtime import materialize
from loadbay.schemas import PRICE_FIELDS, SEARCH_KEY
from loadbay.sources.datasets import read_dataset

_MARKET_KEY = ["search_index", "currency_code"]
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def parse_prices(results: DataFrame) -> DataFrame:
    """Return the listings that have a price or a lowest price, with all three amounts parsed as integers.

    ``bad_amounts`` counts the non-null prices whose amount cannot be parsed.
    """
    cents_cols = dict(
        zip(PRICE_FIELDS, ["price_cents", "lowest_cents", "highest_cents"])
    )
    invalid_flags = (
        col(field).isNotNull() & col(cents_cols[field]).isNull()
        for field in PRICE_FIELDS
    )
    return (
        results.select(*SEARCH_KEY, "pos", "item.*")
        .filter("price IS NOT NULL OR lowest_price IS NOT NULL")
        .withColumns(
            {
                cents_cols[field]: parse_integer(col(field).amount)
                for field in PRICE_FIELDS
            }
        )
        .select(
            *SEARCH_KEY,
            "pos",
            "asin",
            *cents_cols.values(),
            coalesce(*(f"{field}.currency_code" for field in PRICE_FIELDS)).alias(
                "currency_code"
            ),
            sum(flag.cast("long") for flag in invalid_flags).alias("bad_amounts"),
        )
    )


def typed_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priced listings in ``data_dir`` with integer amounts."""
    return parse_prices(read_dataset(spark, data_dir, "search_results"))


def _listed_prices(results: DataFrame) -> DataFrame:
    cents = parse_cents(col("item.price.amount")).alias("cents")
    prices = results.select(
        "search_index", "item.price.currency_code", "item.asin", cents
    )
    return prices.filter(col("cents").isNotNull())


def find_outliers(results: DataFrame, factor: int = 20) -> DataFrame:
    """Find distinct offers more than ``factor`` times above or below the exact median per department and currency."""
    offers = materialize(_listed_prices(results).dropna().distinct())
    medians = materialize(lower_median(offers, _MARKET_KEY, "cents"))
    cents, median = col("cents"), col("median")
    direction = when(cents > median * factor, "high").when(
        cents * factor < median, "low"
    )
    return (
        lookup_join(offers, medians, _MARKET_KEY)
        .select(*offers.columns, median.alias("median_cents"), direction.alias("side"))
        .filter(col("side").isNotNull())
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price outliers in ``data_dir``, per department and currency."""
    return find_outliers(read_dataset(spark, data_dir, "search_results"))


def price_quantiles(results: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate price quantiles per department and currency, with relative rank error at most ``1 / accuracy``."""
    quantiles = percentile_approx("cents", list(_QUANTILES.values()), accuracy)
    return (
        _listed_prices(results)
        .groupBy(_MARKET_KEY)
        .agg(
            count("*").alias("n_prices"),
            *(quantiles[i].alias(q) for i, q in enumerate(_QUANTILES)),
        )
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price quantiles for ``data_dir``."""
    return price_quantiles(read_dataset(spark, data_dir, "search_results"))
