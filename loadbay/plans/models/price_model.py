"""Estimate prices for products listed without a valid price."""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, exp, greatest, least, lit, log, when

from loadbay.functions.numbers import parse_cents
from loadbay.operators.products import filter_listings_with_asin
from loadbay.plans.models.inputs import (
    is_held_out,
    term_ids,
    titled_products,
    vectorize,
)
from loadbay.runtime import materialize
from loadbay.sources.datasets import read_dataset

# Ridge penalty, expressed as the product count at which a term's coefficient is shrunk by half.
_PRIOR_PRODUCTS = 4.0

_MAX_LOG_CENTS = math.log(1e15)


def estimate_prices(results: DataFrame, currency: str = "USD") -> DataFrame:
    """Return the lowest price in ``cents``, if any, and ``predicted_cents`` for each product with a title.

    A ridge regression of log price on words and departments is trained on the products that are not
    ``held_out``, so each term has a multiplicative effect on the price.
    """
    cents = parse_cents(col("item.price.amount"))
    is_valid_price = (col("item.price.currency_code") == currency) & (cents > 0)
    prices = (
        filter_listings_with_asin(results)
        .groupBy("asin")
        .agg(
            F.min(when(is_valid_price, cents)).alias("cents"),
            term_ids(concat(lit("department:"), "search_index")).alias(
                "department_ids"
            ),
        )
    )
    products = titled_products(results).join(prices, "asin")
    products = products.select(
        "asin", "cents", concat("term_ids", "department_ids").alias("term_ids")
    )
    products = vectorize(materialize(products)).withColumn(
        "held_out", is_held_out(col("asin"))
    )
    training = products.filter("cents IS NOT NULL AND NOT held_out").withColumn(
        "label", log("cents")
    )

    estimate = lit(None).cast("double")
    if n_training := training.count():
        regression = LinearRegression(
            regParam=_PRIOR_PRODUCTS / n_training,
            standardization=False,
            maxIter=25,
            tol=1e-3,
        )
        products = regression.fit(training).transform(products)
        log_cents = least(greatest("prediction", lit(0.0)), lit(_MAX_LOG_CENTS))
        estimate = F.round(exp(log_cents), 2)
    return products.select(
        "asin", "cents", "held_out", estimate.alias("predicted_cents")
    )


def price_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a price for each product in ``data_dir`` that has a title."""
    return estimate_prices(read_dataset(spark, data_dir, "search_results"))
