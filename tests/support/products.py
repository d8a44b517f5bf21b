"""Helpers for building small keyword and search result DataFrames in tests."""

from datetime import timedelta

from loadbay.runtime import materialize
from loadbay.schemas import DATASET_SCHEMAS
from tests.support.awkward import START


def item(asin, amount=None, **fields):
    price = None if amount is None else {"amount": amount, "currency_code": "USD"}
    return {
        "asin": asin,
        "title": f"title {asin}",
        "l_image": {"url": f"{asin}.png"},
        "price": price,
        **fields,
    }


def make_search_result(phrase, pos, result_item, offset_minutes=0):
    return phrase, "All", pos, result_item, START + timedelta(minutes=offset_minutes)


def create_dataset_df(spark, name, rows):
    return materialize(spark.createDataFrame(rows, DATASET_SCHEMAS[name]).coalesce(1))


def create_results_df(spark, **responses):
    rows = [
        make_search_result(phrase, pos, x)
        for phrase, items in responses.items()
        for pos, x in enumerate(items, 1)
    ]
    return create_dataset_df(spark, "search_results", rows)


def create_keywords_df(spark, *phrases, slices=None):
    rows = zip(
        range(len(phrases)),
        phrases,
        ["All"] * len(phrases),
        slices or [0] * len(phrases),
    )
    return create_dataset_df(spark, "search_keywords", list(rows))
