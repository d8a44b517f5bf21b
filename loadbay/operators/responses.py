"""Join search requests to their responses and validate them.

*Listings* contain the response's ``key`` columns, ``pos`` and ``item``. A single null item, or an item
without an ``l_image``, rejects the entire response. Responses are summarized in one column-pruned scan;
validation results, rejected requests and hot-key salting are all derived from that summary.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    length,
    lit,
    when,
)

from loadbay.operators.skew import fan_out_join, find_hot_keys, lookup_join
from loadbay.runtime import materialize
from loadbay.schemas import SEARCH_KEY


def is_invalid_listing() -> Column:
    """Check whether a listing's item, or that item's ``l_image``, is null."""
    return col("item.l_image").isNull()


def join_listings(
    requests: DataFrame, listings: DataFrame, key: Sequence[str] = SEARCH_KEY
) -> DataFrame:
    """Join each request to the listings in its response. Null join keys never match."""
    return fan_out_join(listings, requests, key)


def summarize_responses(
    listings: DataFrame, key: Sequence[str] = SEARCH_KEY
) -> DataFrame:
    """Return ``n_items`` per response, plus ``first_bad_pos`` and ``reject_reason`` for its first invalid item."""
    # The second condition is redundant, but referencing a leaf field stops Spark from reading the whole item struct.
    is_invalid = is_invalid_listing() & length("item.l_image.url").isNull()
    flagged = listings.select(
        *key, "pos", is_invalid.alias("is_bad"), col("item").isNull().alias("is_null")
    )
    summary = flagged.groupBy(*key).agg(
        count("*").alias("n_items"),
        expr("min(pos) FILTER (WHERE is_bad)").alias("first_bad_pos"),
        expr("min(pos) FILTER (WHERE is_null)").alias("null_pos"),
    )
    reason = when(expr("null_pos = first_bad_pos"), "null_item").when(
        isnotnull("first_bad_pos"), "missing_image"
    )
    return summary.select(
        *key, "n_items", "first_bad_pos", reason.alias("reject_reason")
    )


def validate_requests(
    requests: DataFrame, listings: DataFrame, key: Sequence[str] = SEARCH_KEY
) -> DataFrame:
    """Add ``n_items``, ``first_bad_pos``, ``reject_reason`` and ``n_products`` to every request."""
    return _join_response_summary(requests, summarize_responses(listings, key), key)


def _join_response_summary(
    requests: DataFrame, summary: DataFrame, key: Sequence[str]
) -> DataFrame:
    n_items = coalesce("n_items", lit(0))
    n_products = when(col("reject_reason").isNull(), n_items).otherwise(0)
    return lookup_join(requests, summary, key, "left").withColumns(
        {"n_items": n_items, "n_products": n_products}
    )


class ResponseValidator:
    """Validates all responses in ``listings`` and materializes the results for reuse across queries."""

    def __init__(self, listings: DataFrame, key: Sequence[str] = SEARCH_KEY):
        self._listings, self._key = listings, list(key)
        self._summary = materialize(summarize_responses(listings, key))
        self._spoilt = self._summary.filter("reject_reason IS NOT NULL").drop("n_items")

    def verdicts(self, requests: DataFrame) -> DataFrame:
        """Add validation results to every request, as in :func:`validate_requests`."""
        return _join_response_summary(requests, self._summary, self._key)

    def accepted(self, requests: DataFrame) -> DataFrame:
        """Return requests whose response has no invalid items, including those with an empty response."""
        return lookup_join(
            requests, self._spoilt.select(self._key), self._key, "left_anti"
        )

    def rejected(self, requests: DataFrame) -> DataFrame:
        """Return requests whose response failed validation, with ``first_bad_pos`` and ``reject_reason``."""
        rejected = lookup_join(requests, self._spoilt, self._key)
        return rejected.select(*requests.columns, "first_bad_pos", "reject_reason")

    def hits(self, requests: DataFrame, *columns: str | Column) -> DataFrame:
        """Join accepted requests to their listings, selecting the given listing ``columns`` (default: all)."""
        key_counts = self._summary.select(*self._key, col("n_items").alias("count"))
        listings = (
            self._listings.select(*self._key, *columns) if columns else self._listings
        )
        return fan_out_join(listings, self.accepted(requests), self._key, key_counts)

    def listings_of(self, responses: DataFrame, *columns: str | Column) -> DataFrame:
        """Join the given listing ``columns`` many-to-one to ``responses``, which must have unique keys."""
        hot_keys = find_hot_keys(self._summary, self._key, "n_items")
        return lookup_join(
            self._listings.select(*self._key, *columns),
            responses,
            self._key,
            hot=hot_keys,
        )


def join_accepted_listings(
    requests: DataFrame, listings: DataFrame, key: Sequence[str] = SEARCH_KEY
) -> DataFrame:
    """Join each accepted request to the listings in its response."""
    return ResponseValidator(listings, key).hits(requests)


def accepted_listings(
    requests: DataFrame, listings: DataFrame, *columns: str | Column
) -> DataFrame:
    """Return one row per listing of an accepted response, with its search key, ``columns`` and ``n_requests``.

    Aggregations can weight by ``n_requests`` instead of duplicating listings for every request.
    """
    validator = ResponseValidator(listings)
    return validator.listings_of(
        validator.accepted(
            requests.groupBy(SEARCH_KEY).agg(count("*").alias("n_requests"))
        ),
        *columns
    )


def filter_keyword_slice(keywords: DataFrame, slice_index: int) -> DataFrame:
    """Return the keyword rows in the given slice. Rows with a null ``slice_index`` never match."""
    return keywords.filter(col("slice_index") == slice_index)
