"""Strict numeric parsers that return null on invalid input instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import when


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer from an optional sign and ASCII digits, allowing surrounding ASCII whitespace."""
    return when(text.rlike(r"\A\s*+[+-]?[0-9]++\s*+\z"), text.try_cast("long"))


def parse_cents(amount: Column) -> Column:
    """Parse a price in cents from a string consisting of only 1 to 15 ASCII digits."""
    return when(amount.rlike(r"\A[0-9]{1,15}\z"), amount.try_cast("long"))
