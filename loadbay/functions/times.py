"""UTC time bucketing, independent of the session time zone. Durations are in microseconds."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def bucket_number(timestamp: Column, width: int) -> Column:
    """Return the index of the ``width``-microsecond bucket containing ``timestamp``, counted from the epoch."""
    micros = unix_micros(timestamp)
    return call_function("div", micros - pmod(micros, lit(width)), lit(width))


def bucket_start(timestamp: Column, width: int) -> Column:
    return timestamp_micros(bucket_number(timestamp, width) * width)


def shift_timestamp(timestamp: Column, duration: int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + duration)


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(bucket_number(timestamp, DAY).cast("int"))
