"""Parse and deduplicate keyword queue messages (``message_id``, ``enqueued_at``, JSON ``payload``)."""

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, current_timestamp, when

from loadbay.functions.json_values import integer_value, get_field, string_value
from loadbay.operators.json_records import allow_duplicate_json_keys, parse_objects
from loadbay.schemas import SEARCH_KEY

MESSAGE_COLUMNS = ["message_id", "enqueued_at", *SEARCH_KEY]


def queue_job(job: Callable) -> Callable:
    """Decorate a queue job to allow duplicate JSON keys in payloads, restoring the session config afterwards."""

    @wraps(job)
    def wrapper(deliveries: DataFrame, *args, **kwargs):
        with allow_duplicate_json_keys(deliveries.sparkSession):
            return job(deliveries, *args, **kwargs)

    return wrapper


def parse_messages(deliveries: DataFrame) -> DataFrame:
    """Add ``keywords``, ``search_index``, ``slice_index`` and ``reject_reason`` (null for valid payloads).

    A valid payload is a JSON object whose ``keywords`` and ``search_index`` are strings.
    """
    document = col("object")
    fields = {name: string_value(get_field(document, name)) for name in SEARCH_KEY}
    fields["slice_index"] = integer_value(get_field(document, "index"))
    reason = (
        when(document.isNull(), "not_object")
        .when(col("keywords").isNull(), "bad_keywords")
        .when(col("search_index").isNull(), "bad_search_index")
    )
    parsed = parse_objects(deliveries).withColumns(fields)
    return parsed.withColumn("reject_reason", reason).drop("object")


def valid_messages(deliveries: DataFrame) -> DataFrame:
    return parse_messages(deliveries).select(MESSAGE_COLUMNS).dropna(subset=SEARCH_KEY)


def deduplicate_messages(deliveries: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``message_id``, no matter how late a message is redelivered.

    ``dropDuplicates`` would shuffle every duplicate to the task that holds the message's state. An
    aggregation combines them map-side, so a heavily redelivered message does not cause skew.
    """
    aggregates = [
        any_value(name).alias(name)
        for name in deliveries.columns
        if name != "message_id"
    ]
    flagged = aggregate_with_new_flag(deliveries, ["message_id"], aggregates)
    return flagged.filter("is_new").select(deliveries.columns)


def aggregate_with_new_flag(
    stream: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate a stream in update mode; ``is_new`` flags groups first seen in the current batch."""
    # In a streaming query, current_timestamp() is the batch timestamp, which is stable across replays.
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return timestamped.groupBy(*keys).agg(is_new.alias("is_new"), *aggregates)
