"""Work off the keyword queue: into a table of requests, or straight into products."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadbay.operators.products import Shop, normalize_products
from loadbay.operators.responses import ResponseValidator
from loadbay.runtime import cached, materialized
from loadbay.sources.tables import quarantine_table_name
from loadbay.streaming.messages import (
    MESSAGE_COLUMNS,
    deduplicate_messages,
    parse_messages,
    queue_job,
)
from loadbay.streaming.sinks import append_batch, run_available_now

_REJECT_COLUMNS = ["message_id", "enqueued_at", "payload", "reject_reason"]


@queue_job
def drain_queue(deliveries: DataFrame, table: str, checkpoint: str) -> None:
    """Append each pending valid message to ``table``, and each invalid one to its quarantine, once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as messages:
            valid = col("reject_reason").isNull()
            append_batch(
                messages.filter(valid).select(*MESSAGE_COLUMNS, "slice_index"),
                table,
                batch_id,
            )
            append_batch(
                messages.filter(~valid).select(_REJECT_COLUMNS),
                quarantine_table_name(table),
                batch_id,
            )

    run_available_now(
        parse_messages(deduplicate_messages(deliveries)), table, checkpoint, handle
    )


@queue_job
def ingest_queue(
    deliveries: DataFrame,
    results: DataFrame,
    table: str,
    checkpoint: str,
    shop: Shop = Shop(),
) -> None:
    """Search each pending message and append its products, with ``message_id`` and ``pos``, once.

    Invalid messages and those with a spoilt response go to the table's quarantine.
    """
    # The results are summed up once per run, and only if there is a batch.
    gate = cache(lambda: ResponseValidator(results))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A stored batch has a known size, so a small one goes to the results instead of shuffling them.
        with materialized(batch) as messages:
            valid = col("reject_reason").isNull()
            requests = messages.filter(valid).drop("reject_reason")
            hits = gate().hits(requests.select(MESSAGE_COLUMNS))
            append_batch(
                normalize_products(hits, shop, keep=["message_id", "pos"]),
                table,
                batch_id,
            )
            spoilt = gate().rejected(requests).select(_REJECT_COLUMNS)
            rejects = messages.filter(~valid).select(_REJECT_COLUMNS).union(spoilt)
            append_batch(rejects, quarantine_table_name(table), batch_id)

    run_available_now(
        parse_messages(deduplicate_messages(deliveries)), table, checkpoint, handle
    )
