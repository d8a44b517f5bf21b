"""Ingestion that calls a search client instead of reading recorded results."""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from loadbay.operators.fetch import Connection, fetch_items
from loadbay.operators.products import Shop
from loadbay.operators.responses import filter_keyword_slice
from loadbay.operators.skew import lookup_join
from loadbay.plans.products.ingest import load_products
from loadbay.runtime import scratch_folder
from loadbay.schemas import ITEM_SCHEMA, PRODUCT_SCHEMA
from loadbay.sources.datasets import read_source
from loadbay.sources.search_service import PagedSearchClient, Transport, https_transport
from loadbay.sources.tables import load_table, open_table, table_exists, table_schema


def fetch_products(
    spark: SparkSession,
    keywords: str | DataFrame,
    connection: Connection,
    target: str,
    shop: Shop = Shop(),
    attempts: int = 1,
    backoff_seconds: float = 1.0,
    slice_index: int | None = None,
    progress: str | None = None,
) -> None:
    """Fetch products for all keyword rows, or for one slice, and overwrite ``target``.

    Extra item fields are kept if the target has a matching column, and are otherwise rejected by name.
    If a request fails ``attempts`` times, the run fails and the target is left unchanged. Rerunning with
    the same ``progress`` checkpoint directory skips the completed requests.
    """
    extra_fields = [
        field
        for field in table_schema(spark, target).toNullable()
        if field.name not in PRODUCT_SCHEMA.names
    ]
    requests = read_source(spark, keywords)
    if slice_index is not None:
        requests = filter_keyword_slice(requests, slice_index)
    item_schema = StructType([*ITEM_SCHEMA, *extra_fields])
    fetched = fetch_items(
        requests,
        connection,
        attempts,
        backoff_seconds,
        item_schema=item_schema,
        progress=progress,
    )
    load_products(requests, fetched.items, ["request_id"], target, shop)


def service_connection(
    settings: Mapping[str, Any],
    requests_per_second: float,
    concurrency: int,
    transport: Transport = https_transport,
    **client_options: Any,
) -> Connection:
    """Create a connection to the paginated search service, rate limited across all workers.

    The rate limit is split evenly across ``concurrency`` tasks, so no coordinator is needed. When the
    service tells one task to back off, all tasks pause. Disable speculative execution, since it would
    launch extra tasks.
    """
    task_settings = {
        **settings,
        "requests_per_second": requests_per_second / concurrency,
    }
    pause_file = f"{scratch_folder(SparkSession.active(), 'pause').uri}/until"
    client_factory = partial(
        PagedSearchClient, transport=transport, pause_file=pause_file, **client_options
    )
    return Connection(client_factory, task_settings, concurrency)


def fetch_and_store(
    spark: SparkSession,
    keywords: str | DataFrame,
    connection: Connection,
    table: str,
    attempts: int = 3,
    backoff_seconds: float = 1.0,
    item_schema: StructType = ITEM_SCHEMA,
    progress: str | None = None,
) -> DataFrame:
    """Upsert fetched items into ``table`` by request, and quarantine requests that exhaust their retries.

    Failed keyword rows are written to the quarantine table with ``last_error``. Pass that table as
    ``keywords`` to retry them: existing items are replaced only when their request succeeds again.
    Returns this run's ``request_id``, ``pos``, ``item`` and ``status``: one ``found`` row per item, and an
    ``empty`` or ``failed`` row at position 0 for each request with no items.
    """
    requests = read_source(spark, keywords).drop("last_error")
    fetched = fetch_items(
        requests,
        connection,
        attempts,
        backoff_seconds,
        fail_fast=False,
        item_schema=item_schema,
        progress=progress,
    )
    items = fetched.items.drop("fetched_at")
    outcomes = fetched.outcomes
    has_failed = col("error").isNotNull()
    errors = outcomes.filter(has_failed).select(
        "request_id", col("error").alias("last_error")
    )
    merged = items
    if table_exists(spark, table):
        successful_ids = outcomes.filter(~has_failed).select("request_id")
        merged = items.unionByName(
            lookup_join(
                open_table(spark, table), successful_ids, ["request_id"], "left_anti"
            )
        )
    load_table(
        merged,
        table,
        create_as=items.schema,
        rejects=requests.join(errors, "request_id"),
    )

    empty_or_failed = outcomes.filter("n_items = 0").select(
        "request_id",
        lit(0).alias("pos"),
        when(has_failed, "failed").otherwise("empty").alias("status"),
    )
    found_items = items.withColumn("status", lit("found"))
    return found_items.unionByName(empty_or_failed, allowMissingColumns=True)
