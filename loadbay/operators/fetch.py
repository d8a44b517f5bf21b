"""Call a search client on the executors, once per request."""

import re
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from typing import Any, NamedTuple, Protocol
from urllib.parse import quote, quote_plus

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay.errors import SearchFailed
from loadbay.operators.skew import lookup_join
from loadbay.runtime import (
    Batches,
    rows_to_batch,
    iter_chunks,
    map_batches,
    scratch_folder,
)
from loadbay.schemas import ITEM_SCHEMA
from loadbay.sources.commits import CommitLog
from loadbay.sources.storage import NewFolder, qualify_path

# Approximate requests per task in each batch. Limits how many are resent after a task failure or restart.
REQUESTS_PER_TASK = 1_000

_SECRET_NAME_PATTERN = re.compile(
    "auth|cookie|credential|key|pass|pin|secret|sign|token", re.IGNORECASE
)
_MAX_UNREDACTED_LENGTH = 7
_EVENT_SCHEMA = "event string, request_id long, attempt long, pos long, error string, fetched_at timestamp"


class TimestampedItem(NamedTuple):
    """An item with the time the service sent it. Unwrapped items are timestamped when they are read."""

    item: Mapping[str, Any] | None
    fetched_at: datetime


class SearchClient(Protocol):
    def search(
        self, request: Mapping[str, Any]
    ) -> Iterable[Mapping[str, Any] | TimestampedItem | None]:
        """Return the result items for one keyword row, in order."""


@dataclass(frozen=True)
class Connection:
    """Configuration that tasks use to connect to a remote service.

    Each task calls ``connect(settings)`` once, and the client's ``close()`` if it has one. Strings in
    ``settings`` are redacted from error messages if their key or length suggests a secret.
    At most ``concurrency`` clients run at a time; the default is one per core.
    """

    connect: Callable[[Mapping[str, Any]], Any]
    settings: Mapping[str, Any] = field(default_factory=dict, repr=False)
    concurrency: int | None = None

    def describe(self, error: Exception) -> str:
        message = str(error)
        for secret in sorted(
            _collect_redaction_strings(self.settings, False), key=len, reverse=True
        ):
            message = message.replace(secret, "***")
        return f"{type(error).__name__}: {message}".encode(errors="replace").decode()

    @contextmanager
    def client(self) -> Iterator[Any]:
        client = self._guarded(lambda: self.connect(self.settings))
        try:
            yield client
        finally:
            self._guarded(getattr(client, "close", lambda: None))

    def _guarded(self, func: Callable[[], Any]) -> Any:
        """Call ``func``; on failure, raise a redacted ``SearchFailed`` without chaining the original exception."""
        try:
            return func()
        except Exception as exc:
            error = self.describe(exc)
        raise SearchFailed(error)


def _collect_redaction_strings(value: Any, is_secret: bool) -> set[str]:
    if isinstance(value, bytes):
        return _collect_redaction_strings(
            [repr(value)[2:-1], value.decode(errors="ignore")], is_secret
        )
    if isinstance(value, str) and (is_secret or len(value) > _MAX_UNREDACTED_LENGTH):
        return {value, repr(value)[1:-1], quote(value), quote_plus(value)} - {""}
    if isinstance(value, Mapping):
        nested_secrets = (
            _collect_redaction_strings(
                child, is_secret or bool(_SECRET_NAME_PATTERN.search(str(name)))
            )
            for name, child in value.items()
        )
        return set().union(*nested_secrets)
    if isinstance(value, (list, tuple, set)):
        return set().union(
            *(_collect_redaction_strings(child, is_secret) for child in value)
        )
    return set()


class FetchResult(NamedTuple):
    """``items``: request_id, pos, item, fetched_at. ``outcomes``: request_id, attempts, n_items, error."""

    items: DataFrame
    outcomes: DataFrame


def fetch_items(
    requests_df: DataFrame,
    connection: Connection,
    attempts: int = 1,
    backoff_seconds: float = 0.0,
    fail_fast: bool = True,
    item_schema: StructType = ITEM_SCHEMA,
    progress: str | None = None,
) -> FetchResult:
    """Run a search for each row of ``requests_df``, whose ``request_id`` must be unique.

    Responses are persisted before returning, so downstream results are consistent and later actions never
    call the service again. Each request is tried up to ``attempts`` times with exponential backoff, and
    items from failed attempts are discarded. An item field that has the wrong type or is not in
    ``item_schema`` fails the attempt and is named in the error. A request that exhausts its attempts
    fails the run if ``fail_fast`` is set; otherwise its last ``error`` is recorded in the outcomes.

    Requests are sent in batches, each committed to the ``progress`` checkpoint folder. Resuming from an
    existing folder skips requests that already have an outcome, so use a new folder for each crawl.
    """
    if attempts < 1:
        raise ValueError("attempts must be at least 1")
    spark = requests_df.sparkSession
    schema = StructType.fromDDL(_EVENT_SCHEMA).add("item", item_schema)
    checkpoint_path = (
        qualify_path(spark, progress)
        if progress
        else scratch_folder(spark, "answers").uri
    )
    commit_log = CommitLog(checkpoint_path)
    batch_paths = [commit["location"] for commit in commit_log.since_creation()]
    if batch_paths:
        completed_df = (
            spark.read.schema(schema).parquet(*batch_paths).where("event = 'outcome'")
        )
        requests_df = requests_df.join(completed_df, "request_id", "left_anti")

    num_tasks = connection.concurrency or spark.sparkContext.defaultParallelism
    runner = _RequestRunner(
        connection, attempts, backoff_seconds, fail_fast, to_arrow_schema(schema)
    )
    for batch_df in _iter_request_batches(requests_df, num_tasks):
        events_df = map_batches(batch_df, runner.fetch, schema)
        batch_paths.append(NewFolder(checkpoint_path, "wave").uri)
        events_df.write.mode("append").parquet(batch_paths[-1])
        commit_log.append({"location": batch_paths[-1]})

    event_log_df = spark.read.schema(schema).parquet(*batch_paths)
    attempt_keys = ["request_id", "attempt"]
    items_df = event_log_df.where("event = 'item'").select(
        *attempt_keys, "pos", "item", "fetched_at"
    )
    if attempts > 1 or not fail_fast or progress:
        items_df = lookup_join(
            items_df,
            event_log_df.where("error IS NOT NULL").select(attempt_keys),
            attempt_keys,
            "left_anti",
        )
    outcomes_df = event_log_df.where("event = 'outcome'").select(
        "request_id",
        col("attempt").alias("attempts"),
        when(col("error").isNull(), col("pos")).otherwise(0).alias("n_items"),
        "error",
    )
    return FetchResult(items_df.drop("attempt"), outcomes_df)


def _iter_request_batches(
    requests_df: DataFrame, num_tasks: int
) -> Iterator[DataFrame]:
    """Yield batches of requests, each with at most ``num_tasks`` partitions."""
    num_batches = -(-requests_df.count() // (num_tasks * REQUESTS_PER_TASK))
    partitioned_df = requests_df.repartition(num_tasks, "request_id")
    if num_batches <= 1:
        yield partitioned_df
        return
    # Write one file per batch and task, so each batch reads only its own files and needs no shuffle.
    staging_path = scratch_folder(requests_df.sparkSession, "waves").uri
    batch_col = pmod(xxhash64("request_id"), lit(num_batches)).alias("wave")
    partitioned_df.select(batch_col, struct("*").alias("request")).write.mode(
        "append"
    ).partitionBy("wave").parquet(staging_path)
    staged_df = requests_df.sparkSession.read.parquet(staging_path)
    yield from (
        staged_df.where(col("wave") == batch_id).select("request.*").coalesce(num_tasks)
        for batch_id in range(num_batches)
    )


class _RequestRunner(NamedTuple):
    connection: Connection
    attempts: int
    backoff_seconds: float
    fail_fast: bool
    schema: pa.Schema

    def fetch(self, batches: Batches) -> Batches:
        validate_item = _build_type_validator(self.schema.field("item").type, "item")
        with self.connection.client() as client:
            requests = (request for batch in batches for request in batch.to_pylist())
            events = (
                event
                for request in requests
                for event in self._events(client, request, validate_item)
            )
            yield from (
                rows_to_batch(chunk, self.schema) for chunk in iter_chunks(events)
            )

    def _events(
        self, client: SearchClient, request: Mapping[str, Any], check: Callable
    ) -> Iterator[tuple]:
        # Stream items as they arrive so the full response never has to fit in memory.
        request_id = request["request_id"]
        for attempt in range(1, self.attempts + 1):
            pos, error = 0, None
            try:
                for pos, result in enumerate(client.search(request), start=1):
                    item, fetched_at = (
                        result
                        if isinstance(result, TimestampedItem)
                        else (result, datetime.now(timezone.utc))
                    )
                    check(item)
                    yield "item", request_id, attempt, pos, None, fetched_at, item
            except Exception as exc:
                error = self.connection.describe(exc)
            is_final_attempt = error is None or attempt == self.attempts
            if error and is_final_attempt and self.fail_fast:
                raise SearchFailed(f"request {request_id}: {error}")
            yield (
                "outcome" if is_final_attempt else "retry"
            ), request_id, attempt, pos, error, None, None
            if is_final_attempt:
                return
            time.sleep(self.backoff_seconds * 2 ** (attempt - 1))


def _build_type_validator(kind: pa.DataType, path: str) -> Callable[[Any], None]:
    """Build a validator that raises with the field path unless a value is null or converts losslessly to ``kind``."""
    field_validators = (
        {
            child.name: _build_type_validator(child.type, f"{path}.{child.name}")
            for child in kind
        }
        if pa.types.is_struct(kind)
        else None
    )
    element_validator = (
        _build_type_validator(kind.value_type, f"{path}[]")
        if pa.types.is_list(kind)
        else None
    )
    is_string = pa.types.is_string(kind)
    is_integer = pa.types.is_integer(kind)
    string_fields = (
        {child.name for child in kind if pa.types.is_string(child.type)}
        if field_validators
        else None
    )
    expected_type = (
        dict
        if field_validators
        else (
            (list, tuple)
            if element_validator
            else str if is_string else int if is_integer else object
        )
    )
    convert = str.encode if is_string else partial(pa.scalar, type=kind)

    def validate(value: Any) -> None:
        if value is None:
            return
        if not isinstance(value, expected_type):
            raise TypeError(f"{path} cannot be of type {type(value).__name__}")
        if field_validators:
            if not value.keys() <= field_validators.keys():
                raise TypeError(
                    f"{path} has the unknown members {sorted(map(str, value.keys() - field_validators.keys()))}"
                )
            for name, field_value in value.items():
                # Fast path: most fields are null or ASCII strings, and checking inline is cheaper than a call.
                if not (
                    field_value is None
                    or (
                        type(field_value) is str
                        and name in string_fields
                        and field_value.isascii()
                    )
                ):
                    field_validators[name](field_value)
        elif element_validator:
            for element in value:
                element_validator(element)
        elif not (is_string and value.isascii()):
            try:
                convert(value)
            except (ValueError, TypeError, OverflowError) as exc:
                raise TypeError(f"{path} is no valid {kind}") from exc

    return validate
