"""Utilities for shared scratch space, lineage truncation and shipping code to executors.

All intermediate data is written under ``spark.checkpoint.dir``, which is accessible to every
executor and survives executor loss.
"""

import atexit
import importlib
import io
import re
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadbay.sources.storage import NewFolder, resolve_uri, qualify_path

Batches = Iterator[pa.RecordBatch]
T = TypeVar("T")

# Chunk limits that bound a Python task's memory. Small rows grow many times larger as Python objects.
_CHUNK_ROWS = 1_000
_CHUNK_BYTES = 16 << 20
# Each batch is held off-heap in both the JVM and Python, so use less than Spark's 64 MB default.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}
# Avoid shuffling a bucketed table when the join keys are a superset of its bucket column.
_BUCKET_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_shipped_packages = weakref.WeakKeyDictionary()
_intermediates: ContextVar[list[NewFolder]] = ContextVar("intermediates")


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadbay-"))
        checkpoint_dir = sc.getCheckpointDir()
    return qualify_path(spark, checkpoint_dir)


def scratch_folder(spark: SparkSession, label: str) -> NewFolder:
    """Create a shared scratch directory.

    It is deleted when the application exits or an enclosing :func:`materialize_with_cleanup` finishes.
    """
    folder = _application_folder(spark, label)
    _intermediates.get([]).append(folder)
    return folder


def _application_folder(spark: SparkSession, label: str) -> NewFolder:
    folder = NewFolder(shared_folder(spark), label)
    atexit.register(folder.discard)
    return folder


def scratch_output(spark: SparkSession, label: str) -> str:
    """Create an output directory in scratch space, nested so its sibling work directory is cleaned up too."""
    return NewFolder(scratch_folder(spark, label).uri, "output").uri


def scratch_database(spark: SparkSession) -> str:
    """Create a scratch database for running a job without modifying its target, and return its name."""
    name = f"trial_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION :uri",
        {"uri": scratch_folder(spark, "tables").uri},
    )
    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        atexit.register(_drop_database, name)
    return name


def _drop_database(name: str) -> None:
    if (spark := SparkSession.getActiveSession()) is not None:
        spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _write_and_read(df: DataFrame, folder: NewFolder) -> DataFrame:
    with session_defaults(df.sparkSession, SMALL_BATCH_CONF):
        df.write.mode("append").parquet(folder.uri)
    return df.sparkSession.read.schema(df.schema).parquet(folder.uri)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table so it is computed once and the planner knows its size."""
    return _write_and_read(df, scratch_folder(df.sparkSession, "table"))


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table when the context exits."""
    with NewFolder(shared_folder(df.sparkSession), "table") as folder:
        yield _write_and_read(df, folder)


@contextmanager
def bucketed(df: DataFrame, bucket_col: str) -> Iterator[DataFrame]:
    """Like :func:`materialized`, but bucket the table by ``bucket_col``.

    Joins executed within the context do not shuffle the table if ``bucket_col`` is a join key.
    """
    spark = df.sparkSession
    database = scratch_database(spark)
    try:
        with session_defaults(spark, SMALL_BATCH_CONF | _BUCKET_JOIN_CONF):
            df.write.bucketBy(shuffle_partitions(spark), bucket_col).saveAsTable(
                f"{database}.buckets", "parquet"
            )
            yield spark.table(f"{database}.buckets")
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def materialize_with_cleanup(compute_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute_fn``, then delete the intermediate scratch directories it created."""
    token = _intermediates.set(intermediate_dirs := [])
    try:
        df = compute_fn()
        result_dir = _application_folder(df.sparkSession, "table")
        return _write_and_read(df, result_dir)
    finally:
        _intermediates.reset(token)
        for folder in intermediate_dirs:
            folder.discard()


class LoopState:
    """Checkpointed state of an iterative algorithm. Only the latest checkpoint is retained."""

    def __init__(self) -> None:
        self._folder: NewFolder | None = None

    def save(self, df: DataFrame) -> DataFrame:
        previous_dir, self._folder = self._folder, scratch_folder(
            df.sparkSession, "loop"
        )
        checkpoint_df = _write_and_read(df, self._folder)
        if previous_dir is not None:
            previous_dir.discard()
        return checkpoint_df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse within the context and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def ship_package(spark: SparkSession, package: str = "loadbay") -> None:
    """Ship a top-level Python package to the executors, once per application."""
    sc = spark.sparkContext
    shipped = _shipped_packages.setdefault(sc, set())
    if package in shipped:
        return
    root = Path(importlib.import_module(package).__file__).parent
    if root.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as zip_file:
            for module in sorted(root.rglob("*.py")):
                zip_file.writestr(
                    module.relative_to(root.parent).as_posix(), module.read_bytes()
                )
        uri = f"{_application_folder(spark, 'code').uri}/code-{uuid.uuid4().hex}.zip"
        filesystem, path = resolve_uri(uri)
        with filesystem.open_output_stream(path, compression=None) as stream:
            stream.write(buffer.getvalue())
        sc.addPyFile(uri)
    shipped.add(package)


def map_batches(
    df: DataFrame, batch_fn: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Ship this package to the executors, then apply ``batch_fn`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(
        lambda batches: _run_and_release_memory(batch_fn, batches), schema
    )


def _run_and_release_memory(
    batch_fn: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    """Apply ``batch_fn``, releasing unused Arrow memory after each output batch.

    Python workers are reused, so Arrow's allocator would otherwise retain its peak allocation across tasks.
    """
    for batch in batch_fn(batches):
        yield batch
        pa.default_memory_pool().release_unused()


def slice_batches(batches: Batches) -> Batches:
    """Split batches into zero-copy slices small enough to convert to Python objects."""
    return (
        batch.slice(start, _CHUNK_ROWS)
        for batch in batches
        for start in range(0, len(batch), _CHUNK_ROWS)
    )


def iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in slice_batches(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        pa.array(values, field.type) for values, field in zip(zip(*rows), schema)
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def iter_chunks(
    items: Iterable[T], size_fn: Callable[[T], int] = lambda _: 0
) -> Iterator[list[T]]:
    """Group ``items`` into chunks bounded by item count and total size in bytes."""
    chunk, chunk_bytes = [], 0
    for item in items:
        chunk.append(item)
        chunk_bytes += size_fn(item)
        if len(chunk) >= _CHUNK_ROWS or chunk_bytes >= _CHUNK_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk
