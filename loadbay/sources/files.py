"""Distributed listing and reading of binary files.

Spark's ``binaryFile`` source keeps the whole listing on the driver and silently skips empty files
and names that start with ``_`` or ``.``. This module lists files into a DataFrame and skips none.
"""

import errno
import math
import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from loadbay.runtime import (
    Batches,
    rows_to_batch,
    iter_chunks,
    map_batches,
    materialize,
    iter_rows,
)
from loadbay.sources.storage import exists, resolve_uri, qualify_path

# A task stops recursing after this many entries and defers its remaining subdirectories to the next pass.
ENTRIES_PER_TASK = 100_000

# Bounds on the bytes read per task, and the estimated cost in bytes of opening a file.
_MIN_TASK_BYTES = 4 << 20
_MAX_TASK_BYTES = 256 << 20
_OPEN_COST_BYTES = 8 << 10

# Concurrent reads per task, to hide object store latency.
_READ_THREADS = 8

_FILE_ENTRY_SCHEMA = pa.schema([("filename", pa.string()), ("n_bytes", pa.int64())])


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files under ``root`` as ``filename`` (relative to ``root``) and ``n_bytes``."""
    root, budget = _require_folder(spark, root), ENTRIES_PER_TASK

    def list_entries(batches: Batches) -> Batches:
        entries = _walk(
            root, (directory for (directory,) in iter_rows(batches)), budget
        )
        return (
            rows_to_batch(chunk, _FILE_ENTRY_SCHEMA) for chunk in iter_chunks(entries)
        )

    dirs_df = spark.range(1, numPartitions=1).select(lit("").alias("filename"))
    files_df = None
    while True:
        entries_df = materialize(
            map_batches(dirs_df, list_entries, "filename string, n_bytes long")
        )
        new_files_df = entries_df.filter(col("n_bytes").isNotNull())
        files_df = new_files_df if files_df is None else files_df.union(new_files_df)
        dirs_df = entries_df.filter(col("n_bytes").isNull()).select("filename")
        if dirs_df.isEmpty():
            return files_df
        dirs_df = dirs_df.repartition(spark.sparkContext.defaultParallelism, "filename")


def _walk(
    root: str, start_dirs: Iterator[str], budget: int
) -> Iterator[tuple[str, int | None]]:
    """Yield ``(path, size)`` for files and ``(path, None)`` for directories deferred to the next pass."""
    filesystem, base_path = resolve_uri(root)
    for start_dir in start_dirs:
        pending_dirs = [start_dir]
        while pending_dirs:
            directory = pending_dirs.pop()
            if budget <= 0 and directory != start_dir:
                yield directory, None
                continue
            for name, n_bytes in _iter_entries(
                filesystem, f"{base_path}/{directory}".rstrip("/")
            ):
                budget -= 1
                if n_bytes is not None:
                    yield directory + name, n_bytes
                elif budget > 0:
                    pending_dirs.append(f"{directory}{name}/")
                else:
                    yield f"{directory}{name}/", None


def _iter_entries(
    filesystem: fs.FileSystem, path: str
) -> Iterator[tuple[str, int | None]]:
    """Yield ``(name, size)`` for each file in a directory and ``(name, None)`` for each subdirectory.

    Local directories are listed lazily. For other filesystems, Arrow only returns the full listing.
    """
    if filesystem.type_name == "local":
        with os.scandir(path) as listing:
            for entry in listing:
                if entry.is_file() or entry.is_dir():
                    yield entry.name, entry.stat().st_size if entry.is_file() else None
    else:
        for info in filesystem.get_file_info(fs.FileSelector(path)):
            if info.is_file or info.type == fs.FileType.Directory:
                yield info.base_name, info.size


def task_count(files_df: DataFrame) -> int:
    """Estimate the number of tasks for ``files_df`` from the file count and, if present, ``n_bytes``."""
    size_col = col("n_bytes") if "n_bytes" in files_df.columns else lit(0)
    n_files, cost_bytes = files_df.agg(
        count("*"), F.sum(size_col + _OPEN_COST_BYTES)
    ).first()
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    min_tasks, max_tasks = (
        math.ceil((cost_bytes or 0) / limit)
        for limit in (_MAX_TASK_BYTES, _MIN_TASK_BYTES)
    )
    return max(1, min(n_files, max_tasks, max(parallelism, min_tasks)))


def with_size(names: DataFrame, root: str) -> DataFrame:
    """Add ``n_bytes``, the size of the file under ``root`` that exactly matches ``filename``, or null if missing.

    Files are looked up individually, without listing the directory. A filename that is not a plain
    relative path, such as ``../x``, is treated as missing.
    """
    root = _require_folder(names.sparkSession, root)

    def add_sizes(batches: Batches) -> Batches:
        with _FileReader(root) as reader:
            for batch in batches:
                sizes = reader.map(reader.size, batch["filename"].to_pylist())
                yield batch.append_column("n_bytes", pa.array(sizes, pa.int64()))

    schema = StructType([*names.schema, StructField("n_bytes", LongType())])
    return map_batches(names.repartition(task_count(names)), add_sizes, schema)


def with_content(files_df: DataFrame, root: str) -> DataFrame:
    """Read each listed file into a ``content`` column on the executors, without repartitioning."""
    root = _require_folder(files_df.sparkSession, root)

    def add_contents(batches: Batches) -> Batches:
        with _FileReader(root) as reader:
            for batch in batches:
                sizes = batch["n_bytes"].to_pylist()
                for chunk in iter_chunks(range(len(batch)), sizes.__getitem__):
                    batch_slice = batch.slice(chunk[0], len(chunk))
                    contents = reader.map(
                        reader.content, batch_slice["filename"].to_pylist()
                    )
                    yield batch_slice.append_column(
                        "content", pa.array(contents, pa.binary())
                    )

    return map_batches(
        files_df,
        add_contents,
        StructType([*files_df.schema, StructField("content", BinaryType())]),
    )


def read_blobs(spark: SparkSession, root: str) -> DataFrame:
    """Read every file under ``root`` as ``filename``, ``n_bytes`` and raw ``content``.

    The planner cannot estimate the size of the result. Instead of joining with it, call
    :func:`with_size` and :func:`with_content` on the rows that reference the files.
    """
    files_df = list_files(spark, root)
    return with_content(files_df.repartition(task_count(files_df)), root)


def _require_folder(spark: SparkSession, root: str) -> str:
    root = qualify_path(spark, root)
    if not exists(root):
        raise FileNotFoundError(root)
    return root


class _FileReader:
    """Per-task reader for the files under a root directory."""

    def __init__(self, root: str):
        self._store, self._base = resolve_uri(root)
        self._pool = ThreadPoolExecutor(_READ_THREADS)

    def __enter__(self) -> "_FileReader":
        return self

    def __exit__(self, *error) -> None:
        self._pool.shutdown()

    def map(self, action: Callable[[str], Any], filenames: list[str]) -> list:
        """Apply ``action`` once per distinct filename, concurrently on remote storage."""
        distinct_filenames = list(dict.fromkeys(filenames))
        map_fn = map if self._store.type_name == "local" else self._pool.map
        results = dict(zip(distinct_filenames, map_fn(action, distinct_filenames)))
        return [results[filename] for filename in filenames]

    def size(self, filename: str) -> int | None:
        if "\0" in filename or {"", ".", ".."} & set(filename.split("/")):
            return None
        try:
            info = self._store.get_file_info(f"{self._base}/{filename}")
        except OSError as error:
            if error.errno != errno.ENAMETOOLONG:
                raise
            return None
        return info.size if info.is_file else None

    def content(self, filename: str) -> bytes:
        with self._store.open_input_file(f"{self._base}/{filename}") as stream:
            return stream.read()
