"""Read and write text files as DataFrames with one row per line."""

import codecs
import io
import re
from collections.abc import Iterator
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, lit, replace, url_decode, when

from loadbay.runtime import (
    Batches,
    rows_to_batch,
    iter_chunks,
    map_batches,
    materialize,
    iter_rows,
)
from loadbay.sources.shards import publish_shards, staging_folder
from loadbay.sources.storage import WORK_SUFFIX, children, resolve_uri, qualify_path

_LINE_SCHEMA = pa.schema([("file_name", pa.string()), ("line", pa.string())])

# File names that Spark's reader skips as hidden, interprets as a glob or cannot open.
_SPECIAL_NAME_PATTERN = re.compile(r"\A[._]|[:*?\[\]{}\\]")

# Files that Spark's reader cannot handle are read in parallel, in splits of this size.
SECTION_BYTES = 128 << 20

_COMPRESSED_SUFFIXES = (".gz", ".bz2", ".lz4", ".zst")


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Return ``file_name`` and ``line`` for each line of the UTF-8 files that match ``pattern``.

    The pattern is a file, a folder or a glob using ``*``, ``?`` and ``[...]``; it must match at least
    one file. Folders are read recursively. Only LF and CRLF terminate a line, and lines are otherwise
    unchanged: blank lines and a leading byte order mark (BOM, U+FEFF) are preserved.
    """
    pattern = qualify_path(spark, pattern)
    uris = _expand_glob(pattern)
    arrow_uris = {
        uri for uri in uris if _SPECIAL_NAME_PATTERN.search(uri.rpartition("/")[2])
    }
    arrow_uris |= _find_files_with_bom(spark, uris)
    spark_uris = [uri for uri in uris if uri not in arrow_uris]
    if spark_uris and arrow_uris:
        lines = _read_with_spark(spark, spark_uris).union(
            _read_with_arrow(spark, arrow_uris)
        )
    elif arrow_uris:
        lines = _read_with_arrow(spark, arrow_uris)
    elif spark_uris:
        lines = _read_with_spark(spark, *_to_path_glob_filter(pattern, spark_uris))
    else:
        raise FileNotFoundError(f"no file matches {pattern}")
    line = col("line")
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return lines.withColumn("line", line_without_cr)


def _expand_glob(pattern: str, folders_only: bool = False) -> list[str]:
    """Recursively list files for the matches of ``pattern``, or just matching folders if ``folders_only``."""
    parent, _, name = pattern.rpartition("/")
    if any(wildcard in pattern for wildcard in "*?["):
        candidates = (
            match
            for folder in _expand_glob(parent, folders_only=True)
            for match in _list_data_entries(folder)
        )
        matches = [
            (uri, entry)
            for uri, entry in candidates
            if fnmatchcase(entry.base_name, name)
        ]
    else:
        filesystem, path = resolve_uri(pattern)
        matches = [(pattern, filesystem.get_file_info(path))]
    if folders_only:
        return [uri for uri, entry in matches if not entry.is_file]
    return [
        file for uri, entry in matches for file in _list_files_recursive(uri, entry)
    ]


def _list_data_entries(folder: str) -> list[tuple[str, fs.FileInfo]]:
    return [
        (f"{folder}/{entry.base_name}", entry)
        for entry in children(folder)
        if not _is_metadata_entry(entry)
    ]


def _list_files_recursive(uri: str, entry: fs.FileInfo) -> list[str]:
    return (
        [uri]
        if entry.is_file
        else [
            file
            for child in _list_data_entries(uri)
            for file in _list_files_recursive(*child)
        ]
    )


def _find_files_with_bom(spark: SparkSession, uris: list[str]) -> set[str]:
    """Return the files that start with a BOM, which Spark's reader would strip. The check runs on executors."""

    def has_bom(uri: str) -> bool:
        filesystem, path = resolve_uri(uri)
        with filesystem.open_input_stream(path) as source:
            return source.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8

    def filter_bom_files(batches: Batches) -> Batches:
        return (
            batch.filter([has_bom(uri) for uri in batch["uri"].to_pylist()])
            for batch in batches
        )

    files_df = spark.createDataFrame(pa.table({"uri": pa.array(uris, pa.string())}))
    return {
        row.uri
        for row in map_batches(files_df, filter_bom_files, "uri string").collect()
    }


def _is_metadata_entry(entry: fs.FileInfo) -> bool:
    """Return whether the entry is a checksum file, a success marker or a folder of staged or replaced output."""
    patterns = (".*.crc", "_SUCCESS") if entry.is_file else ("[._]*", f"*{WORK_SUFFIX}")
    return any(fnmatchcase(entry.base_name, pattern) for pattern in patterns)


def _to_path_glob_filter(
    pattern: str, matches: list[str]
) -> tuple[list[str], str | None]:
    """Express matches in one flat folder as the folder plus a ``pathGlobFilter``, avoiding per-file lookups."""
    folder, _, name = (
        f"{pattern}/*" if matches[0].startswith(f"{pattern}/") else pattern
    ).rpartition("/")
    entries = children(folder) if len(matches) > 1 else []
    is_flat = entries and all(entry.is_file for entry in entries)
    return ([folder], name) if is_flat else (matches, None)


def _read_with_spark(
    spark: SparkSession, uris: list[str], glob_filter: str | None = None
) -> DataFrame:
    encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return spark.read.text(uris, lineSep="\n", pathGlobFilter=glob_filter).select(
        url_decode(encoded_name).alias("file_name"), col("value").alias("line")
    )


def _read_with_arrow(spark: SparkSession, uris: set[str]) -> DataFrame:
    size = SECTION_BYTES

    def split_files(batches: Batches) -> Batches:
        for (uri,) in iter_rows(batches):
            filesystem, path = resolve_uri(uri)
            starts = (
                [0]
                if uri.endswith(_COMPRESSED_SUFFIXES)
                else list(range(0, filesystem.get_file_info(path).size + 1, size))
            )
            yield pa.record_batch({"uri": [uri] * len(starts), "start": starts})

    def read_splits(batches: Batches) -> Batches:
        lines = (
            (uri.rpartition("/")[2], line)
            for uri, start in iter_rows(batches)
            for line in _read_split_lines(uri, start, size)
        )
        return (
            rows_to_batch(rows, _LINE_SCHEMA)
            for rows in iter_chunks(lines, lambda row: len(row[1]))
        )

    files_df = spark.createDataFrame(pa.table({"uri": sorted(uris)}))
    splits_df = materialize(
        map_batches(files_df, split_files, "uri string, start long")
    )
    num_tasks = splits_df.filter("start > 0").count() + min(
        len(uris), spark.sparkContext.defaultParallelism
    )
    return map_batches(
        splits_df.repartition(num_tasks), read_splits, "file_name string, line string"
    )


def _read_split_lines(uri: str, start: int, size: int) -> Iterator[str]:
    """Yield the lines that begin within ``size`` bytes from ``start``, or all lines of a compressed file."""
    filesystem, path = resolve_uri(uri)
    is_compressed = uri.endswith(_COMPRESSED_SUFFIXES)
    source = (
        filesystem.open_input_stream(path)
        if is_compressed
        else filesystem.open_input_file(path)
    )
    with io.BufferedReader(source, 1 << 20) as reader:
        offset = reader.seek(start - 1) + len(reader.readline()) if start else 0
        while (is_compressed or offset < start + size) and (line := reader.readline()):
            offset += len(line)
            yield line.removesuffix(b"\n").decode(errors="replace")


def write_lines(lines: DataFrame, prefix: str, suffix: str = "") -> list[str]:
    """Write the ``line`` column as text shards, replacing any existing shards with the same prefix."""
    prefix = qualify_path(lines.sparkSession, prefix)
    with staging_folder(prefix) as staging:
        lines.select("line").write.mode("append").text(staging.uri)
        part_files = sorted(
            f.path for f in children(staging.uri) if f.base_name.startswith("part-")
        )
        return publish_shards(part_files, prefix, suffix)
