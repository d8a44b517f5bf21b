"""Distributed writing, reading and verification of uncompressed TFRecord files.

A file is a sequence of frames: the payload's length in 8 bytes, a 4-byte checksum of that length,
the payload, and a 4-byte checksum of the payload, all little-endian.
"""

import io
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    raise_error,
    row_number,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loadbay.functions.crc32c import masked_crc32c, masked_crc32c_short
from loadbay.runtime import (
    SMALL_BATCH_CONF,
    Batches,
    rows_to_batch,
    iter_chunks,
    map_batches,
    materialize,
    iter_rows,
    session_defaults,
)
from loadbay.sources.files import list_files, task_count
from loadbay.sources.shards import (
    publish_shards,
    check_no_partial_shards,
    staging_folder,
)
from loadbay.sources.storage import WORK_SUFFIX, resolve_uri, qualify_path
from loadbay.sources.tables import PendingLoad

SUFFIX = ".tfrecord"

# Files larger than this are split at frame boundaries so that tasks can read them in parallel.
SECTION_BYTES = 512 << 20

_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<QI")
_FRAMING_BYTES = _HEADER.size + _CHECKSUM.size


class _Frame(NamedTuple):
    """A valid frame or, if ``status`` is set, an end marker recording where reading stopped."""

    shard_name: str
    record_no: int
    offset: int
    status: str | None
    length_crc: int | None = None
    payload_crc: int | None = None
    payload: bytes = b""


_FRAME_SCHEMA = pa.schema(
    zip(
        _Frame._fields,
        [
            pa.string(),
            pa.int64(),
            pa.int64(),
            pa.string(),
            pa.int64(),
            pa.int64(),
            pa.binary(),
        ],
    )
)
_SPLIT_SCHEMA = pa.schema(
    {
        "filename": pa.string(),
        "start": pa.int64(),
        "n_bytes": pa.int64(),
        "first_no": pa.int64(),
    }
)


def write_tfrecords(
    df: DataFrame,
    column: str,
    prefix: str,
    suffix: str = SUFFIX,
    num_shards: int | None = None,
    along: PendingLoad | None = None,
) -> list[str]:
    """Write a binary column as shards, replacing any with the same prefix, and return their URIs.

    Without ``num_shards``, each partition becomes one shard and there is no shuffle. The pending table
    load ``along`` is committed together with the shards.
    """
    prefix = qualify_path(df.sparkSession, prefix)
    payloads_df = df.select(
        coalesce(column, raise_error(lit(f"column {column} is null")))
    )
    if num_shards is not None:
        payloads_df = payloads_df.repartition(num_shards)
    with staging_folder(prefix) as staging, session_defaults(
        df.sparkSession, SMALL_BATCH_CONF
    ):
        folder = staging.uri

        def write_partition(batches: Batches) -> Batches:
            path = _write_shard(folder, (payload for (payload,) in iter_rows(batches)))
            yield pa.record_batch(
                {"number": [TaskContext.get().partitionId()], "path": [path]}
            )

        # Spark returns one task attempt per partition, so files from other attempts are never published.
        shard_rows = map_batches(
            payloads_df.toDF("payload"), write_partition, "number long, path string"
        ).collect()
        staged_paths = [row.path for row in sorted(shard_rows)]
        staged_paths += [
            _write_shard(folder, [])
            for _ in range((num_shards or 1) - len(staged_paths))
        ]
        return publish_shards(staged_paths, prefix, suffix, along)


def _write_shard(folder: str, payloads: Iterable[bytes]) -> str:
    filesystem, path = resolve_uri(f"{folder}/{uuid.uuid4().hex}")
    with filesystem.open_output_stream(path, compression=None) as shard:
        for chunk in iter_chunks(payloads, len):
            buffers = []
            for payload, crc in zip(chunk, masked_crc32c(chunk).tolist()):
                buffers += (
                    _HEADER.pack(len(payload), _length_crc(len(payload))),
                    payload,
                    _CHECKSUM.pack(crc),
                )
            shard.write(b"".join(buffers))
    return path


@lru_cache(maxsize=1 << 16)
def _length_crc(length: int) -> int:
    return masked_crc32c_short(length.to_bytes(8, "little"))


def read_tfrecords(spark: SparkSession, root: str, suffix: str = SUFFIX) -> DataFrame:
    """Read the files under ``root`` that end in ``suffix``, up to each file's first corrupt frame.

    Columns: ``shard_name``, ``record_no`` (1-based), the stored ``length_crc`` and ``payload_crc``,
    and ``payload``.
    """
    root = qualify_path(spark, root)
    splits_df, large_file_splits_df = _plan_splits(spark, root, suffix)
    if large_file_splits_df is not None:
        # A split is read only if all earlier splits of its file are valid, which requires a verification pass.
        valid_bytes_df = _summarize_splits(
            _scan_splits(large_file_splits_df, root, with_frames=False)
        ).select(col("shard_name").alias("filename"), "good_bytes")
        readable_splits_df = large_file_splits_df.join(
            valid_bytes_df, "filename"
        ).where("start < good_bytes")
        splits_df = splits_df.unionByName(
            materialize(readable_splits_df.drop("good_bytes"))
        )
    frames_df = _scan_splits(splits_df, root, with_frames=True)
    return frames_df.where(col("status").isNull()).drop("offset", "status")


def verify_tfrecords(spark: SparkSession, root: str, suffix: str = SUFFIX) -> DataFrame:
    """Verify the files under ``root``; see :func:`verify_contents` for the output columns."""
    root = qualify_path(spark, root)
    small_files_df, large_file_splits_df = _plan_splits(spark, root, suffix)
    splits_df = (
        small_files_df
        if large_file_splits_df is None
        else small_files_df.unionByName(large_file_splits_df)
    )
    return _summarize_splits(_scan_splits(splits_df, root, with_frames=False))


def verify_contents(shards: DataFrame) -> DataFrame:
    """Verify files given as ``shard_name`` and ``content`` columns, stopping at each file's first error.

    ``status`` is ``ok``, ``truncated``, ``bad_length`` or ``bad_payload``; ``n_records`` and
    ``good_bytes`` count the records and bytes before the error or the end of the file.
    """

    def read_frames(batches: Batches) -> Iterator[_Frame]:
        for name, content in iter_rows(batches):
            yield from _iter_frames(io.BytesIO(content), name, 0, len(content), 1)

    end_markers_df = map_batches(
        shards.select("shard_name", "content"),
        lambda batches: _verify_payload_checksums(
            read_frames(batches), with_frames=False
        ),
        from_arrow_schema(_FRAME_SCHEMA),
    )
    return _to_verification_results(end_markers_df)


def _to_verification_results(end_markers_df: DataFrame) -> DataFrame:
    n_records = (col("record_no") - 1).alias("n_records")
    return end_markers_df.select(
        "shard_name", "status", n_records, col("offset").alias("good_bytes")
    )


def _summarize_splits(end_markers_df: DataFrame) -> DataFrame:
    """Reduce per-split end markers to one result per file: its first error, or else the end of the file."""
    error_offset = when(col("status") != "ok", col("offset"))
    window = Window.partitionBy("shard_name").orderBy(
        error_offset.asc_nulls_last(), desc("offset")
    )
    return _to_verification_results(
        end_markers_df.withColumn("place", row_number().over(window)).where("place = 1")
    )


def _plan_splits(
    spark: SparkSession, root: str, suffix: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the single-split files and the splits of larger files (None if there are no larger files)."""
    check_no_partial_shards(root)
    split_size = SECTION_BYTES
    name = col("filename")
    files_df = list_files(spark, root).where(
        name.endswith(suffix) & ~name.contains(f"{WORK_SUFFIX}/")
    )
    small_files_df = files_df.where(col("n_bytes") <= split_size).selectExpr(
        "*", "0L AS start", "1L AS first_no"
    )
    large_files_df = files_df.where(col("n_bytes") > split_size)
    if large_files_df.isEmpty():
        return small_files_df, None

    def split_files(batches: Batches) -> Batches:
        for name, size in iter_rows(batches):
            starts = [(0, 1)]
            with _open(root, name) as stream:
                for frame in _iter_frames(stream, name, 0, size, 1, headers_only=True):
                    if (
                        frame.status is None
                        and frame.offset - starts[-1][0] >= split_size
                    ):
                        starts.append((frame.offset, frame.record_no))
            ends = [start for start, _ in starts[1:]] + [size]
            rows = [
                (name, start, end - start, record_no)
                for (start, record_no), end in zip(starts, ends)
            ]
            yield rows_to_batch(rows, _SPLIT_SCHEMA)

    repartitioned_df = large_files_df.repartition(task_count(large_files_df))
    return small_files_df, materialize(
        map_batches(repartitioned_df, split_files, from_arrow_schema(_SPLIT_SCHEMA))
    )


def _scan_splits(splits_df: DataFrame, root: str, with_frames: bool) -> DataFrame:
    def read_frames(batches: Batches) -> Iterator[_Frame]:
        for name, start, n_bytes, first_record_no in iter_rows(batches):
            with _open(root, name) as stream:
                yield from _iter_frames(
                    stream, name, start, start + n_bytes, first_record_no
                )

    return map_batches(
        splits_df.select(_SPLIT_SCHEMA.names).repartition(task_count(splits_df)),
        lambda batches: _verify_payload_checksums(read_frames(batches), with_frames),
        from_arrow_schema(_FRAME_SCHEMA),
    )


def _open(root: str, name: str) -> BinaryIO:
    filesystem, base_path = resolve_uri(root)
    return io.BufferedReader(
        filesystem.open_input_file(f"{base_path}/{name}"), buffer_size=1 << 20
    )


def _iter_frames(
    stream: BinaryIO,
    name: str,
    offset: int,
    end: int,
    record_no: int,
    headers_only: bool = False,
) -> Iterator[_Frame]:
    """Yield frames from ``offset`` to ``end``, then an end marker. The caller must verify payload checksums."""
    stream.seek(offset)
    while end - offset >= _HEADER.size:
        length, length_crc = _HEADER.unpack(stream.read(_HEADER.size))
        if length_crc != _length_crc(length):
            yield _Frame(name, record_no, offset, "bad_length")
            return
        if end - offset < length + _FRAMING_BYTES:
            break
        if headers_only:
            stream.seek(length, io.SEEK_CUR)
        payload = b"" if headers_only else stream.read(length)
        (payload_crc,) = _CHECKSUM.unpack(stream.read(_CHECKSUM.size))
        yield _Frame(name, record_no, offset, None, length_crc, payload_crc, payload)
        offset = offset + length + _FRAMING_BYTES
        record_no = record_no + 1
    yield _Frame(name, record_no, offset, "ok" if offset == end else "truncated")


def _verify_payload_checksums(frames: Iterator[_Frame], with_frames: bool) -> Batches:
    """Verify payload checksums in chunks, skipping the rest of a split after its first corrupt payload."""
    in_corrupt_split = False
    for chunk in iter_chunks(frames, lambda frame: len(frame.payload)):
        output_frames = []
        for frame, crc in zip(
            chunk, masked_crc32c([frame.payload for frame in chunk]).tolist()
        ):
            if in_corrupt_split:
                in_corrupt_split = frame.status is None
            elif frame.status is None and frame.payload_crc != crc:
                in_corrupt_split = True
                output_frames.append(
                    _Frame(
                        frame.shard_name, frame.record_no, frame.offset, "bad_payload"
                    )
                )
            elif with_frames or frame.status is not None:
                output_frames.append(frame)
        if output_frames:
            yield rows_to_batch(output_frames, _FRAME_SCHEMA)
