"""Construction of training sequences by power-of-two decomposition.

Each document is split according to the binary representation of its length, and the pieces are bucketed
by length. Each piece is a complete sequence, so sequences never cross document boundaries and need no
padding (Pouransari et al., "Dataset Decomposition", 2024).
"""

import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from loadbay.llm.corpus import select_texts
from loadbay.llm.text_arrays import cut, iter_text_chunks
from loadbay.llm.token_ids import encoder_for
from loadbay.operators.skew import ensure_parallelism
from loadbay.runtime import Batches, map_batches, materialize, shuffle_partitions

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CHUNK_BYTES = 4 << 20
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def decompose_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_length: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the token ids into pieces of power-of-two length.

    Pieces of ``max_length`` come first, then one for each set bit of the remaining length, longest first.
    Returns one row per piece with ``doc_id``, ``start``, ``length``, ``doc_tokens`` (the document's token
    count) and ``ids`` (little-endian 32-bit integers). Defaults to the byte-level tokenizer in
    ``$TOKENIZER_DIR``.

    An empty text yields one piece containing ``end_id``. Every row is packed, even if its id is null or
    duplicated.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    definition = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    split_fn = partial(
        _tokenize_and_split_batches,
        definition=definition,
        max_length=max_length,
        end_id=end_id,
    )
    return map_batches(ensure_parallelism(select_texts(docs)), split_fn, _PIECE_SCHEMA)


def _tokenize_and_split_batches(
    batches: Batches, definition: Broadcast, max_length: int, end_id: int
) -> Batches:
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        ids, doc_offsets = encoder_for(definition.value).encode(chunk["text"])
        ids = np.insert(ids, doc_offsets[1:], end_id).astype("<u4", copy=False)
        doc_offsets = doc_offsets + np.arange(len(doc_offsets))
        doc_tokens = np.diff(doc_offsets)
        piece_counts = doc_tokens[:, None] // bucket_lengths
        piece_counts[:, 1:] &= 1
        row_indices = np.repeat(np.arange(len(chunk)), piece_counts.sum(axis=1))
        lengths = np.repeat(np.tile(bucket_lengths, len(chunk)), piece_counts.ravel())
        piece_offsets = np.concatenate([[0], np.cumsum(lengths)])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_indices),
                "start": piece_offsets[:-1] - doc_offsets[row_indices],
                "length": lengths,
                "doc_tokens": doc_tokens[row_indices],
                "ids": cut(ids, piece_offsets * ids.itemsize).cast(pa.binary()),
            }
        )


def bucket_sequences(pieces: DataFrame, seed: int = 0) -> DataFrame:
    """Turn each piece into a sequence by adding ``sequence_id``, ``offset`` (always 0) and ``bucket_position``.

    Sequence ids are contiguous from 0, with buckets ordered by descending length. Within a bucket,
    sequences are shuffled by ``seed``, in an order that does not depend on partitioning. Each bucket is
    split into hash ranges (``_lane``) that are numbered in parallel; only their row counts are combined
    globally.
    """
    range_bits = (4 * shuffle_partitions(pieces.sparkSession)).bit_length()
    hashed = materialize(pieces).withColumn(
        "_draw", xxhash64(lit(seed), "doc_id", "start", "doc_tokens")
    )
    hashed = hashed.withColumn("_lane", shiftright("_draw", 64 - range_bits))
    range_keys = ["length", "_lane"]
    # One row per length and hash range, regardless of corpus size.
    range_offsets = (
        hashed.groupBy(range_keys)
        .count()
        .select(
            *range_keys,
            (
                F.sum("count").over(Window.orderBy(desc("length"), "_lane"))
                - col("count")
            ).alias("_in_all"),
            (
                F.sum("count").over(Window.partitionBy("length").orderBy("_lane"))
                - col("count")
            ).alias("_in_bucket"),
        )
    )
    local_index = (
        row_number().over(
            Window.partitionBy(range_keys).orderBy("_draw", *pieces.columns)
        )
        - 1
    )
    return (
        hashed.withColumn("_place", local_index)
        .join(broadcast(range_offsets), range_keys)
        .select(
            *pieces.columns,
            expr("_in_all + _place").alias("sequence_id"),
            lit(0).cast("long").alias("offset"),
            expr("_in_bucket + _place").alias("bucket_position"),
        )
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet to the new directory ``path``, partitioned by ``length``."""
    sequences.sortWithinPartitions("length", "sequence_id").write.partitionBy(
        "length"
    ).parquet(path)
