"""Vectorised helpers for Arrow text columns that avoid per-word Python loops."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadbay.runtime import Batches

LOWERCASE_TABLE = bytes(range(256)).lower()

# Splitting uses many times the text's size in memory, so process it in small chunks.
_SPLIT_BYTES = 1 << 19


def iter_text_chunks(batches: Batches, target_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows, each with about ``target_bytes`` bytes of ``text``."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        total_bytes = int(end_offsets[-1:].sum())
        start_rows = np.flatnonzero(
            np.diff(
                end_offsets * round(total_bytes / target_bytes) // (total_bytes + 1),
                prepend=-1,
            )
        )
        for start, stop in pairwise([*start_rows, len(batch)]):
            yield batch.slice(start, stop - start)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets."""
    binary_texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_texts.offset : binary_texts.offset + len(binary_texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(
    data: bytes | np.ndarray,
    offsets: np.ndarray,
    data_type: pa.DataType = pa.large_binary(),
) -> pa.Array:
    """Build a zero-copy Arrow array of the slices of ``data`` delimited by 64-bit ``offsets``."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def split_words(
    texts: pa.Array, translation_table: bytes = LOWERCASE_TABLE
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words in order, dictionary-encoded, and the row index of each.

    Bytes are mapped through ``translation_table``, then split on ASCII whitespace.
    """
    words, word_counts = [], []
    for chunk in iter_text_chunks([pa.record_batch({"text": texts})], _SPLIT_BYTES):
        data, offsets = get_bytes_and_offsets(chunk["text"])
        tokens = pc.ascii_split_whitespace(
            cut(data.tobytes().translate(translation_table), offsets, pa.large_string())
        )
        is_word = pc.greater(pc.binary_length(tokens.values), 0)
        words.append(tokens.values.filter(is_word).cast(pa.string()))
        word_counts.append(
            np.bincount(
                pc.list_parent_indices(tokens).filter(is_word), minlength=len(chunk)
            )
        )
    encoded_words = pa.chunked_array(words).dictionary_encode().combine_chunks()
    return encoded_words, np.repeat(
        np.arange(len(texts), dtype=np.int32), np.concatenate(word_counts)
    )


def list_by_row(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Collect ``values`` into one list per row. They must already be ordered by ``row_indices``."""
    offsets = np.concatenate(
        [[0], np.cumsum(np.bincount(row_indices, minlength=n_rows))]
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
