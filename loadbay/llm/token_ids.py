"""Batch text encoding that tokenizes each distinct word only once."""

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loadbay.llm.text_arrays import cut, get_bytes_and_offsets

_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 2048
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())


class Encoder:
    """Caching encoder that produces the same token ids as tokenizing each text whole.

    A byte-level tokenizer never merges across the start of a whitespace run, so texts are split
    there and token ids are cached per word. Other tokenizers receive each text unsplit.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = _splits_on_whitespace(json.loads(definition))
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._wordwise:
            is_boundary[_find_whitespace_starts(data)] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = cut(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        input_positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_positions >= 0)
        is_new = np.ones(len(words), bool)
        is_new[input_positions[cache_hits]] = False
        new_words = words.filter(is_new)
        batch_starts = range(0, len(new_words), _WORDS_PER_CALL)
        new_ids = [
            self._tokenize(new_words.slice(start, _WORDS_PER_CALL))
            for start in batch_starts
        ]
        all_ids = pa.concat_arrays([self._ids.take(cache_hits), *new_ids])
        if self._words.nbytes + self._ids.nbytes < _CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, *new_ids])
        return all_ids.take(
            np.argsort(
                np.concatenate([input_positions[cache_hits], np.flatnonzero(is_new)])
            )
        )

    def _tokenize(self, words: pa.Array) -> pa.Array:
        texts = [word.decode(errors="replace") for word in words.to_pylist()]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker process's shared encoder, so later tasks reuse its cache."""
    return Encoder(definition)


def _splits_on_whitespace(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"] or {" ", "\n"} & set(token["content"])
            for token in config["added_tokens"]
        )
    )


def _find_whitespace_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces and line feeds that are guaranteed to follow non-whitespace."""
    offsets = np.flatnonzero((data[3:] == 0x20) | (data[3:] == 0x0A)) + 3
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    lead_bytes = data[offsets - 3]
    return offsets[
        (data[offsets - 1] > 0x20)
        & (data[offsets - 2] != 0xC2)
        & ((lead_bytes < 0xE1) | (lead_bytes > 0xE3))
    ]
