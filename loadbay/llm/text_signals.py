"""Language-independent document statistics that distinguish prose from spam, lists and noise."""

import string
from collections import Counter
from itertools import pairwise
from math import log
from operator import eq

import numpy as np

SIGNALS = (
    "log_words",
    "log_word_length",
    "distinct_words",
    "top_word",
    "doubled_words",
    "repeated_word_pairs",
    "repeated_lines",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "line_breaks",
)

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_SYMBOLS = set(string.punctuation) - set(_PROSE_PUNCTUATION)
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in (
            string.ascii_uppercase,
            string.digits,
            _PROSE_PUNCTUATION,
            _SYMBOLS,
            "\n",
        )
    ],
    np.int64,
)


def compute_text_signals(text: bytes) -> list[float]:
    """Return the values of :data:`SIGNALS` in order, or all NaN if the text has no words."""
    words = text.split()
    if not words:
        return [np.nan] * len(SIGNALS)
    n_words, frequencies = len(words), Counter(words)
    lines = [line for line in text.split(b"\n") if line]
    char_class_ratios = (
        _BYTE_CLASSES
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / len(text)
    )
    return [
        log(n_words),
        log(sum(map(len, words)) / n_words),
        len(frequencies) / n_words,
        (max(frequencies.values()) - 1) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (n_words - 1 - len(set(pairwise(words)))) / n_words,
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        *char_class_ratios,
    ]
