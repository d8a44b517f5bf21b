"""Column expressions for tokenization, blank-line detection and search phrase normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    array_size,
    btrim,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    translate,
    trim,
    zip_with,
)

# A word is a maximal run of ASCII letters and straight apostrophes.
WORD_PATTERN = "[A-Za-z']+"

# A line is blank if it contains only these Unicode whitespace characters.
BLANK_PATTERN = (
    r"\A[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{180E}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*+\z"
)


def words(text: Column) -> Column:
    """Tokenize ``text`` into words, preserving order and case."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def folded_words(text: Column) -> Column:
    """Tokenize ``text`` into lowercase words.

    Tokenization runs first because some non-ASCII letters lowercase to ASCII letters.
    """
    return array_remove(split(lower(array_join(words(text), " ")), " "), "")


def word_pairs(tokens: Column) -> Column:
    """Return the space-separated bigrams of an array of words."""
    next_tokens = F.slice(tokens, 2, array_size(tokens))
    bigrams = zip_with(tokens, next_tokens, lambda a, b: concat(a, lit(" "), b))
    return array_compact(bigrams)


def is_blank(text: Column) -> Column:
    return text.rlike(BLANK_PATTERN)


def strip_ascii_space(text: Column) -> Column:
    return btrim(text, lit(" \t\n\x0b\x0c\r"))


def normalize_phrase(text: Column) -> Column:
    """Lowercase ASCII letters, collapse ASCII whitespace to single spaces and trim the result."""
    lowercased = translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return trim(regexp_replace(lowercased, r"\s+", " "))
