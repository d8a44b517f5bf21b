"""Column expressions for regex matches and their offsets.

Offsets are in code points, and end offsets are exclusive. Finding and sorting n matches is
O(n log n), so there is no limit on the number of matches per text.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

CONTEXT_CHARS = 40


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark does not reuse subexpressions inside array functions."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, doubling the stride at each step."""

    def apply_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc, lambda x, i: coalesce(combine(x, get(acc, i - stride)), x)
        )

    def scan(elements: Column) -> Column:
        max_exponent = log2(size(elements) + 1).cast("int")
        return aggregate(sequence(lit(0), max_exponent), elements, apply_step)

    return bind_once(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match has ``start``, ``end``, ``value``, and its surrounding context in ``before`` and ``after``.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(segment_lengths, add),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def extract_matches(gaps: Column) -> Column:
        matches = bind_once(
            regexp_extract_all(text, lit(pattern), 0),
            lambda values: build_matches(values, gaps),
        )
        return when(size(gaps) > 1, matches).otherwise(array())

    return bind_once(split(text, pattern, -1), extract_matches)


def make_span(match: Column, kind: Column, rank: Column, is_base: Column) -> Column:
    """Build a span struct that sorts by start offset, then by the ``rank`` of its kind."""
    fields = {
        "start": match["start"],
        "rank": rank,
        "end": match["end"],
        "kind": kind,
        "base": is_base,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def drop_nested_spans(spans: Column) -> Column:
    """Sort spans and drop those contained in an earlier span. ``base`` spans are always kept."""

    def drop_nested(sorted_spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: span["base"]
                | (i == 0)
                | (span["end"] > get(max_ends, i - 1)),
            )

        return bind_once(prefix_scan(sorted_spans["end"], greatest), filter_spans)

    return transform(
        bind_once(sort_array(spans), drop_nested), lambda span: span.dropFields("rank")
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping spans in ``text`` with the first span's kind in brackets.

    ``spans`` must be sorted, as returned by :func:`drop_nested_spans`.
    """

    def build_redacted_text(max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            gap = substr(text, prev_end + 1, span["start"] - prev_end)
            return when(
                span["start"] >= prev_end, concat(gap, lit("["), span["kind"], lit("]"))
            )

        tail = substr(text, coalesce(try_element_at(max_ends, lit(-1)), lit(0)) + 1)
        return concat(array_join(transform(spans, build_segment), ""), tail)

    return bind_once(prefix_scan(spans["end"], greatest), build_redacted_text)
