"""Exact deduplication by most-significant-digit radix partitioning.

All documents start in one group. Each level splits the unresolved groups by the next bytes of their
texts; a group is resolved once it has one member or its texts are fully consumed. Texts are compared
byte for byte, so hash collisions cannot produce false duplicates.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    substr,
    substring,
    when,
)

from loadbay.llm.corpus import select_texts
from loadbay.operators.skew import find_hot_keys, lookup_join, ensure_parallelism
from loadbay.runtime import materialize

# Most texts differ early, and those that don't tend to be duplicates, so the digit width grows at each level.
FIRST_DIGIT_BYTES = 192
DIGIT_GROWTH = 16
MAX_DIGIT_BYTES = 4 << 20

_GROUP_KEYS = ["parent", "digit", "ended"]


def without_white_space(text: Column) -> Column:
    return regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_white_space,
    derived: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Group documents whose texts are equal after ``normalize`` and choose one to keep per group.

    Returns ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each row. The row with the most code
    points in its original text is kept, with ties broken by smallest id, nulls last. ``derived`` adds
    columns computed from the normalized text.

    Null, empty and blank texts are treated as equal. Every row counts towards ``group_size``. ``kept``
    is true when ``doc_id`` equals ``keep_id``, so it is also true for repeats of the kept row.
    """
    derived = derived or {}
    texts = ensure_parallelism(select_texts(docs)).withColumn(
        "normal", normalize(col("text"))
    )
    unresolved = texts.select(
        "doc_id",
        length("text").alias("n_chars"),
        lit(0).cast("long").alias("parent"),
        col("normal").cast("binary").alias("rest"),
        *(
            derive(col("normal")).alias(f"derived_{name}")
            for name, derive in derived.items()
        ),
    )
    levels, width = [], FIRST_DIGIT_BYTES
    while not levels or not unresolved.isEmpty():
        levels.append(_split_groups(unresolved, width))
        unresolved = levels[-1].filter("parent IS NOT NULL").select(*unresolved.columns)
        width = min(width * DIGIT_GROWTH, MAX_DIGIT_BYTES)
    return (
        reduce(DataFrame.unionByName, levels)
        .filter("parent IS NULL")
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            expr("doc_id <=> keep_id").alias("kept"),
            *(col(f"derived_{name}").alias(name) for name in derived),
        )
    )


def _split_groups(df: DataFrame, width: int) -> DataFrame:
    """Split groups on the next ``width`` bytes.

    Unresolved rows get a new ``parent``. Resolved rows have ``parent`` and their remaining text set to null.
    """
    keyed = df.withColumns(
        {
            "digit": substring("rest", 1, width),
            "ended": length("rest") <= width,
            "rest": substr("rest", lit(width + 1)),
        }
    )
    precedence = struct(-col("n_chars"), isnull("doc_id"), "doc_id")
    groups = materialize(
        keyed.groupBy(_GROUP_KEYS)
        .agg(count("*").alias("members"), F.min(precedence)["doc_id"].alias("best_id"))
        .filter("members > 1")
        .withColumn("child", when(~col("ended"), monotonically_increasing_id()))
    )
    assigned = lookup_join(
        keyed,
        groups,
        _GROUP_KEYS,
        "left",
        find_hot_keys(groups, _GROUP_KEYS, "members"),
    ).withColumns(
        {
            "parent": col("child"),
            "rest": expr("IF(child IS NULL, NULL, rest)"),
            "keep_id": expr("IF(members IS NULL, doc_id, best_id)"),
            "group_size": coalesce("members", lit(1)),
        }
    )
    return materialize(assigned.select(*df.columns, "keep_id", "group_size"))
