import random
from collections import defaultdict

from loadbay.llm import exact_dedup
from loadbay.llm.exact_dedup import exact_duplicates
from loadbay.llm.reports import exact_duplicate_groups
from tests.llm.support import (
    DOCS_SCHEMA,
    generate_text,
    run_reference_sql,
    with_clashing_columns,
)
from tests.support.compare import to_multiset


def reference_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (doc[2], min(group)[2], len(group), doc[2] == min(group)[2])
        for group in groups.values()
        for doc in group
    ]


def test_sample_groups_match_reference_sql(spark, sample_dir):
    assert to_multiset(exact_duplicate_groups(spark, sample_dir)) == to_multiset(
        run_reference_sql(sample_dir, "exact_duplicate_groups")
    )


def test_texts_that_diverge_or_end_at_any_byte_offset(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "FIRST_DIGIT_BYTES", 1)
    monkeypatch.setattr(exact_dedup, "DIGIT_GROWTH", 2)
    rng = random.Random(2)
    rows = [
        (n, "".join(rng.choices("aéè \0 ", [9, 2, 1, 3, 1, 1], k=rng.randint(0, 12))))
        for n in range(900)
    ]
    assert to_multiset(
        exact_duplicates(spark.createDataFrame(rows, DOCS_SCHEMA))
    ) == to_multiset(reference_dedup(rows))


def test_edge_cases_and_skewed_group(spark, as_on_a_cluster):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "\t\x0b"),
        (4, long_text),
        (5, f"{long_text}\n"),
        (6, f"{long_text}!"),
        (7, "twice"),
        (7, "twice"),
    ]
    rows += [
        (None, "tie"),
        (8, "tie"),
        (None, "alone"),
        (8, "same id"),
        *((n, "hot copy") for n in range(100, 160)),
    ]
    assert to_multiset(
        exact_duplicates(
            with_clashing_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
        )
    ) == to_multiset(reference_dedup(rows))


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []
