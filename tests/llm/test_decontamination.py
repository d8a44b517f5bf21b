import random
from hashlib import sha256

import pytest

from loadbay.llm import phrase_index
from loadbay.llm.decontamination import benchmark_overlap
from loadbay.llm.phrase_index import build_index, find_phrases, read_index
from loadbay.llm.reports import benchmark_contamination
from tests.llm.support import (
    DOCS_SCHEMA,
    reference_overlaps,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import to_multiset, read_dataset_rows

ITEMS = "item_id long, text string"


def test_sample_overlap_matches_brute_force_reference(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_dataset_rows(sample_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_dataset_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_matched, item_ids, contaminated in reference_overlaps(
            docs, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(benchmark_contamination(spark, sample_dir)) == to_multiset(
        expected
    )


def shortest_occurrences(words, phrase, slop):
    for start in (i for i, word in enumerate(words) if word == phrase[0]):
        for end in range(
            start + len(phrase), min(start + len(phrase) + slop, len(words)) + 1
        ):
            remaining = iter(words[start:end])
            if all(word in remaining for word in phrase):
                yield start, end
                break


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_in_stored_index(
    spark, as_on_a_cluster, monkeypatch, tmp_path, slop
):
    monkeypatch.setattr(phrase_index, "SEGMENT_BYTES", 200)
    monkeypatch.setattr(phrase_index, "PHRASES_PER_TASK", 15)
    rng = random.Random(slop)
    docs = {
        n: rng.choices("abcdefg", [9, 6, 4, 3, 2, 1, 0.2], k=rng.randint(0, 40))
        for n in range(60)
    }
    phrases = {str(n): rng.choices("abcdefgh", k=rng.randint(1, 4)) for n in range(40)}
    build_index(
        spark.createDataFrame(
            [(n, " ".join(words)) for n, words in docs.items()], DOCS_SCHEMA
        ),
        str(tmp_path / "index"),
    )
    queries = spark.createDataFrame(
        list(phrases.items()), "query_id string, words array<string>"
    )
    actual = find_phrases(read_index(spark, str(tmp_path / "index")), queries, slop)
    expected = [
        (doc_id, query_id, spans)
        for doc_id, words in docs.items()
        for query_id, phrase in phrases.items()
        if (spans := list(shortest_occurrences(words, phrase, slop)))
    ]
    assert to_multiset(actual.select("doc_id", "query_id", "spans")) == to_multiset(
        expected
    )


def test_edge_cases(spark):
    passage = generate_text(1, 30)
    items = [
        (10, passage),
        (9, passage),
        (9, passage),
        (2, "Short ITEM, é!"),
        (3, None),
        (4, "?!"),
        (None, "la " * 13),
    ]
    docs = [
        (1, None),
        (2, ""),
        (3, "short-item É short_item é"),
        (3, "short-item É short_item é"),
        (None, f"{generate_text(2, 570)} {passage}"),
        (4, f"{generate_text(2, 571)} {passage}"),
        (5, f"{generate_text(3, 80_000)} {passage}".replace(" ", "\n")),
        (6, "la " * 5000),
        (7, "short"),
        (8, "item é"),
    ]
    index = build_index(with_clashing_columns(spark.createDataFrame(docs, DOCS_SCHEMA)))
    actual = benchmark_overlap(
        index, with_clashing_columns(spark.createDataFrame(items, ITEMS))
    )
    assert to_multiset(actual.drop("spans")) == to_multiset(
        reference_overlaps(docs, items)
    )


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], DOCS_SCHEMA)
    items = spark.createDataFrame([(1, "a b")], ITEMS)
    assert benchmark_overlap(build_index(docs.limit(0)), items).collect() == []
    assert to_multiset(
        benchmark_overlap(build_index(docs), items.limit(0))
    ) == to_multiset([(1, 2, 0, [], [], False)])
