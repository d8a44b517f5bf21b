import random
import zlib
from collections import Counter
from math import log2, log10

import numpy as np
import pytest

from loadbay.llm import context_model, lm_scoring
from loadbay.llm.context_mixing import ORDER, Mixer
from loadbay.llm.context_model import train_context_model
from loadbay.llm.lm_scoring import filter_frequent_rows, score_documents
from loadbay.llm.reports import language_model_scores
from tests.llm.support import (
    DOCS_SCHEMA,
    whitespace_tokens,
    ascii_lower,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import to_multiset, read_dataset_rows

# Entropy in bits of 2,000 synthetic words (one to four syllables out of twelve): a lower bound for any model.
ENTROPY = 2000 * (2 + 2.5 * log2(12))


def train_baseline_scorer(training_texts):
    """Return a function mapping a text to its total, known and training token counts and add-one smoothed score."""
    counts = Counter(
        token for text in training_texts for token in [*whitespace_tokens(text), None]
    )
    total = counts.total()

    def score(text):
        token_counts = [counts[token] for token in [*whitespace_tokens(text), None]]
        log_prob = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in token_counts
        )
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            pytest.approx(log_prob, rel=1e-9),
        )

    return score


def events_of(text):
    padded = b"\xfe" * ORDER + ascii_lower(text).encode() + b"\xff"
    return Counter(
        int.from_bytes(padded[i : i + ORDER + 1], "little")
        for i in range(len(padded) - ORDER)
    )


def event_bit_costs(model, events):
    event_counts = model.events.sparkSession.createDataFrame(
        list(events.items()), "event long, n long"
    )
    return {row.event: row.bits for row in model.price(event_counts).collect()}


def text_bit_costs(model, *texts):
    """Return each text's cost in bits, summed over its bytes."""
    bit_costs = event_bit_costs(model, sum(map(events_of, texts), Counter()))
    return [
        sum(bit_costs[event] * n for event, n in events_of(text).items())
        for text in texts
    ]


@pytest.fixture(scope="module")
def training(spark):
    return spark.createDataFrame(
        [(n, generate_text(n)) for n in range(300)], DOCS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return train_context_model(training)


def test_sample_scores(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_dataset_rows(sample_dir, "documents")
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    baseline_scorer = train_baseline_scorer(
        text for doc_id, text in texts.items() if doc_id not in held_out
    )
    rows = language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert all(
        row[1:6] == (row.doc_id in held_out, *baseline_scorer(texts[row.doc_id]))
        for row in rows
    )

    byte_counts = Counter(
        "".join(ascii_lower(texts[doc_id]) for doc_id in held_out).encode()
    )
    byte_entropy = -sum(
        count * log2(count / byte_counts.total()) for count in byte_counts.values()
    )
    assert sum(row.bits for row in rows if row.held_out) < 0.65 * byte_entropy


def test_next_byte_probabilities_sum_to_one(model):
    for context in (b"bake", b"\x00zq\xf0"):
        events = Counter(
            int.from_bytes(context + bytes([byte]), "little") for byte in range(256)
        )
        assert sum(
            2**-bits for bits in event_bit_costs(model, events).values()
        ) == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("common_events", [1, 2000, lm_scoring.MAX_COMMON_EVENTS])
def test_text_cost_is_sum_of_byte_costs_regardless_of_adjacent_rows(
    spark, training, model, monkeypatch, common_events
):
    monkeypatch.setattr(lm_scoring, "MAX_COMMON_EVENTS", common_events)
    texts = ["before", "", "BAKEli é", None, generate_text(1000, 2000), "after"]
    scores = score_documents(
        spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA).coalesce(1), training
    )
    assert [row.bits for row in sorted(scores.collect())] == pytest.approx(
        text_bit_costs(model, *texts), rel=1e-5
    )


def test_training_lowers_unseen_text_cost_and_scrambled_text_costs_more(model):
    unseen = generate_text(1000, 2000)
    scrambled = "".join(random.Random(1).sample(unseen, len(unseen)))
    unseen_bits, scrambled_bits = text_bit_costs(model, unseen, scrambled)
    assert ENTROPY < unseen_bits < 1.1 * ENTROPY
    assert (
        unseen_bits
        < text_bit_costs(model._replace(parameters=Mixer().parameters), unseen)[0]
    )
    assert scrambled_bits > 2 * unseen_bits


def test_model_counts_all_events_and_does_not_depend_on_partitioning(training, model):
    retrained = train_context_model(training.repartition(7))
    expected = sum((events_of(row.text) for row in training.collect()), Counter())
    assert dict(retrained.events.collect()) == dict(model.events.collect()) == expected
    assert np.array_equal(retrained.parameters, model.parameters)


def test_sharding_preserves_prediction_quality(training, as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(context_model, "EVENTS_PER_SHARD", 1000)
    sharded = train_context_model(training)
    assert sharded.n_shards > 3
    assert (
        ENTROPY < text_bit_costs(sharded, generate_text(1000, 2000))[0] < 1.1 * ENTROPY
    )


def test_bit_costs_do_not_depend_on_block_size(model, monkeypatch):
    def score_training_events():
        return [row.bits for row in sorted(model.price(model.events).collect())]

    expected = score_training_events()
    monkeypatch.setattr(context_model, "PRICES_PER_TASK", 1000)
    assert score_training_events() == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize(
    ("limit", "expected"),
    [(1, []), (2, [100]), (115, [100, 7, 7]), (116, [100, 7, 7, 1])],
)
def test_keeps_rows_above_frequency_threshold(spark, limit, expected):
    counts = spark.createDataFrame([(1,), (7,), (100,), (7,)], "n long")
    assert to_multiset(
        row.n for row in filter_frequent_rows(counts, limit).collect()
    ) == to_multiset(expected)


def test_edge_cases_with_rare_word_join(spark, as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(lm_scoring, "MAX_COMMON_WORDS", 200)
    monkeypatch.setattr(lm_scoring, "MAX_COMMON_EVENTS", 200)
    rows = [
        (1, None),
        (2, ""),
        (3, "</s> A a a"),
        (3, "</s> A a a"),
        (None, generate_text(1, 50_000)),
        (4, "w" * 9000),
    ]
    unseen = [(5, f"{generate_text(2)} unheard of")]
    docs, training = (
        with_clashing_columns(spark.createDataFrame(data, DOCS_SCHEMA))
        for data in (rows + unseen, rows)
    )
    actual = score_documents(docs, training).collect()
    baseline_scorer = train_baseline_scorer(text for _, text in rows)
    texts = dict(rows + unseen)
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows + unseen
    )
    assert all(
        row[1:5] == baseline_scorer(texts[row.doc_id]) and -np.inf < row.score < 0
        for row in actual
    )


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], DOCS_SCHEMA)
    assert score_documents(docs.limit(0), docs).collect() == []
    (row,) = score_documents(docs, docs.limit(0)).collect()
    assert (
        row.n_tokens,
        row.n_known,
        row.train_tokens,
        row.base_score,
        row.bits_per_byte,
    ) == (3, 0, 0, 0, 8)
