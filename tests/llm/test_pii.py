"""All names, addresses and numbers in this module are synthetic test data."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from loadbay.llm.label_model import estimate_accuracies, posterior_probability
from loadbay.llm.pii import detect_pii, propose_spans, train_span_classifier
from loadbay.llm.reports import document_personal_data
from tests.llm.support import DOCS_SCHEMA, with_clashing_columns
from tests.support.compare import to_multiset, read_dataset_rows


def digits(value):
    return [int(char) for char in value if char in "0123456789"]


def passes_luhn_check(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits(value)))
        )
        % 10
        == 0
    )


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(digits(value)) <= 19 and passes_luhn_check(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(digits(value)) <= 15,
    ),
}


def expected_base_spans(text):
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(BASE_DETECTORS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def collect_base_spans(df):
    return to_multiset(
        (row.doc_id, [(s.kind, s.start, s.end) for s in row.spans if s.base])
        for row in df.collect()
    )


def test_sample_base_spans_match_regex_scan_and_clean_texts_have_no_spans(
    spark, sample_dir
):
    results_by_id = {
        row.doc_id: row for row in document_personal_data(spark, sample_dir).collect()
    }
    for row in read_dataset_rows(sample_dir, "documents"):
        spans, result = expected_base_spans(row["text"]), results_by_id.pop(
            row["doc_id"]
        )
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert list(result[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in BASE_DETECTORS
        ]
        assert (
            result.base_sha256
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(result.spans.split(","))
        assert spans or not result.spans
    assert not results_by_id


def test_fuzzed_and_edge_case_rows(spark):
    rng = random.Random(4)
    fragments = [
        *"..@@+- _é🙂a(",
        "b.c",
        "1.",
        "255.",
        "256",
        "007.",
        "+49 ",
        "4111 1111 1111 1111",
        "12345",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=60))) for n in range(600)]
    rows += [
        (600, None),
        (601, ""),
        (None, "a@b.c_d@e.f"),
        (602, "é 10.0.0.1 " * 3000),
        (603, "a@b.de"),
        (603, "a@b.de"),
    ]
    result_df = detect_pii(
        with_clashing_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    )
    assert collect_base_spans(result_df) == to_multiset(
        (doc_id, expected_base_spans(text)) for doc_id, text in rows
    )


def test_long_repetitive_inputs_do_not_overflow_or_hang(spark):
    texts = [
        "7" * 200_000,
        "a" * 200_000 + " @ at]",
        "1-" * 100_000,
        "x@y" + ".z" * 100_000,
        "A" + "b" * 200_000,
    ]
    actual = collect_base_spans(
        detect_pii(spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA))
    )
    assert actual == to_multiset(
        [(0, []), (1, []), (2, []), (3, [("email", 0, 200_003)]), (4, [])]
    )


def test_classifier_detects_pii_in_unseen_texts_without_false_positives(spark):
    def build_cases(n):
        return {
            f"Please call ({200 + n}) 555-01{n:02}.": [
                ("phone", f"({200 + n}) 555-01{n:02}")
            ],
            f"Order {100 + n}-555-01{n:02} has shipped.": [],
            f"Pay with card 4111 1111 1111 1112 on day {n}.": [
                ("card", "4111 1111 1111 1112")
            ],
            f"On day {n} it counted 4111111111111112 stars.": [],
            f"My SSN is {101 + n}-45-6789.": [("ssn", f"{101 + n}-45-6789")],
            f"See part {900 + n}-45-6789.": [],
            f"Write to user{n} [at] example [dot] org today": [
                ("email", f"user{n} [at] example [dot] org")
            ],
            f"Case {n}, IBAN: GB82 WEST 1234 5698 7654 32": [
                ("iban", "GB82 WEST 1234 5698 7654 32")
            ],
            f"On day {n} we met Dr. Maria Exampleton there.": [
                ("name", "Maria Exampleton")
            ],
            f"On day {n} we saw Lake Superior there.": [],
            f"They live at {n + 1} Example Street now.": [
                ("address", f"{n + 1} Example Street")
            ],
            f"It runs version 1.2.{300 + n}.4 and build a{n}1234567890123456f.": [],
        }

    train_df = spark.createDataFrame(
        [(n, text) for n in range(30) for text in build_cases(n)], DOCS_SCHEMA
    )
    texts = list(build_cases(77))
    result_df = detect_pii(
        spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA),
        train_span_classifier(propose_spans(train_df)),
    )
    actual = {
        texts[n]: [(span.kind, texts[n][span.start : span.end]) for span in doc_spans]
        for n, doc_spans in result_df.collect()
    }
    assert actual == build_cases(77)


def test_detects_full_name_at_any_offset_in_capitalized_word_sequence(spark):
    cases = {
        "Contact John Smith": ["John Smith"],
        "🙂 Yesterday María García came.": ["María García"],
        "We met Mary Jane Watson there.": ["Mary Jane Watson"],
        "Ask Dr Maria Exampleton now.": ["Maria Exampleton"],
        "We saw Great Lake Superior there.": [],
        "Big Lake " * 2000 + "Road John Smith": ["John Smith"],
    }
    texts = list(cases)
    result_df = detect_pii(spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA))
    assert {
        texts[n]: [texts[n][span.start : span.end] for span in doc_spans]
        for n, doc_spans in result_df.collect()
    } == cases


def test_label_model_estimates_accuracies_without_labels_and_beats_majority_vote():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.6, 0.6, 0.6])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(
        rng.random((20_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 5)) < 0.8)
    estimated = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(accuracies, abs=0.03)
    is_positive = true_labels[:, 0] > 0
    assert (
        np.mean((posterior_probability(votes, estimated) > 0.5) == is_positive)
        > np.mean((votes.sum(axis=1) > 0) == is_positive) + 0.05
    )


def test_empty_table(spark):
    assert detect_pii(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []
