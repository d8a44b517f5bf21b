"""PII detection with weak supervision, using only column expressions.

Regex, gazetteer and context labelers vote on every candidate span in the corpus. Spark counts each
pattern of kind, votes and traits; there are fewer than 30,000 such patterns regardless of corpus
size. From those counts, expectation-maximization estimates each labeler's accuracy for each PII
type, and a logistic span classifier is trained on the resulting soft labels.
"""

from math import log
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    concat,
    create_map,
    inline,
    lit,
    transform,
    zip_with,
)

from loadbay.llm.corpus import select_texts
from loadbay.llm.label_model import estimate_accuracies, posterior_probability
from loadbay.llm.logistic import fit_logistic
from loadbay.llm.pii_labelers import (
    PII_TYPES,
    LABELERS,
    CANDIDATE_FEATURES,
    find_candidates,
)
from loadbay.llm.spans import drop_nested_spans, make_span
from loadbay.operators.skew import ensure_parallelism
from loadbay.runtime import materialize

_RIDGE_PENALTY = 0.05


class SpanClassifier(NamedTuple):
    """Estimated labeler ``accuracies`` and model ``weights`` (intercept, votes, traits) for each PII type."""

    accuracies: dict[str, dict[str, float]]
    weights: dict[str, list[float]]

    def log_odds(self, candidate: Column) -> Column:
        weights = create_map(
            *(lit(part) for entry in self.weights.items() for part in entry)
        )[candidate["kind"]]
        features = concat(lit([1]), candidate["votes"], candidate["traits"])
        terms = zip_with(features, weights, lambda feature, weight: feature * weight)
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def propose_spans(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``candidates`` with labeler votes for each row. This is the only pass over the text."""
    texts = ensure_parallelism(select_texts(docs))
    return materialize(
        texts.select("doc_id", find_candidates(col("text")).alias("candidates"))
    )


def train_span_classifier(proposals: DataFrame) -> SpanClassifier:
    """Train a classifier on all candidates from :func:`propose_spans`, without manual labels."""
    patterns = sorted(
        proposals.select(inline("candidates"))
        .groupBy("kind", "votes", "traits")
        .count()
        .collect()
    )
    counts = np.array([row["count"] for row in patterns], float)
    kind_masks = np.array(
        [[row.kind == kind for row in patterns] for kind in PII_TYPES], float
    )
    features = np.array([[1, *row.votes, *row.traits] for row in patterns]).reshape(
        -1, 1 + len(LABELERS) + len(CANDIDATE_FEATURES)
    )
    votes = features[:, 1 : 1 + len(LABELERS)]

    accuracies = [estimate_accuracies(votes, counts * mask) for mask in kind_masks]
    soft_labels = sum(
        mask * posterior_probability(votes, kind_accuracies)
        for mask, kind_accuracies in zip(kind_masks, accuracies)
    )
    # Partial pooling: each PII type uses shared weights plus its own delta, so rare types benefit from the others' data.
    design_matrix = np.hstack(
        [features, *(features * mask[:, None] for mask in kind_masks)]
    )
    shared_weights, *deltas = np.split(
        fit_logistic(design_matrix, soft_labels, counts, _RIDGE_PENALTY),
        1 + len(PII_TYPES),
    )
    return SpanClassifier(
        {
            kind: dict(zip(LABELERS, kind_accuracies.tolist()))
            for kind, kind_accuracies in zip(PII_TYPES, accuracies)
        },
        {
            kind: (shared_weights + delta).tolist()
            for kind, delta in zip(PII_TYPES, deltas)
        },
    )


def detect_pii(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    min_probability: float = 0.7,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (``start``, ``end``, ``kind``, ``base``), sorted by start, then kind.

    Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are
    ``base`` spans and are always kept. Any other candidate is kept if the classifier (trained on ``docs``
    by default) scores it at least ``min_probability`` and it is not nested in another span.

    Empty text yields no spans. Every row is returned and used in training, even if its id is null or duplicated.
    """
    proposals = propose_spans(docs)
    classifier = classifier or train_span_classifier(proposals)
    threshold = log(min_probability / (1 - min_probability))
    accepted = F.filter(
        "candidates",
        lambda candidate: candidate["base"]
        | (classifier.log_odds(candidate) >= threshold),
    )
    kinds = lit(list(PII_TYPES))
    spans = transform(
        accepted,
        lambda candidate: make_span(
            candidate,
            candidate["kind"],
            array_position(kinds, candidate["kind"]),
            candidate["base"],
        ),
    )
    return proposals.select("doc_id", drop_nested_spans(spans).alias("spans"))
