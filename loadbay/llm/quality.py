"""Document quality scoring with hierarchical empirical Bayes.

A classifier produces a likelihood ratio for each text, which is combined with a site-specific prior:
a path's rate of good documents is distributed around its host's rate, and a host's around the global
rate. Prior strengths are estimated from the corpus, so estimates shrink towards the parent level
when a site has few documents or the variance between sites is low.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    tanh,
    xxhash64,
)

from loadbay.llm.corpus import select_and_cast, select_texts
from loadbay.llm.logistic import fit_logistic
from loadbay.llm.text_signals import SIGNALS, compute_text_signals
from loadbay.operators.skew import find_hot_keys, lookup_join, ensure_parallelism
from loadbay.runtime import Batches, map_batches, materialize

# Bounds on each level's prior strength, as an equivalent number of documents.
_STRENGTH_RANGE = (2.0, 1e6)
# Clamp site priors so that a document's own text can always override them.
_PRIOR_RANGE = (0.01, 0.99)
_RIDGE_PENALTY = 1.0
_SITE_KEYS = ["host", "path"]


class TextClassifier(NamedTuple):
    """Logistic regression on standardised text signals, with the training set's log odds of a good label."""

    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    base_log_odds: float

    def evidence(self, signals: np.ndarray) -> np.ndarray:
        """Return the log likelihood ratio of good versus bad for each row."""
        # Avoid a matrix product, whose rounding would depend on the row's position in the batch.
        return (
            _build_design_matrix(signals, self.means, self.scales) * self.weights
        ).sum(axis=1) - self.base_log_odds


def _build_design_matrix(
    signals: np.ndarray, means: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Split z-scores into positive and negative parts, since either extreme can be bad, and add an intercept."""
    z_scores = np.clip((signals - means) / scales, -6, 6)
    return np.hstack(
        [np.maximum(z_scores, 0), np.minimum(z_scores, 0), np.ones((len(signals), 1))]
    )


def train_text_classifier(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = 50_000
) -> TextClassifier:
    """Train on up to ``max_examples`` documents sampled by hash from ``labels_df`` (``doc_id``, ``quality`` 0 or 1).

    Null labels and ids are ignored. Labels and text signals are averaged per id. Unless both classes
    are present, the classifier gives every text a probability of 0.5.
    """
    valid_labels_df = select_and_cast(
        labels_df, doc_id="long", quality="double"
    ).dropna()
    avg_labels_df = valid_labels_df.groupBy("doc_id").agg(
        avg("quality").alias("quality")
    )
    sampled_labels_df = avg_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts_df = ensure_parallelism(select_texts(docs_df)).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    schema = ", ".join(
        ["doc_id long", *(f"{name} double" for name in ("quality", *SIGNALS))]
    )
    features_df = map_batches(texts_df, _featurize_examples, schema).dropna()
    examples = (
        features_df.groupBy("doc_id")
        .avg("quality", *SIGNALS)
        .toArrow()
        .sort_by("doc_id")
    )
    targets, *signal_columns = (column.to_numpy() for column in examples.columns[1:])

    if not 0 < targets.sum() < len(targets):
        return TextClassifier(
            np.zeros(len(SIGNALS)),
            np.ones(len(SIGNALS)),
            np.zeros(2 * len(SIGNALS) + 1),
            0.0,
        )
    signals = np.column_stack(signal_columns)
    means = signals.mean(axis=0)
    scales = np.maximum(signals.std(axis=0), 0.01)
    weights = fit_logistic(
        _build_design_matrix(signals, means, scales),
        targets,
        np.ones(len(targets)),
        _RIDGE_PENALTY,
    )
    return TextClassifier(
        means, scales, weights, float(np.log(targets.sum() / (1 - targets).sum()))
    )


def _compute_signal_matrix(batch: pa.RecordBatch) -> np.ndarray:
    rows = [
        compute_text_signals(text.as_py())
        for text in batch["text"].cast(pa.large_binary())
    ]
    return np.array(rows, float).reshape(-1, len(SIGNALS))


def _featurize_examples(batches: Batches) -> Batches:
    for batch in batches:
        signals = dict(zip(SIGNALS, _compute_signal_matrix(batch).T))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "quality": batch["quality"], **signals}
        )


def _score_text_batches(batches: Batches, classifier: TextClassifier) -> Batches:
    for batch in batches:
        evidence = pa.array(
            classifier.evidence(_compute_signal_matrix(batch)), from_pandas=True
        )
        yield batch.drop_columns("text").append_column("evidence", evidence)


def score_quality(
    docs_df: DataFrame,
    classifier: TextClassifier,
    host: str = "host",
    path: str = "path",
    threshold: float = 0.5,
) -> DataFrame:
    """Score every row of ``docs_df``, using the columns named by ``host`` and ``path`` as the site key.

    Returns ``doc_id``, ``host``, ``path``, the text-only probability of being good (``text_score``), the
    posterior rates ``host_prior`` and ``path_prior``, the final ``score``, and ``keep``
    (``score >= threshold``). Both rates exclude the document itself to avoid counting its text twice.

    A text without words scores 0 and does not affect its site's rates. A null host or path is treated as
    an empty string. Rows with null or duplicate ids are counted and returned like any other.
    """
    texts_df = select_texts(docs_df, **{host: "string", path: "string"}).select(
        "doc_id", "text", host, path
    )
    keyed_df = ensure_parallelism(
        texts_df.toDF("doc_id", "text", *_SITE_KEYS).fillna("")
    )
    evidence_df = map_batches(
        keyed_df,
        partial(_score_text_batches, classifier=classifier),
        "doc_id long, host string, path string, evidence double",
    )
    scored_df = materialize(evidence_df).withColumn(
        "text_score", _sigmoid(col("evidence") + classifier.base_log_odds)
    )
    path_stats_df = materialize(
        scored_df.groupBy(_SITE_KEYS).agg(
            count("*").alias("rows"),
            count("text_score").alias("n"),
            coalesce(F.sum("text_score"), lit(0.0)).alias("good"),
            F.sum(F.pow("text_score", 2)).alias("squares"),
        )
    )
    global_rate, host_strength, path_strength = _estimate_hierarchy(path_stats_df)

    def get_doc_weight(n: Column) -> Column:
        """Return the host-level weight of each of a path's n documents, so that a large path cannot dominate."""
        return (path_strength + 1) / (path_strength + n)

    n, good = col("n"), col("good")
    host_stats_df = path_stats_df.groupBy("host").agg(
        F.sum(get_doc_weight(n) * n).alias("host_n"),
        F.sum(get_doc_weight(n) * good).alias("host_good"),
    )
    site_stats_df = materialize(lookup_join(path_stats_df, host_stats_df, ["host"]))

    other_n = n - isnotnull("text_score").cast("int")
    other_good = good - coalesce("text_score", lit(0.0))
    host_n = col("host_n") - get_doc_weight(n) * n
    host_good = col("host_good") - get_doc_weight(n) * good
    host_prior = (host_good + host_strength * global_rate) / (host_n + host_strength)
    # A less certain host estimate gives more weight to the path's own documents.
    effective_strength = 1 / (1 / path_strength + 1 / (host_n + host_strength))
    path_prior = (other_good + effective_strength * col("host_prior")) / (
        other_n + effective_strength
    )
    clamped_prior = least(
        greatest("path_prior", lit(_PRIOR_RANGE[0])), lit(_PRIOR_RANGE[1])
    )
    score = F.round(
        _sigmoid(col("evidence") + log(clamped_prior / (1 - clamped_prior))), 9
    )
    return (
        lookup_join(
            scored_df,
            site_stats_df,
            _SITE_KEYS,
            hot=find_hot_keys(path_stats_df, _SITE_KEYS, "rows"),
        )
        .withColumn("host_prior", host_prior)
        .withColumn("path_prior", path_prior)
        .select(
            "doc_id",
            *_SITE_KEYS,
            "text_score",
            "host_prior",
            "path_prior",
            score.alias("score"),
        )
        .withColumn("keep", coalesce(col("score") >= threshold, lit(False)))
        .fillna(0.0, ["text_score", "score"])
    )


def _estimate_hierarchy(path_stats_df: DataFrame) -> tuple[float, float, float]:
    """Estimate the global rate and the host and path prior strengths with a nested ANOVA."""
    host_stats_df = (
        path_stats_df.where("n > 0")
        .groupBy("host")
        .agg(
            count("*").alias("paths"),
            *(F.sum(name).alias(name) for name in ("n", "good", "squares")),
            expr("sum(good * good / n)").alias("path_squares"),
            expr("sum(pow(n, 2))").alias("path_pairs"),
        )
    )
    sums = host_stats_df.agg(
        count("*").alias("hosts"),
        *(F.sum(name).alias(name) for name in host_stats_df.columns[1:]),
        expr("sum(good * good / n)").alias("host_squares"),
        expr("sum(pow(n, 2))").alias("host_pairs"),
        expr("sum(path_pairs / n)").alias("typical_paths"),
    ).first()
    if not sums.hosts:
        return 0.5, _STRENGTH_RANGE[1], _STRENGTH_RANGE[1]

    def estimate_variance(sum_squares: float, weight: float) -> float:
        return max(sum_squares, 0.0) / weight if weight > 1e-6 else 0.0

    within_var = estimate_variance(
        sums.squares - sums.path_squares, sums.n - sums.paths
    )
    path_var = estimate_variance(
        sums.path_squares - sums.host_squares - (sums.paths - sums.hosts) * within_var,
        sums.n - sums.typical_paths,
    )
    expected_squares = (sums.hosts - 1) * within_var + (
        sums.typical_paths - sums.path_pairs / sums.n
    ) * path_var
    host_var = estimate_variance(
        sums.host_squares - sums.good**2 / sums.n - expected_squares,
        sums.n - sums.host_pairs / sums.n,
    )

    def estimate_strength(residual_var: float, between_var: float) -> float:
        return (
            float(np.clip(residual_var / between_var, *_STRENGTH_RANGE))
            if between_var > 1e-12
            else _STRENGTH_RANGE[1]
        )

    return (
        sums.good / sums.n,
        estimate_strength(within_var + path_var, host_var),
        estimate_strength(within_var, path_var),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 0.5 + 0.5 * tanh(0.5 * log_odds)
