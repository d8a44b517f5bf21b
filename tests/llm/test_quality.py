"""The spam in these tests is generated by corrupting synthetic text."""

import pytest

from loadbay.llm.corpus import read_table
from loadbay.llm.quality import score_quality, train_text_classifier
from tests.llm.support import DOCS_SCHEMA, generate_text, with_clashing_columns
from tests.support.compare import to_multiset

DOCS_WITH_URL_SCHEMA = f"{DOCS_SCHEMA}, host string, path string"
LABELS_SCHEMA = "doc_id long, quality int"


def generate_spam(seed: int) -> str:
    return generate_text(seed).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def classifier(spark):
    docs_df = spark.createDataFrame(
        [(n, generate_text(n) if n % 2 else generate_spam(n)) for n in range(200)],
        DOCS_SCHEMA,
    )
    labels = [*((n, n % 2) for n in range(200)), (None, 1), (3, None), (5, 1), (999, 0)]
    return train_text_classifier(
        with_clashing_columns(docs_df),
        with_clashing_columns(spark.createDataFrame(labels, LABELS_SCHEMA)),
    )


def test_held_out_accuracy(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    model = train_text_classifier(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_examples=1500
    )
    scored_df = score_quality(docs_df, model, host="source", path="lang").join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    accuracy_by_label = dict(
        scored_df.selectExpr("quality", "int(keep = (quality = 1)) AS right")
        .groupBy("quality")
        .avg("right")
        .collect()
    )
    assert accuracy_by_label[1] > 0.98
    assert accuracy_by_label[0] > 0.75


def test_priors_reflect_site_quality_with_shrinkage_for_sparse_sites(
    spark, as_on_a_cluster, classifier
):
    sites = [(f"good{n}", path, 0.95, 20) for n in range(4) for path in "abc"]
    sites += [(f"farm{n}", path, 0.1, 20) for n in range(2) for path in "abc"]
    sites += [("good0", "forum", 0.2, 40)]
    texts = [
        (
            generate_text(n) if n < clean_fraction * n_docs else generate_spam(n),
            host,
            path,
        )
        for host, path, clean_fraction, n_docs in sites
        for n in range(n_docs)
    ]
    probe_sites = {
        -1: ("good1", "a"),
        -2: ("good1", "new"),
        -3: ("unknown", "a"),
        -4: ("farm0", "new"),
        -5: ("good0", "forum"),
    }
    rows = [
        *((n, *row) for n, row in enumerate(texts)),
        *((n, generate_text(500), *site) for n, site in probe_sites.items()),
    ]
    results = {
        row.doc_id: row
        for row in score_quality(
            spark.createDataFrame(rows, DOCS_WITH_URL_SCHEMA), classifier
        ).collect()
    }

    assert results[-3].path_prior == pytest.approx(
        sum(row.text_score for row in results.values()) / len(results)
    )
    assert (
        results[-1].path_prior
        > results[-2].path_prior
        > results[-3].path_prior
        > 0.5
        > results[-4].path_prior
    )
    assert results[-5].host_prior > 0.8 > 0.35 > results[-5].path_prior
    assert results[-1].score > results[-3].score > results[-4].score
    assert len({results[n].text_score for n in probe_sites}) == 1


def test_site_prior_determines_outcome_for_borderline_text(spark, classifier):
    low_confidence_model = classifier._replace(weights=classifier.weights / 4)
    borderline_text = f"{generate_text(1, 66)} {generate_spam(2)[:400]}"
    rows = [
        (
            n,
            *(
                (generate_text(n), f"good{n % 6}")
                if n % 2
                else (generate_spam(n), f"farm{n % 6}")
            ),
            "/",
        )
        for n in range(240)
    ]
    rows += [(-1, borderline_text, "good1", "/"), (-2, borderline_text, "farm0", "/")]
    scored_df = score_quality(
        spark.createDataFrame(rows, DOCS_WITH_URL_SCHEMA), low_confidence_model
    ).filter("doc_id < 0")
    assert dict(scored_df.select("doc_id", "keep").collect()) == {-1: True, -2: False}


def test_edge_case_rows(spark, classifier):
    rows = [
        (1, None, "a", "b"),
        (2, " ", None, None),
        (None, generate_text(1), None, "b"),
        (4, generate_spam(1) * 2000, "a", None),
    ]
    rows += [(3, generate_text(2), "a", "b")] * 2
    scored_df = score_quality(
        with_clashing_columns(spark.createDataFrame(rows, DOCS_WITH_URL_SCHEMA)),
        classifier,
    )
    assert to_multiset(scored_df.select("doc_id", "keep")) == to_multiset(
        [(1, False), (2, False), (None, True), (4, False), (3, True), (3, True)]
    )
    assert scored_df.filter(
        "score IS NULL OR path_prior IS NULL OR isnan(score)"
    ).isEmpty()


def test_empty_tables(spark, classifier):
    docs_df = spark.createDataFrame(
        [(1, generate_text(1), "a", "b"), (2, generate_spam(1), "a", "c")],
        DOCS_WITH_URL_SCHEMA,
    )
    assert score_quality(docs_df.limit(0), classifier).collect() == []
    untrained_model = train_text_classifier(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert to_multiset(
        score_quality(docs_df, untrained_model).select("score", "keep")
    ) == to_multiset([(0.5, True)] * 2)
