"""The documents in this module are synthetic test data, and some are deliberately corrupted."""

import pytest

import corpus_pipeline
from loadbay.llm.corpus import read_table
from tests.llm.support import generate_text, with_clashing_columns, write_corpus
from tests.support.compare import to_multiset

PASSAGE = generate_text(900, 40)
ARTICLE = generate_text(901, 3000)
INJECTED_DOCS = {
    200: generate_text(200).upper().replace(" ", "!! "),
    201: generate_text(1).replace(". ", ".  ", 1),
    202: ARTICLE,
    203: f"{ARTICLE} Ba.",
    204: f"{generate_text(204)} {PASSAGE}",
    205: f"{generate_text(205, 1000)} {PASSAGE}",
    206: None,
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    texts = {n: generate_text(n, 30 + n * n % 3100) for n in range(160)}
    texts |= {n: texts[n].upper().replace(" ", "!! ") for n in range(0, 160, 4)} | {
        1: generate_text(1)
    }
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (n, text, "en", f"source{n % 3}", text and len(text))
            for n, text in (texts | INJECTED_DOCS).items()
        ],
        labels=[(n, int(n % 4 > 0), 0) for n in texts],
        benchmark=[(1, PASSAGE)],
    )


def test_each_stage_removes_only_expected_documents(spark, corpus_dir, tmp_path):
    docs_df = source_df = read_table(spark, corpus_dir, "documents")
    remaining = {row.doc_id: row for row in source_df.collect()}
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [[*range(0, 160, 4), 200, 206], [1], [203], [204]]
    ):
        stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        remaining = {
            doc_id: row
            for doc_id, row in remaining.items()
            if doc_id not in removed_ids
        }
        assert docs_df.schema == source_df.schema
        assert to_multiset(docs_df) == to_multiset(remaining.values()), name
    assert {
        chunk.doc_id for chunk in corpus_pipeline.run(spark, corpus_dir).collect()
    } == set(remaining)


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("quality_classifier", [1, 1, None, 4]),
        ("exact_dedup", [1, None, 2, 4]),
        ("simhash_near_dedup", [1, None, 2, 4]),
        ("benchmark_decontamination", [1, 1, None, 2, 3, 4]),
    ],
)
def test_filter_stages_handle_edge_case_rows(
    spark, as_on_a_cluster, corpus_dir, name, staying
):
    texts = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, generate_text(2)),
        (2, None),
        (3, ""),
        (4, generate_text(3, 20_000)),
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, read_table(spark, corpus_dir, "documents").schema)
    )
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(row[0] for row in filtered_df.collect()) == to_multiset(staying)


@pytest.mark.parametrize("shared_id", [7, None])
@pytest.mark.parametrize(
    ("name", "unwanted"),
    [
        ("quality_classifier", INJECTED_DOCS[200]),
        ("exact_dedup", ARTICLE),
        ("simhash_near_dedup", INJECTED_DOCS[203]),
        ("benchmark_decontamination", INJECTED_DOCS[204]),
    ],
    ids=["junk", "copy", "near copy", "contaminated"],
)
def test_rows_with_same_id_are_filtered_independently(
    spark, corpus_dir, name, unwanted, shared_id
):
    clean_rows = [
        (2, ARTICLE, "en", "source"),
        (shared_id, generate_text(5), "en", "source"),
    ]
    rows = [(shared_id, unwanted, "en", "source"), *clean_rows]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string"
    )
    assert to_multiset(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir)
    ) == to_multiset(clean_rows)


def test_exact_dedup_keeps_only_longest_duplicate_when_ids_repeat(
    spark, as_on_a_cluster, corpus_dir
):
    docs_df = spark.createDataFrame(
        [(1, "a b")] * 60 + [(1, "a  b"), (0, "ab")], "doc_id long, text string"
    )
    assert to_multiset(
        corpus_pipeline.drop_exact_duplicates(spark, docs_df, corpus_dir)
    ) == to_multiset([(1, "a  b")])


def test_packing_stage_handles_edge_case_rows(spark, corpus_dir):
    docs_df = with_clashing_columns(
        spark.createDataFrame(
            [(1, None), (1, None), (None, "")], "doc_id long, text string"
        )
    )
    chunks = corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir).collect()
    assert to_multiset((chunk.doc_id, chunk.length) for chunk in chunks) == to_multiset(
        [(1, 1), (1, 1), (None, 1)]
    )
    assert {chunk.sequence_id for chunk in chunks} == {0, 1, 2}


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
