import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadbay.llm.__main__ import main
from tests.llm.support import write_corpus
from tests.support.compare import to_multiset


@pytest.fixture
def stored(tmp_path_factory):
    def write_parquet(**columns):
        path = f"{tmp_path_factory.mktemp('input')}/table.parquet"
        pq.write_table(pa.table(columns), path)
        return path

    return write_parquet


def run(command, **options):
    main([command, *(f"--{name}={value}" for name, value in options.items())])
    return str(options["output"])


def test_report_is_written_as_parquet(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, documents=[(1, "a b"), (2, "ab")])
    main(
        ["exact-duplicate-groups", "--data", corpus_dir, "--output", f"{tmp_path}/out"]
    )
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/out").select("doc_id", "kept")
    ) == to_multiset([(1, True), (2, False)])


def test_rescan_appends_only_new_content_to_ledger(spark, tmp_path, stored):
    # Dummy password, not a real credential.
    secret = "password=abcdef"
    ledger = f"{tmp_path}/ledger"
    initial_path = stored(path=["a"], commit=[1], text=[secret])
    updated_path = stored(
        path=["a", "a", "b"], commit=[1, 2, 2], text=[secret, "gone", secret]
    )
    run(
        "scan-history",
        versions=initial_path,
        keys="path,commit",
        ledger=ledger,
        output=tmp_path / "first",
    )
    output = run(
        "scan-history",
        versions=updated_path,
        keys="path,commit",
        ledger=ledger,
        output=tmp_path / "later",
    )
    counts = spark.read.parquet(output).selectExpr("path", "commit", "size(spans)")
    assert to_multiset(counts) == to_multiset([("a", 1, 1), ("a", 2, 0), ("b", 2, 1)])
    assert spark.read.parquet(ledger).count() == 2


def test_urls_are_classified_by_stored_rules(spark, tmp_path, stored):
    pages = stored(
        page_id=[1, 2],
        url=["https://www.example.org/docs/a", "https://example.com/docs/a"],
    )
    rules = stored(verdict=["allow"], host=["example.org"], path=["/docs/"])
    output = run(
        "judge-urls", pages=pages, rules=rules, default="block", output=tmp_path / "out"
    )
    assert to_multiset(
        spark.read.parquet(output).select("page_id", "verdict")
    ) == to_multiset([(1, "allow"), (2, "block")])


def test_stored_index_is_reusable_across_searches(spark, tmp_path, stored):
    documents = stored(doc_id=[1, 2, 3], text=["A red fox.", "red old fox", "fox red"])
    index = run("build-index", documents=documents, output=tmp_path / "index")
    phrases = stored(
        query_id=["fox", "fox", "blank", "null"],
        text=["Red fox", "red, fox", " ", None],
    )
    for slop, expected in enumerate([[("fox", 1)], [("fox", 1), ("fox", 2)]]):
        output = run(
            "find-phrases",
            index=index,
            phrases=phrases,
            slop=slop,
            output=tmp_path / str(slop),
        )
        assert to_multiset(
            spark.read.parquet(output).select("query_id", "doc_id")
        ) == to_multiset(expected)
