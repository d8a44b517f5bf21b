import json

import pytest
from pyspark.sql.functions import lit, unix_seconds

from loadbay.errors import LoadRejectedError
from loadbay.operators.products import Shop
from loadbay.operators.responses import validate_requests
from loadbay.plans.keywords.workload import rebalance_slices, requeue_searches
from loadbay.plans.products import slices
from loadbay.plans.products.features import recover_features
from loadbay.plans.products.ingest import ingest_products
from loadbay.plans.products.price_history import merge_price_history
from loadbay.plans.products.slices import ingest_slices
from loadbay.plans.products.upsert import upsert_products
from loadbay.schemas import PRODUCT_SCHEMA
from loadbay.sources.tables import (
    create_or_replace_table,
    partitions,
    quarantine_table_name,
    replace_partitions,
)
from tests.support.compare import to_multiset, fetch_sql_rows
from tests.support.products import (
    create_dataset_df,
    item,
    create_keywords_df,
    make_search_result,
    create_results_df,
)

ITEM_WITHOUT_IMAGE = item("X", l_image=None)


@pytest.fixture
def target(spark, table):
    existing_df = spark.sql(
        "SELECT explode(array('old', 'A', 'A', NULL)) AS product_no"
    )
    create_or_replace_table(existing_df, table, PRODUCT_SCHEMA)
    return table


def codes(spark, table):
    return sorted((row.product_no for row in spark.table(table).collect()), key=str)


def test_first_invalid_item_rejects_entire_response(spark):
    results_df = create_results_df(
        spark,
        good=[item("A"), item(None, title=None, l_image={"url": None})],
        null=[item("A"), None, ITEM_WITHOUT_IMAGE],
        bare=[ITEM_WITHOUT_IMAGE, None],
    )
    validated_df = validate_requests(
        create_keywords_df(spark, "good", "null", "bare", "GOOD", None), results_df
    )
    assert to_multiset(
        validated_df.select(
            "keywords", "n_items", "first_bad_pos", "reject_reason", "n_products"
        )
    ) == to_multiset(
        [
            ("good", 2, None, None, 2),
            ("null", 3, 2, "null_item", 0),
            ("bare", 2, 1, "missing_image", 0),
            ("GOOD", 0, None, None, 0),
            (None, 0, None, None, 0),
        ]
    )


def test_ingestion_replaces_the_table_and_records_rejections(spark, target):
    results_df = create_results_df(
        spark, a=[item("A", "5", features=["x", "it's"])], bad=[item("B"), None]
    )
    create_keywords_df(spark, "a", "a", "bad", "skipped").createOrReplaceTempView(
        "keyword_rows"
    )
    for _ in range(2):
        ingest_products(
            spark,
            "SELECT * FROM keyword_rows WHERE request_id < 3",
            results_df,
            target,
            Shop(nation="de"),
        )
        first, second = spark.table(target).collect()
        assert first == second and len(first) == 18
        assert (first.name, first.features, first.price.amount) == (
            "title A",
            "['x', \"it's\"]",
            "5",
        )
        assert (first.nation, first.host_code) == ("de", "aaa")
        assert to_multiset(spark.table(quarantine_table_name(target))) == to_multiset(
            [(2, "bad", "All", 0, 2, "null_item")]
        )


def test_ingesting_empty_slice_empties_table(spark, target):
    ingest_products(
        spark,
        create_keywords_df(spark, "a"),
        create_results_df(spark, a=[item("A")]),
        target,
        slice_index=9,
    )
    assert spark.table(target).isEmpty()


def test_failed_ingestion_preserves_existing_rows(spark, target):
    keywords_df = create_keywords_df(spark, "a")
    results_df = create_results_df(spark, a=[item("A")])
    with pytest.raises(LoadRejectedError, match="unknown column colour"):
        ingest_products(
            spark,
            keywords_df,
            results_df.withColumn("item", results_df.item.withField("colour", lit(1))),
            target,
        )
    with pytest.raises(LoadRejectedError, match="does not exist"):
        ingest_products(spark, keywords_df, results_df, f"{target}_absent")
    assert codes(spark, target) == ["A", "A", None, "old"]


def test_upsert_is_idempotent(spark, target):
    source_dfs = create_keywords_df(spark, "a"), create_results_df(
        spark, a=[item("A", "1"), item("A", "2"), item("B")]
    )
    assert dict(upsert_products(spark, *source_dfs, target).collect()) == {
        "A": "updated",
        "B": "inserted",
    }
    assert codes(spark, target) == ["A", "B", None, "old"]
    merged_rows = to_multiset(spark.table(target))
    upsert_products(spark, *source_dfs, target)
    assert to_multiset(spark.table(target)) == merged_rows


def test_interrupted_run_resumes_and_single_slice_can_be_reprocessed(spark, table):
    keywords_df = create_keywords_df(
        spark, "a", "b", "c", "none", slices=[0, 1, None, 2]
    )

    def make_results(version):
        return create_results_df(
            spark, **{phrase: [item(f"{phrase}{version}")] for phrase in "abc"}
        )

    def interrupt(slice_index):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        ingest_slices(spark, keywords_df, make_results(1), table, on_finished=interrupt)
    assert (partitions(spark, table), codes(spark, table)) == ({0}, ["a1"])
    assert ingest_slices(spark, keywords_df, make_results(2), table) == [1, 2, None]
    assert ingest_slices(spark, keywords_df, make_results(3), table) == []
    ingest_slices(spark, keywords_df, make_results(4), table, redo=[1])
    assert codes(spark, table) == ["a1", "b4", "c2"]


def test_slices_exceeding_per_pass_limit_run_in_additional_passes(
    spark, table, monkeypatch
):
    slice_batches = []

    def spy_replace_partitions(df, target, column, slice_batch, on_finished):
        slice_batches.append(slice_batch)
        replace_partitions(df, target, column, slice_batch, on_finished)

    monkeypatch.setattr(slices, "replace_partitions", spy_replace_partitions)
    monkeypatch.setattr(slices, "SLICES_PER_PASS", 2)
    results_df = create_results_df(
        spark, **{phrase: [item(phrase)] for phrase in "abcde"}
    )
    ingest_slices(
        spark,
        create_keywords_df(spark, *"abcde", slices=[0, 1, 2, 3, None]),
        results_df,
        table,
        passes=1,
    )
    assert slice_batches == [[0, 1], [2, 3], [None]]
    assert codes(spark, table) == list("abcde")


def test_late_arriving_price_splits_validity_period_and_reload_is_idempotent(
    spark, table
):
    def load_prices(*observations):
        rows = [
            make_search_result("a", minutes, item(asin, amount), minutes)
            for asin, amount, minutes in observations
        ]
        merge_price_history(create_dataset_df(spark, "search_results", rows), table)
        minutes = [unix_seconds(name) / 60 % 60 for name in ("valid_from", "valid_to")]
        return to_multiset(spark.table(table).select("asin", *minutes, "cents"))

    assert load_prices(("A", "5", 0), ("A", "05", 20), ("B", "1", 1)) == to_multiset(
        [("A", 0, None, 5), ("B", 1, None, 1)]
    )
    for _ in range(2):
        assert load_prices(("A", "7", 10)) == to_multiset(
            [("A", 0, 10, 5), ("A", 10, 20, 7), ("A", 20, None, 5), ("B", 1, None, 1)]
        )
        assert spark.table(f"{table}_sightings").count() == 4


def test_due_searches_are_queued_once(spark, tmp_path):
    two_weeks_in_minutes = 14 * 24 * 60
    rows = [
        make_search_result("stale", 1, item("A")),
        make_search_result("just fresh", 1, item("A"), 1),
    ]
    rows.append(make_search_result("bad", 1, None, two_weeks_in_minutes + 1))
    keywords_df = create_keywords_df(
        spark, "stale", "stale", "just fresh", "bad", "new", slices=[None, 1, 2, 3, 4]
    )
    for _ in range(2):
        due_df = requeue_searches(
            keywords_df,
            create_dataset_df(spark, "search_results", rows),
            f"{tmp_path}/inbox",
        )
    reasons = dict(due_df.select("keywords", "reason").collect())
    assert reasons == {"stale": "stale", "bad": "rejected", "new": "unanswered"}
    payloads = sorted(
        row.payload for row in spark.read.parquet(f"{tmp_path}/inbox").collect()
    )
    assert [json.loads(payload) for payload in payloads] == [
        {"keywords": phrase, "search_index": "All", "index": index}
        for phrase, index in (("bad", 3), ("new", 4), ("stale", None))
    ]


def test_malformed_feature_strings_are_quarantined(spark, table):
    stored_rows = [
        {"product_no": product_no, "features": text}
        for product_no, text in (("A", "[u'x']"), ("B", "['cu"), ("C", None))
    ]
    recover_features(create_dataset_df(spark, "stored_products", stored_rows), table)
    assert to_multiset(spark.table(table)) == to_multiset([("A", 1, "x")])
    assert codes(spark, quarantine_table_name(table)) == ["B"]


def test_slice_weight_exceeds_average_by_at_most_its_smallest_search_weight(
    spark, data_dir
):
    weights_sql = """SELECT keywords, search_index, count(DISTINCT request_id) + count(pos)
                 FROM search_keywords LEFT JOIN search_results USING (keywords, search_index)
                 WHERE keywords IS NOT NULL AND search_index IS NOT NULL GROUP BY 1, 2"""
    rows = rebalance_slices(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        fetch_sql_rows(data_dir, weights_sql)
    )
    for new_slice in {row.new_slice for row in rows}:
        slice_weights = [row.weight for row in rows if row.new_slice == new_slice]
        assert 0 <= new_slice < 8 and 8 * (
            sum(slice_weights) - min(slice_weights)
        ) <= sum(row.weight for row in rows)
