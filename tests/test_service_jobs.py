"""Tests for jobs that use remote services. The transports, clients and token are test fakes."""

import json
import uuid
from datetime import timedelta
from pathlib import Path

import pytest

from loadbay.operators.fetch import Connection
from loadbay.plans.images.download import WebClient, download_pictures
from loadbay.plans.keywords.workload import requeue_searches
from loadbay.plans.products.fetch import service_connection
from loadbay.plans.products.widen import rejected_fields_table_name, evolve_table_schema
from loadbay.schemas import BRANDED_RESULTS_SCHEMA, PRODUCT_SCHEMA
from loadbay.sources.datasets import read_inbox
from loadbay.sources.tables import (
    create_or_replace_table,
    quarantine_table_name,
    table_history,
)
from loadbay.streaming import answers
from loadbay.streaming.answers import answer_queue, searches_table_name
from tests.support.awkward import START
from tests.support.compare import to_multiset
from tests.support.products import (
    create_dataset_df,
    item,
    create_keywords_df,
    create_results_df,
)


def record_call(folder, name):
    Path(folder).mkdir(exist_ok=True)
    Path(folder, f"{name}.{uuid.uuid4().hex}").touch()


def read_recorded_calls(folder):
    return sorted(path.stem for path in folder.iterdir())


def noting_transport(settings, query):
    record_call(settings["calls"], query["keywords"])
    if query["keywords"] == "refused":
        raise ConnectionError("status 403")
    return {"total_pages": 1, "items": [item("new", brand="Acme")], "replied_at": START}


def test_requeued_search_is_fetched_once_across_restart_and_results_are_stored(
    spark, tmp_path, table, monkeypatch
):
    create_or_replace_table(
        create_results_df(spark, known=[item("old")], refused=[None]),
        table,
        BRANDED_RESULTS_SCHEMA,
    )
    keywords_df = create_keywords_df(spark, "known", "unanswered", "refused")
    inbox = str(tmp_path / "inbox")
    connection = service_connection(
        {"calls": str(tmp_path / "calls")}, 1_000, 2, noting_transport
    )

    def run_stream(**options):
        answer_queue(
            read_inbox(spark, inbox, "keyword_queue"),
            connection,
            table,
            f"{tmp_path}/checkpoint",
            **options,
        )

    def enqueue_search(message_id):
        payload = json.dumps({"keywords": "unanswered", "search_index": "All"})
        messages_df = create_dataset_df(
            spark, "keyword_queue", [(message_id, START, payload), (0, START, "{")]
        )
        messages_df.write.mode("append").parquet(inbox)

    requeue_searches(keywords_df, spark.table(table), inbox)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(answers, "append_batch", lambda *_: 1 / 0)
        run_stream()
    enqueue_search(1)
    run_stream()
    assert read_recorded_calls(tmp_path / "calls") == ["refused", "unanswered"]
    expected = to_multiset(
        [("known", "old", None), ("refused", None, None), ("unanswered", "new", "Acme")]
    )
    assert (
        to_multiset(spark.table(table).select("keywords", "item.asin", "item.brand"))
        == expected
    )
    assert dict(
        spark.table(searches_table_name(table)).select("keywords", "error").collect()
    ) == {
        "unanswered": None,
        "refused": "ConnectionError: status 403",
    }
    assert to_multiset(
        spark.table(quarantine_table_name(table)).select("message_id", "reject_reason")
    ) == to_multiset([(0, "not_object")])
    still_due_df = requeue_searches(
        keywords_df, spark.table(table), str(tmp_path / "other inbox")
    )
    assert [row.keywords for row in still_due_df.collect()] == ["refused"]

    enqueue_search(2)
    run_stream(ask_again_after=timedelta(0))
    assert read_recorded_calls(tmp_path / "calls") == [
        "refused",
        "unanswered",
        "unanswered",
    ]
    assert (
        to_multiset(spark.table(table).select("keywords", "item.asin", "item.brand"))
        == expected
    )


class RecordingHost:
    def __init__(self, settings):
        self.calls = settings["calls"]

    def get(self, url):
        record_call(self.calls, url)
        return {"a": b"same", "b": b"same", "blank": b"", "gone": None}[url]


def test_images_are_saved_once_and_errors_are_isolated_per_url(spark, tmp_path, table):
    rows = [
        ("a", "P1"),
        ("a", "P1"),
        ("a", "P2"),
        ("b", None),
        ("blank", "P3"),
        ("gone", "P4"),
        ("bad", "P5"),
        ("", "P6"),
    ]
    products_df = spark.createDataFrame(
        [*rows, (None, "P7")], "main_image string, product_no string"
    )
    for _ in range(2):
        download_pictures(
            spark,
            products_df,
            Connection(RecordingHost, {"calls": f"{tmp_path}/calls"}),
            f"{tmp_path}/images",
            table,
        )
    assert to_multiset(spark.table(table).drop("filename")) == to_multiset(
        [
            ("a", 2, "saved", 4, None),
            ("b", 0, "saved", 4, None),
            ("blank", 1, "empty", None, None),
            ("gone", 1, "not_found", None, None),
            ("bad", 1, "error", None, "KeyError: 'bad'"),
        ]
    )
    saved_paths = {
        tmp_path / "images" / row.filename
        for row in spark.table(table).collect()
        if row.filename
    }
    assert {
        path: path.read_bytes() for path in tmp_path.glob("images/*/*")
    } == dict.fromkeys(saved_paths, b"same")
    assert read_recorded_calls(tmp_path / "calls") == [
        "a",
        "b",
        "bad",
        "bad",
        "blank",
        "blank",
        "gone",
        "gone",
    ]


def test_http_client_rejects_file_urls():
    with pytest.raises(ValueError):
        WebClient({}).get("file:///some/file")


def test_schema_evolution_adds_valid_fields_and_records_rejected_fields(spark, table):
    create_or_replace_table(
        spark.sql("SELECT 'old' AS product_no"), table, PRODUCT_SCHEMA
    )
    first_item = {
        "asin": 1,
        "brand": "1",
        "rank": 1,
        "stars": 4,
        "huge": 2**63,
        "prime": True,
        "tags": [],
        "size": 1,
        "Sku": "a",
    }
    second_item = {
        "brand": None,
        "stars": 4.0,
        "tags": ["a", None],
        "size": "L",
        "gone": None,
        "box": {},
        "codes": [1],
    }
    responses = [
        (200, json.dumps({"items": [first_item, None, 7, second_item]})),
        (500, '{"items":[{"x":1}]}'),
        (200, '{"items":[{"y":1}'),
    ]
    pages_df = create_dataset_df(
        spark,
        "search_pages",
        [
            (n, "a", "All", 1, status, None, body, START)
            for n, (status, body) in enumerate(responses)
        ],
    )

    assert ("brand", 2, 1, "string", None) in to_multiset(
        evolve_table_schema(pages_df, table)
    )
    added_columns = {
        "brand": "string",
        "huge": "double",
        "prime": "boolean",
        "rank": "bigint",
        "stars": "double",
        "tags": "array<string>",
    }
    assert spark.table(table).dtypes[len(PRODUCT_SCHEMA) :] == list(
        added_columns.items()
    )
    assert to_multiset(
        spark.table(table).select("product_no", *added_columns)
    ) == to_multiset([("old", *[None] * 6)])
    history_before_rerun = table_history(spark, table)
    evolve_table_schema(pages_df, table)
    assert table_history(spark, table) == history_before_rerun
    assert dict(
        spark.table(rejected_fields_table_name(table))
        .select("field", "reason")
        .collect()
    ) == {
        "Sku": "bad_name",
        "size": "mixed_types",
        "gone": "no_values",
        "box": "unsupported_type",
        "codes": "unsupported_type",
    }
