import io
import time
import uuid
from collections import Counter
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StringType, StructField

from loadbay.operators import fetch
from loadbay.operators.fetch import Connection, fetch_items
from loadbay.plans.products.fetch import (
    fetch_and_store,
    fetch_products,
    service_connection,
)
from loadbay.schemas import PRODUCT_SCHEMA
from loadbay.sources import search_service
from loadbay.sources.search_service import PagedSearchClient, Throttled, https_transport
from loadbay.sources.tables import (
    add_columns,
    create_or_replace_table,
    quarantine_table_name,
)
from tests.support.compare import to_multiset
from tests.support.products import item, create_keywords_df

# Dummy credentials for testing only.
SETTINGS = {"endpoint": "https://search.example.com/items", "token": "made-up/secret"}
REQUEST = {"keywords": "red shoes", "search_index": "All"}


class ScriptedClient:
    """Fake client whose behaviour depends on the search phrase. Each item's title is the client instance ID."""

    def __init__(self, settings):
        self.settings = settings
        self.id = uuid.uuid4().hex
        self.calls = Counter()

    def search(self, request):
        self.calls[request["request_id"]] += 1
        phrase = request["keywords"]
        attempt = self.calls[request["request_id"]]
        if phrase == "nothing":
            return
        yield item(str(request["request_id"]), title=self.id)
        if phrase == "broken" or (phrase == "flaky" and attempt < 3):
            raise OSError(f"attempt {attempt} refused for {self.settings.get('token')}")
        if phrase == "moody" and uuid.uuid4().int % 2:
            yield None


def refuse_to_connect(settings):
    raise PermissionError(f"bad login {dict(settings)}")


@pytest.fixture
def target(spark, table):
    create_or_replace_table(
        spark.sql("SELECT 'old' AS product_no"), table, PRODUCT_SCHEMA
    )
    return table


def test_creates_one_client_per_task_and_later_actions_do_not_refetch(spark):
    result = fetch_items(
        create_keywords_df(spark, *["fine"] * 30),
        Connection(ScriptedClient, concurrency=2),
    )
    assert to_multiset(result.items) == to_multiset(result.items)
    assert result.items.select("item.title").distinct().count() == 2


def test_accepted_and_rejected_rows_come_from_same_responses(spark, target):
    fetch_products(
        spark,
        create_keywords_df(spark, *["moody"] * 60),
        Connection(ScriptedClient),
        target,
    )
    accepted_ids = [int(row.product_no) for row in spark.table(target).collect()]
    rejected_ids = [
        row.request_id for row in spark.table(quarantine_table_name(target)).collect()
    ]
    assert (
        accepted_ids
        and rejected_ids
        and sorted(accepted_ids + rejected_ids) == list(range(60))
    )


@pytest.mark.parametrize("connect", [ScriptedClient, refuse_to_connect])
def test_client_error_preserves_existing_rows_and_redacts_credentials(
    spark, target, connect
):
    connection = Connection(connect, SETTINGS)
    with pytest.raises(Exception, match=r"SearchFailed: .*\*\*\*") as exc_info:
        fetch_products(
            spark, create_keywords_df(spark, "fine", "broken"), connection, target
        )
    assert SETTINGS["token"] not in f"{exc_info.value} {connection}"
    assert spark.table(target).first().product_no == "old"


def test_partial_results_are_discarded_and_failed_requests_can_be_retried(spark, table):
    keywords_df = create_keywords_df(spark, "fine", "flaky", "broken", "nothing")
    connection = Connection(ScriptedClient, SETTINGS)
    report_df = fetch_and_store(
        spark, keywords_df, connection, table, attempts=2, backoff_seconds=0
    )
    assert to_multiset(report_df.drop("item")) == to_multiset(
        [(0, 1, "found"), (1, 0, "failed"), (2, 0, "failed"), (3, 0, "empty")]
    )

    fetch_and_store(
        spark,
        quarantine_table_name(table),
        connection,
        table,
        attempts=3,
        backoff_seconds=0,
    )
    assert to_multiset(spark.table(table).drop("item")) == to_multiset([(0, 1), (1, 1)])
    expected_failure = (2, "broken", "All", 0, "OSError: attempt 3 refused for ***")
    assert to_multiset(spark.table(quarantine_table_name(table))) == to_multiset(
        [expected_failure]
    )


def test_client_paginates_and_backs_off_when_throttled():
    calls = []

    def transport(settings, query):
        calls.append((query["page"], time.monotonic()))
        if len(calls) == 2:
            raise Throttled(0.2)
        return {"items": [query["page"]] * 2, "total_pages": 3}

    client = PagedSearchClient({"requests_per_second": 1_000}, transport)
    assert list(client.search(REQUEST)) == [1, 1, 2, 2, 3, 3]
    assert list(client.search({**REQUEST, "keywords": None})) == []
    assert [page for page, _ in calls] == [1, 2, 2, 3] and calls[2][1] - calls[1][
        1
    ] >= 0.2


def test_rate_limit_is_enforced_across_tasks(spark):
    def transport(settings, query):
        return {"items": [item(repr(time.time()))], "total_pages": 1}

    connection = service_connection(
        SETTINGS, requests_per_second=40, concurrency=4, transport=transport
    )
    items_df = fetch_items(create_keywords_df(spark, *["a"] * 80), connection).items
    call_times = sorted(float(row.item.asin) for row in items_df.collect())
    assert (
        max(
            sum(start <= call_time < start + 1 for call_time in call_times)
            for start in call_times
        )
        <= 40 + 4
    )


def test_https_transport_authenticates_and_reports_throttling(monkeypatch):
    def fake_urlopen(request, timeout):
        assert request.get_header("Authorization") == f"Bearer {SETTINGS['token']}"
        if (
            request.full_url
            == "https://search.example.com/items?keywords=red+shoes&search_index=All"
        ):
            return io.BytesIO(b'{"items": []}')
        raise HTTPError(request.full_url, 429, "slow down", {"Retry-After": "7"}, None)

    monkeypatch.setattr(search_service, "urlopen", fake_urlopen)
    assert https_transport(SETTINGS, REQUEST) == {"items": []}
    with pytest.raises(Throttled, match="7 s"):
        https_transport(SETTINGS, {"page": 2})
    with pytest.raises(ValueError, match="https"):
        https_transport({**SETTINGS, "endpoint": "http://search.example.com"}, REQUEST)


class MalformedItemClient:
    """Fake client that returns one valid or deliberately malformed item, selected by the search phrase."""

    ITEMS = {
        "fine": item("A"),
        "mistyped": item("B", amount=1999),
        "no list": item("C", features="abc"),
        "no text": item("\ud800"),
        "branded": item("D", brand="Acme"),
    }

    def __init__(self, settings):
        pass

    def search(self, request):
        return [self.ITEMS[request["keywords"]]]


def test_malformed_item_fails_only_its_request(spark):
    result = fetch_items(
        create_keywords_df(spark, *MalformedItemClient.ITEMS),
        Connection(MalformedItemClient),
        fail_fast=False,
    )
    assert to_multiset(result.items.select("item.asin")) == to_multiset([("A",)])
    assert [row.error for row in sorted(result.outcomes.collect())] == [
        None,
        "TypeError: item.price.amount cannot be of type int",
        "TypeError: item.features cannot be of type str",
        "TypeError: item.asin is no valid string",
        "TypeError: item has the unknown members ['brand']",
    ]


def test_unknown_field_is_rejected_until_added_to_table_schema(spark, target):
    keywords_df = create_keywords_df(spark, "branded", "mistyped", slices=[1, 2])
    with pytest.raises(Exception, match=r"unknown members \['brand'\]"):
        fetch_products(
            spark, keywords_df, Connection(MalformedItemClient), target, slice_index=1
        )
    add_columns(spark, target, [StructField("brand", StringType())])
    fetch_products(
        spark, keywords_df, Connection(MalformedItemClient), target, slice_index=1
    )
    assert to_multiset(
        spark.table(target).select("product_no", "brand")
    ) == to_multiset([("D", "Acme")])


class CountingClient:
    """Fake client that writes a marker file per response and fails once the file count reaches ``budget``."""

    def __init__(self, settings):
        self.folder = Path(settings["folder"])
        self.budget = settings["budget"]

    def search(self, request):
        if len(list(self.folder.iterdir())) >= self.budget:
            raise OSError("the service is down")
        (self.folder / f"{request['request_id']}-{uuid.uuid4().hex}").touch()
        return [item(str(request["request_id"]))]


def test_restart_skips_checkpointed_requests(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fetch, "REQUESTS_PER_TASK", 8)
    (calls_dir := tmp_path / "calls").mkdir()
    keywords_df = create_keywords_df(spark, *["a"] * 40)
    progress_dir = str(tmp_path / "progress")

    def run_fetch(max_calls):
        return fetch_items(
            keywords_df,
            Connection(
                CountingClient, {"folder": str(calls_dir), "budget": max_calls}, 1
            ),
            progress=progress_dir,
        )

    with pytest.raises(Exception, match="the service is down"):
        run_fetch(25)
    assert sorted(
        int(row.item.asin) for row in run_fetch(1000).items.collect()
    ) == list(range(40))
    assert len(list(calls_dir.iterdir())) < 40 + 15
    assert run_fetch(0).outcomes.count() == 40


def test_fetch_batches_avoid_shuffle_and_send_each_request_once(
    spark, tmp_path, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        if "/wave-" in path:
            writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    monkeypatch.setattr(fetch, "REQUESTS_PER_TASK", 5)
    (calls_dir := tmp_path / "calls").mkdir()
    connection = Connection(
        CountingClient, {"folder": str(calls_dir), "budget": 1000}, 2
    )
    result = fetch_items(create_keywords_df(spark, *["a"] * 40), connection)
    plans = capsys.readouterr().out
    assert (
        plans.count("MapInArrow") == plans.count("Coalesce 2") == 4
        and "Exchange" not in plans
    )
    assert sorted(int(row.item.asin) for row in result.items.collect()) == list(
        range(40)
    )
    assert len(list(calls_dir.iterdir())) == 40


def test_throttling_backoff_is_shared_across_clients(tmp_path):
    def throttled_transport(settings, query):
        raise Throttled(0.3)

    def successful_transport(settings, query):
        return {"items": [(time.time(), query)], "total_pages": 1}

    settings = {"requests_per_second": 1_000}
    pause_file = str(tmp_path / "pause")
    started_at = time.time()
    with pytest.raises(Throttled):
        list(
            PagedSearchClient(settings, throttled_transport, 1, pause_file).search(
                REQUEST
            )
        )
    request = {**REQUEST, "request_id": 1, "max_price": 20, "brand": None}
    [(responded_at, query)] = PagedSearchClient(
        settings, successful_transport, 1, pause_file
    ).search(request)
    assert responded_at - started_at >= 0.3
    assert query == {**REQUEST, "max_price": 20, "page": 1}


def test_short_non_sensitive_settings_are_not_redacted():
    connection = Connection(ScriptedClient, {"region": "us", "api_key": "k1"})
    assert (
        connection.describe(OSError("status refused for k1"))
        == "OSError: status refused for ***"
    )
