"""Test streaming jobs with restarts between batches, late and duplicate rows, and replay of the last batch."""

import json
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from loadbay.cli import main
from loadbay.errors import LoadRejectedError
from loadbay.plans.images.packing import read_image_records
from loadbay.schemas import DATASET_SCHEMAS
from loadbay.sources.datasets import read_inbox
from loadbay.sources.tables import open_table, partitions, quarantine_table_name
from loadbay.streaming.images import pack_arriving_images
from loadbay.streaming.intake import drain_queue, ingest_queue
from loadbay.streaming.latency import track_latency
from loadbay.streaming.listings import alert_price_drops, track_latest_listings
from loadbay.streaming.monitors import track_bursts, track_hourly_load
from loadbay.streaming.sinks import (
    append_batch,
    changelog_table_name,
    compact,
    merge_batch,
)
from loadbay.streaming.throttle import throttle_queue
from loadbay.streaming.words import track_word_counts
from tests.support.awkward import START
from tests.support.compare import to_multiset
from tests.support.folders import write_files
from tests.support.products import (
    create_dataset_df,
    item,
    make_search_result,
    create_results_df,
)


def message(message_id, keywords, minutes=0):
    payload = json.dumps({"keywords": keywords, "search_index": "All", "index": 3})
    return message_id, START + timedelta(minutes=minutes), payload


def minutes_since_start(column):
    return (unix_seconds(column) - int(START.timestamp())) / 60


@pytest.fixture
def checkpoint(tmp_path):
    return f"{tmp_path}/checkpoint"


@pytest.fixture
def deliver(spark, tmp_path):
    def append_to_inbox(dataset, *rows):
        spark.createDataFrame(rows, DATASET_SCHEMAS[dataset]).coalesce(1).write.mode(
            "append"
        ).parquet(f"{tmp_path}/{dataset}")
        return read_inbox(spark, f"{tmp_path}/{dataset}", dataset)

    return append_to_inbox


@pytest.fixture
def with_replay(monkeypatch):
    """Fail a job after it writes a batch but before Spark commits it, then rerun the job to replay the batch."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("stopped on purpose")

        return original_foreach_batch(writer, process_then_fail)

    def run_with_replay(job, *args):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="on purpose"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            job(*args)
        return job(*args)

    return run_with_replay


def test_drain_queue_processes_each_message_exactly_once(
    spark, deliver, with_replay, table, checkpoint
):
    initial_rows = [message(1, "a"), message(1, "a"), message(2, None)]
    drain_queue(deliver("keyword_queue", *initial_rows), table, checkpoint)
    queue_df = deliver(
        "keyword_queue", *initial_rows, message(3, "a", -5_000), (4, START, "[]")
    )
    with_replay(drain_queue, queue_df, table, checkpoint)
    drain_queue(queue_df, table, checkpoint)
    assert to_multiset(spark.table(table).drop("enqueued_at")) == to_multiset(
        [(1, "a", "All", 3, 0), (3, "a", "All", 3, 1)]
    )
    rejects_df = spark.table(quarantine_table_name(table)).select(
        "message_id", "reject_reason"
    )
    assert to_multiset(rejects_df) == to_multiset(
        [(2, "bad_keywords"), (4, "not_object")]
    )


def test_rejects_mismatched_table_and_checkpoint(deliver, table, checkpoint):
    drain_queue(deliver("keyword_queue", message(1, "a")), table, checkpoint)
    queue_df = deliver("keyword_queue", message(2, "a"))
    with pytest.raises(LoadRejectedError, match="not written with checkpoint"):
        drain_queue(queue_df, table, f"{checkpoint}-new")
    with pytest.raises(StreamingQueryException, match="the checkpoint is at 1"):
        drain_queue(queue_df, f"{table}_new", checkpoint)


def test_ingest_queue_writes_products_once_per_message(
    spark, deliver, with_replay, table, checkpoint
):
    results_df = create_results_df(
        spark, a=[item("A"), item("B")], bad=[item("C"), None]
    )
    ingest_queue(
        deliver("keyword_queue", message(1, "a"), message(2, None)),
        results_df,
        table,
        checkpoint,
    )
    queue_df = deliver(
        "keyword_queue",
        message(1, "a"),
        message(3, "a"),
        message(4, "bad"),
        message(5, "none"),
    )
    with_replay(ingest_queue, queue_df, results_df, table, checkpoint)
    products_df = spark.table(table).select("message_id", "pos", "product_no")
    assert to_multiset(products_df) == to_multiset(
        [(1, 1, "A"), (1, 2, "B"), (3, 1, "A"), (3, 2, "B")]
    )
    rejects_df = spark.table(quarantine_table_name(table)).select(
        "message_id", "reject_reason"
    )
    assert to_multiset(rejects_df) == to_multiset(
        [(2, "bad_keywords"), (4, "null_item")]
    )


def test_late_messages_update_hourly_aggregates(
    spark, deliver, with_replay, table, checkpoint
):
    track_hourly_load(
        deliver("keyword_queue", message(1, "a", 59), message(2, "a", 9_000)),
        table,
        checkpoint,
    )
    late_rows = [
        message(1, "a", 59),
        message(3, "a"),
        message(4, "b"),
        message(5, None),
        message(6, None, 60),
    ]
    with_replay(
        track_hourly_load, deliver("keyword_queue", *late_rows), table, checkpoint
    )
    hourly_df = spark.table(table).withColumn(
        "hour_start", minutes_since_start("hour_start")
    )
    assert to_multiset(hourly_df) == to_multiset(
        [(0, 5, 4, 1, 2), (60, 1, 1, 1, 0), (9_000, 1, 1, 0, 1)]
    )


def test_late_message_merges_adjacent_bursts(deliver, with_replay, table, checkpoint):
    initial_rows = [
        message(n, "a", minutes) for n, minutes in enumerate([0, 10, 70, 80, 111])
    ]
    assert (
        track_bursts(deliver("keyword_queue", *initial_rows), table, checkpoint).count()
        == 2
    )
    bursts_df = with_replay(
        track_bursts,
        deliver("keyword_queue", initial_rows[0], message(9, "a", 40)),
        table,
        checkpoint,
    )
    assert to_multiset(
        bursts_df.select(
            minutes_since_start("first_at"),
            minutes_since_start("last_at"),
            "n_messages",
        )
    ) == to_multiset([(0, 80, 5)])


def test_late_message_updates_subsequent_throttle_decisions(
    spark, deliver, with_replay, table, checkpoint
):
    initial_rows = [
        message(minutes, "a", minutes) for minutes in (0, 20, 70, 125, 130, 400)
    ]
    throttle_queue(
        deliver("keyword_queue", *initial_rows, message(-1, "b")), table, checkpoint
    )
    late_rows = [message(50, "a", 50), message(60, "a", 60), initial_rows[4]]
    with_replay(throttle_queue, deliver("keyword_queue", *late_rows), table, checkpoint)
    expected_served_by = {
        -1: -1,
        0: 0,
        20: 0,
        50: 0,
        60: 60,
        70: 60,
        125: 125,
        130: 125,
        400: 400,
    }
    decisions_df = spark.table(table).select("message_id", "served_by", "passed")
    assert to_multiset(decisions_df) == to_multiset(
        (message_id, served_by, message_id == served_by)
        for message_id, served_by in expected_served_by.items()
    )
    assert spark.table(changelog_table_name(table)).filter("batch_id = 1").count() == 5


def test_json_backlog_is_processed_in_bounded_batches(
    spark, tmp_path, table, checkpoint
):
    def encode_message(minutes):
        message_id, enqueued_at, payload = message(minutes, "a", minutes)
        return json.dumps(
            {
                "message_id": message_id,
                "enqueued_at": enqueued_at.isoformat(),
                "payload": payload,
            }
        ).encode()

    # Midnight falls at minute 120, so later batches must look back into the previous day.
    inbox_dir = write_files(
        tmp_path / "inbox",
        {f"{minutes}.json": encode_message(minutes) for minutes in (170, 110, 130)},
    )
    throttle_queue(
        read_inbox(spark, inbox_dir, "keyword_queue", "json", max_bytes_per_batch=1),
        table,
        checkpoint,
    )
    assert partitions(spark, changelog_table_name(table)) == {0, 1, 2}
    assert dict(spark.table(table).select("message_id", "served_by").collect()) == {
        110: 110,
        130: 110,
        170: 170,
    }


def test_requests_and_responses_match_in_any_arrival_order(
    spark, deliver, with_replay, table, checkpoint
):
    queue_df = deliver(
        "keyword_queue", message(1, "a", 0), message(2, "b", 0), message(3, "c", 0)
    )
    results_df = deliver(
        "search_results",
        make_search_result("b", 1, None, 50),
        make_search_result("d", 1, None, 30),
    )
    track_latency(queue_df, results_df, table, checkpoint)
    queue_df = deliver("keyword_queue", message(4, "d", 30), message(2, "b", 0))
    late_rows = [
        make_search_result("a", 1, None, 60),
        make_search_result("b", 2, None, 5),
        make_search_result("c", 1, None, 61),
        make_search_result("c", 2, None, -1),
    ]
    with_replay(
        track_latency,
        queue_df,
        deliver("search_results", *late_rows),
        table,
        checkpoint,
    )
    latency_df = spark.table(table).select("message_id", "wait_seconds")
    assert to_multiset(latency_df) == to_multiset(
        [(1, 3_600), (2, 300), (3, None), (4, 0)]
    )


def test_late_listing_does_not_overwrite_newer_record(
    spark, deliver, with_replay, table, checkpoint
):
    initial_rows = [
        make_search_result("a", 1, item("A", "1"), 10),
        make_search_result("a", 2, item("B", "1"), 10),
    ]
    track_latest_listings(deliver("search_results", *initial_rows), table, checkpoint)
    late_rows = [
        make_search_result("b", 1, item("A", "2"), 5),
        make_search_result("b", 2, item("B"), 20),
    ]
    late_rows.append(make_search_result("b", 3, item("A", l_image=None), 30))
    with_replay(
        track_latest_listings, deliver("search_results", *late_rows), table, checkpoint
    )
    assert to_multiset(
        spark.table(table).select("product_no", "price.amount")
    ) == to_multiset([("A", "1"), ("B", None)])


def test_price_drop_is_reported_once(spark, deliver, with_replay, table, checkpoint):
    stored_products = [
        {"product_no": "A", "price": item("A", amount)["price"]}
        for amount in ("0", "100", "500")
    ]
    stored_products = create_dataset_df(spark, "stored_products", stored_products)
    first_drop, above_threshold, second_drop = (
        make_search_result("a", pos, item("A", amount))
        for pos, amount in enumerate(["80", "81", "1"])
    )
    alert_price_drops(
        deliver("search_results", first_drop, first_drop, above_threshold),
        stored_products,
        table,
        checkpoint,
    )
    with_replay(
        alert_price_drops,
        deliver("search_results", first_drop, second_drop),
        stored_products,
        table,
        checkpoint,
    )
    assert to_multiset(
        spark.table(table).select("cents", "stored_cents")
    ) == to_multiset([(80, 100), (1, 100)])


def test_word_counts_survive_restarts_and_compaction(
    spark, deliver, with_replay, table, checkpoint
):
    for line in ("a a b", "a a b", "c"):
        track_word_counts(deliver("text_lines", (1, "f", line)), table, checkpoint)
    compact(spark, table)
    assert partitions(spark, changelog_table_name(table)) == {1, 2}
    with_replay(
        track_word_counts, deliver("text_lines", (1, "f", "c a")), table, checkpoint
    )
    assert to_multiset(spark.table(table)) == to_multiset(
        [("a", 5, 3), ("b", 2, 2), ("c", 2, 2)]
    )


def test_new_manifest_lines_add_shards_without_rewriting_existing_ones(
    spark, tmp_path, deliver, with_replay, table, checkpoint
):
    job_args = (
        write_files(tmp_path / "in", {"a": b"A", "_b": b""}),
        f"{tmp_path}/out/x",
        table,
        checkpoint,
    )
    pack_arriving_images(deliver("manifest_lines", (1, "a,1"), (2, "a")), *job_args)
    shard_mtimes = {shard: shard.stat().st_mtime_ns for shard in tmp_path.glob("out/*")}
    with_replay(
        pack_arriving_images,
        deliver("manifest_lines", (3, "a,1"), (4, "_b,2"), (5, "c,3")),
        *job_args,
    )
    assert all(
        shard.stat().st_mtime_ns == mtime for shard, mtime in shard_mtimes.items()
    )
    assert not list(tmp_path.glob("**/*.replaced"))
    records_df = read_image_records(spark, f"{tmp_path}/out").select("label", "content")
    assert to_multiset(records_df) == to_multiset([(1, b"A"), (1, b"A"), (2, b"")])
    assert to_multiset(spark.table(table).select("line_id", "problem")) == to_multiset(
        [(2, "no_label"), (5, "missing_file")]
    )


def test_uses_disk_backed_state_store_without_changing_session_config(
    spark, tmp_path, deliver, table, checkpoint
):
    drain_queue(deliver("keyword_queue", message(1, "a")), table, checkpoint)
    assert list(tmp_path.glob("checkpoint/state/**/*.changelog"))
    assert not list(tmp_path.glob("checkpoint/state/**/*.delta"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_compacts_incremental_and_append_only_tables(spark, table):
    for batch_id in range(4):
        batch_df = spark.sql(f"SELECT 'k' AS key, {batch_id + 1}L AS n")
        merge_batch(batch_df, table, {"n": "sum(n)"}, batch_id)
        append_batch(batch_df, f"{table}_events", batch_id)
    for table_name in (table, f"{table}_events"):
        main(["compact-table", "--table", table_name])
    assert to_multiset(spark.table(f"{table}_increments")) == to_multiset(
        [("k", 6, 2), ("k", 4, 3)]
    )
    assert to_multiset(spark.table(f"{table}_events")) == to_multiset(
        [("k", 1, 2), ("k", 2, 2), ("k", 3, 2), ("k", 4, 3)]
    )
    spark.sql(f"DROP VIEW {table}")
    spark.sql(f"DROP TABLE {table}_increments")
    assert to_multiset(open_table(spark, table)) == to_multiset([("k", 10)])


@pytest.mark.parametrize("job", [drain_queue, track_bursts, throttle_queue])
def test_duplicate_json_keys_use_last_value_with_default_session_config(
    spark, without_json_setting, deliver, table, checkpoint, job
):
    payload = '{"keywords": "first", "keywords": "last", "search_index": "All"}'
    job(deliver("keyword_queue", (1, START, payload)), table, checkpoint)
    assert to_multiset(spark.table(table).select("keywords")) == to_multiset(
        [("last",)]
    )
