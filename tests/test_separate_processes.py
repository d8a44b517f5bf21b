"""Tests that tables persist across processes that share only a filesystem."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

import loadbay
from loadbay.cli import main
from loadbay.errors import LoadRejectedError
from loadbay.sources.tables import (
    create_or_replace_table,
    open_table,
    replace_table,
    restore_load,
    table_history,
    unused_loads,
)
from tests.support.awkward import START
from tests.support.compare import to_multiset
from tests.support.products import (
    create_dataset_df,
    item,
    create_keywords_df,
    create_results_df,
)


def run_in_another_process(spark, *commands):
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    command_lines = [["--warehouse", warehouse, *command] for command in commands]
    script = f"from loadbay.cli import main\nfor arguments in {command_lines!r}: main(arguments)"
    options = "--master local[2] --conf spark.sql.shuffle.partitions=2 --driver-java-options -XX:TieredStopAtLevel=1"
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(loadbay.__file__).parents[1],
        env=os.environ | {"PYSPARK_SUBMIT_ARGS": f"{options} pyspark-shell"},
        check=True,
        timeout=600,
    )


def test_ingestion_slice_and_queue_jobs_resume_in_new_process(spark, tmp_path):
    create_results_df(spark, a=[item("A")], b=[item("B")]).write.parquet(
        f"{tmp_path}/results"
    )
    create_keywords_df(spark, "a", slices=[0]).write.parquet(f"{tmp_path}/early")
    create_keywords_df(spark, "b", "b", slices=[0, 1]).write.parquet(f"{tmp_path}/late")

    def enqueue_messages(*message_ids):
        payload = json.dumps({"keywords": "a", "search_index": "All"})
        messages_df = create_dataset_df(
            spark,
            "keyword_queue",
            [(message_id, START, payload) for message_id in message_ids],
        )
        messages_df.write.mode("append").parquet(f"{tmp_path}/inbox")

    def build_ingest_command(job, keywords_dir, table):
        return [
            job,
            f"--keywords={tmp_path}/{keywords_dir}",
            f"--results={tmp_path}/results",
            f"--table={table}",
        ]

    drain_command = [
        "drain-queue",
        f"--inbox={tmp_path}/inbox",
        "--table=lasting.requests",
        f"--checkpoint={tmp_path}/checkpoint",
    ]
    enqueue_messages(1, 2)
    run_in_another_process(
        spark,
        [
            "create-product-table",
            "--table=lasting_products",
        ],
        build_ingest_command("ingest-slices", "early", "lasting.slices"),
        drain_command,
    )
    enqueue_messages(2, 3)
    for command in (
        build_ingest_command("ingest-products", "early", "lasting_products"),
        build_ingest_command("ingest-slices", "late", "lasting.slices"),
        drain_command,
    ):
        main(command)
    assert to_multiset(
        spark.table("lasting_products").select("product_no")
    ) == to_multiset([("A",)])
    assert to_multiset(
        spark.table("lasting.slices").select("slice_index", "product_no")
    ) == to_multiset([(0, "A"), (1, "B")])
    assert to_multiset(
        spark.table("lasting.requests").select("message_id")
    ) == to_multiset([(1,), (2,), (3,)])


def test_path_based_table_history_records_only_committed_loads(spark, tmp_path):
    table = f"{tmp_path}/numbers"
    with pytest.raises(LoadRejectedError, match="does not exist"):
        replace_table(spark.range(1), table)
    create_or_replace_table(spark.range(2), table)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        replace_table(spark.range(9).selectExpr("1 div (8 - id) AS id"), table)
    replace_table(spark.range(3), table)
    assert open_table(spark, table).count() == 3

    restore_load(spark, table, 1)
    assert to_multiset(open_table(spark, table)) == to_multiset([(0,), (1,)])
    assert [commit["action"] for commit in table_history(spark, table)] == [
        "load",
        "load",
        "restore",
    ]
    assert unused_loads(spark, table) == [table_history(spark, table)[1]["location"]]
    with pytest.raises(LoadRejectedError, match="no finished load"):
        restore_load(spark, table, 4)
