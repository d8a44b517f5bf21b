import json

import pytest

from loadbay.cli import main
from tests.support.folders import write_files


def test_ingest_products_writes_rows_with_host_code(spark, awkward_dir, table):
    main(["create-product-table", "--table", table])
    source_args = [
        f"--keywords={awkward_dir}/search_keywords.parquet",
        f"--results={awkward_dir}/search_results.parquet",
    ]
    main(
        [
            "ingest-products",
            *source_args,
            "--table",
            table,
            "--slice",
            "1",
            "--host-code",
            "h7",
        ]
    )
    assert {row.host_code for row in spark.table(table).collect()} == {"h7"}


def test_count_words_prints_metrics(spark, tmp_path, capsys):
    write_files(tmp_path, {"a.txt": b"to be\n\nor not"})
    main(
        [
            "count-words",
            "--input",
            f"{tmp_path}/*.txt",
            "--prefix",
            f"{tmp_path}/out/counts",
        ]
    )
    metrics = json.loads(capsys.readouterr().out)
    assert (metrics["empty_lines"], metrics["reported_mean"]) == (1, 2)


def test_report_writes_parquet_and_fails_if_output_exists(spark, awkward_dir, tmp_path):
    args = [
        "report",
        "--name",
        "packing_report",
        "--data",
        awkward_dir,
        "--output",
        f"{tmp_path}/out",
    ]
    main(args)
    assert "n_records" in spark.read.parquet(f"{tmp_path}/out").columns
    with pytest.raises(Exception, match="already exists"):
        main(args)


SEARCH_ARGS = (
    "--keywords {data}/search_keywords.parquet --results {data}/search_results.parquet"
)
STREAM_ARGS = "--table {table} --checkpoint {tmp}/checkpoint --inbox {data}"
PACKING_ARGS = "--images {tmp}/in --prefix {tmp}/out/a"


@pytest.mark.parametrize(
    "command",
    [
        f"ingest-slices {SEARCH_ARGS} --redo 1 --table {{table}}",
        f"pack-product-pictures {SEARCH_ARGS} {PACKING_ARGS} --labels {{table}}",
        f"pack-images --manifest {{tmp}}/list.csv {PACKING_ARGS} --quarantine {{table}} --shards 2",
        f"pack-pixels --manifest {{tmp}}/list.csv {PACKING_ARGS} --quarantine {{table}}",
        "merge-price-history --results {data}/search_results.parquet --table {table}",
        "load-ids --ids {data}/person_ids.parquet --table {table}",
        "load-seeded --count 3 --table {table}",
        "load-json --input {tmp}/feed.jsonl --table {table} --strict",
        f"drain-queue {STREAM_ARGS}/keyword_queue.*",
        f"ingest-queue {STREAM_ARGS}/keyword_queue.* --results {{data}}/search_results.parquet",
        f"track-latency {STREAM_ARGS}/keyword_queue.* --results-inbox {{data}}/search_results.*",
        f"alert-price-drops {STREAM_ARGS}/search_results.* --stored {{data}}/stored_products.parquet",
    ],
    ids=lambda command: command.split()[0],
)
def test_command_populates_target_table(spark, awkward_dir, tmp_path, table, command):
    write_files(
        tmp_path,
        {
            "in/a.png": b"",
            "list.csv": b"a.png,1\nlost.png,2",
            "feed.jsonl": b'{"fullName": ""}',
        },
    )
    main(
        [
            arg.format(data=awkward_dir, tmp=tmp_path, table=table)
            for arg in command.split()
        ]
    )
    assert not spark.table(table).isEmpty()
