import gzip
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from loadbay.runtime import LoopState, materialized, shared_folder
from loadbay.sources import files, text
from loadbay.sources.shards import is_complete, publish_shards
from loadbay.sources.storage import exists, resolve_uri
from loadbay.sources.storage import WORK_SUFFIX
from loadbay.sources.text import read_lines, write_lines
from tests.support.compare import to_multiset
from tests.support.folders import write_files


def test_resolve_uri_preserves_special_characters_in_paths():
    assert {
        resolve_uri(uri)[1]
        for uri in ("/a/b%20c:d", "file:/a/b%20c:d", "file:///a/b%20c:d")
    } == {"/a/b%20c:d"}


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_materialized_data_is_stored_in_checkpoint_dir_and_cleaned_up(spark):
    with materialized(spark.range(3)) as df:
        [file, *_] = df.inputFiles()
        assert resolve_uri(file)[1].startswith(resolve_uri(shared_folder(spark))[1])
    assert not exists(file)
    state = LoopState()
    first_df = state.save(spark.range(3))
    assert state.save(first_df.union(first_df)).count() == 6
    assert not exists(first_df.inputFiles()[0])


@pytest.mark.parametrize("entries_per_task", [1, 1_000])
def test_read_blobs_reads_all_files_recursively_as_raw_bytes(
    spark, tmp_path, monkeypatch, entries_per_task
):
    monkeypatch.setattr(files, "ENTRIES_PER_TASK", entries_per_task)
    contents = {
        "a": b"1",
        "_d/.e/f/a": b"",
        "d/x y+%20.gz": gzip.compress(b"2"),
        "k=v/a:[1]*": b"\xff",
    }
    write_files(tmp_path, contents)
    (tmp_path / "empty folder").mkdir()
    assert to_multiset(files.read_blobs(spark, str(tmp_path))) == to_multiset(
        (n, len(c), c) for n, c in contents.items()
    )


def test_read_blobs_raises_for_missing_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        files.read_blobs(spark, f"{tmp_path}/absent")


@pytest.mark.parametrize(
    "name", ["a b+%20.txt", "_hidden.txt", ".hidden.txt", "a:{b}.txt"]
)
def test_read_lines_splits_only_on_line_feeds(spark, tmp_path, name):
    content = "\ufeffone\r\n\ntwo\rstill\x0b\x85\u2028two\n \nlast".encode()
    write_files(
        tmp_path, {name: content, "b.txt": b"b\n", "c.txt.bak": b"no", "d.TXT": b"no"}
    )
    lines = ["\ufeffone", "", "two\rstill\x0b\x85\u2028two", " ", "last"]
    assert to_multiset(read_lines(spark, f"{tmp_path}/*.txt")) == to_multiset(
        [("b.txt", "b"), *((name, x) for x in lines)]
    )


def test_read_lines_globs_across_directories_and_raises_on_no_match(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "d1/a.txt": b"1",
            "d2/b.txt.gz": gzip.compress(b"2"),
            "e/c.txt": b"3",
            "d3": b"4",
        },
    )
    assert to_multiset(
        read_lines(spark, f"{tmp_path}/d?/*").select("line")
    ) == to_multiset([("1",), ("2",)])
    assert to_multiset(read_lines(spark, f"{tmp_path}/e")) == to_multiset(
        [("c.txt", "3")]
    )
    with pytest.raises(FileNotFoundError):
        read_lines(spark, f"{tmp_path}/*.log")


def test_rerun_replaces_only_its_own_shards_and_keeps_backups(spark, tmp_path):
    unrelated_files = {"out-notes": b"kept", "out-b-00000-of-00001": b"kept"}
    write_files(tmp_path, unrelated_files)
    lines_df = spark.range(6, numPartitions=3).select(
        col("id").cast("string").alias("line")
    )
    write_lines(lines_df, f"{tmp_path}/out")
    write_lines(lines_df.coalesce(1), f"{tmp_path}/out")
    actual_files = {path.name: path.read_bytes() for path in tmp_path.iterdir()}
    assert actual_files == {
        **unrelated_files,
        "out-00000-of-00001": b"0\n1\n2\n3\n4\n5\n",
    }
    work_dir = tmp_path.with_name(tmp_path.name + WORK_SUFFIX)
    assert len(list(work_dir.glob("replaced-*/*.replaced"))) == 3
    assert not list(work_dir.glob("staging*"))


def test_failed_publish_rolls_back_to_previous_shards(tmp_path):
    write_files(tmp_path, {"out-00000-of-00001.x": b"old", "staged": b"new"})
    with pytest.raises(OSError):
        publish_shards(
            [f"{tmp_path}/staged", f"{tmp_path}/lost"], f"{tmp_path}/out", ".x"
        )
    assert [path.read_bytes() for path in tmp_path.glob("out-*")] == [b"old"]
    assert is_complete(f"{tmp_path}/out", ".x")
    write_files(tmp_path, {"out-00001-of-00002.x": b""})
    assert not is_complete(f"{tmp_path}/out", ".x")


def test_file_with_bom_is_read_completely_across_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text, "SECTION_BYTES", 7)
    lines = ["\ufeff", "", "é" * 9, "123456", "\ufeffagain", "x"]
    write_files(
        tmp_path,
        {
            "a.txt": "\n".join(lines).encode(),
            "b.txt.gz": gzip.compress("\ufeffzipped\n".encode() * 2),
        },
    )
    assert to_multiset(
        row.line for row in read_lines(spark, str(tmp_path)).collect()
    ) == to_multiset(lines + ["\ufeffzipped"] * 2)


def test_directory_and_wildcard_paths_return_same_lines(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "a.txt": b"1",
            "_b.txt": b"2",
            "deep/.c.txt": b"3",
            "deep/d.txt": b"4",
            "_SUCCESS": b"5",
        },
    )
    expected = to_multiset(
        [("a.txt", "1"), ("_b.txt", "2"), (".c.txt", "3"), ("d.txt", "4")]
    )
    assert (
        to_multiset(read_lines(spark, str(tmp_path)))
        == to_multiset(read_lines(spark, f"{tmp_path}/*"))
        == expected
    )
