"""Tests that shards and their associated tables are published atomically, wherever a failure is injected."""

import numpy as np
import pytest

from loadbay import runtime
from loadbay.errors import LoadRejectedError
from loadbay.functions import png as codec
from loadbay.operators import pixels
from loadbay.plans.images.packing import pack_pixels, read_image_records
from loadbay.sources import shards
from loadbay.sources.commits import CommitLog
from loadbay.sources.images import ImageTable
from loadbay.sources.tables import PendingLoad
from loadbay.sources.tfrecord import read_tfrecords, write_tfrecords
from tests.support.compare import to_multiset
from tests.support.folders import write_files
from tests.support.formats import png
from tests.support.products import create_dataset_df


def generate_random_image(height, width, channels=3):
    return np.random.default_rng(height).integers(
        0, 256, (height, width, channels), np.uint8
    )


def test_rerun_does_not_duplicate_records_for_any_suffix(spark, tmp_path):
    payloads_df = spark.range(10).selectExpr("binary(string(id)) AS payload")
    for _ in range(2):
        write_tfrecords(payloads_df, "payload", f"{tmp_path}/out/train")
    for folder in (tmp_path, tmp_path / "out"):
        assert to_multiset(
            read_tfrecords(spark, str(folder), suffix="").select("payload")
        ) == to_multiset(payloads_df)


def test_failure_between_shard_write_and_quarantine_commit_preserves_previous_output(
    spark, tmp_path, table, monkeypatch
):
    monkeypatch.setattr(pixels, "MAX_RECORD_BYTES", 100)
    image_store = ImageTable(
        create_dataset_df(
            spark,
            "image_files",
            [
                ("small", png(generate_random_image(2, 2))),
                ("large", png(generate_random_image(6, 6))),
            ],
        )
    )

    def pack(*lines):
        pack_pixels(
            create_dataset_df(spark, "manifest_lines", list(enumerate(lines))),
            image_store,
            f"{tmp_path}/out/train",
            table,
        )

    def fail_append(log, commit):
        raise OSError("no space left")

    pack("small,1", "large,2")
    monkeypatch.setattr(CommitLog, "append", fail_append)
    with pytest.raises(OSError, match="no space left"):
        pack("small,3", "absent,4")
    assert to_multiset(
        read_image_records(spark, f"{tmp_path}/out", suffix="").select("label")
    ) == to_multiset([(1,)])
    assert to_multiset(spark.table(table).select("filename", "problem")) == to_multiset(
        [("large", "image_too_large")]
    )


def test_pixels_are_written_to_shards_without_intermediate_materialization(
    spark, tmp_path, table, monkeypatch
):
    images = {size: generate_random_image(size, size) for size in (3, 200)}
    image_store = ImageTable(
        create_dataset_df(
            spark,
            "image_files",
            [(str(size), png(rgb)) for size, rgb in images.items()],
        )
    )
    manifest_df = create_dataset_df(
        spark, "manifest_lines", [(size, f"{size},{size}") for size in images]
    )
    materialized_types = set()
    original_write_and_read = runtime._write_and_read

    def spy_write_and_read(df, folder):
        materialized_types.update(dtype for _, dtype in df.dtypes)
        return original_write_and_read(df, folder)

    monkeypatch.setattr(runtime, "_write_and_read", spy_write_and_read)
    pack_pixels(manifest_df, image_store, f"{tmp_path}/out/train", table)
    assert materialized_types and not any(
        "binary" in dtype for dtype in materialized_types
    )
    records_df = read_image_records(spark, f"{tmp_path}/out").select("label", "content")
    assert to_multiset(records_df) == to_multiset(
        (size, rgb.tobytes()) for size, rgb in images.items()
    )


@pytest.mark.parametrize("committed", [False, True])
def test_readers_reject_interrupted_publish_until_recovery(
    tmp_path, monkeypatch, committed
):
    write_files(
        tmp_path, {"out/a-00000-of-00001": b"old", "first": b"new", "second": b"newer"}
    )

    def simulate_crash():
        if committed:
            (tmp_path / "commit").touch()
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(shards, "recover_shards", lambda *_: None)
        pending_load = PendingLoad(simulate_crash, f"{tmp_path}/commit")
        shards.publish_shards(
            [f"{tmp_path}/first", f"{tmp_path}/second"],
            f"{tmp_path}/out/a",
            "",
            pending_load,
        )
    with pytest.raises(LoadRejectedError):
        shards.check_no_partial_shards(f"{tmp_path}/out")
    shards.recover_shards(f"{tmp_path}/out/a", "")
    shards.check_no_partial_shards(f"{tmp_path}/out")
    contents = [path.read_bytes() for path in sorted(tmp_path.glob("out/*"))]
    assert contents == ([b"new", b"newer"] if committed else [b"old"])


@pytest.mark.parametrize("channels", [1, 3, 4])
def test_image_is_downsampled_in_strips(monkeypatch, channels):
    content = png(generate_random_image(23, 17, channels), filters=(4, 2, 3, 1, 0))
    [full_image] = codec.decode_rgb([content])
    monkeypatch.setattr(codec, "STRIP_BYTES", 150)
    assert np.array_equal(codec.sample_rgb(content, 6), full_image[::4, ::3])
    assert codec.is_decodable(content)
    assert codec.sample_rgb(content[:-20], 6) is None and not codec.is_decodable(
        content[:-20]
    )
