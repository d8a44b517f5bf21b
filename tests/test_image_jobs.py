from hashlib import md5

import numpy as np
import pytest
from pyspark.sql.functions import col

from loadbay.errors import LoadRejectedError
from loadbay.plans.images.archive import repack_shards
from loadbay.plans.images.examples import encode_image_examples
from loadbay.plans.images.packing import pack_images, pack_pixels, pixel_records_job
from loadbay.plans.images.product_pictures import pack_product_pictures
from loadbay.sources.images import ImageFolder
from loadbay.sources.text import read_lines
from tests.support.compare import to_multiset, read_dataset_rows
from tests.support.folders import write_files
from tests.support.formats import (
    example,
    encode_tfrecord,
    parse_manifest_line,
    png,
    decode_png_pixels,
    decode_tfrecords,
)
from tests.support.products import item, create_keywords_df, create_results_df

GREYSCALE_PNG = png(np.array([[[7], [9]]]))


@pytest.fixture
def inputs(tmp_path):
    """Return the paths of a manifest with valid and invalid lines and of its image folder."""
    manifest = (
        b"a.png,1\r\na.png,1\nd/_b c.png, -2 ,x\n\na.png,1.0\nlost.png,3\n../secret,4"
    )
    write_files(
        tmp_path,
        {
            "list.csv": manifest,
            "in/a.png": GREYSCALE_PNG,
            "in/d/_b c.png": b"",
            "secret": b"!",
        },
    )
    return f"{tmp_path}/list.csv", f"{tmp_path}/in"


def read_tfrecord_payloads(folder):
    return sorted(
        payload
        for shard in folder.glob("*.tfrecord")
        for payload in decode_tfrecords(shard.read_bytes())[1]
    )


def iter_valid_manifest_entries(data_dir):
    files = {
        row["filename"]: row["content"]
        for row in read_dataset_rows(data_dir, "image_files")
    }
    for row in read_dataset_rows(data_dir, "manifest_lines"):
        filename, label = parse_manifest_line(row["line"])
        if label is not None and filename in files:
            yield row["line_id"], label, files[filename]


def test_valid_lines_are_packed_and_invalid_lines_are_quarantined(
    spark, tmp_path, inputs, table
):
    pack_images(spark, *inputs, f"{tmp_path}/out/a", table, num_shards=5)
    assert len(list(tmp_path.glob("out/*.tfrecord"))) == 5
    pack_images(spark, *inputs, f"{tmp_path}/out/a", table)
    records = [example(image_raw=[GREYSCALE_PNG], label=[1])] * 2 + [
        example(image_raw=[b""], label=[-2])
    ]
    assert read_tfrecord_payloads(tmp_path / "out") == sorted(records)
    assert dict(spark.table(table).select("line", "problem").collect()) == {
        "": "no_label",
        "a.png,1.0": "bad_label",
        "lost.png,3": "missing_file",
        "../secret,4": "missing_file",
    }


def test_strict_mode_reports_invalid_line_and_publishes_nothing(
    spark, tmp_path, inputs, table
):
    write_files(tmp_path, {"list.csv": b"a.png,1\nlost.png,3"})
    with pytest.raises(LoadRejectedError, match="lost.png,3"):
        pack_images(spark, *inputs, f"{tmp_path}/out/a", table, strict=True)
    assert not (tmp_path / "out").exists() and not spark.catalog.tableExists(table)


def test_undecodable_images_are_quarantined(spark, tmp_path, inputs, table):
    pack_pixels(
        read_lines(spark, inputs[0]), ImageFolder(inputs[1]), f"{tmp_path}/out/a", table
    )
    assert (
        read_tfrecord_payloads(tmp_path / "out")
        == [example(image_raw=[bytes([7, 7, 7, 9, 9, 9])], label=[1])] * 2
    )
    problems = dict(spark.table(table).select("line", "problem").collect())
    assert len(problems) == 5 and problems["d/_b c.png, -2 ,x"] == "undecodable_image"


def test_product_images_are_packed_from_a_folder(spark, tmp_path, inputs, table):
    source_dfs = create_keywords_df(spark, "Bags", "Tops"), create_results_df(
        spark, Bags=[item("lost")], Tops=[item("a")] * 2
    )
    keywords_df, results_df = (
        df.withColumn("search_index", col("keywords")) for df in source_dfs
    )
    pack_product_pictures(
        keywords_df,
        results_df,
        ImageFolder(inputs[1]),
        f"{tmp_path}/out/a",
        table,
        image_host="",
    )
    assert read_tfrecord_payloads(tmp_path / "out") == [
        example(image_raw=[GREYSCALE_PNG], label=[0])
    ]
    assert to_multiset(spark.table(table)) == to_multiset([(0, "Tops")])


def test_repacking_keeps_valid_records_and_leaves_archive_unchanged(spark, tmp_path):
    # The second file is intentionally truncated.
    archive = {
        "a.tfrecord": encode_tfrecord(b"1"),
        "d/b.tfrecord": encode_tfrecord(b"2") + encode_tfrecord(b"3")[:-1],
        "c.tmp": encode_tfrecord(b"4"),
    }
    assert (
        len(
            repack_shards(
                spark, write_files(tmp_path / "in", archive), f"{tmp_path}/out/a"
            )
        )
        == 1
    )
    assert read_tfrecord_payloads(tmp_path / "out") == [b"1", b"2"]
    assert all(
        (tmp_path / "in" / name).read_bytes() == content
        for name, content in archive.items()
    )


def test_image_examples_match_protobuf_reference(spark, data_dir):
    messages = {
        line_id: example(image_raw=[content], label=[label])
        for line_id, label, content in iter_valid_manifest_entries(data_dir)
    }
    expected = [
        (line_id, len(message), md5(message).hexdigest())
        for line_id, message in messages.items()
    ]
    assert to_multiset(encode_image_examples(spark, data_dir)) == to_multiset(expected)


def test_pixel_records_match_reference_decoder(spark, data_dir):
    images = [
        (label, decode_png_pixels(content))
        for _, label, content in iter_valid_manifest_entries(data_dir)
    ]
    expected = [
        (label, len(pixels), md5(pixels).hexdigest())
        for label, pixels in images
        if pixels
    ]
    assert to_multiset(pixel_records_job(spark, data_dir)) == to_multiset(expected)
