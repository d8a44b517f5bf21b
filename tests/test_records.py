import struct
from hashlib import md5
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from loadbay.operators.examples import (
    BYTES,
    FLOAT,
    INT64,
    decode_examples,
    encode_examples,
)
from loadbay.plans.images.archive import verify_record_shards, write_record_shards
from loadbay.plans.images.examples import encode_item_examples
from loadbay.sources import tfrecord
from loadbay.sources.tfrecord import read_tfrecords, verify_tfrecords, write_tfrecords
from tests.support.compare import to_multiset, read_dataset_rows
from tests.support.folders import write_files
from tests.support.formats import checksum, example, encode_tfrecord, decode_tfrecords


def encode_rows_as_examples(spark, rows, schema):
    df = spark.createDataFrame(rows, schema)
    examples_df = encode_examples(df, {name: col(name) for name in df.columns})
    return [bytes(row.example) for row in examples_df.collect()]


def test_example_and_tfrecord_frame_match_known_bytes(spark, tmp_path):
    payload = "0a260a140a09696d6167655f72617712070a050a036162630a0e0a056c6162656c12051a030a0101"
    assert encode_rows_as_examples(
        spark, [(1, b"abc")], "label long, image_raw binary"
    ) == [bytes.fromhex(payload)]
    write_tfrecords(spark.sql(f"SELECT X'{payload}' AS p"), "p", f"{tmp_path}/a")
    shard_bytes = (tmp_path / "a-00000-of-00001.tfrecord").read_bytes()
    assert shard_bytes.hex() == f"2800000000000000ff70164a{payload}0b1523f4"


def test_encodes_integers_and_lengths_of_every_varint_size(spark):
    numbers = [
        -1,
        -(2**63),
        2**63 - 1,
        *(2 ** (7 * n) - d for n in range(9) for d in (0, 1)),
    ]
    assert encode_rows_as_examples(spark, zip(numbers), "n long") == [
        example(n=[n]) for n in numbers
    ]
    blobs = [b"\xff" * size for size in (0, *range(110, 130), 16_383, 16_384, 2**21)]
    assert encode_rows_as_examples(spark, zip(blobs), "b binary") == [
        example(b=[blob]) for blob in blobs
    ]


def test_float_encoding_preserves_bit_patterns(spark):
    patterns = [Random(n).randrange(0x7F800000) for n in range(300)]
    patterns += [
        (exponent << 23) + step for exponent in range(1, 255) for step in (-1, 0, 1)
    ]
    values = [
        struct.unpack("<f", struct.pack("<I", bits))[0]
        for bits in (0, 1, 0x7F800000, *patterns)
    ]
    values += [-value for value in values] + [float("nan"), 0.1, 16_777_217.0]
    assert encode_rows_as_examples(spark, zip(values), "x double") == [
        example(x=[value]) for value in values
    ]


def test_lists_round_trip_and_empty_features_are_omitted(spark):
    schema = "b array<binary>, f array<float>, i array<long>"
    rows = [
        ([b"\xff\0", None, b""], [1.5, None, -2.0], [0, None, -300]),
        ([None], [], None),
    ]
    values = {"b": [b"\xff\0", b""], "f": [1.5, -2.0], "i": [0, -300]}
    messages = encode_rows_as_examples(spark, rows, schema)
    assert messages == [example(**values), example()]
    messages_df = spark.createDataFrame(zip(messages), "message binary")
    decoded_df = decode_examples(
        messages_df, "message", {"b": BYTES, "f": FLOAT, "i": INT64}
    )
    assert to_multiset(decoded_df) == to_multiset(
        [tuple(values.values()), (None, None, None)]
    )


def test_decodes_unpacked_lists_and_returns_null_for_malformed_messages(spark):
    # All messages except the first are intentionally invalid.
    unpacked = bytes.fromhex("0a0d0a0b0a016912061a040805087f")
    messages_df = spark.createDataFrame(
        zip([unpacked, unpacked[:-1], b"\xff", b"\0\0", None]), "message binary"
    )
    assert to_multiset(
        decode_examples(messages_df, "message", {"i": INT64})
    ) == to_multiset([([5, 127],)] + [(None,)] * 4)


def test_item_examples_match_protobuf_reference(spark, data_dir):
    def build_expected_row(listing):
        item = listing["item"]
        amount = (item["price"] or {}).get("amount") or ""
        message = example(
            features=[
                text.encode() for text in item["features"] or [] if text is not None
            ],
            pos=[listing["pos"]],
            price=(
                [float(amount)]
                if amount.isascii() and amount.isdigit() and len(amount) <= 15
                else []
            ),
        )
        return (
            listing["keywords"],
            listing["search_index"],
            listing["pos"],
            len(message),
            md5(message).hexdigest(),
        )

    listings = [
        row for row in read_dataset_rows(data_dir, "search_results") if row["item"]
    ]
    assert to_multiset(encode_item_examples(spark, data_dir)) == to_multiset(
        map(build_expected_row, listings)
    )


def test_written_frames_have_correct_checksums(spark, data_dir):
    contents = [row["content"] for row in read_dataset_rows(data_dir, "image_files")]
    assert to_multiset(write_record_shards(spark, data_dir)) == to_multiset(
        (len(c), checksum(struct.pack("<Q", len(c))), checksum(c), md5(c).hexdigest())
        for c in contents
    )


def test_write_creates_empty_shards_and_removes_stale_shards(spark, tmp_path):
    single_row_df = spark.sql("SELECT X'01' AS p")
    write_tfrecords(
        single_row_df.filter("false"), "p", f"{tmp_path}/a", ".rec", num_shards=5
    )
    assert len(list(tmp_path.glob("*.rec"))) == 5
    write_tfrecords(single_row_df, "p", f"{tmp_path}/a", ".rec", num_shards=3)
    shards = sorted(tmp_path.rglob("*.rec"))
    assert [shard.name for shard in shards] == [
        f"a-0000{n}-of-00003.rec" for n in range(3)
    ]
    assert b"".join(shard.read_bytes() for shard in shards) == encode_tfrecord(b"\x01")


def test_task_retry_creates_no_duplicates_and_failed_write_publishes_nothing(
    spark, tmp_path
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    payloads_df = spark.range(50_000, numPartitions=2).selectExpr(
        "binary(string(id)) AS p"
    )
    write_tfrecords(
        payloads_df.mapInArrow(fail_first_attempt, "p binary"), "p", f"{tmp_path}/a"
    )
    with pytest.raises(Exception, match="column p is null"):
        write_tfrecords(
            payloads_df.union(spark.sql("SELECT binary(NULL)")), "p", f"{tmp_path}/a"
        )
    assert to_multiset(
        read_tfrecords(spark, str(tmp_path)).select("payload")
    ) == to_multiset(payloads_df)


def verdicts(shards):
    for name, content in shards.items():
        status, payloads = decode_tfrecords(content)
        yield name, status, len(payloads), sum(
            len(payload) + 16 for payload in payloads
        )


def test_verification_detects_first_corrupt_record(spark, data_dir):
    shards = {
        row["shard_name"]: row["content"]
        for row in read_dataset_rows(data_dir, "record_shards")
    }
    assert to_multiset(verify_record_shards(spark, data_dir)) == to_multiset(
        verdicts(shards)
    )


@pytest.mark.parametrize("section_bytes", [50, 1 << 20])
def test_read_results_are_independent_of_file_split_size(
    spark, tmp_path, monkeypatch, section_bytes
):
    monkeypatch.setattr(tfrecord, "SECTION_BYTES", section_bytes)
    valid_shard = b"".join(
        encode_tfrecord(payload)
        for payload in [b"", encode_tfrecord(b"inner"), b"x" * 70, b"y", b"z"] * 2
    )
    # Intentionally truncated or corrupted copies of the shard.
    shards = {
        f"cut{n}.tfrecord": valid_shard[:n] for n in range(len(valid_shard), -1, -11)
    }
    shards |= {
        f"bit{n}.tfrecord": valid_shard[:n] + b"\xaa" + valid_shard[n + 1 :]
        for n in range(0, len(valid_shard), 7)
    }
    root = write_files(tmp_path, shards)
    assert to_multiset(verify_tfrecords(spark, root)) == to_multiset(verdicts(shards))
    assert to_multiset(
        read_tfrecords(spark, root).select("shard_name", "record_no", "payload")
    ) == to_multiset(
        (name, record_no, payload)
        for name, content in shards.items()
        for record_no, payload in enumerate(decode_tfrecords(content)[1], start=1)
    )
