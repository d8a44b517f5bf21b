"""Test that a Python task's peak memory does not grow with partition size. All records are synthetic."""

import tracemalloc

import pyarrow as pa
from pyspark.sql.functions import lit

from loadbay.operators import examples
from loadbay.runtime import iter_rows
from loadbay.sources import tfrecord


def measure_peak_memory(task, batch):
    tracemalloc.start()
    try:
        task(iter([batch]))
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_write_memory_usage_is_bounded(tmp_path):
    def write_batches(batches):
        tfrecord._write_shard(
            str(tmp_path), (payload for (payload,) in iter_rows(batches))
        )

    batch = pa.record_batch({"payload": [bytes(400)] * 10_000})
    assert measure_peak_memory(write_batches, batch) < 1.5 * measure_peak_memory(
        write_batches, batch.slice(0, 2_000)
    )


def test_decode_memory_usage_is_bounded(spark, monkeypatch):
    encoded_df = examples.encode_examples(
        spark.range(1), {"image_raw": lit(bytes(400))}
    )
    batch = pa.RecordBatch.from_pylist([encoded_df.first().asDict()] * 10_000)
    monkeypatch.setattr(examples, "map_batches", lambda df, task, schema: task)
    decode_task = examples.decode_examples(
        encoded_df, "example", {"image_raw": examples.BYTES}
    )

    def decode_and_count(batches):
        return sum(map(len, decode_task(batches)))

    assert decode_and_count([batch]) == 10_000
    assert measure_peak_memory(decode_and_count, batch) < 1.5 * measure_peak_memory(
        decode_and_count, batch.slice(0, 2_000)
    )
