"""A context-mixing language model stored as a Spark table, so it scales with the corpus.

Spark counts the distinct events in all texts and shards them by the last two bytes of their history.
Each long context therefore belongs to one shard, and each task builds only its shard's counters. The
shard count grows with the number of events, and skew is bounded because a two-byte key has at most
``2 ** 24`` distinct events. Only the byte-pair counts and the mixer weights, both of fixed size, are
collected to the driver.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    xxhash64,
)

from loadbay.llm.context_mixing import LONG_CONTEXT, ORDER, Mixer, count_bits
from loadbay.llm.text_arrays import get_bytes_and_offsets, iter_text_chunks
from loadbay.operators.skew import ensure_parallelism
from loadbay.runtime import Batches, map_batches, materialize

EVENTS_PER_SHARD = 1 << 17
PRICES_PER_TASK = 1 << 19

_CHUNK_BYTES = 4 << 20
# End-of-text marker and padding for the initial history. Neither byte occurs in valid UTF-8.
_END, _FILL = 0xFF, 0xFE


def extract_byte_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one event per byte (A-Z lowercased) and end-of-text marker, and each text's first event index."""
    data, offsets = get_bytes_and_offsets(texts)
    view = memoryview(data)
    separator = bytes([_END, *[_FILL] * ORDER])
    parts = (view[start:stop] for start, stop in zip(offsets, offsets[1:]))
    stream = separator.join([b"", *parts, bytes(8)]).lower()
    windows = np.ndarray(
        len(data) + len(separator) * len(texts), "<i8", stream, offset=1, strides=1
    )
    is_event = np.ones(len(windows), bool)
    is_event[
        offsets[1:]
        + len(separator) * np.arange(len(texts))
        + np.arange(1, len(separator))[:, None]
    ] = False
    events = windows[is_event]
    events &= (256 << 8 * ORDER) - 1
    return events, offsets[:-1] + np.arange(len(texts))


def count_events(texts: DataFrame) -> DataFrame:
    """Return each distinct ``event`` in the non-null ``text`` column with its count ``n``."""
    partial_counts = map_batches(
        ensure_parallelism(texts.select("text")),
        _count_event_batches,
        "event long, n long",
    )
    return materialize(partial_counts.groupBy("event").agg(F.sum("n").alias("n")))


def _count_event_batches(batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        codes, unique_events = pd.factorize(
            extract_byte_events(chunk["text"])[0], size_hint=EVENTS_PER_SHARD
        )
        yield pa.record_batch({"event": unique_events, "n": np.bincount(codes)})


class ContextModel(NamedTuple):
    """A trained model: counts of training ``events``, their rollup to ``byte_pairs``, and mixer ``parameters``."""

    events: DataFrame
    n_shards: int
    byte_pairs: pa.Table
    parameters: np.ndarray

    def price(self, events: DataFrame) -> DataFrame:
        """Add a ``bits`` column with each event's coding cost to the output of :func:`count_events`.

        Events are cogrouped with the model shard that holds their contexts. If they far outnumber the
        training events, they are salted into blocks and each shard is replicated to every block.
        """
        byte_pairs = self.byte_pairs
        mixer = Mixer(self.parameters)

        def score_block(query_events: pa.Table, train_events: pa.Table) -> pa.Table:
            bits = mixer.costs(
                query_events["event"].to_numpy(),
                count_bits(train_events.sort_by("event"), byte_pairs),
            )
            return query_events.select(["event", "n"]).append_column(
                "bits", pa.array(bits)
            )

        n_blocks = events.count() // (self.n_shards * PRICES_PER_TASK) + 1
        salt = pmod(F.hash("event"), lit(n_blocks))
        all_salts = explode(sequence(lit(0), lit(n_blocks - 1)))
        query_groups, train_groups = (
            _assign_shards(df, self.n_shards, block.alias("block")).groupBy(
                "shard", "block"
            )
            for df, block in ((events, salt), (self.events, all_salts))
        )
        return query_groups.cogroup(train_groups).applyInArrow(
            score_block, "event long, n long, bits float"
        )


def train_context_model(texts: DataFrame) -> ContextModel:
    """Train on every byte of the non-null ``text`` column, fitting one mixer per shard and averaging them."""
    events = count_events(texts)
    dropped_bits = 8 * (ORDER - LONG_CONTEXT + 1)
    by_pair = events.groupBy(
        shiftleft(shiftright("event", dropped_bits), dropped_bits).alias("event")
    )
    byte_pairs = by_pair.agg(F.sum("n").alias("n")).toArrow().sort_by("event")

    def train_shard(shard: pa.Table) -> pa.Table:
        shard, mixer = shard.sort_by("turn"), Mixer()
        mixer.learn(
            shard["event"].to_numpy(),
            shard["n"].to_numpy(),
            count_bits(shard, byte_pairs),
        )
        return pa.table(
            {"place": np.arange(len(mixer.parameters)), "value": mixer.parameters}
        )

    n_shards = events.count() // EVENTS_PER_SHARD + 1
    shards = _assign_shards(events, n_shards, xxhash64("event").alias("turn")).groupBy(
        "shard"
    )
    shard_params = shards.applyInArrow(train_shard, "place long, value float")
    mean_params = (
        shard_params.groupBy("place")
        .agg(avg("value").alias("value"))
        .toArrow()
        .sort_by("place")
    )
    mixer = Mixer(mean_params["value"].to_numpy() if len(mean_params) else None)
    return ContextModel(events, n_shards, byte_pairs, mixer.parameters)


def _assign_shards(events: DataFrame, n_shards: int, extra_column: Column) -> DataFrame:
    last_bytes = shiftright("event", 8 * (ORDER - LONG_CONTEXT)) % (
        1 << 8 * LONG_CONTEXT
    )
    shard = pmod(xxhash64(last_bytes), lit(n_shards))
    # Re-alias the columns so that a DataFrame can be cogrouped with itself.
    return events.select(
        col("event").alias("event"),
        col("n").alias("n"),
        shard.alias("shard"),
        extra_column,
    )
