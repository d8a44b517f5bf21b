"""Document scoring with the context-mixing language model and a unigram baseline.

Both models are tables that grow with the corpus, and a document's score is a sum over its matching entries.
A bounded number of the most frequent entries is broadcast for map-side lookup; the rest are joined.
"""

from functools import partial
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from loadbay.llm.context_model import (
    count_events,
    extract_byte_events,
    train_context_model,
)
from loadbay.llm.corpus import select_texts
from loadbay.llm.text_arrays import list_by_row, split_words, iter_text_chunks
from loadbay.operators.skew import lookup_join, ensure_parallelism
from loadbay.runtime import Batches, map_batches, materialize

# Size limits for the two broadcasts. They affect where a value is looked up, not the result.
MAX_COMMON_EVENTS = 1 << 22
MAX_COMMON_WORDS = 1 << 21
_COMMON_WORD_BYTES = 24

_CHUNK_BYTES = 4 << 20
_SCORED_SCHEMA = (
    "doc_id long, n_bytes long, common_bits double, rare_events array<long>,"
    " n_words long, n_common long, common_logs double, rare_words array<string>"
)


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every row of ``docs`` with models trained on all of ``training``. A-Z are lowercased.

    ``score`` is the context-mixing model's log10 probability of the text and its end marker, and ``bits``
    is the equivalent code length. ``bits_per_byte`` counts the end marker as a byte. ``base_score`` is the
    log10 probability under a unigram model with add-one smoothing, whose tokens are whitespace-separated
    words followed by one end token. ``n_tokens`` is the document's token count, ``n_known`` is how many
    of those were seen in training, and ``train_tokens`` is the total number of training tokens.

    A null or empty text is scored as just the end marker. Without training data, every bit costs one bit
    and ``base_score`` is 0. Every row is counted and scored, even if its id is null or duplicated.
    """
    docs = select_texts(docs)
    training = select_texts(training).select("text")
    event_costs = materialize(train_context_model(training).price(count_events(docs)))
    partial_counts = map_batches(
        ensure_parallelism(training), _count_tokens, "token string, n long"
    )
    vocabulary = materialize(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
    totals = vocabulary.agg(
        count("*"), F.sum("n"), expr("sum(n) FILTER (WHERE token = '')")
    ).fillna(0)
    vocab_size, train_tokens, n_end_tokens = totals.first()

    partial_scores = _score_frequent_items(docs, event_costs, vocabulary)
    # A rare event cannot be a hot key, but a word can if it is too long to broadcast or is out of vocabulary.
    rare_events = partial_scores.select(
        "row", explode("rare_events").alias("event")
    ).join(event_costs, "event")
    event_sums = rare_events.groupBy("row").agg(F.sum("bits").alias("rare_bits"))
    rare_words = lookup_join(
        partial_scores.select("row", explode("rare_words").alias("token")),
        vocabulary,
        ["token"],
    )
    word_sums = rare_words.groupBy("row").agg(
        count("*").alias("n_rare"), expr("sum(log10(n + 1)) AS rare_logs")
    )

    n_tokens = col("n_words") + 1
    bits = expr("common_bits + coalesce(rare_bits, 0)")
    log_numerator = expr("common_logs + coalesce(rare_logs, 0)") + log10(
        n_end_tokens + 1
    )
    return (
        partial_scores.join(event_sums, "row", "left")
        .join(word_sums, "row", "left")
        .select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (expr("n_common + coalesce(n_rare, 0)") + int(n_end_tokens > 0)).alias(
                "n_known"
            ),
            lit(train_tokens).cast("long").alias("train_tokens"),
            (log_numerator - n_tokens * log10(train_tokens + vocab_size + 1)).alias(
                "base_score"
            ),
            (-log10(2) * bits).alias("score"),
            bits.alias("bits"),
            (bits / (col("n_bytes") + 1)).alias("bits_per_byte"),
        )
    )


def _count_tokens(batches: Batches) -> Batches:
    """Count tokens per chunk. The end token is the empty string, which cannot collide with a word."""
    for chunk in iter_text_chunks(batches, 2 * _CHUNK_BYTES):
        words, _ = split_words(chunk["text"])
        yield pa.record_batch(
            {"token": words.dictionary, "n": np.bincount(words.indices.to_numpy())}
        )
        yield pa.record_batch({"token": [""], "n": [len(chunk)]})


def _score_frequent_items(
    docs: DataFrame, event_costs: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return each document's unique ``row`` id, sums over its frequent events and words, and arrays of the rest."""
    broadcast = docs.sparkSession.sparkContext.broadcast
    events = (
        filter_frequent_rows(event_costs, MAX_COMMON_EVENTS)
        .select("event", "bits")
        .toArrow()
    )
    words = (
        filter_frequent_rows(vocabulary, MAX_COMMON_WORDS)
        .where(octet_length("token") <= _COMMON_WORD_BYTES)
        .toArrow()
    )
    event_bits = pd.Series(events["bits"].to_numpy(), events["event"].to_numpy())
    score_fn = partial(
        _score_batches, events=broadcast(event_bits), words=broadcast(words)
    )
    scored = map_batches(ensure_parallelism(docs), score_fn, _SCORED_SCHEMA)
    return materialize(scored.withColumn("row", monotonically_increasing_id()))


def filter_frequent_rows(counts: DataFrame, limit: int) -> DataFrame:
    """Return the rows whose ``n`` exceeds ``1 / limit`` of the total. There are always fewer than ``limit``."""
    (total,) = counts.agg(F.sum("n")).first()
    return counts.where(col("n") > (total or 0) // limit)


def _score_batches(batches: Batches, events: Broadcast, words: Broadcast) -> Batches:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        sums = _event_sums(chunk["text"], events.value) | _word_sums(
            chunk["text"], words.value
        )
        yield pa.record_batch({"doc_id": chunk["doc_id"], **sums})


def _event_sums(texts: pa.Array, common: pd.Series) -> dict:
    events, starts = extract_byte_events(texts)
    indices = common.index.get_indexer(events)
    rare_indices = np.flatnonzero(indices < 0)
    return {
        "n_bytes": pc.binary_length(texts).cast(pa.int64()),
        # The lookup returns -1 for rare events, which selects the appended zero.
        "common_bits": np.add.reduceat(
            np.append(common, np.float32(0))[indices], starts, dtype=np.float64
        ),
        "rare_events": list_by_row(
            events[rare_indices],
            np.searchsorted(starts, rare_indices, "right") - 1,
            len(texts),
        ),
    }


def _word_sums(texts: pa.Array, common: pa.Table) -> dict:
    words, row_indices = split_words(texts)
    dictionary_counts = common["n"].take(pc.index_in(words.dictionary, common["token"]))
    counts = dictionary_counts.fill_null(0).to_numpy()[words.indices.to_numpy()]
    is_rare = counts == 0
    return {
        "n_words": np.bincount(row_indices, minlength=len(texts)),
        "n_common": np.bincount(row_indices[~is_rare], minlength=len(texts)),
        "common_logs": np.bincount(
            row_indices, np.log10(counts + 1), len(texts)
        ).astype(np.float64),
        "rare_words": list_by_row(
            words.filter(is_rare).dictionary_decode(), row_indices[is_rare], len(texts)
        ),
    }
