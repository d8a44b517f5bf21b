"""A positional inverted index over a corpus, with phrase and proximity search.

The index is a Parquet table. Documents are grouped into segments of a few megabytes, and each term has
one posting list per segment, so even the most frequent word causes no oversized rows or skewed tasks.
"""

from collections import defaultdict
from functools import cache, partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loadbay.llm.corpus import select_and_cast, select_texts
from loadbay.llm.text_arrays import (
    LOWERCASE_TABLE,
    list_by_row,
    split_words,
    iter_text_chunks,
)
from loadbay.operators.skew import (
    fan_out_join,
    lookup_join,
    prefilter_by_keys,
    ensure_parallelism,
)
from loadbay.runtime import (
    SMALL_BATCH_CONF,
    Batches,
    map_batches,
    materialize,
    scratch_folder,
    session_defaults,
    ship_package,
)

SEGMENT_BYTES = 8 << 20
PHRASES_PER_TASK = 100_000

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in LOWERCASE_TABLE
)

# Each row is a posting list (term, n, positions) or, if term is null, a document (slot, doc_id, n words).
# Positions are word offsets within the segment, whose documents are concatenated in slot order.
_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "n": pa.int32(),
        "positions": pa.list_(pa.int32()),
        "slot": pa.int32(),
        "doc_id": pa.int64(),
    }
)
_MATCH_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "slot": pa.int32(),
        "doc_id": pa.int64(),
        "query_id": pa.string(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
# Make Parquet store positions with bit-packed delta encoding.
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}


def tokenize_words(text: Column) -> Column:
    """Tokenize ``text`` the same way as the index, lowercasing only A-Z."""
    return regexp_extract_all(
        translate(text, ascii_uppercase, ascii_lowercase), lit(_WORD_PATTERN), 0
    )


def build_index(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Index every word of ``docs`` without a shuffle, writing to the new directory ``path`` or to scratch space.

    Each row is a separate document identified by ``segment`` and ``slot``, even if its id is null or duplicated.
    """
    path = path or f"{scratch_folder(docs.sparkSession, 'index').uri}/entries"
    index_fn = partial(_index_batches, segment_bytes=SEGMENT_BYTES)
    entries = map_batches(
        ensure_parallelism(select_texts(docs)),
        index_fn,
        from_arrow_schema(_INDEX_SCHEMA),
    )
    with session_defaults(docs.sparkSession, SMALL_BATCH_CONF):
        entries.write.options(**_DELTA_ENCODING_OPTIONS).parquet(path)
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(path)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``segment``, ``slot``, ``doc_id`` and ``n_words`` for every indexed document."""
    return index.where("term IS NULL").select(
        "segment", "slot", "doc_id", col("n").cast("long").alias("n_words")
    )


def _index_batches(batches: Batches, segment_bytes: int) -> Batches:
    for segment, chunk in enumerate(
        iter_text_chunks(batches, segment_bytes), TaskContext.get().partitionId() << 32
    ):
        words, row_indices = split_words(chunk["text"], _NORMALIZATION_TABLE)
        posting_lists = _build_posting_lists(words)
        n_words = np.bincount(row_indices, minlength=len(chunk))
        yield _build_index_batch(
            segment, n=n_words, slot=np.arange(len(chunk)), doc_id=chunk["doc_id"]
        )
        yield _build_index_batch(
            segment,
            n=posting_lists.value_lengths(),
            term=words.dictionary,
            positions=posting_lists,
        )


def _build_posting_lists(words: pa.DictionaryArray) -> pa.ListArray:
    term_ids = words.indices.to_numpy()
    term_and_position = np.left_shift(term_ids, 32, dtype=np.int64)
    term_and_position |= np.arange(len(term_ids), dtype=np.int32)
    term_and_position.sort()
    return list_by_row(
        term_and_position.astype(np.int32), term_ids, len(words.dictionary)
    )


def _build_index_batch(
    segment: int, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    n_rows = len(columns["n"])
    columns["segment"] = np.full(n_rows, segment)
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in _INDEX_SCHEMA
        ],
        _INDEX_SCHEMA,
    )


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Search the index for ``phrases`` (``query_id`` and a ``words`` array). A query may have many phrases.

    A phrase matches when its words appear in order, with at most ``slop`` other words between them in total.
    Returns one row per matching document and query: ``segment``, ``slot``, ``doc_id``, ``query_id`` as a
    string, and ``spans``, the ``start`` and ``end`` word offsets of the shortest match at each start position.

    Each phrase is routed only to the segments that contain its rarest word. Within a segment, the posting
    lists are shifted by their word's offset in the phrase and intersected in ascending order of frequency.

    Empty phrases never match, and repeated phrases are deduplicated.
    """
    ship_package(index.sparkSession)
    distinct_phrases = select_and_cast(
        phrases, query_id="string", words="array<string>"
    ).distinct()
    phrases_with_id = materialize(
        distinct_phrases.withColumn("phrase", monotonically_increasing_id())
    )
    term_stats = _term_statistics(index, phrases_with_id)
    plans = materialize(_order_terms_by_frequency(phrases_with_id, term_stats))
    postings = prefilter_by_keys(
        index.where("term IS NOT NULL"), _distinct_terms(plans), ["term"]
    )

    n_blocks = plans.count() // PHRASES_PER_TASK + 1
    keyed_plans = plans.withColumns(
        {"term": expr("words[order[0]]"), "block": pmod(F.hash(*plans), lit(n_blocks))}
    )
    # The join key can be skewed: one word may be the rarest in many phrases and still occur in every segment.
    probes = fan_out_join(
        postings.select("term", "segment"), keyed_plans, ["term"], sizes=term_stats
    )
    entries = postings.unionByName(index.where("term IS NULL")).select(
        *(col(name).alias(name) for name in index.columns),
        explode(sequence(lit(0), lit(n_blocks - 1))).alias("block"),
    )

    def search(segment_probes: pa.Table, segment_entries: pa.Table) -> pa.Table:
        return _search_segment(segment_probes, segment_entries, slop)

    cogrouped = probes.groupBy("segment", "block").cogroup(
        entries.groupBy("segment", "block")
    )
    return cogrouped.applyInArrow(search, from_arrow_schema(_MATCH_SCHEMA))


def _distinct_terms(phrases: DataFrame) -> DataFrame:
    return materialize(phrases.select(explode("words").alias("term")).distinct())


def _term_statistics(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the corpus ``frequency`` and segment ``count`` of each phrase ``term`` found in the index."""
    terms = _distinct_terms(phrases)
    postings = prefilter_by_keys(index, terms, ["term"])
    totals = postings.groupBy("term").agg(
        F.sum("n").alias("frequency"), count("*").alias("count")
    )
    return materialize(totals.join(terms, "term", "left_semi"))


def _order_terms_by_frequency(
    phrases_with_id: DataFrame, term_stats: DataFrame
) -> DataFrame:
    """Add ``order``, the word offsets by ascending frequency. Drop phrases with unindexed words, which cannot match."""
    phrase_terms = phrases_with_id.select(
        "phrase", posexplode("words").alias("offset", "term")
    )
    term_orders = (
        lookup_join(phrase_terms, term_stats, ["term"])
        .groupBy("phrase")
        .agg(
            sort_array(collect_list(struct("frequency", "offset")))["offset"].alias(
                "order"
            )
        )
    )
    return (
        phrases_with_id.join(term_orders, "phrase")
        .where("size(order) = size(words)")
        .drop("phrase")
    )


def _search_segment(probes: pa.Table, entries: pa.Table, slop: int) -> pa.Table:
    if not len(probes):
        return _MATCH_SCHEMA.empty_table()
    documents = entries.filter(pc.is_null(entries["term"])).sort_by("slot")
    doc_offsets = np.concatenate([[0], np.cumsum(documents["n"].to_numpy())])
    row_by_term = {term: row for row, term in enumerate(entries["term"].to_pylist())}

    @cache
    def get_positions(term: str) -> np.ndarray:
        return entries["positions"][row_by_term[term]].values.to_numpy()

    matches = defaultdict(set)
    for query_id, words, order in zip(
        *(probes[name].to_pylist() for name in ("query_id", "words", "order"))
    ):
        if not all(word in row_by_term for word in words):
            continue
        starts, ends = _find_phrase_spans(
            [get_positions(word) for word in words], order, slop
        )
        slots = np.searchsorted(doc_offsets, starts, "right") - 1
        for slot, start, end in zip(
            slots.tolist(), starts - doc_offsets[slots], ends - doc_offsets[slots]
        ):
            if doc_offsets[slot] + end <= doc_offsets[slot + 1]:
                matches[slot, query_id].add((start, end))
    segment = probes["segment"][0].as_py()
    doc_ids = documents["doc_id"].to_pylist()
    rows = [
        (segment, slot, doc_ids[slot], query_id, sorted(spans))
        for (slot, query_id), spans in matches.items()
    ]
    return pa.Table.from_pylist(
        [dict(zip(_MATCH_SCHEMA.names, row)) for row in rows], _MATCH_SCHEMA
    )


def _find_phrase_spans(
    posting_lists: list[np.ndarray], order: list[int], slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of a phrase's matches, given the sorted positions of each of its words."""
    starts = posting_lists[order[0]] - order[0]
    for offset in order[1:]:
        starts = starts[
            _has_position_within(posting_lists[offset], starts + offset, slop)
        ]
        if not len(starts):
            return starts, starts
    if not slop:
        return starts, starts + len(posting_lists)
    starts = last_positions = posting_lists[0][
        _has_position_within(starts, posting_lists[0], slop)
    ]
    for offset, positions in enumerate(posting_lists[1:], 1):
        next_positions = positions.take(
            np.searchsorted(positions, last_positions, "right"), mode="clip"
        )
        is_match = (next_positions > last_positions) & (
            next_positions <= starts + offset + slop
        )
        starts = starts[is_match]
        last_positions = next_positions[is_match]
    return starts, last_positions + 1


def _has_position_within(
    positions: np.ndarray, targets: np.ndarray, max_distance: int
) -> np.ndarray:
    candidates = positions.take(
        np.searchsorted(positions, targets - max_distance), mode="clip"
    )
    return np.abs(candidates - targets) <= max_distance
