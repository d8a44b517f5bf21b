import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadbay.llm.packing import (
    DEFAULT_TOKENIZER,
    bucket_sequences,
    decompose_documents,
    write_buckets,
)
from loadbay.llm.reports import packed_pieces
from loadbay.llm.token_ids import Encoder
from tests.llm.support import DOCS_SCHEMA, generate_text, with_clashing_columns
from tests.support.compare import to_multiset, read_dataset_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　a1.é漢🙂",
    "  ",
    "\n\n",
    "'s",
    "the",
    "<|endoftext|>",
]


def read_tokenizer_file(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    encoder = Encoder(read_tokenizer_file(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_file(name))

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_encodings_match()


def test_sample_pieces_cover_every_token_once(spark, sample_dir, ids_of):
    pieces = packed_pieces(spark, sample_dir).collect()
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces):
        pieces_by_doc[piece.doc_id].append(piece)
    for row in read_dataset_rows(sample_dir, "documents"):
        ids, start = ids_of(row["text"]), 0
        for piece in pieces_by_doc.pop(row["doc_id"]):
            assert (piece.start, piece.doc_tokens, piece.offset) == (start, len(ids), 0)
            assert piece.length == min(2048, 1 << (len(ids) - start).bit_length() - 1)
            assert piece.ids_crc32 == zlib.crc32(
                np.array(ids[start : start + piece.length], "<u4")
            )
            start += piece.length
        assert start == len(ids)
    assert not pieces_by_doc
    sorted_pieces = sorted(
        pieces, key=lambda piece: (-piece.length, piece.bucket_position)
    )
    assert [piece.sequence_id for piece in sorted_pieces] == list(range(len(pieces)))


def test_edge_cases_round_trip_through_parquet(
    spark, as_on_a_cluster, tmp_path, ids_of
):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(1, 60_000)),
        (4, "twice"),
        (4, "twice"),
        (None, "x" * 5000),
    ]
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    write_buckets(
        bucket_sequences(decompose_documents(docs, max_length=64)),
        str(tmp_path / "out"),
    )
    stored = spark.read.parquet(str(tmp_path / "out")).collect()
    actual = [
        (p.doc_id, pos, int(token))
        for p in stored
        for pos, token in enumerate(np.frombuffer(p.ids, "<u4"), p.start)
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, pos, token)
        for doc_id, text in rows
        for pos, token in enumerate(ids_of(text))
    )
    assert sorted(piece.sequence_id for piece in stored) == list(range(len(stored)))


def test_sequence_ids_do_not_depend_on_partitioning(spark):
    pieces = decompose_documents(
        spark.createDataFrame([(n, generate_text(n)) for n in range(40)], DOCS_SCHEMA)
    )
    expected = to_multiset(bucket_sequences(pieces))
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 37)
    try:
        assert to_multiset(bucket_sequences(pieces.repartition(3))) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_empty_table_and_invalid_max_length(spark):
    empty = spark.createDataFrame([], DOCS_SCHEMA)
    assert bucket_sequences(decompose_documents(empty)).collect() == []
    with pytest.raises(ValueError):
        decompose_documents(empty, max_length=1000)
