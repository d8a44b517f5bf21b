from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, timestamp_micros, transform, when

from loadbay.functions import list_text, numbers, text, times
from loadbay.functions.crc32c import crc32c, masked_crc32c, masked_crc32c_short
from loadbay.functions.png import decode_rgb
from tests.support import formats


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = spark.createDataFrame(
            list(enumerate(values)), f"n long, value {data_type}"
        )
        return [
            row[1] for row in sorted(df.select("n", column_fn(col("value"))).collect())
        ]

    return evaluate


def test_words_extracts_runs_of_ascii_letters_and_apostrophes(apply):
    lines = ["The cat, the CAT.", "don't stop ''", "café x2y it’s", "123"]
    expected = [
        ["The", "cat", "the", "CAT"],
        ["don't", "stop", "''"],
        ["caf", "x", "y", "it", "s"],
        [],
    ]
    assert apply(text.words, lines) == expected


def test_case_folding_does_not_convert_non_ascii_letters_to_ascii(apply):
    assert apply(text.folded_words, ["\u212aelvin İS", "1", None]) == [
        ["elvin", "s"],
        [],
        None,
    ]


def test_word_pairs_returns_bigrams(apply):
    token_lists = [["a", "b", "c"], ["a"], [], None]
    assert apply(text.word_pairs, token_lists, "array<string>") == [
        ["a b", "b c"],
        [],
        [],
        None,
    ]


def test_is_blank_matches_only_empty_or_unicode_whitespace_strings(apply):
    assert (
        apply(text.is_blank, ["", "\t \xa0\u2028", "\u200b", "1", " \x85x"])
        == [True] * 2 + [False] * 3
    )


def test_integers_are_parsed_strictly(apply):
    valid = {" 7\t": 7, "+07": 7, "-0": 0, "0" * 30 + "1": 1, str(-(2**63)): -(2**63)}
    invalid = ["", "1.0", "1e3", "+", "1 2", "٣", "\x1f1", str(2**63), None]
    assert apply(numbers.parse_integer, [*valid, *invalid]) == [*valid.values()] + [
        None
    ] * len(invalid)
    assert apply(numbers.parse_cents, ["9" * 15, "9" * 16, "5\n", "+5"]) == [
        10**15 - 1,
        None,
        None,
        None,
    ]


def test_utc_date_handles_timestamps_before_and_after_epoch(apply):
    dates = apply(
        lambda micros: times.utc_date(timestamp_micros(micros)),
        [-1, 0, times.DAY - 1],
        "long",
    )
    assert dates == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1)]


EDGE_CASE_LISTS = [
    [],
    [None],
    [""],
    ["a", None, "None"],
    ["it's", '"q"', "'\""],
    ["\\n", "\n\r\t"],
    ["é😀", "a', 'b"],
]


def parse_list(column):
    return when(
        list_text.is_list(column),
        transform(list_text.extract_list_elements(column), list_text.unquote),
    )


def test_render_list_matches_python_repr(apply):
    assert apply(list_text.render_list, [*EDGE_CASE_LISTS, None], "array<string>") == [
        *map(repr, EDGE_CASE_LISTS),
        None,
    ]


@pytest.mark.parametrize("render", [repr, ascii])
def test_list_literals_round_trip_including_large_inputs(apply, render):
    lists = [
        *EDGE_CASE_LISTS,
        ["\0\ufeff\ufffe\U0010ffff"],
        ["a\\é" * 20_000],
        ["x"] * 20_000,
    ]
    assert apply(parse_list, map(render, lists)) == lists


def test_escaped_surrogate_pair_decodes_to_one_character(apply):
    assert apply(parse_list, [r"[u'\ud83d\ude00']"]) == [["😀"]]


def test_is_list_rejects_malformed_literals(apply):
    literals = [
        "",
        "[",
        "['a' ]",
        "['a','b']",
        "[a]",
        "[uNone]",
        r"['\x4']",
        r"['\0']",
        "[] ",
        "['a'b']",
    ]
    assert not any(apply(list_text.is_list, literals))


def test_crc32c_matches_known_test_vectors():
    assert crc32c([b"123456789", bytes(32), b""]).tolist() == [
        0xE3069283,
        0x8A9136AA,
        0,
    ]
    assert masked_crc32c_short((40).to_bytes(8, "little")) == 0x4A1670FF


@settings(deadline=None, database=None)
@given(st.lists(st.binary(max_size=200), max_size=8))
def test_batched_crc32c_matches_bitwise_reference(messages):
    assert masked_crc32c(messages).tolist() == [
        formats.checksum(message) for message in messages
    ]


def test_crc32c_handles_long_message():
    message = np.random.default_rng(1).bytes(700_001)
    assert masked_crc32c([b"x", message])[1] == masked_crc32c_short(message)


def test_png_round_trip_with_every_filter_and_colour_type():
    rng = np.random.default_rng(2)
    shapes = [
        (h, w, c)
        for h, w in ((1, 1), (1, 7), (7, 1), (6, 9), (6, 9), (9, 6))
        for c in (1, 3, 4)
    ]
    for filters in ((0,), (1,), (2,), (3,), (4,), (4, 0, 3, 1, 2)):
        images = [rng.choice([0, 1, 2, 127, 128, 255], shape) for shape in shapes]
        for image, rgb in zip(
            images, decode_rgb([formats.png(image, filters) for image in images])
        ):
            assert np.array_equal(
                rgb, image[:, :, [0, 0, 0] if image.shape[2] == 1 else [0, 1, 2]]
            )


def test_corrupt_and_unsupported_pngs_decode_to_none():
    # These files are corrupted on purpose.
    image = np.ones((3, 3, 3), int)
    valid_png = formats.png(image)
    truncated = [valid_png[:length] for length in range(len(valid_png))]
    bit_flipped = [
        valid_png[:i] + bytes([valid_png[i] ^ 64]) + valid_png[i + 1 :]
        for i in range(len(valid_png))
    ]
    unsupported = [
        formats.png(image, **options)
        for options in ({"depth": 16}, {"interlace": 1}, {"filters": (5,)})
    ]
    unsupported += [
        formats.png(image, surplus=bytes(10**6)),
        formats.png(image[:, :, :2]),
    ]
    *failures, valid_rgb = decode_rgb(
        [*truncated, *bit_flipped, *unsupported, valid_png]
    )
    assert all(failure is None for failure in failures) and valid_rgb is not None
