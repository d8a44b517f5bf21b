"""Generate small edge-case datasets with ties, duplicates, hot keys, nulls and adversarial strings.

All data is synthetic, including the corrupted lines and files.
"""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from loadbay.schemas import DATASET_SCHEMAS
from tests.support.formats import example, encode_tfrecord, png

START = datetime(2024, 3, 1, 22, tzinfo=timezone.utc)

# U+FFFD sorts before the emoji by code point, but after it in UTF-16.
_PHRASES = ["red shoes", "Red  Shoes", " red\tshoes ", "red", "", "123"]
_PHRASES += ["\ufffd", "😀", 'a "b" \\', "\u212aelvin İs"]
_SEARCH_INDEXES = ["All", "Shoes", "shoes", "", "Bags"]
_ASINS = ["HOT"] * 12 + [None, "", "\ufffd", "😀", *(f"P{n}" for n in range(24))]
_TITLES = [
    None,
    "",
    "Red Shoes",
    "shoes, RED red",
    "Kelvin's café",
    "\u212aelvin is 123",
    "😀",
]
_AMOUNTS = [
    None,
    "",
    "0",
    "007",
    "-1",
    "+5",
    " 1999 ",
    "19.99",
    "5\n",
    "٣",
    "9" * 15,
    "9" * 16,
    "9" * 19,
]
_AMOUNTS += ["1000"] * 12 + ["800", "801", "50", "49", "20000", "20001", "16777217"]
_FEATURES = [
    None,
    "",
    " ",
    "a",
    "a",
    "b",
    "b",
    "c",
    " a\t",
    "it's",
    'say "hi"',
    "'\"\\",
    "x\r\n\ty",
    "é😀",
    "None",
]
_FILE_NAMES = [
    "a.png",
    "d/a.png",
    "d/e/_b.png",
    ".c.png",
    "_d/x y+%20.png",
    "a:b[1]*.png",
    "é😀.gz",
    "k=v/A.PNG",
]


def write_edge_case_datasets(folder: Path, seed: int = 11) -> str:
    rng = Random(seed)
    searches = [
        (keywords, search_index)
        for keywords in _PHRASES
        for search_index in _SEARCH_INDEXES
    ]
    write_datasets(
        folder,
        search_keywords=_generate_search_keywords(rng, searches),
        search_results=_generate_search_results(rng, searches),
        stored_products=_generate_stored_products(rng),
        keyword_queue=_generate_queue_rows(rng, searches),
        manifest_lines=_generate_manifest_lines(rng),
        image_files=_generate_image_files(seed),
        record_shards=_generate_tfrecord_shards(),
        text_lines=_generate_text_lines(rng),
        person_ids=_generate_person_ids(),
        person_feed=_generate_person_feed(rng),
        search_pages=_pages(rng, searches),
    )
    return str(folder)


def write_datasets(folder: Path, **datasets: list) -> None:
    """Write every dataset as Parquet, using an empty table for any that are not provided."""
    for name, spark_schema in DATASET_SCHEMAS.items():
        schema = to_arrow_schema(spark_schema)
        rows = [
            r if isinstance(r, dict) else dict(zip(schema.names, r))
            for r in datasets.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")


def _random_timestamp(rng: Random) -> datetime:
    """Return a timestamp, usually on a 15-minute boundary so that exact 30- and 60-minute gaps are common."""
    days = rng.choice([0, 0, 0, 0, 14, 20])
    micros = rng.choice([0, 0, 0, 1, -1])
    return START + timedelta(
        days=days, minutes=15 * rng.randrange(20), microseconds=micros
    )


def _random_price(rng: Random) -> dict | None:
    currency = rng.choice(["USD"] * 6 + ["usd", None])
    return rng.choice(
        [None] + [{"amount": rng.choice(_AMOUNTS), "currency_code": currency}] * 5
    )


def _random_item(rng: Random) -> dict:
    asin = rng.choice(_ASINS + [f"U{rng.randrange(200)}"] * 8)
    image_url = f"https://img.example.com/{rng.choice(_FILE_NAMES + ['empty.png', 'absent.png'])}"
    is_regular_item = asin is not None and asin.startswith("U")
    return {
        "asin": asin,
        "title": (
            f"title {rng.randrange(60)}" if is_regular_item else rng.choice(_TITLES)
        ),
        "detail_page_link": rng.choice([None, "", "link"]),
        "l_image": {
            "url": (
                f"title {rng.randrange(90)}"
                if is_regular_item
                else rng.choice([None, "", image_url])
            )
        },
        "features": rng.choice([None, rng.choices(_FEATURES, k=rng.randrange(4))]),
        "price": _random_price(rng),
        "lowest_price": _random_price(rng),
        "highest_price": _random_price(rng),
    }


def _generate_search_results(rng: Random, searches: list) -> list:
    rows = []
    for i, search in enumerate(searches):
        n_results = 110 if i == 1 else rng.choice([0, 1, 1, 2, 2, 3, 4, 6, 9, 14])
        for pos in range(1, n_results + 1):
            item = _random_item(rng)
            if i != 1 and rng.random() < 0.07:
                item = rng.choice([None, {**item, "l_image": None}])
            rows += [(*search, pos, item, _random_timestamp(rng))] * rng.choice(
                [1, 1, 1, 1, 3]
            )
    return rng.sample(rows, len(rows))


def _generate_search_keywords(rng: Random, searches: list) -> list:
    pool = (
        searches
        + [searches[1]] * 8
        + [(None, "All"), ("red", None), (None, None), (" ", "All")] * 2
    )
    return [
        (n, *rng.choice(pool), rng.choice([None, -4, 0, 1, 1, 2]))
        for n in range(-45, 45)
    ]


def _generate_stored_products(rng: Random) -> list:
    feature_reprs = [
        None,
        "[]",
        "[None]",
        "['a', None, \"it's\"]",
        r"[u'caf\xe9\u20ac\U0001f600', u'']",
        "['a, b]']",
    ]
    feature_reprs += [
        r"['\\n\'\"\t']",
        r"['\q']",
        r"['\x4']",
        r"['\U00110000']",
        "['a','b']",
        "['a', ]",
        "['cut",
        "[]\n",
    ]
    rows = []
    for _ in range(70):
        item = _random_item(rng)
        mapped_fields = {
            "product_no": item["asin"],
            "name": item["title"],
            "main_image": item["l_image"]["url"],
        }
        rows += [
            {**item, **mapped_fields, "features": rng.choice(feature_reprs)}
        ] * rng.choice([1, 1, 2])
    return rows


def _generate_queue_rows(rng: Random, searches: list) -> list:
    invalid_payloads = [
        "",
        "null",
        "[]",
        "{}",
        '{"keywords": "cut',
        '{"keywords": 1, "search_index": "All"}',
    ]
    invalid_payloads += [
        '{"keywords": "red", "search_index": null}',
        '{"keywords": "red", "search_index": "All"} x',
    ]
    invalid_payloads += [
        '{"Keywords": "red", "search_index": "All"}',
        '{"a": {"keywords": "red"}, "search_index": "All"}',
    ]
    rows = []
    for message_id in rng.sample(range(-100, 200), 220):
        keywords, search_index = rng.choice(
            searches[:4] * 10 + [searches[1]] * 40 + searches
        )
        index = rng.choice([3, -3, "3", 3.0, 2**63 - 1, 2**63, None, True])
        request = {"index": index, "search_index": search_index, "keywords": keywords}
        payload = rng.choice(
            invalid_payloads
            + [json.dumps(request, ensure_ascii=rng.random() < 0.5)] * 50
        )
        rows += [(message_id, _random_timestamp(rng), payload)] * rng.choice(
            [1, 1, 1, 2, 4]
        )
    return rng.sample(rows, len(rows))


def _generate_image_files(seed: int) -> list:
    rng = np.random.default_rng(seed)
    shapes = [(1, 1, 1), (3, 5, 3), (5, 3, 4), (4, 4, 1)] * 2
    images = [
        png(rng.integers(0, 256, shape), filters=(4, 3, 2, 1, 0)) for shape in shapes
    ]
    corrupt_files = [
        ("empty.png", b""),
        ("cut.png", images[1][:-9]),
        ("text.png", b"<html>"),
    ]
    return [*zip(_FILE_NAMES, images), ("copy.png", images[0]), *corrupt_files]


def _generate_manifest_lines(rng: Random) -> list:
    paths = _FILE_NAMES + ["a.png"] * 8 + ["empty.png", "cut.png", "text.png"]
    paths += [
        "",
        " a.png",
        '"a.png"',
        "A.png",
        "./a.png",
        "d//a.png",
        "d/../a.png",
        "d",
        "a.png/x",
        "n" * 5_000,
        "\0",
    ]
    labels = [
        "0",
        "1",
        "1",
        "2",
        " 7 ",
        "+07",
        "-1",
        "3,extra",
        "\t4\x0b",
        str(2**63 - 1),
        str(-(2**63)),
        "300",
    ]
    labels += ["", ",5", "1.0", "label", str(2**63), "٣", "\xa01", "- 1"]
    lines = [f"{rng.choice(paths)},{rng.choice(labels)}" for _ in range(160)]
    return list(enumerate(lines + ["", "a.png"]))


def _generate_tfrecord_shards() -> list:
    first = encode_tfrecord(example(image_raw=[b"abc", b"second"], label=[-1, 2]))
    second = encode_tfrecord(example(label=[2**62], image_raw=[b""]))
    invalid_examples = (
        encode_tfrecord(example(image_raw=[b"x"]))
        + encode_tfrecord(example(label=[b"1"]))
        + encode_tfrecord(b"\xff junk")
        + encode_tfrecord(b"")
    )

    def flip_bit(content: bytes, offset: int) -> bytes:
        return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]

    return [
        ("a-00000-of-00002.tfrecord", first + second + invalid_examples),
        ("a-00001-of-00002.tfrecord", b""),
        ("a-00001-of-00003.tfrecord", first + flip_bit(second, 7) + first),
        ("d/b-00000-of-00004.tfrecord", first + flip_bit(second, 14) + first + b"tail"),
        ("d/b-00002-of-00004.tfrecord", first + second[:-1]),
        ("d/b-00004-of-00004.tfrecord", first + b"tail"),
        ("c-00000-of-00001-00000-of-00001.tfrecord", flip_bit(first, len(first) - 1)),
        ("-00000-of-00001.tfrecord", second),
        ("c-00000-of-00001.TFRECORD", second * 30),
        ("_attempt.tmp", first),
    ]


def _generate_text_lines(rng: Random) -> list:
    files = ["a.txt"] * 5 + [
        "_b.txt",
        ".c.txt",
        "d e+%20.txt",
        "f:[1].txt",
        "G.TXT",
        "a.txt.bak",
        "h:.log",
    ]
    lines = [
        "",
        "",
        "\t \xa0\u3000",
        "\u200b",
        "123 456",
        "The cat, the CAT.",
        "don't stop ''",
        "café x2y",
    ]
    lines += [
        "it’s\x85a\u2028line\x0bwith\x0cbreaks",
        " padded ",
        "the " * 300,
        "nul\0byte",
    ]
    rows = [
        (rng.choice(files), rng.choice(lines + ["w" * rng.randrange(1, 40)]))
        for _ in range(200)
    ]
    return [
        (line_number, *row)
        for line_number, row in enumerate(
            rows + [("empty.txt", ""), ("digits.txt", "1")]
        )
    ]


def _generate_person_ids() -> list:
    ids = ["1", "1", " 2 ", "+3", "-4", "007", "", None, "1.0", "x", "٣", "9" * 20]
    return list(
        enumerate(
            ids + [f"{sign}9223372036854{digit}" for sign in "+-" for digit in "78"]
        )
    )


def _generate_person_feed(rng: Random) -> list:
    string_values = ["", "é😀", "1", None] * 5 + [1, True, [], {}]
    integer_values = [0, -7, "007", "-1", 2**63 - 1, None] * 6 + [
        2**63,
        str(2**63),
        1.0,
        1e30,
        "+1",
        " 1",
        "",
        False,
    ]
    payloads = [
        "",
        "null",
        "1",
        '"x"',
        "{}",
        '[{"fullName": "a"}]',
        '{"fullName": "a"',
        '{"fullName": "a"}}',
    ]
    for _ in range(300):
        phone = {
            "areaCode": rng.choice(integer_values),
            "number": rng.choice(integer_values),
        }
        fields = {
            "kind": rng.choice(string_values),
            "fullName": rng.choice(string_values),
            "age": rng.choice(integer_values),
            "gender": rng.choice(string_values),
            "phoneNumber": rng.choice(
                [phone] * 8 + [{}, None, "1", [], {"extension": None}]
            ),
            "children": rng.choice(
                [[], ["a", ""], None] * 3 + [["a", None], [None, 1], "a", [["a"]], {}]
            ),
        }
        record = dict(rng.sample(sorted(fields.items()), rng.randint(4, 6)))
        record.update(
            rng.choice([{}] * 12 + [{"fullname": None}, {"phoneNumber.number": 1}])
        )
        payloads.append(json.dumps(record))
    return list(enumerate(payloads))


def _pages(rng: Random, searches: list) -> list:
    items = [
        None,
        {},
        {"asin": "P1", "title": "é😀", "brand": "b"},
        {"asin": "P2", "l_image": {"url": None}},
    ] * 12
    items += [
        7,
        {"price": {"amount": 1999}},
        {"features": "no list"},
        {"l_image": {"size": 1}},
        {"Rank": 1, "stars": 4.5},
    ]
    malformed_bodies = [
        None,
        "",
        "<html>",
        '{"total_pages":1,"items":[',
        '{"items":[]}',
        '{"total_pages":1.0,"items":[]}',
    ]
    rows = []
    for search in searches:
        for page in (1, 2):
            for _ in range(rng.choice([0, 1, 4, 4, 4, 4])):
                well_formed_body = json.dumps(
                    {
                        "total_pages": rng.choice([0, 1, 2, 2 * page]),
                        "items": rng.choices(items, k=2),
                    }
                )
                status = rng.choice([200] * 9 + [429, 429, 503, 500, 403])
                body = rng.choice([well_formed_body] * 40 + malformed_bodies)
                timestamp = START + timedelta(
                    seconds=3540 + 30 * rng.randrange(6),
                    microseconds=rng.choice([0, 0, 1]),
                )
                rows.append(
                    (
                        len(rows) * 30_000,
                        *search,
                        page,
                        status,
                        rng.choice([None, 30, 60]),
                        body,
                        timestamp,
                    )
                )
    return rows
