"""Small test corpora and single-machine reference implementations of the operators."""

import random
import re
from collections import defaultdict
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from xxhash import xxh64_intdigest

import loadbay.llm

DOCS_SCHEMA = "doc_id long, text string"
CORPUS_SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = (
    "id origin rows place key block count mask fingerprint component_id parent rest digit keep keep_id kept start"
    " length ids host path blob spans score row token segment term lines rule verdict column_0 _salt _parts _lane"
).split()


def with_clashing_columns(df):
    """Add columns that collide with internal column names, plus one that differs from an input column only by case."""
    extra_columns = [
        f"'clash' AS {name}"
        for name in _INTERNAL_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.selectExpr(
        "*", *extra_columns, f"'clash' AS {df.columns[1].upper()}", "map(1, 2) AS `a.b`"
    )


def write_corpus(folder, **tables) -> str:
    for name, schema in CORPUS_SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")
    return str(folder)


def run_reference_sql(data_dir: str, report: str) -> list[tuple]:
    """Run a report's reference SQL file in DuckDB and return the rows."""
    sql = (
        Path(loadbay.llm.__file__)
        .with_name(f"{report}.sql")
        .read_text(encoding="utf-8")
    )
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).fetchall()


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate synthetic sentences, different for each seed."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo da fé gu".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def whitespace_tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def simhash(text: str | None, width: int = 3) -> int:
    words = whitespace_tokens(text)
    shingles = (
        [" ".join(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))]
        if words
        else []
    )
    hash_bits = [
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(hash_bits)))
            for column in zip(*hash_bits)
        ),
        2,
    )


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def near_components(fingerprints: dict[int, int], radius: int = 3) -> dict:
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    )
    return reference_components(fingerprints, edges)


def index_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_overlaps(docs, items, ngram_size: int = 13) -> list[tuple]:
    """Return each document's ID, word count, matched word count, matched item IDs and whether at least 5% matched."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = index_words(text)
        for i in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            items_by_ngram[tuple(words[i : i + ngram_size])].add(
                "" if item_id is None else str(item_id)
            )
    sizes, rows = set(map(len, items_by_ngram)), []
    for doc_id, text in docs:
        words = index_words(text)
        hits = set()
        matched_ids = set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if item_ids := items_by_ngram.get(tuple(words[i : i + size])):
                    hits.update(range(i, i + size))
                    matched_ids |= item_ids
        rows.append(
            (
                doc_id,
                len(words),
                len(hits),
                sorted(matched_ids),
                bool(hits) and 20 * len(hits) >= len(words),
            )
        )
    return rows
