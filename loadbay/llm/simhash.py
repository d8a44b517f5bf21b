"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): if two fingerprints
differ in at most ``radius`` bits, at least one mask clears all of those bits, so the two share a bucket.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, explode, expr, lit
from xxhash import xxh64_intdigest

from loadbay.llm.corpus import select_texts
from loadbay.operators.graph import connected_components
from loadbay.operators.skew import find_hot_keys, lookup_join, ensure_parallelism
from loadbay.runtime import Batches, map_batches, materialize

HASH_SEED = 42

_SHINGLES_AT_ONCE = 1 << 16
_MAX_PREFILTER_BUCKET_SIZE = 32
_BUCKET_KEYS = ["mask", "visible"]


def near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, radius: int = 3, max_bucket: int = 1024
) -> DataFrame:
    """Cluster near duplicates, returning each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``radius`` are linked, and ``component_id`` is the smallest
    id in the connected component. ``max_bucket`` limits how many fingerprints a task compares at
    once; it does not change the result.

    A text without words has fingerprint 0 and is linked like any other. Duplicate input rows are
    preserved. ``component_id`` is null only if every id in the component is null.
    """
    if shingle_words < 1 or radius < 0 or max_bucket < 2**radius:
        raise ValueError(
            "need shingle_words >= 1, radius >= 0 and max_bucket >= 2 ** radius"
        )
    fingerprint_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    fingerprints_df = materialize(
        map_batches(
            ensure_parallelism(select_texts(docs_df)),
            fingerprint_fn,
            "doc_id long, fingerprint long",
        )
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        )
    )
    roots_df = connected_components(link_fingerprints(distinct_df, radius, max_bucket))
    components_df = materialize(
        distinct_df.join(roots_df, col("fingerprint") == col("node"), "left").select(
            "fingerprint", "first_id", coalesce("root", "fingerprint").alias("root")
        )
    )
    component_ids_df = components_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup_df = lookup_join(components_df, component_ids_df, ["root"]).select(
        "fingerprint", "component_id"
    )
    hot_keys = find_hot_keys(distinct_df, ["fingerprint"], "copies")
    return lookup_join(
        fingerprints_df, component_lookup_df, ["fingerprint"], hot=hot_keys
    ).select("doc_id", "fingerprint", "component_id")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: each bit is set if it is set in over half of the shingle hashes."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_AT_ONCE):
        shifted_words = (
            words[start + offset : start + offset + _SHINGLES_AT_ONCE]
            for offset in range(shingle_size)
        )
        hashes = np.fromiter(
            map(
                xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
            ),
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in batches:
        fingerprints = [
            fingerprint(text.as_py(), shingle_words)
            for text in batch["text"].cast(pa.large_binary())
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": pa.array(fingerprints, pa.int64()),
            }
        )


def covering_masks(radius: int, parent_mask: int = 0) -> list[int]:
    """Build masks that extend ``parent_mask``, such that any ``radius`` other bits are all unset in at least one.

    Each remaining bit is assigned a non-zero binary vector of length ``radius + 1``. Mask ``v`` selects the
    bits whose vector has an odd dot product with ``v``. For any ``radius`` vectors, some ``v`` is orthogonal to all.
    """
    # Unit vectors come first so that every mask selects an additional bit even when only a few remain.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [1 << bit for bit in range(64) if not parent_mask >> bit & 1]
    masks = {
        parent_mask
        | sum(
            bit
            for bit, bit_vector in zip(free_bits, cycle(vectors))
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    }
    return sorted(masks)


def link_fingerprints(
    fingerprints_df: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the components of distinct fingerprints within Hamming distance ``radius``.

    Each bucket emits at most one edge per member. Buckets larger than ``max_bucket`` are never collected.
    Their members agree on the mask's bits, so they are split with another mask family over the remaining
    bits. Each round halves the remaining bits, and a bucket with few remaining bits cannot be large.
    """
    pending_df = fingerprints_df.select(
        "fingerprint", lit(0).cast("long").alias("mask")
    )
    parents = [0]
    edge_dfs = []
    while parents:
        entries_df = pending_df.select(
            "fingerprint", explode(_refine_masks(parents, radius)).alias("mask")
        )
        # Deduplicate after the first round, since different parents can produce the same mask.
        entries_df = (entries_df.distinct() if edge_dfs else entries_df).withColumn(
            "visible", expr("fingerprint & mask")
        )
        oversized_df = materialize(
            entries_df.groupBy(_BUCKET_KEYS).count().filter(col("count") > max_bucket)
        )
        parents = [
            row.mask % 2**64 for row in oversized_df.select("mask").distinct().collect()
        ]
        if parents:
            hot_keys = find_hot_keys(oversized_df, _BUCKET_KEYS, "count")
            pending_df = materialize(
                lookup_join(
                    entries_df, oversized_df, _BUCKET_KEYS, "left_semi", hot_keys
                )
            )
            entries_df = lookup_join(
                entries_df, oversized_df, _BUCKET_KEYS, "left_anti", hot_keys
            )
        buckets_df = entries_df.groupBy(_BUCKET_KEYS).agg(
            collect_set("fingerprint").alias("members")
        )
        candidate_buckets_df = buckets_df.filter("size(members) > 1").select("members")
        edge_dfs.append(
            map_batches(
                candidate_buckets_df,
                partial(_link_buckets, radius=radius),
                "a long, b long",
            )
        )
    return reduce(DataFrame.union, edge_dfs)


def _refine_masks(parents: list[int], radius: int) -> Column:
    def to_long_literal(mask: int) -> str:
        return f"{mask - (mask >> 63 << 64)}L"

    map_entries = (
        f"{to_long_literal(parent)}, array({', '.join(map(to_long_literal, covering_masks(radius, parent)))})"
        for parent in parents
    )
    return expr(f"map({', '.join(map_entries)})[mask]")


def _link_buckets(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        buckets = batch["members"].filter(_may_contain_edges(batch["members"], radius))
        edges = {
            edge
            for bucket in buckets
            for edge in _spanning_edges(bucket.values.to_numpy(), radius)
        }
        endpoints = np.array(list(edges), np.int64).reshape(-1, 2)
        yield pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def _may_contain_edges(buckets: pa.ListArray, radius: int) -> np.ndarray:
    """Flag buckets that may contain a pair within Hamming distance ``radius``.

    In a large corpus most buckets are small random collisions, which this vectorised prefilter rules out.
    """
    members = buckets.flatten().to_numpy().view(np.uint64)
    bucket_ids = buckets.value_parent_indices().to_numpy()
    is_candidate = buckets.value_lengths().to_numpy() > _MAX_PREFILTER_BUCKET_SIZE
    for shift in range(1, _MAX_PREFILTER_BUCKET_SIZE):
        within_radius = np.bitwise_count(members[shift:] ^ members[:-shift]) <= radius
        is_candidate[
            bucket_ids[shift:][
                within_radius & (bucket_ids[shift:] == bucket_ids[:-shift])
            ]
        ] = True
    return is_candidate


def _spanning_edges(members: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Link each member to the smallest one in its component within the bucket, using breadth-first search."""
    unvisited = np.sort(members)
    while len(unvisited) > 1:
        root = int(unvisited[0])
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            differing_bits = (frontier[:, None] ^ unvisited).view(np.uint64)
            within_radius = (np.bitwise_count(differing_bits) <= radius).any(axis=0)
            frontier = unvisited[within_radius]
            unvisited = unvisited[~within_radius]
            yield from zip(repeat(root), frontier.tolist())
