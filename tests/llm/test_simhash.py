import random
from itertools import combinations

import pytest

from loadbay.llm import simhash as operator
from loadbay.llm.reports import near_duplicate_components
from loadbay.llm.simhash import (
    covering_masks,
    fingerprint,
    link_fingerprints,
    near_duplicates,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    reference_components,
    near_components,
    generate_text,
    simhash,
    with_clashing_columns,
)
from tests.support.compare import to_multiset, read_dataset_rows


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_hamming_radius(radius):
    for fixed_bits in (0, covering_masks(radius)[0]):
        masks = covering_masks(radius, fixed_bits)
        free_bits = [1 << bit for bit in range(64) if not fixed_bits >> bit & 1]
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, radius)
        )


def test_refined_masks_always_include_more_bits():
    fixed_bits = 2**64 - 1 - 0b1111
    assert all(mask > fixed_bits for mask in covering_masks(3, fixed_bits))


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "One\x0btwo",
        "A b c",
        "É é x Y z z z z",
        generate_text(1, 500),
    ],
)
def test_fingerprint_matches_reference_simhash(text, monkeypatch):
    monkeypatch.setattr(operator, "_SHINGLES_AT_ONCE", 7)
    assert fingerprint(text.encode(), 3) % 2**64 == simhash(text)


def test_sample_components_match_all_pairs_comparison(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: simhash(row["text"])
        for row in read_dataset_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in near_components(fingerprints).items()
    ]
    assert to_multiset(near_duplicate_components(spark, sample_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("max_bucket", [8, 1024])
def test_skewed_buckets_preserve_connected_components(
    spark, as_on_a_cluster, max_bucket
):
    rng = random.Random(5)
    base_fingerprint = rng.getrandbits(63) - 2**63
    variable_bits = rng.sample(range(63), 30)
    fingerprints = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(2, 6)))
        for _ in range(400)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, 3, max_bucket).collect()
    expected = near_components({value: value for value in fingerprints})
    assert reference_components(fingerprints, edges) == expected
    assert 1 < len(set(expected.values())) < len(fingerprints)


def test_edge_case_rows(spark, as_on_a_cluster):
    long_text = generate_text(2, 70_000)
    rows = [
        (5, None),
        (4, ""),
        (3, " "),
        (7, long_text),
        (6, long_text + " more"),
        (8, "a b"),
        (8, "a b"),
        (None, "A  B"),
        (None, "c"),
    ]
    result_df = near_duplicates(
        with_clashing_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    )
    assert to_multiset(result_df.drop("fingerprint")) == to_multiset(
        [
            (5, 3),
            (4, 3),
            (3, 3),
            (7, 6),
            (6, 6),
            (8, 8),
            (8, 8),
            (None, 8),
            (None, None),
        ]
    )


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []
