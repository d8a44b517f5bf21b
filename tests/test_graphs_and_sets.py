import math
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from loadbay.operators.graph import bipartite_pagerank, connected_components
from loadbay.operators.sets import find_similar_sets, greedy_set_cover
from loadbay.plans.keywords.redundancy import find_overlaps, keyword_cover
from loadbay.runtime import materialize
from tests.support.compare import to_multiset, fetch_sql_rows
from tests.support.products import create_dataset_df, item, make_search_result


def create_membership_df(spark, sets):
    rows = [(name, element) for name, elements in sets.items() for element in elements]
    return materialize(spark.createDataFrame(rows, "set string, element long"))


def generate_random_sets(seed, n_sets, universe_size, sizes):
    rng = Random(seed)
    return {
        f"s{n:03}": set(rng.sample(range(universe_size), rng.choice(sizes)))
        for n in range(n_sets)
    }


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = Random(3).sample(range(300), 300)
    components = [path_nodes, list(range(1_000, 1_200)), [2_002, 2_001, 2_000]]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((1_199, n) for n in components[1]),
        *combinations(components[2], 2),
    ]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:5], (5_000, 5_000)], "a long, b long"
    )
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert to_multiset(connected_components(edges_df)) == to_multiset(expected)


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_bipartite_pagerank_matches_reference_power_iteration(
    spark, as_on_a_cluster, iterations
):
    sets = generate_random_sets(4, 20, 25, [1, 2, 5, 20])
    neighbours = defaultdict(list)
    for name, elements in sets.items():
        for element in elements:
            neighbours[name].append(element)
            neighbours[element].append(name)
    scores = dict.fromkeys(neighbours, 1.0)
    for _ in range(iterations):
        contributions = {
            node: score / len(neighbours[node]) for node, score in scores.items()
        }
        scores = {
            node: 0.15 + 0.85 * sum(map(contributions.get, adjacent))
            for node, adjacent in neighbours.items()
        }
    actual = {
        row.element: row.score
        for row in bipartite_pagerank(
            create_membership_df(spark, sets), iterations
        ).collect()
    }
    assert actual == pytest.approx(
        {node: score for node, score in scores.items() if node not in sets}
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 5), Fraction(1, 2), Fraction(1)])
def test_find_similar_sets_matches_brute_force(spark, threshold):
    sets = generate_random_sets(5, 90, 14, [1, 1, 2, 3, 4, 6, 12])
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    ]
    assert to_multiset(
        find_similar_sets(create_membership_df(spark, sets), threshold).drop("jaccard")
    ) == to_multiset(expected)


def test_hot_key_does_not_cause_join_explosion(spark):
    """All 100,000 sets share one element, so a naive self-join would produce five billion pairs."""
    membership_df = spark.range(100_000).selectExpr(
        "string(id) AS set", "explode(array(-1, id)) AS element"
    )
    assert find_similar_sets(membership_df, Fraction(1, 2)).isEmpty()


def test_find_similar_sets_ignores_null_sets_and_elements(spark, as_on_a_cluster):
    membership_df = create_membership_df(
        spark, {"b": {1, 2, None}, "a": {1, None}, None: {1, 2}, "c": {None}}
    )
    assert to_multiset(find_similar_sets(membership_df, Fraction(1, 2))) == to_multiset(
        [("a", "b", 1, 0.5)]
    )


def test_find_overlaps_handles_duplicates_and_missing_asins_or_keywords(
    spark, as_on_a_cluster
):
    responses = {
        "hat": [item("A"), item("A"), item(""), item(None), None],
        "": [item("A"), item("")],
        None: [item("A")],
        "no codes": [item(None), None],
    }
    rows = [
        make_search_result(phrase, pos, x)
        for phrase, items in responses.items()
        for pos, x in enumerate(items)
    ]
    overlaps_df = find_overlaps(
        create_dataset_df(spark, "search_results", rows * 2)
    ).drop("search_index_a", "search_index_b")
    assert to_multiset(overlaps_df) == to_multiset(
        [("", "hat", 2, 1.0), (None, "", 1, 0.5), (None, "hat", 1, 0.5)]
    )
    assert find_overlaps(create_dataset_df(spark, "search_results", [])).isEmpty()


def assert_small_cover(sets, selected):
    uncovered = set().union(*sets.values())
    assert set().union(*map(sets.get, selected)) == uncovered
    for name in selected:
        assert sets[name] - set().union(
            *(sets[other] for other in selected if other != name)
        )
    n_greedy, sorted_names = 0, sorted(sets)
    while uncovered:
        uncovered = (
            uncovered
            - sets[max(sorted_names, key=lambda name: len(sets[name] & uncovered))]
        )
        n_greedy += 1
    assert len(selected) <= math.ceil(1.25 * n_greedy)


@pytest.mark.parametrize(
    "sets",
    [
        generate_random_sets(6, 60, 40, [2, 4, 9]),
        {f"s{n:03}": {n, (n + 1) % 200} for n in range(200)},
        {"a": {1, 2}, "copy": {1, 2}, "inside": {1}},
        {
            "big": {1, 2, 3, 4},
            "x": {1, 2, 5},
            "x2": {1, 2, 5},
            "y": {3, 4, 6},
            "y2": {3, 4, 6},
        },
    ],
    ids=["random", "ring", "copies", "first pick becomes spare"],
)
def test_set_cover_is_complete_small_and_has_no_redundant_sets(spark, sets):
    assert_small_cover(
        sets,
        [
            row.set
            for row in greedy_set_cover(create_membership_df(spark, sets)).collect()
        ],
    )


def test_keyword_cover(spark, data_dir):
    valid_searches_query = """SELECT keywords, search_index, list(item.asin) FROM search_results
               GROUP BY 1, 2 HAVING count(item.l_image) = count(*)"""
    sets = {
        (phrase, department): set(asins) - {None}
        for phrase, department, asins in fetch_sql_rows(data_dir, valid_searches_query)
    }
    rows = keyword_cover(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (*search_key, len(asins)) for search_key, asins in sets.items()
    )
    assert_small_cover(sets, [row[:2] for row in rows if row.chosen])


@pytest.mark.parametrize(("width", "count"), [(6, 55), (12, 229), (24, 217)])
def test_sliding_window_cover_is_no_larger_than_sequential_greedy_cover(
    spark, width, count
):
    sets = {f"k{n:04}": set(range(n, n + width)) for n in range(count)}
    selected = [
        row.set for row in greedy_set_cover(create_membership_df(spark, sets)).collect()
    ]
    assert_small_cover(sets, selected)
    assert len(selected) == (count + width - 1) // width
