"""Set similarity joins and set cover over distinct (``set``, ``element``) rows.

Sets are never collected into arrays, so they can be arbitrarily large.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from loadbay.operators import skew
from loadbay.operators.ordered import with_position
from loadbay.operators.skew import fan_out_join, find_hot_keys, lookup_join
from loadbay.runtime import LoopState, materialize, shuffle_partitions


def find_similar_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all set pairs ``a`` < ``b`` whose ``jaccard`` is at least ``threshold``, with ``n_shared``.

    The result is exact. Candidates come from prefix filtering: with elements sorted by ascending
    frequency, two similar sets must share a prefix element (Xiao et al., "Efficient Similarity Joins
    for Near Duplicate Detection", 2008). Joining only on prefixes stops a frequent element from pairing
    all the sets that contain it. Each candidate is then verified by counting its full overlap.

    Each row is shuffled several times, so sets and elements are first encoded as integer IDs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and at most at 1")
    members = materialize(members)
    set_ids = _build_id_mapping(members, "set")
    element_ids = _build_id_mapping(members, "element")
    encoded = _encode_column(members, set_ids, "set").drop("count")
    encoded = _encode_column(encoded, element_ids, "element").withColumnRenamed(
        "count", "n_sets"
    )
    return (
        _find_similar_pairs(materialize(encoded), threshold)
        .join(set_ids.selectExpr("number AS small", "set AS small_set"), "small")
        .join(set_ids.selectExpr("number AS large", "set AS large_set"), "large")
        .select(
            least("small_set", "large_set").alias("a"),
            greatest("small_set", "large_set").alias("b"),
            "n_shared",
            expr("n_shared / (both_sizes - n_shared)").alias("jaccard"),
        )
    )


def _build_id_mapping(members: DataFrame, column: str) -> DataFrame:
    """Map each value of ``column`` to its ``count`` and a unique ID, ``number``. Materialized to keep IDs stable."""
    return materialize(
        members.groupBy(column)
        .count()
        .withColumn("number", monotonically_increasing_id())
    )


def _encode_column(members: DataFrame, id_mapping: DataFrame, column: str) -> DataFrame:
    """Replace each value of ``column`` with its integer ID and add its ``count``."""
    hot_keys = find_hot_keys(
        id_mapping.filter(col("count") > skew.ROWS_PER_PART), [column], "count"
    )
    return (
        lookup_join(members, id_mapping, [column], hot=hot_keys)
        .drop(column)
        .withColumnRenamed("number", column)
    )


def _find_similar_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Find similar (``small``, ``large``) set pairs. ``members`` must include the element frequency, ``n_sets``."""
    p, q = threshold.numerator, threshold.denominator
    ranked = with_position(members, ["set"], ["n_sets", "element"], "place")
    # `rest` counts this element and all later ones: an upper bound on the overlap of a pair that first matches here.
    shared_members = materialize(
        ranked.filter("n_sets > 1").selectExpr(
            "element", "set", "total", "total - place AS rest"
        )
    )
    small = shared_members.toDF("element", "small", "small_size", "small_rest")
    large = shared_members.toDF("element", "large", "large_size", "large_rest")

    def meets_threshold(overlap):
        return overlap * (p + q) >= col("both_sizes") * p

    matches = fan_out_join(
        large.filter(col("large_rest") * q >= col("large_size") * p),
        small.filter(col("small_rest") * (p + q) >= col("small_size") * 2 * p),
        ["element"],
    ).withColumn("both_sizes", col("small_size") + col("large_size"))
    is_ordered = expr(
        "small_size < large_size OR (small_size = large_size AND small < large)"
    )
    pair_keys = ["small", "large", "both_sizes"]
    candidates = materialize(
        matches.filter(is_ordered & meets_threshold(least("small_rest", "large_rest")))
        .select(pair_keys)
        .distinct()
    )
    # Integer IDs compress so well that Spark would otherwise broadcast these rows or sort them in too few tasks.
    large_members = large.repartition(
        shuffle_partitions(members.sparkSession), "large", "element"
    ).hint("merge")
    return (
        fan_out_join(small.select("small", "element"), candidates, ["small"])
        .join(large_members, ["large", "element"], "left_semi")
        .groupBy(pair_keys)
        .agg(count("*").alias("n_shared"))
        .filter(meets_threshold(col("n_shared")))
    )


def greedy_set_cover(members: DataFrame) -> DataFrame:
    """Return a small cover of all elements, with no redundant sets, as a ``set`` column.

    Each uncovered element selects its set with the most uncovered elements, breaking ties by the lowest
    ``set`` value. A set selected by all its uncovered elements would also be chosen by the sequential
    greedy algorithm, so all such sets are added at once. The result is never larger than that algorithm's.
    """
    # Each iteration is one job: rows with a null element are selected sets, and the rest are still uncovered.
    state, rows, n_uncovered = LoopState(), members, 1
    while n_uncovered:
        uncovered = rows.filter("element IS NOT NULL")
        selected = rows.filter("element IS NULL")
        best_sets = _largest_set_per_element(uncovered, col("set"))
        new_sets = (
            best_sets.groupBy("set", "size")
            .count()
            .filter("count = size")
            .select("set")
        )
        rows = (
            _uncovered_members(uncovered, new_sets)
            .unionByName(selected)
            .unionByName(new_sets, allowMissingColumns=True)
        )
        rows = state.save(
            rows.hint("rebalance").observe(
                progress := Observation(), count("element").alias("open")
            )
        )
        n_uncovered = progress.get["open"]
    return _drop_redundant_sets(_filter_by_sets(members, rows.select("set")))


def _drop_redundant_sets(members: DataFrame) -> DataFrame:
    """Iteratively drop sets whose elements are all covered by other sets.

    Each element not covered by an essential set selects one of its sets to retain. The lowest-ranked
    redundant set is never selected, so every iteration drops at least one set. Ties are broken by hash
    so that a chain of equal-sized sets does not take one iteration per set.
    """
    state, retained = LoopState(), []
    while True:
        members = state.save(members)
        retained.append(materialize(_essential_sets(members)))
        members = state.save(_uncovered_members(members, retained[-1]))
        if members.isEmpty():
            return reduce(DataFrame.union, retained)
        members = _filter_by_sets(
            members,
            _largest_set_per_element(members, xxhash64("set")).select("set").distinct(),
        )


def _uncovered_members(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the rows whose element is not covered by any of ``sets``."""
    covered = _filter_by_sets(members, sets).select("element").distinct()
    return lookup_join(members, covered, ["element"], "left_anti")


def _filter_by_sets(members: DataFrame, sets: DataFrame) -> DataFrame:
    return lookup_join(members, sets, ["set"], "left_semi")


def _essential_sets(members: DataFrame) -> DataFrame:
    """Return the sets that contain an element found in no other set."""
    exclusive_elements = (
        members.groupBy("element").count().filter("count = 1").select("element")
    )
    return (
        lookup_join(members, exclusive_elements, ["element"], "left_semi")
        .select("set")
        .distinct()
    )


def _largest_set_per_element(members: DataFrame, tiebreak: Column) -> DataFrame:
    """Return the largest set containing each ``element``, with that set's ``size``."""
    with_sizes = lookup_join(
        members, members.groupBy("set").agg(count("*").alias("size")), ["set"]
    )
    sort_key = struct(-col("size"), tiebreak.alias("tiebreak"), "set", "size")
    return (
        with_sizes.groupBy("element")
        .agg(F.min(sort_key).alias("best"))
        .select("element", "best.set", "best.size")
    )
