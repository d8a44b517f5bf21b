"""Graph algorithms built from joins and aggregations, with skew handling for high-degree nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from loadbay.operators.skew import find_hot_keys, lookup_join, with_salt
from loadbay.runtime import LoopState, materialize

# Iterations within one query plan reuse the edge shuffle; checkpointing truncates the lineage.
_CHECKPOINT_INTERVAL = 5


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``root``, the smallest node in its component, for undirected edges ``a``, ``b``.

    Roots and isolated nodes are omitted. Large-star and small-star steps alternate until every
    component is a star (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The
    edge count never grows, and a chain converges in a logarithmic number of steps.
    """
    state = LoopState()
    directed_df = edges_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    parents_df = state.save(directed_df.filter("node != parent").distinct())
    while not _is_star_forest(parents_df):
        parents_df = state.save(_small_star(parents_df))
        parents_df = state.save(_large_star(parents_df))
    return parents_df.withColumnRenamed("parent", "root")


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's smallest parent."""
    child = when(expr("parent = lowest"), col("node")).otherwise(col("parent"))
    joined_df = lookup_join(edges_df, _min_parents(edges_df), ["node"])
    return joined_df.select(child.alias("node"), col("lowest").alias("parent"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents_df = _min_parents(edges_df).withColumnRenamed("node", "parent")
    joined_df = lookup_join(edges_df, grandparents_df, ["parent"], "left")
    return joined_df.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    roles_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, is_child, is_parent)"
    )
    role_counts_df = roles_df.groupBy("node").agg(
        (F.sum("is_child") + F.max("is_parent")).alias("roles")
    )
    return role_counts_df.filter("roles > 1").isEmpty()


def bipartite_pagerank(
    memberships_df: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each ``element`` in the undirected graph of distinct ``set``-``element`` pairs.

    Returns ``element``, ``degree`` and ``score``, normalized so the mean score over all nodes is 1.

    Element scores depend only on the previous set scores and vice versa, so each iteration computes
    only the side needed for the final result. Edges are salted once; a node's degree and salt bucket
    count come from the same aggregation that sums its score.
    """
    edges_df = memberships_df
    for side in ("set", "element"):
        edges_df = with_salt(
            edges_df, find_hot_keys(memberships_df, [side]), [side], f"{side}_part"
        )
    edges_df = materialize(edges_df)

    def aggregate_scores(df: DataFrame, side: str, score) -> DataFrame:
        max_salt = F.max(f"{side}_part").alias("last_part")
        return df.groupBy(side).agg(
            count("*").alias("degree"), score.alias("score"), max_salt
        )

    side, other_side = ("set", "element") if iterations % 2 else ("element", "set")
    scores_df = aggregate_scores(edges_df, side, lit(1.0))
    state = LoopState()
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            scores_df = state.save(scores_df)
        contributions_df = scores_df.select(
            side,
            explode(sequence(lit(0), "last_part")).alias(f"{side}_part"),
            (col("score") / col("degree")).alias("share"),
        )
        joined_df = edges_df.join(contributions_df, [side, f"{side}_part"])
        scores_df = aggregate_scores(
            joined_df, other_side, 1 - damping + damping * F.sum("share")
        )
        side, other_side = other_side, side
    return scores_df.drop("last_part")
