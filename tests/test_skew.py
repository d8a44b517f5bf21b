from random import Random

import pytest
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id

from loadbay.operators import skew
from loadbay.operators.ordered import lower_median, running_total
from loadbay.operators.skew import (
    fan_out_join,
    fits_broadcast,
    lookup_join,
    payload_join,
)
from loadbay.runtime import materialize
from tests.support.compare import to_multiset


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a hot key, a hot null key, exact duplicates and many low-frequency keys."""
    rows = (
        [("hot", n) for n in range(300)]
        + [(None, n) for n in range(50)]
        + [("copy", 0)] * 50
    )
    return spark.createDataFrame(
        rows + [(f"k{n % 40}", n) for n in range(80)], "key string, n long"
    )


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_on_a_cluster, skewed, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("k1", 2), (None, 3), ("other", 4)], "key string, v long"
    )
    assert to_multiset(lookup_join(skewed, lookup_df, ["key"], how)) == to_multiset(
        skewed.join(lookup_df, "key", how)
    )


def test_lookup_join_includes_keys_beyond_hot_key_limit(
    as_on_a_cluster, skewed, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    key_counts_df = skewed.groupBy("key").count()
    assert to_multiset(lookup_join(skewed, key_counts_df, ["key"])) == to_multiset(
        skewed.join(key_counts_df, "key")
    )


def test_lookup_join_distributes_hot_key_across_partitions(as_on_a_cluster, skewed):
    key_counts_df = skewed.groupBy("key").agg(count("*").alias("size"))
    assert largest_task_share(skewed.join(key_counts_df, "key")) > 0.65
    assert largest_task_share(lookup_join(skewed, key_counts_df, ["key"])) < 0.4


def test_salt_is_deterministic_on_recomputation(spark, as_on_a_cluster, skewed):
    """A nondeterministic salt would drop or duplicate rows when an executor's shuffle output is lost."""
    joined_df = lookup_join(
        skewed.repartition(3, "n"), skewed.groupBy("key").count(), ["key"]
    )
    with_partition_id_df = joined_df.withColumn("task", spark_partition_id())
    expected = to_multiset(with_partition_id_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_multiset(with_partition_id_df) == expected


def test_fan_out_join_is_correct_and_balanced_with_skew_on_either_side(
    spark, as_on_a_cluster, skewed
):
    requests = [("hot", n) for n in range(12)] + [("k1", n) for n in range(900)]
    requests = spark.createDataFrame(requests, "key string, request long")
    joined_df = fan_out_join(skewed, requests, ["key"])
    assert to_multiset(joined_df) == to_multiset(skewed.join(requests, "key"))
    assert largest_task_share(joined_df) < 0.4


def test_payload_join_distributes_hot_key_even_when_rows_fit_broadcast(
    spark, as_on_a_cluster, skewed
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    payloads_df = materialize(
        skewed.selectExpr("key", "binary(key) AS content").distinct()
    )
    joined_df = payload_join(materialize(skewed), payloads_df, ["key"])
    assert to_multiset(joined_df) == to_multiset(skewed.join(payloads_df, "key"))
    assert largest_task_share(joined_df) < 0.4


def test_fits_broadcast_requires_known_small_size(spark, skewed):
    assert fits_broadcast(spark.range(1_000))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(skewed)


def test_running_total_continues_across_blocks(spark, as_on_a_cluster):
    rows = [("big" if n % 4 else f"g{n % 3}", n, n % 7) for n in range(200)]
    df = spark.createDataFrame(
        Random(1).sample(rows, len(rows)), "key string, n long, w long"
    )
    result_df = running_total(df, ["key"], [desc("n")], col("w")).select(
        "key", "n", "before", "total"
    )
    assert to_multiset(result_df) == to_multiset(
        (
            key,
            n,
            sum(w for k, m, w in rows if k == key and m > n),
            sum(w for k, _, w in rows if k == key),
        )
        for key, n, _ in rows
    )


def test_running_total_join_reuses_window_sort_order(spark, as_on_a_cluster, capsys):
    running_total(
        spark.range(20).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], lit(1)
    ).explain()
    plan_above_join, join_node, _ = capsys.readouterr().out.partition("SortMergeJoin")
    assert join_node and "Sort" not in plan_above_join


def test_lower_median_is_exact(spark, as_on_a_cluster):
    rng = Random(2)
    groups = {
        size: [rng.randrange(size) for _ in range(size)]
        for size in (1, 2, 3, 10, 500, 501)
    }
    df = spark.createDataFrame(
        [(k, v) for k, values in groups.items() for v in values], "k long, v long"
    )
    expected = [
        (key, sorted(values)[(len(values) - 1) // 2]) for key, values in groups.items()
    ]
    assert to_multiset(lower_median(df, ["k"], "v")) == to_multiset(expected)
