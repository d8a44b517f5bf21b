from pyspark.sql.functions import inline, spark_partition_id

from loadbay.llm import phrase_index
from loadbay.operators.skew import fan_out_join
from tests.llm.support import DOCS_SCHEMA
from tests.support.compare import to_multiset


def test_segment_join_spreads_phrases_with_same_rarest_word_across_partitions(
    spark, as_on_a_cluster, monkeypatch
):
    join_results = []

    def spy_fan_out_join(*args, **kwargs):
        join_results.append(fan_out_join(*args, **kwargs))
        return join_results[-1]

    monkeypatch.setattr(phrase_index, "fan_out_join", spy_fan_out_join)
    monkeypatch.setattr(phrase_index, "SEGMENT_BYTES", 1)
    sizes = range(1, 25)
    index = phrase_index.build_index(
        spark.createDataFrame([(n, "rare" + " common" * n) for n in sizes], DOCS_SCHEMA)
    )
    phrases_df = spark.createDataFrame(
        [(n, ["rare"] + ["common"] * n) for n in sizes], ["query_id", "words"]
    )

    matches_df = phrase_index.find_phrases(index, phrases_df).select(
        "doc_id", "query_id", inline("spans")
    )
    assert to_multiset(matches_df) == to_multiset(
        (doc_id, str(n), 0, n + 1) for doc_id in sizes for n in sizes if n <= doc_id
    )
    partition_sizes = [
        n
        for _, n in join_results[0]
        .select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert 2 * max(partition_sizes) < sum(partition_sizes) == len(sizes) ** 2
