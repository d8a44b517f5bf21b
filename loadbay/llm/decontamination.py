"""Benchmark contamination detection using the training corpus's positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from loadbay.llm.corpus import select_and_cast
from loadbay.llm.phrase_index import find_phrases, indexed_documents, tokenize_words


def benchmark_overlap(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Measure the n-gram overlap of each indexed document with ``benchmark`` (``item_id``, ``text``).

    Items are split into n-grams of ``window`` words; shorter items are matched whole. A document word is
    a hit if it falls within a match, and ``slop`` is the number of inserted words a match may contain.
    Returns one row per document with ``doc_id``, ``n_words``, ``n_hit``, ``items`` (matched ids, sorted
    as strings), ``spans`` (word spans of all matches) and ``contaminated`` (true if there are hits and
    they cover at least ``min_hit_percent`` percent of the words).

    Documents and items without words never match. Duplicate documents each get a row. Items that share
    an id count as one, and a null item id is reported as an empty string.
    """
    items = select_and_cast(benchmark, item_id="string", text="string").select(
        coalesce("item_id", lit("")).alias("query_id"),
        tokenize_words(col("text")).alias("words"),
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    ngrams = (
        items.filter("size(words) > 0")
        .withColumn("start", explode(starts))
        .select("query_id", F.slice("words", "start", window).alias("words"))
    )
    hits = (
        find_phrases(index, ngrams, slop)
        .groupBy("segment", "slot")
        .agg(
            sort_array(collect_set("query_id")).alias("items"),
            sort_array(flatten(collect_set("spans"))).alias("spans"),
        )
    )
    n_hit = col("n_hit")
    return (
        indexed_documents(index)
        .join(hits, ["segment", "slot"], "left")
        .withColumns({name: coalesce(name, array()) for name in ("items", "spans")})
        .select(
            "doc_id",
            "n_words",
            _span_union_length(col("spans")).alias("n_hit"),
            "items",
            "spans",
        )
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words")),
        )
    )


def _span_union_length(spans: Column) -> Column:
    """Return the length of the union of ``spans``, which must be sorted by start position."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return struct(
            covered.cast("long").alias("covered"), max_end.cast("long").alias("reached")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reached"], span["end"])
        return make_state(
            acc["covered"] + max_end - greatest(acc["reached"], span["start"]), max_end
        )

    return aggregate(spans, make_state(lit(0), lit(0)), merge_span)["covered"]
