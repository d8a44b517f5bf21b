"""Convert raw documents into training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the documents,
their labels and the benchmark. Every stage except the last filters ``docs`` and preserves its schema.
Null text is treated as empty, and empty input produces empty output. Rows are evaluated individually:
rows that share a ``doc_id`` are separate documents, identical rows are exact duplicates, and null IDs
sort last when breaking ties.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from loadbay.llm.corpus import filter_documents, read_table
from loadbay.llm.decontamination import benchmark_overlap
from loadbay.llm.exact_dedup import exact_duplicates
from loadbay.llm.packing import bucket_sequences, decompose_documents
from loadbay.llm.phrase_index import build_index
from loadbay.llm.reports import judge_quality
from loadbay.llm.simhash import near_duplicates
from loadbay.runtime import LoopState


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier. Documents with no words are rejected."""
    return filter_documents(
        docs, partial(judge_quality, spark, data_dir=sf_dir), col("keep")
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep one row per group: longest text, then lowest ID."""
    return filter_documents(docs, exact_duplicates, col("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per SimHash connected component, choosing the lowest ID."""
    find_components = partial(near_duplicates, shingle_words=3, radius=3)
    return filter_documents(docs, find_components, col("doc_id") == col("component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return filter_documents(
        docs,
        lambda df: benchmark_overlap(build_index(df), benchmark_df),
        ~col("contaminated"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into power-of-two-length sequences. Return one row per sequence with its token ``ids``."""
    sequences_df = bucket_sequences(
        decompose_documents(docs, max_length=2048, end_id=1)
    )
    return sequences_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    state = LoopState()
    for _, stage in STAGES:
        docs = state.save(stage(spark, docs, sf_dir))
    return docs
