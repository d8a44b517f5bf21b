"""Reports that run each corpus operator with production settings on the tables in a data directory.

Token ids, item lists and spans are reduced to checksums so that runs are cheap to compare.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from loadbay.llm.corpus import read_table
from loadbay.llm.decontamination import benchmark_overlap
from loadbay.llm.exact_dedup import exact_duplicates
from loadbay.llm.lm_scoring import score_documents
from loadbay.llm.packing import bucket_sequences, decompose_documents
from loadbay.llm.page_diff import extract_main_text
from loadbay.llm.phrase_index import build_index
from loadbay.llm.pii import detect_pii
from loadbay.llm.quality import score_quality, train_text_classifier
from loadbay.llm.secret_scan import scan_history
from loadbay.llm.simhash import near_duplicates
from loadbay.llm.url_filter import judge_urls, create_rules_df

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash (3-word shingles) and connected component (Hamming distance <= 3)."""
    components_df = near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    )
    return components_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in sequences of up to 2,048 tokens, with the CRC-32 of its token ids."""
    chunks_df = decompose_documents(
        read_table(spark, data_dir, "documents"), max_length=2048, end_id=1
    )
    return bucket_sequences(
        chunks_df.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.select(
        *texts_df.columns[:3],
        length("text").cast("long").alias("n_chars"),
        *texts_df.columns[3:],
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the matching benchmark items."""
    index = build_index(read_table(spark, data_dir, "documents"))
    return benchmark_overlap(index, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, using a full scan with a new ledger."""
    return _summarize_spans(
        scan_history(read_table(spark, data_dir, "documents")),
        ("assign", "access", "hex"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on the corpus, holding out one seventh of it."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scores_df = score_documents(docs_df, docs_df.filter(~is_held_out))
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def judge_quality(spark: SparkSession, docs_df: DataFrame, data_dir: str) -> DataFrame:
    """Score ``docs_df`` with a classifier trained on the labelled documents in ``data_dir``.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    classifier = train_text_classifier(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return score_quality(docs_df, classifier, host="source", path="lang")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether to keep it."""
    return judge_quality(spark, read_table(spark, data_dir, "documents"), data_dir)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document."""
    return _summarize_spans(
        detect_pii(read_table(spark, data_dir, "documents")),
        ("email", "ip", "card", "phone"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among those with identical text after whitespace normalisation."""
    derived_columns = {
        "text_sha256": lambda normalized_text: sha2(normalized_text, 256)
    }
    return exact_duplicates(
        read_table(spark, data_dir, "documents"), derived=derived_columns
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether :data:`URL_RULES` allow each page. Pages that match no rule are allowed."""
    return judge_urls(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def _summarize_spans(findings_df: DataFrame, base_kinds: Iterable[str]) -> DataFrame:
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    return findings_df.select(
        "doc_id",
        *map(count_base_spans, base_kinds),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )
