"""Reports on all-or-nothing response validation and the products it drops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_distinct,
    grouping,
    isnotnull,
    length,
    lit,
    when,
)

from loadbay.operators.responses import (
    ResponseValidator,
    validate_requests,
    is_invalid_listing,
)
from loadbay.schemas import SEARCH_KEY
from loadbay.sources.datasets import read_searches


def gate_keyword_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword row's validation result, with the position of the first invalid item, if any."""
    return validate_requests(*read_searches(spark, data_dir)).select(
        "request_id", "n_items", "first_bad_pos", "reject_reason", "n_products"
    )


def rejected_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword rows that a full run would quarantine, with the reject reason."""
    keywords, results = read_searches(spark, data_dir)
    return ResponseValidator(results).rejected(keywords)


def find_dropped_products(keywords: DataFrame, results: DataFrame) -> DataFrame:
    """Find valid products that are never loaded because every response containing them is rejected."""
    validator = ResponseValidator(results)
    validated = validator.verdicts(
        keywords.groupBy(SEARCH_KEY).agg(F.min("request_id").alias("request_id"))
    )
    searches = validated.select(
        *SEARCH_KEY,
        when(isnotnull("reject_reason"), col("request_id")).alias("rejected_id"),
    )
    # Check a leaf field of the image so that Spark can prune the rest of the item struct from the scan.
    is_valid = ~(is_invalid_listing() & length("item.l_image.url").isNull())
    return (
        validator.listings_of(
            searches, "pos", when(is_valid, col("item.asin")).alias("asin")
        )
        .filter("asin IS NOT NULL")
        .groupBy("asin")
        .agg(
            # Each search is identified by its lowest request ID.
            count_distinct("rejected_id").alias("n_searches"),
            F.min("pos").alias("best_pos"),
            F.min("rejected_id").alias("first_request_id"),
            bool_and(isnotnull("rejected_id")).alias("is_lost"),
        )
        .filter("is_lost")
        .drop("is_lost")
    )


def gate_lost_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid products in ``data_dir`` that response validation drops."""
    return find_dropped_products(*read_searches(spark, data_dir))


def ingest_report(keywords: DataFrame, results: DataFrame) -> DataFrame:
    """Count keywords, rejections and products by slice and department, with slice subtotals and a grand total."""
    group_cols = ["slice_index", "search_index"]
    metrics = {
        "n_keywords": lit(1),
        "n_unanswered": (col("n_items") == 0).cast("int"),
        "n_rejected": col("reject_reason").isNotNull().cast("int"),
        "n_products": col("n_products"),
    }
    validator = ResponseValidator(results)
    request_metrics = (
        validator.verdicts(keywords).withColumns(metrics).select(*group_cols, *metrics)
    )
    products = (
        validator.hits(
            keywords.select("slice_index", *SEARCH_KEY).distinct(), "item.asin"
        )
        .select(*group_cols, "asin")
        .distinct()
    )

    level = (
        when(grouping("slice_index") == 1, "total")
        .when(grouping("search_index") == 1, "slice")
        .otherwise("department")
    )
    # A placeholder row makes the rollup emit a grand total even when the keyword table is empty.
    placeholder = keywords.sparkSession.range(1).select(lit(0).alias("n_keywords"))
    return (
        request_metrics.unionByName(products, allowMissingColumns=True)
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup(group_cols)
        .agg(
            level.alias("level"),
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in metrics),
            count_distinct("asin").alias("n_distinct_products"),
        )
        .filter("n_keywords > 0 OR level = 'total'")
        .select("level", *group_cols, *metrics, "n_distinct_products")
    )


def slice_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics of a full ingestion run on ``data_dir``, with subtotals."""
    return ingest_report(*read_searches(spark, data_dir))
