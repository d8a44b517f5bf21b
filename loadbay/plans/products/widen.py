"""Evolve the product table's schema when the search service returns new item fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    create_map,
    explode,
    expr,
    forall,
    get,
    lit,
    size,
    sort_array,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
)

from loadbay.functions import json_values as J
from loadbay.operators.json_records import parse_objects
from loadbay.operators.skew import ensure_parallelism
from loadbay.plans.products.ingest import create_scratch_target
from loadbay.runtime import materialize
from loadbay.sources.datasets import read_dataset
from loadbay.sources.tables import add_columns, create_or_replace_table, open_table

_COLUMN_TYPES = {
    dtype.simpleString(): dtype
    for dtype in (
        StringType(),
        BooleanType(),
        LongType(),
        DoubleType(),
        ArrayType(StringType()),
    )
}


def detect_new_item_fields(pages: DataFrame, known_fields: list[str]) -> DataFrame:
    """Find the top-level item fields in successful response ``pages`` that are not in ``known_fields``.

    Returns one row per ``field`` with its occurrence count (``n_items``), non-null count (``n_filled``), and
    either a ``column_type`` compatible with all its values or the ``reason`` it was rejected.
    """
    bodies = parse_objects(
        ensure_parallelism(pages.filter("status = 200").select("body")), "body"
    )
    items = bodies.select(
        explode(J.array_elements(J.get_field(col("object"), "items"))).alias("item")
    )
    field_values = items.select(explode(J.members(col("item"))).alias("field", "value"))
    new_field_values = field_values.filter(~col("field").isin(known_fields))
    type_counts = new_field_values.groupBy(
        "field", _infer_column_type(col("value")).alias("kind")
    ).count()
    fields = type_counts.groupBy("field").agg(
        F.sum("count").alias("n_items"),
        expr("sum(IF(kind IS NULL, 0, count))").alias("n_filled"),
        sort_array(collect_set("kind")).alias("kinds"),
    )
    widened_types = when(
        col("kinds") == lit(["bigint", "double"]), lit(["double"])
    ).otherwise(col("kinds"))
    reason = (
        when(~col("field").rlike(r"\A[a-z0-9_]+\z"), "bad_name")
        .when(col("field").isin([name.lower() for name in known_fields]), "name_taken")
        .when(col("n_filled") == 0, "no_values")
        .when(size(widened_types) > 1, "mixed_types")
        .when(array_contains(widened_types, "other"), "unsupported_type")
    )
    column_type = when(reason.isNull(), get(widened_types, 0))
    return fields.select(
        "field",
        "n_items",
        "n_filled",
        column_type.alias("column_type"),
        reason.alias("reason"),
    )


def _infer_column_type(value: Column) -> Column:
    json_type = J.json_type(value)
    is_string_array = forall(
        J.array_elements(value),
        lambda element: J.is_null_or_missing(element)
        | (J.json_type(element) == "string"),
    )
    return (
        when(J.is_null_or_missing(value), None)
        .when(json_type.isin("string", "boolean"), json_type)
        .when(J.integer_value(value).isNotNull(), "bigint")
        .when(json_type == "number", "double")
        .when(is_string_array, "array<string>")
        .otherwise("other")
    )


def rejected_fields_table_name(table: str) -> str:
    return f"{table}_refused_fields"


def evolve_table_schema(pages: DataFrame, table: str) -> DataFrame:
    """Add the fields accepted by :func:`detect_new_item_fields` to ``table``, and return all detected fields.

    Existing rows are not rewritten and read as null in the new columns. Rejected fields are written, with
    their reason, to the table named by :func:`rejected_fields_table_name`.
    """
    spark = pages.sparkSession
    fields = materialize(
        detect_new_item_fields(pages, open_table(spark, table).columns)
    )
    accepted = sorted(
        fields.filter("reason IS NULL").select("field", "column_type").collect()
    )
    create_or_replace_table(
        fields.filter("reason IS NOT NULL").drop("column_type"),
        rejected_fields_table_name(table),
    )
    add_columns(
        spark,
        table,
        [StructField(name, _COLUMN_TYPES[type_name]) for name, type_name in accepted],
    )
    return fields


def widen_product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve a scratch table's schema from the responses in ``data_dir`` and return each new field's column type."""
    table = create_scratch_target(spark, data_dir)
    fields = evolve_table_schema(read_dataset(spark, data_dir, "search_pages"), table)
    type_map = create_map(
        *(
            lit(value)
            for name_and_type in open_table(spark, table).dtypes
            for value in name_and_type
        )
    )
    return fields.select(
        "field",
        "n_items",
        "n_filled",
        try_element_at(type_map, "field").alias("column_type"),
    )
