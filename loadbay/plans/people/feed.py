"""Validate a JSON feed against its declared schema without loading it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    flatten,
    inline,
    map_entries,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from loadbay.functions.json_values import json_type, members
from loadbay.operators.json_records import conform_json, parse_objects
from loadbay.operators.skew import ensure_parallelism
from loadbay.schemas import PERSON_SCHEMA
from loadbay.sources.datasets import read_dataset


def conform_person_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema validation result for each line of the person feed in ``data_dir``."""
    feed = read_dataset(spark, data_dir, "person_feed")
    return conform_json(ensure_parallelism(feed), PERSON_SCHEMA).select(
        "line_id", "verdict"
    )


def profile_feed_fields(feed: DataFrame, schema: StructType) -> DataFrame:
    """Profile the fields and JSON types in a feed's top two levels, flagging fields declared in ``schema``."""

    def get_entries(value: Column) -> Column:
        return coalesce(map_entries(members(value)), array())

    def describe_field(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), json_type(value).alias("json_type"))

    def describe_with_children(parent: Column) -> Column:
        nested_fields = transform(
            get_entries(parent.value),
            lambda child: describe_field(
                concat_ws(".", parent.key, child.key), child.value
            ),
        )
        return array_append(nested_fields, describe_field(parent.key, parent.value))

    declared_paths = schema.names + [
        f"{field.name}.{name}"
        for field in schema
        if isinstance(field.dataType, StructType)
        for name in field.dataType.names
    ]
    line_fields = array_distinct(
        flatten(transform(get_entries(col("object")), describe_with_children))
    )
    return (
        parse_objects(ensure_parallelism(feed))
        .select("line_id", inline(line_fields))
        .groupBy("path", "json_type")
        .agg(count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
        .withColumn("declared", col("path").isin(declared_paths))
    )


def person_feed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the person feed in ``data_dir`` to detect schema drift."""
    return profile_feed_fields(
        read_dataset(spark, data_dir, "person_feed"), PERSON_SCHEMA
    )
