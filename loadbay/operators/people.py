"""Generate nested person records from ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    concat,
    lit,
    struct,
    when,
)

from loadbay.functions.numbers import parse_integer

# Multipliers that derive the age, area code and phone number from an id.
_AGE, _AREA_CODE, _NUMBER = 10, 100, 100_000

_MAX_ID = (2**63 - 1) // _NUMBER


def generate_ids(spark: SparkSession, n: int) -> DataFrame:
    """Generate a ``record_id`` column with ids ``'1'`` to ``str(n)`` on the executors."""
    return spark.range(1, n + 1).select(col("id").cast("string").alias("record_id"))


def validate_ids(ids_df: DataFrame) -> DataFrame:
    """Add a ``reject_reason`` column: ``missing``, ``not_an_integer``, ``out_of_range`` or null if valid."""
    record_id = col("record_id")
    numeric_id = parse_integer(record_id)
    reject_reason = (
        when(record_id.isNull(), "missing")
        .when(numeric_id.isNull(), "not_an_integer")
        .when(~numeric_id.between(-_MAX_ID, _MAX_ID), "out_of_range")
    )
    return ids_df.withColumn("reject_reason", reject_reason)


def generate_people(ids_df: DataFrame) -> DataFrame:
    """Generate one person record per ``record_id``. The ids must have passed :func:`validate_ids`."""
    record_id = col("record_id")
    numeric_id = col("record_id").try_cast("long")
    return ids_df.select(
        concat(lit("kind"), record_id).alias("kind"),
        concat(lit("fullName"), record_id).alias("fullName"),
        (numeric_id * _AGE).alias("age"),
        lit("male").alias("gender"),
        struct(
            (numeric_id * _AREA_CODE).alias("areaCode"),
            (numeric_id * _NUMBER).alias("number"),
        ).alias("phoneNumber"),
        array(
            *(concat(lit("child"), record_id, lit(suffix)) for suffix in "123")
        ).alias("children"),
    )


def flatten_people(people_df: DataFrame) -> DataFrame:
    """Flatten person records for tools that cannot display nested columns."""
    return people_df.select(
        "kind",
        col("fullName").alias("full_name"),
        "age",
        "gender",
        col("phoneNumber").isNotNull().alias("has_phone"),
        col("phoneNumber.areaCode").alias("area_code"),
        col("phoneNumber.number").alias("phone_number"),
        array_size("children").cast("long").alias("n_children"),
        array_join("children", ",").alias("children"),
    )
