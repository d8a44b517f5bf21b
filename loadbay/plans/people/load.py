"""Create or replace the nested person table from IDs or a JSON feed.

Invalid rows are written to the corresponding quarantine table. In strict mode, they fail the load
instead and the target table is left unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from loadbay.operators.json_records import conform_json, allow_duplicate_json_keys
from loadbay.operators.people import (
    validate_ids,
    flatten_people,
    generate_people,
    generate_ids,
)
from loadbay.operators.skew import ensure_parallelism
from loadbay.runtime import cached, scratch_database
from loadbay.schemas import PERSON_SCHEMA
from loadbay.sources.datasets import read_dataset
from loadbay.sources.tables import create_or_replace_table, load_table, fail_on_rejects
from loadbay.sources.text import read_lines


def load_ids(ids: DataFrame, table: str, strict: bool = False) -> None:
    """Load one person record per valid ``record_id``."""
    validated = validate_ids(ids)
    is_valid = col("reject_reason").isNull()
    if strict:
        fail_on_rejects(validated.filter(~is_valid))
    load_table(
        generate_people(validated.filter(is_valid)),
        table,
        PERSON_SCHEMA,
        validated.filter(~is_valid),
    )


def load_seeded(spark: SparkSession, n: int, table: str) -> None:
    """Generate and load person records with IDs 1 to ``n``."""
    create_or_replace_table(
        generate_people(generate_ids(spark, n)), table, PERSON_SCHEMA
    )


def load_json_lines(
    spark: SparkSession,
    pattern: str,
    table: str,
    schema: StructType = PERSON_SCHEMA,
    strict: bool = False,
) -> None:
    """Load the records that conform to ``schema`` from the JSON Lines files matching ``pattern``."""
    lines = ensure_parallelism(read_lines(spark, pattern))
    with allow_duplicate_json_keys(spark), cached(
        conform_json(lines, schema, "line")
    ) as validated:
        is_valid = col("verdict") == "ok"
        rejects = validated.filter(~is_valid).selectExpr(
            "file_name", "line", "verdict AS reject_reason"
        )
        if strict:
            fail_on_rejects(rejects)
        load_table(
            validated.filter(is_valid).select("record.*"), table, schema, rejects
        )


def flatten_generated_people(people: DataFrame) -> DataFrame:
    """Flatten person records and drop the columns that are constant in generated data."""
    return flatten_people(people).drop("has_phone", "n_children")


def nested_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load person records for the IDs in ``data_dir`` into a scratch table and return its flattened rows."""
    table = f"{scratch_database(spark)}.people"
    load_ids(read_dataset(spark, data_dir, "person_ids"), table)
    return flatten_generated_people(spark.table(table))


def people_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the person records for the valid IDs in ``data_dir`` without writing anything."""
    validated = validate_ids(read_dataset(spark, data_dir, "person_ids"))
    return flatten_generated_people(
        generate_people(validated.filter(col("reject_reason").isNull()))
    )
