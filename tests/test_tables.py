from pathlib import Path

import pytest
from pyspark.sql.types import ArrayType, LongType, StructType

from loadbay.errors import LoadRejectedError
from loadbay.operators.conform import conform_to_schema
from loadbay.schemas import PERSON_SCHEMA
from loadbay.sources.storage import resolve_uri
from loadbay.sources.tables import (
    create_or_replace_table,
    create_table,
    load_table,
    partitions,
    quarantine_table_name,
    replace_partitions,
    replace_table,
    table_schema,
    unused_loads,
)
from tests.support.compare import to_multiset

ANN = (None, "Ann", None, None, None, ())


@pytest.fixture
def people(spark, table):
    create_or_replace_table(spark.sql("SELECT 'Ann' AS fullName"), table, PERSON_SCHEMA)
    return table


def test_fields_are_matched_by_name_at_every_nesting_level(spark):
    df = spark.sql(
        "SELECT named_struct('number', '5') AS phoneNumber, 7.0 AS age, 'Bo' AS fullName"
    )
    assert to_multiset(conform_to_schema(df, PERSON_SCHEMA)) == to_multiset(
        [(None, "Bo", 7, None, (None, 5), ())]
    )


def test_required_fields_are_enforced_only_in_non_null_structs(spark, table):
    element_schema = StructType().add("id", LongType(), nullable=False)
    create_table(spark, table, StructType().add("parts", ArrayType(element_schema)))
    replace_table(
        spark.sql("SELECT array(named_struct('id', 1), NULL) AS parts"), table
    )
    with pytest.raises(Exception, match=r"required column parts\[\].id is null"):
        replace_table(
            spark.sql("SELECT array(named_struct('id', int(NULL))) AS parts"), table
        )
    assert to_multiset(spark.table(table)) == to_multiset([([(1,), None],)])


def test_created_table_preserves_schema_nullability(spark, people):
    assert table_schema(spark, people) == PERSON_SCHEMA
    assert to_multiset(spark.table(people)) == to_multiset([ANN])


@pytest.mark.parametrize(
    "columns, complaint",
    [
        ("'Bo' AS fullName, 1 AS shoeSize", "unknown column shoeSize"),
        ("'Bo' AS fullname", "unknown column fullname"),
        ("'Bo' AS fullName, 'Al' AS fullName", "fullName is given 2 times"),
        (
            "'Bo' AS fullName, named_struct('ext', 1) AS phoneNumber",
            "unknown column phoneNumber.ext",
        ),
        ("'Bo' AS fullName, '555' AS phoneNumber", "column phoneNumber is string"),
        ("1 AS age", "required column fullName is missing"),
        ("string(NULL) AS fullName", "required column fullName is null"),
        (
            "'Bo' AS fullName, 'old' AS age",
            "column age holds a value that is no bigint",
        ),
        ("'Bo' AS fullName, 1.5 AS age", "column age holds a value that is no bigint"),
        (
            "'Bo' AS fullName, array('a', NULL) AS children",
            r"required column children\[\] is null",
        ),
        ("if(id < 900, 'Bo', raise_error('broke off')) AS fullName", "broke off"),
    ],
)
def test_failed_load_reports_error_and_rolls_back(spark, people, columns, complaint):
    loads_dir = Path(resolve_uri(spark.table(people).inputFiles()[0])[1]).parent.parent
    with pytest.raises(Exception, match=complaint):
        replace_table(spark.sql(f"SELECT {columns} FROM range(1000)"), people)
    assert to_multiset(spark.table(people)) == to_multiset([ANN])
    assert table_schema(spark, people) == PERSON_SCHEMA
    assert len(list(loads_dir.glob("*/*.parquet"))) == 1


def test_replace_table_supports_self_overwrite_and_empty_input(spark, people):
    replace_table(spark.table(people).union(spark.table(people)), people)
    assert to_multiset(spark.table(people)) == to_multiset([ANN, ANN])
    replace_table(spark.table(people).filter("false"), people)
    assert spark.table(people).isEmpty()


def test_missing_table_is_not_created_by_replace_or_failed_load(spark, table):
    with pytest.raises(LoadRejectedError, match="does not exist"):
        replace_table(spark.range(1), table)
    with pytest.raises(Exception, match="is null"):
        create_or_replace_table(
            spark.sql("SELECT string(NULL) AS fullName"), table, PERSON_SCHEMA
        )
    assert not spark.catalog.tableExists(table)


def test_failed_quarantine_write_leaves_target_unchanged(spark, people):
    with pytest.raises(Exception, match="no room"):
        rejects_df = spark.sql("SELECT string(raise_error('no room')) AS line")
        load_table(spark.sql("SELECT 'Bo' AS fullName"), people, rejects=rejects_df)
    assert to_multiset(spark.table(people)) == to_multiset([ANN])


def test_quarantine_table_supports_schema_evolution(spark, people):
    load_table(spark.table(people), people, rejects=spark.sql("SELECT 1L AS entry_id"))
    load_table(spark.table(people), people, rejects=spark.sql("SELECT '[]' AS line"))
    assert to_multiset(spark.table(quarantine_table_name(people))) == to_multiset(
        [(None, "[]")]
    )


def test_replacing_externally_created_table_preserves_original_files(spark, table):
    spark.range(3).write.format("orc").saveAsTable(table)
    old_files = spark.table(table).inputFiles()
    replace_table(spark.range(5, 7), table)
    assert to_multiset(spark.table(table)) == to_multiset([(5,), (6,)])
    assert spark.read.orc(old_files).count() == 3


def test_replaces_only_specified_partitions(spark, table):
    df = spark.createDataFrame([("a", 1), ("b", None), ("c", -2)], "v string, p long")
    replace_partitions(df, table, "p", [1, None, -2])
    replace_partitions(
        spark.sql("SELECT 'B' AS v, bigint(NULL) AS p"), table, "p", [None, -2]
    )
    assert partitions(spark, table) == {1, None, -2}
    assert to_multiset(spark.table(table)) == to_multiset([("a", 1), ("B", None)])
    with pytest.raises(LoadRejectedError, match="partitioned"):
        replace_table(df, table)


def test_only_superseded_loads_are_listed_as_unused(spark, people):
    assert unused_loads(spark, people) == []
    replace_table(spark.table(people).filter("false"), people)
    assert to_multiset(spark.read.parquet(*unused_loads(spark, people))) == to_multiset(
        [ANN]
    )


def test_load_is_in_use_while_referenced_by_any_partition(spark, table):
    df = spark.createDataFrame([("a", 1), ("b", None)], "v string, p long")
    replace_partitions(df, table, "p", [1, None])
    replace_partitions(df, table, "p", [1])
    assert unused_loads(spark, table) == []
    replace_partitions(df.filter("false"), table, "p", [None])
    assert to_multiset(spark.read.parquet(*unused_loads(spark, table))) == to_multiset(
        df
    )
