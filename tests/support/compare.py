"""Helpers for order-insensitive result comparison and for querying a data directory with DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from loadbay.schemas import DATASET_SCHEMAS
from loadbay.sources.datasets import dataset_path


def to_multiset(rows) -> Counter:
    """Return the rows of a DataFrame or iterable as a multiset of tuples."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def _to_hashable(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return bytes(value) if isinstance(value, bytearray) else value


def read_dataset_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(dataset_path(data_dir, name)).to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in DATASET_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{dataset_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql_file: Path) -> None:
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql_file.read_text(encoding="utf-8"))
    assert actual.column_names == expected.column_names
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert actual.schema.types == expected.schema.types
    for name, actual_column, expected_column in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        expected_values = [
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_column.to_pylist()
        ]
        assert actual_column.to_pylist() == expected_values, name


def _sort_table(table: pa.Table) -> pa.Table:
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    sort_keys = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return pa.table(columns, table.column_names).sort_by(
        [(name, "ascending") for name in sort_keys]
    )
