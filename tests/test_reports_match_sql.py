"""Tests that each report with a companion SQL file returns the same rows as that query."""

import importlib
from pathlib import Path

import pytest

import loadbay
from tests.support.compare import assert_matches_sql

ROOT = Path(loadbay.__file__).parent


def get_report_for_sql(sql_file: Path):
    package = ".".join(sql_file.parent.relative_to(ROOT.parent).parts)
    modules = [
        importlib.import_module(f"{package}.{path.stem}")
        for path in sql_file.parent.glob("[a-z]*.py")
    ]
    (report,) = {
        getattr(module, sql_file.stem)
        for module in modules
        if hasattr(module, sql_file.stem)
    }
    return report


@pytest.mark.parametrize(
    "sql_file", sorted((ROOT / "plans").rglob("*.sql")), ids=lambda path: path.stem
)
def test_report_matches_its_sql(spark, data_dir, sql_file):
    assert_matches_sql(
        get_report_for_sql(sql_file)(spark, data_dir), data_dir, sql_file
    )
