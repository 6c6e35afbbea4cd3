"""Check that every filings job with a companion .sql file matches the result of running that SQL in DuckDB."""

import importlib
from collections.abc import Callable
from pathlib import Path

import pytest

import quarterbook
from tests.support import assert_same_rows, duckdb_records

PACKAGES = (
    "analytics",
    "explore",
    "models",
    "plans",
    "quality",
    "sources",
    "streaming",
)
SQL_FILES = sorted(
    path
    for name in PACKAGES
    for path in Path(quarterbook.__file__).with_name(name).glob("*.sql")
)


def find_job_for_sql_file(sql_file: Path) -> Callable:
    """Return the function in the SQL file's package whose name matches the file stem."""
    for path in sorted(sql_file.parent.glob("*.py")):
        module = importlib.import_module(f"quarterbook.{path.parent.name}.{path.stem}")
        if job := getattr(module, sql_file.stem, None):
            return job
    raise LookupError(f"No job for {sql_file}")


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda path: path.stem)
def test_job_matches_reference_sql(spark, data_dir, sql_file):
    expected = duckdb_records(data_dir, sql_file.read_text())
    assert_same_rows(find_job_for_sql_file(sql_file)(spark, data_dir), expected)
