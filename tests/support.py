"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from quarterbook.operators.sizing import folder_writer
from quarterbook.schemas import QUARTER, TABLE_SCHEMAS
from quarterbook.session import unique_name
from quarterbook.storage.warehouse import Warehouse


def arrow_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's schema. The quarter defaults to 2023Q1, other columns to null."""
    rows = [{QUARTER: "2023Q1", **record} for record in records]
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from records using an input table's schema."""
    return spark.createDataFrame(
        arrow_table(table_name, records), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_records(data_dir: str, table_name: str) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def duckdb_records(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the tables in `data_dir` and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


@contextmanager
def count_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    job_group = unique_name("counted")
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def rows_read(spark: SparkSession, job_ids: Iterable[int]) -> int:
    """Return the number of rows read from files by the given completed jobs."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    return sum(
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def _sort_key(row: Mapping) -> tuple:
    def to_sortable(value):
        if isinstance(value, dict):
            return tuple(map(to_sortable, value.values()))
        if isinstance(value, list):
            return (1, tuple(map(to_sortable, value)))
        return (0,) if value is None else (1, value)

    exact_keys = [
        to_sortable(value)
        for value in row.values()
        if not isinstance(value, float) and value is not None
    ]
    float_or_null_mask = [
        type(value) is float or value is None for value in row.values()
    ]
    return (
        float_or_null_mask,
        exact_keys,
        [to_sortable(value) for value in row.values()],
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | Sequence[Mapping], expected: Sequence[Mapping]
) -> None:
    """Assert that columns and rows match, including duplicates. Row order is ignored; doubles use a tolerance."""
    actual = records(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def sorts_before_writing(warehouse: Warehouse) -> bool:
    """Return whether the physical plan for a write partitioned by quarter includes a sort."""
    warehouse.create("probe", TABLE_SCHEMAS["raw_num"])
    table = warehouse.qualified("probe")
    plan = warehouse.spark.sql(
        f"EXPLAIN INSERT INTO {table} SELECT * FROM {table}"
    ).first()[0]
    assert "WriteFiles" in plan
    return "Sort " in plan


def spy_on_quarters_per_write(monkeypatch, module: str) -> list[int]:
    """Patch a module's writer and return a list recording the distinct quarter count per write of reported values."""
    quarter_counts: list[int] = []

    def writer_spy(df: DataFrame, *partition_columns: str):
        if "footnote" in df.columns:
            quarter_counts.append(df.select(QUARTER).distinct().count())
        return folder_writer(df, *partition_columns)

    monkeypatch.setattr(f"{module}.folder_writer", writer_spy)
    return quarter_counts
