"""Load downloaded archives into raw tables, typed Parquet and fact tables."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from quarterbook.functions.text import literal, quoted
from quarterbook.models.facts import write_fact_tables
from quarterbook.models.staging import stage_values
from quarterbook.operators.sizing import union_by_name, ensure_parallelism
from quarterbook.periods import (
    Period,
    filter_by_period,
    filter_by_quarters,
    list_quarters,
)
from quarterbook.quality.checks import build_model_report
from quarterbook.quality.landing import detect_header_drift
from quarterbook.quality.profiles import profile_nulls
from quarterbook.quality.rules import FACT_RULES
from quarterbook.schemas import FILE_SCHEMAS, FILE_KINDS, QUARTER, RAW_TABLES
from quarterbook.session import run_concurrently
from quarterbook.sources.archives import unpack_lines
from quarterbook.sources.delimited import (
    parse_positional_rows,
    parse_typed_rows,
    cast_to_declared_types,
)
from quarterbook.sources.tables import read_table
from quarterbook.storage.warehouse import TableRoutes, Scope, Warehouse

# The set of accepted archives depends on whether a load requires all four files, so each mode has its own staging tables.
MEMBERS_TABLE = "archive_members"
REJECTED_TABLE = "rejected_archives"
READABLE_MEMBERS_TABLE = "readable_members"
UNREADABLE_TABLE = "unreadable_archives"

UNKNOWN_COLUMNS_TABLE = "unknown_columns"
FACT_TESTS_TABLE = "fact_test_results"

# Text and typed tables have distinct names so that they can coexist in one warehouse.
TEXT_TABLES = {kind: f"{name}_text" for kind, name in RAW_TABLES.items()}


def member_routes(
    members_table: str = MEMBERS_TABLE, rejected_table: str = REJECTED_TABLE
) -> TableRoutes:
    """Route extracted lines to `members_table`, and rejected archives with their reason to `rejected_table`."""
    return TableRoutes(
        when(col("problem").isNull(), members_table).otherwise(rejected_table),
        {
            members_table: ["archive_id", QUARTER, "line_no", "content"],
            rejected_table: ["archive_id", QUARTER, "problem"],
        },
    )


def stage_members(
    warehouse: Warehouse,
    archives: DataFrame,
    quarters: Sequence[str],
    require_all: bool,
) -> DataFrame:
    """Extract each archive in `quarters` once, stage the lines partitioned by quarter and file, and return them.

    An archive can only be decompressed by a single task, but its staged lines can be read in parallel.
    """
    members_table, rejected_table = (
        (MEMBERS_TABLE, REJECTED_TABLE)
        if require_all
        else (READABLE_MEMBERS_TABLE, UNREADABLE_TABLE)
    )
    archives = filter_by_quarters(archives, quarters)
    lines = unpack_lines(
        ensure_parallelism(archives, QUARTER, "archive_id"), require_all
    )
    warehouse.replace_quarters(
        member_routes(members_table, rejected_table),
        lines,
        quarters,
        within=["file_name"],
        clustered=True,
    )
    return filter_by_quarters(warehouse.table(members_table), quarters)


def _build_write_steps(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], scope: Scope
) -> list[Callable[[], None]]:
    return [
        partial(warehouse.replace_quarters, name, df, scope, clustered=True)
        for name, df in tables.items()
    ]


def load_text_tables(
    warehouse: Warehouse, archives: DataFrame, period: Period | None = None
) -> dict[str, DataFrame]:
    """Load complete archives into four all-string tables, mapping fields by position without validating them.

    Overwrites the quarters that have archives and returns their rows, keyed by file kind. Corrupt and
    incomplete archives are recorded and skipped.
    """
    quarters = list_quarters(filter_by_period(archives, period))
    lines = stage_members(warehouse, archives, quarters, require_all=True)
    tables = {
        TEXT_TABLES[kind]: parse_positional_rows(lines, kind, "archive_id", "line_no")
        for kind in FILE_KINDS
    }
    run_concurrently(warehouse.spark, _build_write_steps(warehouse, tables, quarters))
    return {
        kind: filter_by_quarters(warehouse.table(name), quarters)
        for kind, name in TEXT_TABLES.items()
    }


def build_facts_from_archives(
    warehouse: Warehouse, archives: DataFrame, period: Period | None = None
) -> dict[str, DataFrame]:
    """Load the archives, build the three fact tables, and write their data quality test results.

    Overwrites the quarters that have archives, so retries are idempotent, and returns their rows, keyed
    by table name. If `period` is None, the tests cover the full tables.
    """
    text_tables = load_text_tables(warehouse, archives, period)
    quarters = list_quarters(filter_by_period(archives, period))
    staged_values = stage_values(cast_to_declared_types(text_tables["num"], "num"))
    fact_tables = write_fact_tables(
        warehouse, staged_values, text_tables["pre"], scope=quarters
    )
    tables_to_test = {
        name: filter_by_period(df, period) for name, df in fact_tables.items()
    }
    results = build_model_report(tables_to_test, FACT_RULES).withColumn(
        "tested", lit(period.label if period else "all")
    )
    warehouse.replace_partitions(FACT_TESTS_TABLE, results, ["tested"])
    return {name: filter_by_quarters(df, quarters) for name, df in fact_tables.items()}


def convert_to_typed_parquet(
    warehouse: Warehouse, archives: DataFrame, period: Period | None = None
) -> dict[str, DataFrame]:
    """Write the files in readable archives as typed Parquet, per table and quarter, matching columns by name.

    Overwrites the quarters that have archives and returns their rows, keyed by file kind. Unreadable
    archives and header columns that are not in the schema are recorded.
    """
    quarters = list_quarters(filter_by_period(archives, period))
    members = stage_members(warehouse, archives, quarters, require_all=False)
    lines = members.withColumnRenamed("archive_id", "delivery_id")
    tables = {
        RAW_TABLES[kind]: parse_typed_rows(lines, kind).drop("delivery_id", "line_no")
        for kind in FILE_KINDS
    }
    header_drift = detect_header_drift(
        lines, {kind: schema.names for kind, schema in FILE_SCHEMAS.items()}
    )
    unknown_columns = (
        header_drift.filter("status = 'extra'")
        .drop("status")
        .withColumnRenamed("delivery_id", "archive_id")
    )
    run_concurrently(
        warehouse.spark,
        _build_write_steps(
            warehouse, {**tables, UNKNOWN_COLUMNS_TABLE: unknown_columns}, quarters
        ),
    )
    return {
        kind: filter_by_quarters(warehouse.table(name), quarters)
        for kind, name in RAW_TABLES.items()
    }


def archive_raw_load(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Load the archives into the all-string tables and return every loaded line with its fields."""
    archives = read_table(spark, data_dir, "zip_archives")
    return union_by_name(
        df.selectExpr(
            "archive_id",
            QUARTER,
            f"{literal(kind)} AS table_name",
            "line_no",
            f"array({', '.join(map(quoted, FILE_SCHEMAS[kind].names))}) AS fields",
        )
        for kind, df in load_text_tables(
            Warehouse.scratch(spark, "raw_load"), archives, period
        ).items()
    )


def archive_to_facts(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Run the main job: build and test the three fact tables from the archives, and return their union."""
    archives = read_table(spark, data_dir, "zip_archives")
    return union_by_name(
        build_facts_from_archives(
            Warehouse.scratch(spark, "archive_facts"), archives, period
        ).values()
    )


def archive_to_typed_parquet(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Convert the archives to typed Parquet and return a null profile of the output."""
    archives = read_table(spark, data_dir, "zip_archives")
    return profile_nulls(
        convert_to_typed_parquet(Warehouse.scratch(spark, "typed"), archives, period)
    )
