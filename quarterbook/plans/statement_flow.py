"""Build the three statement tables from landed files, falling back to archives when files are missing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from quarterbook.models.statements import write_statement_tables
from quarterbook.operators.sizing import union_by_name
from quarterbook.periods import (
    Period,
    filter_by_period,
    filter_by_quarters,
    distinct_quarters,
)
from quarterbook.plans.archive_loads import stage_members
from quarterbook.quality.landing import file_coverage
from quarterbook.schemas import FILING_KEY, FILE_KINDS, QUARTER, RAW_TABLES
from quarterbook.session import run_concurrently
from quarterbook.sources.delimited import parse_typed_rows
from quarterbook.sources.tables import read_tables
from quarterbook.storage.warehouse import Warehouse


def _as_deliveries(lines: DataFrame, origin: str, id_column: str) -> DataFrame:
    # Delivery and archive IDs are assigned independently and can collide, so the key includes the origin.
    delivery_id = struct(
        lit(origin).alias("origin"), col(id_column).alias("number")
    ).alias("delivery_id")
    return lines.select(delivery_id, QUARTER, "file_name", "line_no", "content")


def build_statements_from_files(
    warehouse: Warehouse,
    landed: DataFrame,
    archives: DataFrame,
    period: Period | None = None,
) -> DataFrame:
    """Write the four typed tables and the three statement tables for one or all quarters.

    A quarter is read from its landed files if all four are present; archives are extracted only for the other
    quarters. Returns the statement rows for all processed quarters with their `origin`: 'landed' or 'archive'.
    """
    landed = filter_by_period(landed, period)
    archives = filter_by_period(archives, period)
    coverage = file_coverage(landed, archives).select(QUARTER, "complete").collect()
    complete_quarters = [row[QUARTER] for row in coverage if row["complete"]]
    incomplete_quarters = [row[QUARTER] for row in coverage if not row["complete"]]

    sources = [
        _as_deliveries(
            filter_by_quarters(landed, complete_quarters), "landed", "delivery_id"
        )
    ]
    if incomplete_quarters:
        archive_lines = stage_members(
            warehouse, archives, incomplete_quarters, require_all=False
        )
        sources.append(_as_deliveries(archive_lines, "archive", "archive_id"))
    lines = union_by_name(sources)
    scope = period or distinct_quarters(landed, archives)

    def load_table(kind: str) -> DataFrame:
        typed_rows = parse_typed_rows(lines, kind).drop("delivery_id", "line_no")
        warehouse.replace_quarters(RAW_TABLES[kind], typed_rows, scope, clustered=True)
        return filter_by_quarters(
            warehouse.table(RAW_TABLES[kind]), complete_quarters + incomplete_quarters
        )

    tables = dict(
        zip(
            FILE_KINDS,
            run_concurrently(
                warehouse.spark, (partial(load_table, kind) for kind in FILE_KINDS)
            ),
        )
    )
    statements = write_statement_tables(
        warehouse, tables["num"], tables["sub"], tables["pre"], scope
    )
    origin = when(col(QUARTER).isin(complete_quarters), "landed").otherwise("archive")
    return filter_by_quarters(
        union_by_name(statements.values()), complete_quarters + incomplete_quarters
    ).withColumn("origin", origin)


def quarter_statement_flow(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Build the statement tables from the available files and archives; return totals per filing and statement."""
    landed, archives = read_tables(spark, data_dir, "tsv_lines", "zip_archives")
    statements = build_statements_from_files(
        Warehouse.scratch(spark, "statement_flow"), landed, archives, period
    )
    return statements.groupBy(*FILING_KEY, "statement_type", "origin").agg(
        F.sum("total_value").alias("total_value")
    )
