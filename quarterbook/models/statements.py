"""Denormalized statement tables with totals per filing, company, tag, date and label."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from quarterbook.functions.numbers import multiply_amount
from quarterbook.models.facts import (
    ITEM_KEY,
    join_lines_to_filings,
    select_statement_lines,
    statement_routes,
    with_line_and_filing,
)
from quarterbook.operators.places import plan_partitions
from quarterbook.operators.sizing import fits_broadcast
from quarterbook.operators.skew import (
    HotKeys,
    preaggregate_hot_keys,
    find_hot_keys,
    partitioned_join,
    skew_join,
)
from quarterbook.operators.windows import with_descending_dense_rank
from quarterbook.periods import Period
from quarterbook.schemas import FILING_KEY, STATEMENTS
from quarterbook.session import run_concurrently
from quarterbook.sources.tables import read_tables
from quarterbook.storage.warehouse import Warehouse

STATEMENT_TABLES = {"BS": "balance_sheet", "IS": "income_statement", "CF": "cash_flow"}
COMBINED_TABLE = "statements"


def _sum_values(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.drop("value").columns).agg(F.sum("value").alias("value"))


def _preaggregate_items(rows: DataFrame, column: str) -> tuple[DataFrame, HotKeys]:
    hot_keys = find_hot_keys(rows, ITEM_KEY)
    return preaggregate_hot_keys(rows, ITEM_KEY, column, F.sum, hot_keys), hot_keys


def _needs_quarter_partitioning(
    pre: DataFrame, statements: Sequence[str] = STATEMENTS
) -> bool:
    """Return whether the statement lines are too large to broadcast, so each task should aggregate only a few quarters."""
    return not fits_broadcast(select_statement_lines(pre, statements))


def statement_totals(
    num: DataFrame,
    sub: DataFrame,
    pre: DataFrame,
    statements: Sequence[str] = STATEMENTS,
) -> DataFrame:
    """Sum the values for each statement line across versions, segments and co-registrants.

    Values are counted again for each duplicate line or filing. For hot (filing, tag) keys, values are
    pre-aggregated before the join, and duplicates are reduced to a count that is applied as a multiplier afterwards.
    The remaining values are shuffled only once, since the grouping keys include the join keys. Filings small
    enough to broadcast are joined last, which keeps their columns out of that shuffle.
    """
    values = num.select(*ITEM_KEY, "uom", "ddate", "qtrs", "value")
    lines = select_statement_lines(pre, statements).withColumn(
        "line_copies", lit(1).cast("bigint")
    )
    preaggregation_tasks = partial(_preaggregate_items, values, "value"), partial(
        _preaggregate_items, lines, "line_copies"
    )
    (values, hot_value_keys), (lines, hot_line_keys) = run_concurrently(
        num.sparkSession, preaggregation_tasks
    )
    filings = sub.groupBy(*FILING_KEY, "cik", "name", "filed", "fy", "fp").agg(
        count("*").alias("filing_copies")
    )
    can_broadcast_filings = fits_broadcast(filings)
    if _needs_quarter_partitioning(pre, statements):
        if not can_broadcast_filings:
            lines, hot_line_keys = _preaggregate_items(
                join_lines_to_filings(lines, filings), "line_copies"
            )
        # Hot keys are pre-aggregated on the salted side of the join, so no total is split across partitions.
        joined = partitioned_join(
            values,
            lines,
            ITEM_KEY,
            plan_partitions(FILING_KEY, values, lines),
            hot_value_keys,
            hot_line_keys,
        )
    elif can_broadcast_filings:
        joined = skew_join(
            values,
            lines,
            ITEM_KEY,
            many_to_many=True,
            hot_left=hot_value_keys,
            hot_right=hot_line_keys,
        )
    else:
        joined = with_line_and_filing(values, lines, filings, hot_values=hot_value_keys)
    totals = (
        _sum_values(joined).join(broadcast(filings), FILING_KEY)
        if can_broadcast_filings
        else _sum_values(joined)
    )
    return totals.select(
        *FILING_KEY,
        "cik",
        col("name").alias("company_name"),
        col("filed").alias("filing_date"),
        col("fy").alias("fiscal_year"),
        col("fp").alias("fiscal_period"),
        "tag",
        col("uom").alias("unit_of_measure"),
        col("ddate").alias("report_date"),
        "qtrs",
        col("stmt").alias("statement_type"),
        "plabel",
        multiply_amount(col("value"), col("line_copies") * col("filing_copies")).alias(
            "total_value"
        ),
    )


def write_statement_tables(
    warehouse: Warehouse,
    num: DataFrame,
    sub: DataFrame,
    pre: DataFrame,
    scope: DataFrame | Period,
    statements: Sequence[str] = STATEMENTS,
) -> dict[str, DataFrame]:
    """Overwrite the quarters in `scope` in each statement's table and return the tables by name."""
    totals = statement_totals(num, sub, pre, statements)
    table_names = {code: STATEMENT_TABLES[code] for code in statements}
    routes = statement_routes(col("statement_type"), table_names, totals.columns)
    warehouse.replace_quarters(
        routes, totals, scope, clustered=_needs_quarter_partitioning(pre, statements)
    )
    return {name: warehouse.table(name) for name in table_names.values()}


def build_combined_statements(
    warehouse: Warehouse, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Build the three statements as one table, partitioned by quarter and statement type, for one or all quarters."""
    num, sub, pre = read_tables(
        warehouse.spark, data_dir, "raw_num", "raw_sub", "raw_pre", period=period
    )
    totals = statement_totals(num, sub, pre)
    warehouse.replace_quarters(
        COMBINED_TABLE,
        totals,
        period or num,
        ["statement_type"],
        clustered=_needs_quarter_partitioning(pre),
    )
    return warehouse.table(COMBINED_TABLE)


def rank_report_dates(
    num: DataFrame, sub: DataFrame, pre: DataFrame, statement: str = "BS"
) -> DataFrame:
    """Return a statement's values with `recency_rank`, the dense rank of each item's dates (1 is the latest).

    `rn` ranks dates within a window partition that includes the date, so it is always 1. Every line and filing
    row for a tag joins to the same values, so within a filing the ranks depend only on tag, unit and duration.
    """
    values = num.select(*ITEM_KEY, "uom", "ddate", "qtrs", "value")
    lines = select_statement_lines(pre, [statement]).drop("stmt")
    joined = with_line_and_filing(
        values, lines, sub.select(*FILING_KEY, "cik"), reread=True
    )
    return with_descending_dense_rank(
        joined, [*ITEM_KEY, "uom", "qtrs"], "ddate", "recency_rank"
    ).select(
        *FILING_KEY,
        "cik",
        "tag",
        "uom",
        "ddate",
        "qtrs",
        "plabel",
        "value",
        lit(1).alias("rn"),
        "recency_rank",
    )


def _build_statement_table(
    spark: SparkSession, data_dir: str, statement: str
) -> DataFrame:
    num, sub, pre = read_tables(spark, data_dir, "raw_num", "raw_sub", "raw_pre")
    tables = write_statement_tables(
        Warehouse.scratch(spark, "statements"), num, sub, pre, num, [statement]
    )
    return tables[STATEMENT_TABLES[statement]]


def statement_bs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the balance sheet table."""
    return _build_statement_table(spark, data_dir, "BS")


def statement_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the income statement table."""
    return _build_statement_table(spark, data_dir, "IS")


def statement_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cash flow table."""
    return _build_statement_table(spark, data_dir, "CF")


def statements_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three statements in one pass, as one table."""
    return build_combined_statements(Warehouse.scratch(spark, "statements"), data_dir)


def report_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank balance sheet values by report date to distinguish current figures from prior-period comparatives."""
    return rank_report_dates(
        *read_tables(spark, data_dir, "raw_num", "raw_sub", "raw_pre")
    )
