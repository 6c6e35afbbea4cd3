"""Fact tables that join each reported value to every statement line that presents it.

A tag can appear on several lines of a filing and have several values. Rows are not deduplicated:
each value appears once per line.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from quarterbook.functions.numbers import safe_divide
from quarterbook.models.staging import stage_values
from quarterbook.operators.sizing import fits_broadcast, has_small_inputs, materialize
from quarterbook.operators.skew import HotKeys, skew_join
from quarterbook.operators.windows import with_group_total
from quarterbook.schemas import FILING_KEY, STATEMENTS
from quarterbook.sources.tables import read_tables
from quarterbook.storage.warehouse import TableRoutes, Scope, Warehouse

FACT_TABLES = {
    "BS": "fact_balance_sheet",
    "IS": "fact_income_statement",
    "CF": "fact_cashflow",
}
METRICS_TABLE = "financial_metrics"

ITEM_KEY = [*FILING_KEY, "tag"]
FACT_COLUMNS = [*ITEM_KEY, "value", "stmt", "plabel"]


def select_statement_lines(
    pre: DataFrame, statements: Sequence[str] = STATEMENTS
) -> DataFrame:
    """Filter lines to the given statements and select the columns that the fact tables need."""
    return pre.filter(col("stmt").isin(*statements)).select(*ITEM_KEY, "stmt", "plabel")


def build_statement_facts(
    staged_df: DataFrame,
    pre: DataFrame,
    statements: Sequence[str] = STATEMENTS,
    reread: bool = False,
) -> DataFrame:
    """Join staged values to the lines of the given statements on quarter, filing and tag."""
    values = staged_df.select(*ITEM_KEY, "value")
    lines = select_statement_lines(pre, statements)
    return skew_join(
        values, lines, ITEM_KEY, many_to_many=True, reread=reread, group=FILING_KEY
    ).select(*FACT_COLUMNS)


def join_lines_to_filings(lines: DataFrame, filings: DataFrame) -> DataFrame:
    """Join each line to every row of its filing and materialize the result."""
    return materialize(skew_join(lines, filings, FILING_KEY, many_to_many=True))


def with_line_and_filing(
    values: DataFrame,
    lines: DataFrame,
    filings: DataFrame,
    reread: bool = False,
    hot_values: HotKeys | None = None,
) -> DataFrame:
    """Join each value to all matching statement lines and filing rows.

    The values, by far the largest side, are shuffled at most once: unless lines and filings can both be
    broadcast, they are joined to each other first. A selective filter on filings can then make that
    result small enough to broadcast.
    """
    if fits_broadcast(lines) and fits_broadcast(filings):
        return values.join(filings, FILING_KEY).join(lines, ITEM_KEY)
    enriched_lines = join_lines_to_filings(lines, filings)
    return skew_join(
        values,
        enriched_lines,
        ITEM_KEY,
        many_to_many=True,
        reread=reread,
        hot_left=hot_values,
        group=FILING_KEY,
    )


def statement_routes(
    statement_code: Column, tables: Mapping[str, str], columns: Sequence[str]
) -> TableRoutes:
    """Route each row to its statement's table, so that a single join feeds all the tables."""
    table_by_code = create_map(*(lit(item) for pair in tables.items() for item in pair))
    return TableRoutes(
        table_by_code[statement_code], {name: columns for name in tables.values()}
    )


def write_fact_tables(
    warehouse: Warehouse,
    staged_df: DataFrame,
    pre: DataFrame,
    statements: Sequence[str] = STATEMENTS,
    scope: Scope = None,
) -> dict[str, DataFrame]:
    """Overwrite the given statements' fact tables, or only the quarters in `scope`, and return them by name."""
    tables = {code: FACT_TABLES[code] for code in statements}
    routes = statement_routes(col("stmt"), tables, FACT_COLUMNS)
    # Already clustered: the join either preserves the values' partitioning or leaves few quarters per task.
    warehouse.replace_quarters(
        routes, build_statement_facts(staged_df, pre, statements), scope, clustered=True
    )
    return {name: warehouse.table(name) for name in tables.values()}


def with_filing_shares(facts: DataFrame) -> DataFrame:
    """Add each filing's total and each fact's percentage of it; the percentage is null if the total is 0."""
    with_totals = with_group_total(
        facts, FILING_KEY, "value", "total_value", placed=not has_small_inputs(facts)
    )
    return with_totals.withColumn(
        "percentage_of_total", safe_divide(col("value"), col("total_value")) * 100
    )


def write_metrics_table(
    warehouse: Warehouse, balance_sheet: DataFrame, scope: Scope = None
) -> DataFrame:
    """Overwrite and return the table of balance sheet facts with their percentages of the filing total."""
    metrics_df = with_filing_shares(balance_sheet)
    warehouse.replace_quarters(
        METRICS_TABLE, metrics_df, scope, clustered=not has_small_inputs(balance_sheet)
    )
    return warehouse.table(METRICS_TABLE)


def _build_fact_table(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    num, pre = read_tables(spark, data_dir, "raw_num", "raw_pre")
    tables = write_fact_tables(
        Warehouse.scratch(spark, "facts"), stage_values(num), pre, [statement]
    )
    return tables[FACT_TABLES[statement]]


def fact_balance_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the balance sheet facts."""
    return _build_fact_table(spark, data_dir, "BS")


def fact_income_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the income statement facts."""
    return _build_fact_table(spark, data_dir, "IS")


def fact_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cash flow facts."""
    return _build_fact_table(spark, data_dir, "CF")


def financial_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the balance sheet facts with their percentages of the filing total."""
    num, pre = read_tables(spark, data_dir, "raw_num", "raw_pre")
    facts = build_statement_facts(stage_values(num), pre, ["BS"], reread=True)
    return write_metrics_table(Warehouse.scratch(spark, "metrics"), facts)
