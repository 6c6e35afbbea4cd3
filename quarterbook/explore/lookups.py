"""Predefined lookup queries. `limit` defaults to `DISPLAY_ROWS`; pass None to return all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc_nulls_last, lit, lower, row_number, to_json
from pyspark.sql.types import MapType, StructField, VariantType

from quarterbook.functions.text import quoted
from quarterbook.models.facts import (
    ITEM_KEY,
    build_statement_facts,
    select_statement_lines,
    with_line_and_filing,
)
from quarterbook.models.staging import stage_values
from quarterbook.operators.sizing import materialize_if_needed
from quarterbook.operators.skew import skew_join
from quarterbook.periods import Period, filter_by_period
from quarterbook.schemas import FILING_KEY, STATEMENTS
from quarterbook.sources.tables import read_table, read_tables

DISPLAY_ROWS = 100

_DISPLAY_COLUMNS = ("tag", "value", "stmt", "plabel")


def _apply_limit(df: DataFrame, limit: int | None) -> DataFrame:
    return df if limit is None else df.limit(limit)


def _filter_by_name(sub: DataFrame, search_term: str) -> DataFrame:
    return sub.filter(lower("name").contains(lower(lit(search_term))))


def _company_names(sub: DataFrame) -> DataFrame:
    return sub.select(*FILING_KEY, col("name").alias("company_name"))


def _to_sort_key(field: StructField) -> Column:
    column = col(quoted(field.name))
    return (
        to_json(column)
        if isinstance(field.dataType, (MapType, VariantType))
        else column
    )


def preview(
    df: DataFrame, limit: int = DISPLAY_ROWS, newest_by: str | None = None
) -> DataFrame:
    """Return the first `limit` rows in a deterministic order, with row numbers.

    Rows are ordered by `newest_by` descending and then by the other columns. Each task keeps only its
    local top N rows, which avoids a full sort.
    """
    sort_keys = [desc_nulls_last(newest_by)] if newest_by else []
    sort_keys += [
        _to_sort_key(field).asc_nulls_first()
        for field in df.schema
        if field.name != newest_by
    ]
    top_df = df.orderBy(*sort_keys).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("position"), "*"
    )


def company_facts(
    num: DataFrame,
    pre: DataFrame,
    sub: DataFrame,
    statements: Sequence[str] = STATEMENTS,
    limit: int | None = DISPLAY_ROWS,
) -> DataFrame:
    """Return the facts for the given statements, joined to the filing company's name."""
    values_df = stage_values(num).select(*ITEM_KEY, "value")
    facts_df = with_line_and_filing(
        values_df, select_statement_lines(pre, statements), _company_names(sub)
    )
    return _apply_limit(facts_df.select("company_name", *_DISPLAY_COLUMNS), limit)


def search_company(
    num: DataFrame,
    pre: DataFrame,
    sub: DataFrame,
    search_term: str,
    statements: Sequence[str] = STATEMENTS,
    limit: int | None = DISPLAY_ROWS,
) -> DataFrame:
    """Return the facts for companies whose name contains `search_term`, ignoring case.

    The term is matched literally and is never interpreted as a pattern or SQL.
    """
    return company_facts(num, pre, _filter_by_name(sub, search_term), statements, limit)


def period_facts(
    num: DataFrame,
    pre: DataFrame,
    period: Period,
    statement: str = "BS",
    limit: int | None = DISPLAY_ROWS,
) -> DataFrame:
    """Return the facts for one statement published in the given quarter."""
    facts_df = build_statement_facts(
        stage_values(filter_by_period(num, period)),
        filter_by_period(pre, period),
        [statement],
    )
    result_df = facts_df.select(
        lit(period.year).alias("year"),
        lit(period.quarter).alias("quarter"),
        "adsh",
        *_DISPLAY_COLUMNS
    )
    return _apply_limit(result_df, limit)


def query_fact_tables(
    facts_df: DataFrame,
    sub: DataFrame,
    search_term: str | None = None,
    limit: int | None = DISPLAY_ROWS,
) -> DataFrame:
    """Query prebuilt fact tables for the same result as `company_facts`, or `search_company` if `search_term` is set."""
    names_df = materialize_if_needed(
        _company_names(
            sub if search_term is None else _filter_by_name(sub, search_term)
        )
    )
    joined_df = skew_join(
        facts_df.select(*FILING_KEY, *_DISPLAY_COLUMNS),
        names_df,
        FILING_KEY,
        many_to_many=True,
    )
    return _apply_limit(joined_df.select("company_name", *_DISPLAY_COLUMNS), limit)


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent reported values by `ddate`."""
    return preview(read_table(spark, data_dir, "raw_num"), newest_by="ddate")


def basic_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts for the three statements, with company names."""
    return company_facts(
        *read_tables(spark, data_dir, "raw_num", "raw_pre", "raw_sub"), limit=None
    )


def company_search(
    spark: SparkSession, data_dir: str, search_term: str = "HARBOR"
) -> DataFrame:
    """Return all facts for companies whose name contains `search_term`."""
    return search_company(
        *read_tables(spark, data_dir, "raw_num", "raw_pre", "raw_sub"),
        search_term,
        limit=None
    )


def period_lookup(
    spark: SparkSession, data_dir: str, period: Period = Period(2023, 4)
) -> DataFrame:
    """Return all balance sheet facts published in the given quarter."""
    return period_facts(
        *read_tables(spark, data_dir, "raw_num", "raw_pre"), period, limit=None
    )
