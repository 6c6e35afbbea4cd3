"""Revision analytics: latest values, restatements, amendment diffs and point-in-time snapshots."""

import calendar
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    expr,
    greatest,
    lead,
    lit,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from quarterbook.analytics.figures import (
    ASSETS,
    CURRENCY,
    filter_consolidated_figures,
    max_value_where,
    join_filing_columns,
)
from quarterbook.analytics.filings import base_form
from quarterbook.functions.nulls import all_not_null
from quarterbook.functions.numbers import subtract_amounts
from quarterbook.operators.sizing import materialize_if_needed, union_by_name
from quarterbook.operators.skew import split_by_hot_keys, skew_join
from quarterbook.operators.windows import (
    top_row_per_key,
    with_preceding_aggregate,
    with_preceding_aggregate_in_slices,
)
from quarterbook.periods import backfill_and_recent_filters
from quarterbook.schemas import FILING_KEY, QUARTER, TABLE_SCHEMAS
from quarterbook.sources.tables import read_tables
from quarterbook.storage.merged import MergedTable, year_partition
from quarterbook.storage.warehouse import Warehouse

FIGURE_KEY = ["cik", "tag", "ddate", "qtrs", "uom"]

_LATEST_KEY = [*FIGURE_KEY, "segments", "coreg"]
_REPORT_KEY = ["cik", "base_form", "period"]
_RECENCY_ORDER = ["filed", "adsh", QUARTER, "value"]


def latest_values_table(warehouse: Warehouse) -> MergedTable:
    """Return the table of each company's most recently reported figures, partitioned by the year of `ddate`."""
    fields = {
        field.name: field
        for name in ("raw_num", "raw_sub")
        for field in TABLE_SCHEMAS[name]
    }
    schema = StructType(
        [fields[name] for name in (*_LATEST_KEY, "value", "filed", "adsh", QUARTER)]
    )
    return MergedTable(
        warehouse,
        "latest_values",
        schema,
        _LATEST_KEY,
        year_partition(col("ddate")),
        group=["cik"],
    )


def merge_latest_values(table: MergedTable, num: DataFrame, sub: DataFrame) -> None:
    """Upsert complete quarters into the table, keeping the value from the latest filing for each key.

    Precedence depends only on the filings, so the merge is idempotent and quarters may arrive in any order.
    """
    values = num.filter(all_not_null("tag", "ddate", "qtrs", "uom")).select(
        *FILING_KEY, *_LATEST_KEY[1:], "value"
    )

    def get_latest_records(df: DataFrame) -> DataFrame:
        # This aggregation is sort-based. A large company's keys share long prefixes, so comparing hashes first is faster.
        hashed = df.withColumn("hash", xxhash64(*_LATEST_KEY))
        return top_row_per_key(
            hashed, ["cik", "hash", *_LATEST_KEY[1:]], _RECENCY_ORDER
        )

    def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
        # A company's rows compress well when co-located, so only hot companies are shuffled by the full key.
        regular_rows, hot_rows = split_by_hot_keys(
            existing.unionByName(updates), ["cik"]
        )
        return union_by_name(
            get_latest_records(df)
            for df in (regular_rows.repartition("cik"), hot_rows)
            if df is not None
        )

    table.merge(join_filing_columns(values, sub, ["cik", "filed"], reread=True), upsert)


def find_restatements(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Find figures whose last reported value differs from the first. Each filing counts once, with its maximum value."""
    reports = (
        join_filing_columns(filter_consolidated_figures(num), sub, ["cik", "filed"])
        .groupBy(*FIGURE_KEY, "adsh")
        .agg(F.min("filed").alias("filed"), F.max("value").alias("value"))
    )
    report = struct("filed", "adsh", "value")
    first_and_last = reports.groupBy(*FIGURE_KEY).agg(
        F.min(report).alias("first"),
        F.max(report).alias("last"),
        count("*").alias("report_count"),
    )
    return first_and_last.filter(col("first.value") != col("last.value")).select(
        *FIGURE_KEY,
        *(
            col(f"{prefix}.{field}").alias(f"{prefix}_{field}")
            for prefix in ("first", "last")
            for field in ("adsh", "value")
        ),
        "report_count",
        subtract_amounts(col("last.value"), col("first.value")).alias("difference"),
    )


def _pair_amendments_with_previous(
    sub: DataFrame, filings_with_figures: DataFrame
) -> DataFrame:
    """Pair each amendment that has figures with the previously effective filing of the same report."""
    valid_filings = sub.filter(all_not_null("adsh", "cik", "form", "period", "filed"))
    filings = valid_filings.groupBy(
        "cik", base_form().alias("base_form"), "period", "adsh"
    ).agg(
        F.min("filed").alias("filed"),
        bool_or(col("form").endswith("/A")).alias("amends"),
    )
    flagged = filings.join(
        filings_with_figures.withColumn("has_figures", lit(True)), "adsh", "left"
    )
    versions = materialize_if_needed(
        flagged.filter("has_figures OR NOT amends").withColumn(
            "replaced", struct("filed", "adsh")
        )
    )
    regular_rows, hot_rows = split_by_hot_keys(versions, _REPORT_KEY)
    window_args = _REPORT_KEY, ["filed", "adsh"], F.max, "replaced"
    with_previous = with_preceding_aggregate(regular_rows, *window_args)
    if hot_rows is not None:
        with_previous = with_previous.unionByName(
            with_preceding_aggregate_in_slices(hot_rows, *window_args)
        )
    amendments = with_previous.filter("amends AND replaced IS NOT NULL")
    return amendments.selectExpr(
        *_REPORT_KEY, "replaced.adsh AS replaced_adsh", "adsh AS amendment_adsh"
    )


def diff_amended_figures(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Return the consolidated figures that each amendment added, removed or changed relative to the previous filing.

    Each filing counts once, with its maximum value across quarters. An amendment without figures is treated
    as text-only: it removes nothing and is skipped when choosing the baseline for the next amendment.
    """
    figures = filter_consolidated_figures(num).drop(QUARTER)
    pairs = _pair_amendments_with_previous(sub, figures.select("adsh").distinct())
    exploded_pairs = materialize_if_needed(
        pairs.withColumn("adsh", explode(array("replaced_adsh", "amendment_adsh")))
    )
    compared = (
        skew_join(figures, exploded_pairs, ["adsh"])
        .groupBy(*pairs.columns, *FIGURE_KEY[1:])
        .agg(
            max_value_where(col("adsh") == col("replaced_adsh")).alias(
                "replaced_value"
            ),
            max_value_where(col("adsh") == col("amendment_adsh")).alias(
                "amended_value"
            ),
        )
    )
    old = col("replaced_value")
    new = col("amended_value")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return compared.filter(~old.eqNullSafe(new)).withColumns(
        {"change_type": change_type, "difference": subtract_amounts(new, old)}
    )


def month_ends(first_year: int, last_year: int) -> list[int]:
    """Return every month-end date from `first_year` to `last_year` inclusive, as yyyymmdd."""
    return [
        year * 10000 + month * 100 + calendar.monthrange(year, month)[1]
        for year in range(first_year, last_year + 1)
        for month in range(1, 13)
    ]


def get_assets_as_of(
    num: DataFrame, sub: DataFrame, as_of_dates: Sequence[int]
) -> DataFrame:
    """Return each company's latest total assets that were filed and dated on or before each of `as_of_dates`.

    Reports are bucketed by the first as-of date on which they are known and reduced to the latest per bucket.
    Each is then forward-filled until superseded, which avoids a cross join of reports and dates.
    """
    date_array = expr(f"array({', '.join(map(str, sorted(as_of_dates)))})")
    assets = filter_consolidated_figures(num, ASSETS, uom=CURRENCY).filter(
        col("qtrs") == 0
    )
    reported_assets = join_filing_columns(assets, sub, ["cik", "filed"]).withColumn(
        "known_from", greatest("filed", "ddate")
    )
    start_index = size(F.filter(date_array, lambda as_of: as_of < col("known_from")))
    bucketed = reported_assets.filter(col("known_from") <= max(as_of_dates)).withColumn(
        "start", start_index
    )
    report = struct("ddate", "filed", "adsh", col("value").alias("assets"))
    company_window = Window.partitionBy("cik").orderBy("start")
    fill_length = lead("start", 1, len(as_of_dates)).over(company_window) - col("start")
    effective_reports = (
        bucketed.groupBy("cik", "start")
        .agg(F.max(report).alias("report"))
        .select(
            "cik",
            F.slice(date_array, col("start") + 1, fill_length).alias("dates"),
            F.max("report").over(company_window).alias("best"),
        )
    )
    return effective_reports.select("cik", explode("dates").alias("as_of"), "best.*")


def latest_value_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the latest values table from the earlier quarters, then upsert the recent ones."""
    num, sub = read_tables(spark, data_dir, "raw_num", "raw_sub")
    table = latest_values_table(Warehouse.scratch(spark, "latest_values"))
    for batch_filter in backfill_and_recent_filters(sub):
        merge_latest_values(table, num.filter(batch_filter), sub.filter(batch_filter))
    return table.read()


def restated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the figures that companies restated after first reporting them."""
    return find_restatements(*read_tables(spark, data_dir, "raw_num", "raw_sub"))


def amendment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each amendment's figures against the filing it replaces."""
    return diff_amended_figures(*read_tables(spark, data_dir, "raw_num", "raw_sub"))


def point_in_time_assets(
    spark: SparkSession, data_dir: str, first_year: int = 2022, last_year: int = 2024
) -> DataFrame:
    """Return total assets as known at each month end, for backtesting without look-ahead bias."""
    return get_assets_as_of(
        *read_tables(spark, data_dir, "raw_num", "raw_sub"),
        month_ends(first_year, last_year),
    )
