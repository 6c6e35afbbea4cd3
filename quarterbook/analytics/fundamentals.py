"""Filing and company fundamentals: ratios, growth, quarterly flows and industry rankings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    floor,
    get,
    row_number,
    struct,
    when,
)

from quarterbook.analytics.figures import (
    BALANCES,
    CURRENCY,
    FLOWS,
    NET_RESULT,
    REVENUE,
    filter_consolidated_figures,
    max_value_where,
    join_filing_columns,
)
from quarterbook.functions.dates import to_calendar_date, to_month_index, to_year_month
from quarterbook.functions.nulls import all_not_null
from quarterbook.functions.numbers import subtract_amounts, safe_divide
from quarterbook.operators.sizing import materialize_if_needed
from quarterbook.operators.windows import (
    top_row_per_key,
    quantiles,
    rank_values,
    value_counts,
)
from quarterbook.schemas import FILING_KEY
from quarterbook.sources.tables import read_tables

# A flow covers one to four quarters of its fiscal year.
FLOW_DURATIONS = (1, 2, 3, 4)


def compute_key_figures(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Pivot each filing's figures at its balance sheet date into one row, with net margin and debt ratio.

    Flows use the longest duration for which the filing reports revenue. Filings without figures are retained.
    """

    def max_tag_value(tag: str, qtrs: int) -> Column:
        return max_value_where((col("tag") == tag) & (col("qtrs") == qtrs))

    consolidated = filter_consolidated_figures(
        num, *BALANCES.values(), *FLOWS.values(), uom=CURRENCY
    )
    revenue_duration = when(
        (col("tag") == REVENUE) & col("qtrs").isin(*FLOW_DURATIONS), col("qtrs")
    )
    figures = consolidated.groupBy(*FILING_KEY, col("ddate").alias("period")).agg(
        *(max_tag_value(tag, 0).alias(name) for name, tag in BALANCES.items()),
        F.max(revenue_duration).alias("flow_qtrs"),
        *(
            array(*(max_tag_value(tag, qtrs) for qtrs in FLOW_DURATIONS)).alias(name)
            for name, tag in FLOWS.items()
        ),
    )
    figures = figures.withColumns(
        {name: get(name, col("flow_qtrs") - 1) for name in FLOWS}
    )
    filings = (
        sub.filter(all_not_null("adsh", "cik", "period"))
        .select(*FILING_KEY, "cik", "period")
        .distinct()
    )
    return filings.join(figures, [*FILING_KEY, "period"], "left").select(
        *FILING_KEY,
        "cik",
        "period",
        *BALANCES,
        "flow_qtrs",
        *FLOWS,
        safe_divide(col("net_result"), col("revenue")).alias("net_margin"),
        safe_divide(col("liabilities"), col("assets")).alias("debt_ratio"),
    )


def compute_yoy_growth(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Compute year-over-year growth from each company's most recently reported revenue per period."""
    series_key = ["cik", "uom", "qtrs"]
    revenues = filter_consolidated_figures(num, REVENUE).filter(
        col("qtrs").isin(*FLOW_DURATIONS)
    )
    latest = top_row_per_key(
        join_filing_columns(revenues, sub, ["cik", "filed"]),
        [*series_key, "ddate"],
        ["filed", "adsh", "value"],
    )
    # Each series now has one row per date. Subtracting 10000 from a yyyymmdd date goes back one year.
    prior_year_window = (
        Window.partitionBy(*series_key)
        .orderBy(col("ddate").cast("bigint"))
        .rangeBetween(-10000, -10000)
    )
    with_prior = latest.select(
        *series_key,
        "ddate",
        col("value").alias("revenue"),
        F.max("value").over(prior_year_window).alias("prior_revenue"),
    )
    prior = col("prior_revenue")
    return with_prior.withColumn(
        "growth", safe_divide(subtract_amounts(col("revenue"), prior), F.abs(prior))
    )


def derive_quarterly_flows(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Derive quarterly and trailing-twelve-month (TTM) flows from mostly year-to-date figures.

    A quarter not reported separately is the difference between two cumulative periods ending three months apart.
    """
    flows = filter_consolidated_figures(num, *FLOWS.values(), uom=CURRENCY).filter(
        col("qtrs").isin(*FLOW_DURATIONS)
    )
    with_month = join_filing_columns(flows, sub, ["cik", "filed"]).withColumn(
        "month", to_month_index(to_calendar_date(col("ddate")))
    )
    report = struct("filed", "adsh", "value")
    pivoted = (
        with_month.filter(all_not_null("month"))
        .groupBy("cik", "tag", "month")
        .agg(
            *(
                F.max(when(col("qtrs") == qtrs, report))["value"].alias(f"span{qtrs}")
                for qtrs in FLOW_DURATIONS
            )
        )
    )

    # There is now one row per company, tag and month. Months a whole number of quarters apart form a series.
    pivoted = pivoted.withColumn("phase", col("month") % 3)
    series_window = Window.partitionBy("cik", "tag", "phase").orderBy("month")
    prior_quarter_window = series_window.rangeBetween(-3, -3)
    ttm_window = series_window.rangeBetween(-9, 0)
    cumulative_durations = FLOW_DURATIONS[1:]
    pivoted = pivoted.withColumns(
        {
            f"start{qtrs}": F.max(f"span{qtrs - 1}").over(prior_quarter_window)
            for qtrs in cumulative_durations
        }
    )
    differences = (
        subtract_amounts(col(f"span{qtrs}"), col(f"start{qtrs}"))
        for qtrs in cumulative_durations
    )
    return pivoted.withColumn("quarter_value", coalesce("span1", *differences)).select(
        "cik",
        "tag",
        to_year_month(col("month")).alias("end_month"),
        "quarter_value",
        (col("span1").isNull() & all_not_null("quarter_value")).alias("derived"),
        when(
            count("quarter_value").over(ttm_window) == 4,
            F.sum("quarter_value").over(ttm_window),
        ).alias("trailing_year"),
    )


def _get_annual_figures(num: DataFrame, sub: DataFrame, *tags: str) -> DataFrame:
    """Return the full-year figures that annual reports give for their own fiscal period."""
    figures = filter_consolidated_figures(num, *tags, uom=CURRENCY).filter(
        col("qtrs") == 4
    )
    annual_filings = sub.filter(col("fp") == "FY")
    annual_figures = join_filing_columns(
        figures, annual_filings, ["cik", "fy", "sic", "filed", "period"], ["name"]
    )
    return annual_figures.filter(col("ddate") == col("period"))


def compute_margin_quartiles(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Compute exact net margin quartiles and the share of loss-making companies per two-digit SIC and fiscal year."""
    report = struct("filed", "adsh", "value", "sic")
    company_years = (
        _get_annual_figures(num, sub, REVENUE, NET_RESULT)
        .groupBy("cik", "fy")
        .agg(
            F.max(when(col("tag") == REVENUE, report)).alias("revenue"),
            F.max(when(col("tag") == NET_RESULT, report)).alias("result"),
        )
    )
    margins = company_years.filter(col("revenue.value") > 0).select(
        floor(col("revenue.sic") / 100).cast("int").alias("industry_group"),
        "fy",
        safe_divide(col("result.value"), col("revenue.value")).alias("margin"),
    )
    group_cols = ["industry_group", "fy"]
    loss_count = F.sum(when(col("value") < 0, col("copies")).otherwise(0))
    return (
        rank_values(value_counts(margins, group_cols, "margin"), group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("copies").alias("company_count"),
            *quantiles(),
            (loss_count / F.sum("copies")).alias("loss_share"),
        )
    )


def get_top_companies_by_revenue(
    num: DataFrame, sub: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` companies by annual revenue per industry and fiscal year, with their market share.

    Spark keeps only each task's first `top_n` rows per industry before the shuffle.
    """
    annual_revenues = _get_annual_figures(num, sub, REVENUE)
    latest = top_row_per_key(
        annual_revenues, ["cik", "fy"], ["filed", "adsh", "value", "sic", "name"]
    )
    revenues = materialize_if_needed(
        latest.filter(col("value") > 0).select("sic", "fy", "cik", "name", "value")
    )
    revenue_rank = row_number().over(
        Window.partitionBy("sic", "fy").orderBy(desc("value"), "cik")
    )
    top_ranked = revenues.withColumn("position", revenue_rank).filter(
        col("position") <= top_n
    )
    industry_totals = revenues.groupBy("sic", "fy").agg(F.sum("value").alias("market"))
    return top_ranked.join(industry_totals, ["sic", "fy"]).select(
        "sic",
        "fy",
        "position",
        "cik",
        col("name").alias("company_name"),
        col("value").alias("revenue"),
        safe_divide(col("value"), col("market")).alias("market_share"),
    )


def filing_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of key figures per filing."""
    return compute_key_figures(*read_tables(spark, data_dir, "raw_num", "raw_sub"))


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's year-over-year revenue growth."""
    return compute_yoy_growth(*read_tables(spark, data_dir, "raw_num", "raw_sub"))


def quarterly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's quarterly and TTM revenue, net result and operating cash flow."""
    return derive_quarterly_flows(*read_tables(spark, data_dir, "raw_num", "raw_sub"))


def industry_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net margin benchmarks for each industry."""
    return compute_margin_quartiles(*read_tables(spark, data_dir, "raw_num", "raw_sub"))


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by revenue per industry and fiscal year."""
    return get_top_companies_by_revenue(
        *read_tables(spark, data_dir, "raw_num", "raw_sub")
    )
