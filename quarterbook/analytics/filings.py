"""Filing analytics: effective filings after amendments, filing volume and delay, and reporting gaps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bool_or,
    col,
    count_distinct,
    datediff,
    floor,
    grouping_id,
    lead,
    regexp_replace,
    struct,
    when,
)

from quarterbook.functions.dates import to_calendar_date, to_month_index, to_year_month
from quarterbook.functions.nulls import all_not_null
from quarterbook.operators.sizing import union_by_name
from quarterbook.schemas import QUARTER
from quarterbook.sources.tables import read_table

# A company is expected to report quarterly while it files this form, and annually otherwise.
QUARTERLY_FORM = "10-Q"


def base_form() -> Column:
    """Return the form type without the '/A' amendment suffix."""
    return regexp_replace("form", r"/A\z", "")


def filing_delay_days() -> Column:
    """Return the days from the balance sheet date to the filing date, or null unless both are valid dates."""
    return datediff(to_calendar_date(col("filed")), to_calendar_date(col("period")))


def get_effective_filings(sub: DataFrame) -> DataFrame:
    """Return the original and the latest (effective) filing per company, base form and period."""
    valid_filings = sub.filter(all_not_null("adsh", "cik", "form", "period", "filed"))
    filing_order = struct("filed", "adsh")
    return valid_filings.groupBy("cik", base_form().alias("base_form"), "period").agg(
        F.max(filing_order)["adsh"].alias("effective_adsh"),
        F.min(filing_order)["adsh"].alias("original_adsh"),
        F.min("filed").alias("first_filed"),
        F.max("filed").alias("last_filed"),
        count_distinct("adsh").alias("filing_count"),
        bool_or(col("form").endswith("/A")).alias("amended"),
    )


def rollup_filing_activity(sub: DataFrame) -> DataFrame:
    """Roll up filings, companies and delays by quarter, form and size class. `level` counts the grouping columns."""
    group_cols = [QUARTER, "form", "afs"]
    filings = (
        sub.filter(all_not_null("adsh"))
        .select(*group_cols, "adsh", "cik", "period", "filed")
        .distinct()
    )
    # Spark omits the grand total for empty input. This null row guarantees one without affecting any aggregate.
    placeholder_row = sub.sparkSession.sql("SELECT string(NULL) AS adsh")
    totals = (
        union_by_name([filings, placeholder_row])
        .withColumn("delay", filing_delay_days())
        .rollup(*group_cols)
        .agg(
            (len(group_cols) - bit_count(grouping_id())).alias("level"),
            count_distinct("adsh").alias("filing_count"),
            count_distinct("cik").alias("company_count"),
            avg("delay").alias("mean_delay_days"),
            F.max("delay").alias("max_delay_days"),
        )
    )
    valid_totals = totals.filter("filing_count > 0 OR level = 0")
    return valid_totals.select(
        "level", *(column for column in totals.columns if column != "level")
    )


def find_reporting_gaps(sub: DataFrame) -> DataFrame:
    """Find gaps between a company's consecutive reporting months and count the `missing_reports` in each.

    Months are yyyymm. No reports are expected before a company's first report or after its last. The cadence
    is quarterly if the gap follows a quarterly report, or if there is a quarterly report within two reports on
    each side; otherwise it is annual. A change of cadence is therefore not reported as a gap.
    """
    filing_months = sub.select(
        "cik", "form", to_month_index(to_calendar_date(col("period"))).alias("month")
    )
    # Aggregate to one row per company and month to bound the window partition size for frequent filers.
    company_months = (
        filing_months.filter(all_not_null("cik", "month"))
        .groupBy("cik", "month")
        .agg(bool_or(base_form() == QUARTERLY_FORM).alias("quarterly"))
    )
    company_window = Window.partitionBy("cik").orderBy("month")
    quarterly_before, quarterly_after = (
        bool_or("quarterly").over(company_window.rowsBetween(*frame))
        for frame in ((-1, -1), (1, 2))
    )
    cadence = when(
        col("quarterly") | (quarterly_before & quarterly_after), 3
    ).otherwise(12)
    intervals = company_months.withColumns(
        {"cadence_months": cadence, "next": lead("month").over(company_window)}
    )
    missing_count = floor((col("next") - col("month")) / col("cadence_months")) - 1
    return intervals.filter(missing_count > 0).select(
        "cik",
        to_year_month(col("month")).alias("last_month"),
        to_year_month(col("next")).alias("resumed_month"),
        "cadence_months",
        missing_count.cast("int").alias("missing_reports"),
    )


def effective_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve amendments to the effective filing."""
    return get_effective_filings(read_table(spark, data_dir, "raw_sub"))


def filing_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report filing activity with subtotals."""
    return rollup_filing_activity(read_table(spark, data_dir, "raw_sub"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods for which a company's report is missing, because it was never filed or never loaded."""
    return find_reporting_gaps(read_table(spark, data_dir, "raw_sub"))
