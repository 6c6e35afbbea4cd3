"""Shared analytics helpers: key tags, value filters and joins to filing metadata."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from quarterbook.functions.nulls import all_not_null
from quarterbook.operators.skew import skew_join
from quarterbook.schemas import FILING_KEY

# The tags that nearly every filing reports.
ASSETS = "TotalAssets"
LIABILITIES = "TotalLiabilities"
EQUITY = "TotalEquity"
REVENUE = "TotalRevenue"
NET_RESULT = "NetResult"
OPERATING_CASH = "OperatingCashFlow"

# The same tags, keyed by output column name.
BALANCES = {"assets": ASSETS, "liabilities": LIABILITIES, "equity": EQUITY}
FLOWS = {"revenue": REVENUE, "net_result": NET_RESULT, "operating_cash": OPERATING_CASH}

CURRENCY = "USD"

VALUE_COLUMNS = ("tag", "ddate", "qtrs", "uom", "value")


def filter_consolidated_figures(
    num: DataFrame, *tags: str, uom: str | None = None
) -> DataFrame:
    """Return complete, consolidated rows (no segment or co-registrant), optionally filtered by tags and unit."""
    figures = num.filter(
        col("segments").isNull()
        & col("coreg").isNull()
        & all_not_null("adsh", *VALUE_COLUMNS)
    )
    if tags:
        figures = figures.filter(col("tag").isin(*tags))
    if uom:
        figures = figures.filter(col("uom") == uom)
    return figures.select(*FILING_KEY, *VALUE_COLUMNS)


def join_filing_columns(
    df: DataFrame,
    sub: DataFrame,
    required_cols: Sequence[str],
    optional_cols: Sequence[str] = (),
    reread: bool = False,
) -> DataFrame:
    """Join `df` to the given columns of its filings within the same quarter; `required_cols` must be non-null.

    Filings are deduplicated on the join key and these columns before the join.
    """
    filings = (
        sub.filter(all_not_null(*required_cols))
        .select(*FILING_KEY, *required_cols, *optional_cols)
        .distinct()
    )
    return skew_join(df, filings, FILING_KEY, reread=reread)


def max_value_where(condition: Column) -> Column:
    """Return an aggregate expression for the maximum `value` among the rows matching `condition`."""
    return F.max(when(condition, col("value")))
