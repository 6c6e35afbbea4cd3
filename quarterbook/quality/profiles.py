"""Null rate profiling and drift detection by column and quarter.

A renamed header or a new number format loads as nulls without raising an error. No rule catches this for
a nullable column, but it shows up as a spike in the column's null rate.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, inline, lag, lit, sqrt, struct

from quarterbook.functions.text import literal, quoted
from quarterbook.operators.sizing import union_by_name
from quarterbook.schemas import QUARTER
from quarterbook.sources.tables import read_raw_tables

# Drift must exceed both thresholds: the first ignores tiny changes in large quarters, the second noise in small ones.
MIN_SHARE_CHANGE = 0.05
MIN_STANDARD_ERRORS = 4


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and nulls for each quarter, table and column."""
    profiles = []
    for table_name, df in tables.items():
        column_stats_sql = ", ".join(
            f"struct({literal(column)} AS column_name, count(*) AS row_count, "
            f"count(*) - count({quoted(column)}) AS null_count)"
            for column in df.columns
            if column != QUARTER
        )
        counts = df.groupBy(QUARTER).agg(
            expr(f"array({column_stats_sql})").alias("columns")
        )
        profiles.append(
            counts.select(
                QUARTER, lit(table_name).alias("table_name"), inline("columns")
            )
        )
    return union_by_name(profiles)


def detect_null_drift(profile: DataFrame) -> DataFrame:
    """Compare each column's null rate in a `profile_nulls` result with its rate in the table's previous quarter.

    `drifted` flags changes that are both large and statistically significant under a two-proportion z-test.
    """
    column_window = Window.partitionBy("table_name", "column_name").orderBy(QUARTER)
    with_previous = profile.withColumn(
        "previous", lag(struct(QUARTER, "row_count", "null_count")).over(column_window)
    )
    row_count = col("row_count")
    null_count = col("null_count")
    prev_row_count = col("previous.row_count")
    prev_null_count = col("previous.null_count")
    pooled_rate = (null_count + prev_null_count) / (row_count + prev_row_count)
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / row_count + 1 / prev_row_count)
    )
    rate_change = F.abs(null_count / row_count - prev_null_count / prev_row_count)
    has_drifted = (rate_change > MIN_SHARE_CHANGE) & (
        rate_change > MIN_STANDARD_ERRORS * standard_error
    )
    return with_previous.select(
        *profile.columns,
        (null_count / row_count).alias("null_share"),
        col("previous")[QUARTER].alias("previous_quarter"),
        (prev_null_count / prev_row_count).alias("previous_share"),
        coalesce(has_drifted, lit(False)).alias("drifted"),
    )


def null_share_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns whose null rate rose or fell sharply from the previous quarter."""
    return detect_null_drift(profile_nulls(read_raw_tables(spark, data_dir)))
