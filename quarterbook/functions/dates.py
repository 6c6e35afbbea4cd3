"""Column expressions for dates stored as yyyymmdd integers."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, floor, month, when, year


def to_calendar_date(yyyymmdd: Column) -> Column:
    """Convert an eight-digit yyyymmdd integer to a date, or null if it is invalid."""
    parts = [floor(yyyymmdd / 10000), floor(yyyymmdd / 100) % 100, yyyymmdd % 100]
    return when(
        yyyymmdd.between(10_000_000, 99_999_999),
        concat_ws("-", *parts).try_cast("date"),
    )


def to_month_index(date: Column) -> Column:
    """Convert a date to a sequential month index, so month offsets become integer arithmetic."""
    return year(date) * 12 + month(date) - 1


def to_year_month(month_index: Column) -> Column:
    """Convert a `to_month_index` result to a yyyymm integer."""
    return (floor(month_index / 12) * 100 + month_index % 12 + 1).cast("int")
