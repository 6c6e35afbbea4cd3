"""The publication quarter that a job processes, with helpers to filter and count by quarter."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, explode, lit

from quarterbook.schemas import QUARTER


@dataclass(frozen=True, order=True)
class Period:
    """A year and one of its four quarters."""

    year: int
    quarter: int

    def __post_init__(self) -> None:
        if self.quarter not in (1, 2, 3, 4):
            raise ValueError(f"A quarter is 1, 2, 3 or 4, not {self.quarter!r}")

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a period such as `2023Q4`, `2023q4`, `2023_Q4` or `2023_4`."""
        match = re.fullmatch(r"([0-9]{4})(?:_|_?[Qq])([1-4])", text)
        if match is None:
            raise ValueError(f"Expected a period such as 2023Q4, got {text!r}")
        return cls(int(match[1]), int(match[2]))

    @property
    def label(self) -> str:
        """The period in the format used by the tables, such as `2023Q4`."""
        return f"{self.year}Q{self.quarter}"


def filter_by_period(df: DataFrame, period: Period | None) -> DataFrame:
    """Return the rows published in `period`, or all rows if it is None."""
    return df if period is None else df.filter(col(QUARTER) == period.label)


def filter_by_quarters(df: DataFrame, quarters: Sequence[str]) -> DataFrame:
    """Return the rows whose publication quarter is one of the labels in `quarters`."""
    return df.filter(col(QUARTER).isin(list(quarters)))


def distinct_quarters(*tables: DataFrame) -> DataFrame:
    """Return the distinct quarters found in any of the tables."""
    quarters = tables[0].select(QUARTER)
    for table in tables[1:]:
        quarters = quarters.union(table.select(QUARTER))
    return quarters.distinct()


def list_quarters(*tables: DataFrame) -> list[str]:
    """Collect the quarter labels in the tables, oldest first. Safe at any data size, as there are only four per year."""
    return sorted(row[QUARTER] for row in distinct_quarters(*tables).collect())


def counts_with_zeros(
    df: DataFrame,
    quarters: DataFrame | None,
    column: str,
    values: list[str],
    count_column: str,
) -> DataFrame:
    """Count rows as `count_column` for each combination of `quarters` and the `values` of `column`, including zeros.

    If `quarters` is None, they are derived from `df` in the same scan. A null quarter always has a count of 0.
    """
    if quarters is None:
        count_exprs = (
            count_if(col(QUARTER).isNotNull() & (col(column) == value)).alias(value)
            for value in values
        )
        return (
            df.groupBy(QUARTER)
            .agg(*count_exprs)
            .unpivot(QUARTER, None, column, count_column)
        )
    return fill_missing_counts(
        df.groupBy(QUARTER, column).agg(count("*").alias(count_column)),
        quarters,
        column,
        values,
        count_column,
    )


def fill_missing_counts(
    counts: DataFrame,
    quarters: DataFrame,
    column: str,
    values: list[str],
    count_column: str,
) -> DataFrame:
    """Like `counts_with_zeros`, for pre-aggregated counts."""
    expected = quarters.select(QUARTER, explode(lit(values)).alias(column))
    return expected.join(counts, [QUARTER, column], "left").fillna({count_column: 0})


def backfill_and_recent_filters(df: DataFrame, num_recent: int = 2) -> list[Column]:
    """Return filters that split a table into a backfill batch and a batch of its latest `num_recent` quarters."""
    quarters = list_quarters(df)
    return [
        col(QUARTER).isin(batch)
        for batch in (quarters[:-num_recent], quarters[-num_recent:])
        if batch
    ]
