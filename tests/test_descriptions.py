"""Tests for exact summary statistics of query results and the number of rows they scan. All data is synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest

from quarterbook.explore.sql import describe_result
from quarterbook.operators.sizing import materialize
from tests.support import count_jobs, records, rows_read

QUANTILE_COLUMNS = ["min_value", "p25", "p50", "p75", "max_value"]


def test_describe_scans_input_once_and_value_counts_twice(spark, at_scale):
    df = materialize(spark.range(20_001))
    with count_jobs(spark) as jobs:
        (stats,) = records(describe_result(df))
    assert rows_read(spark, jobs) < 3.2 * 20_001
    assert [stats[name] for name in [*QUANTILE_COLUMNS, "row_count"]] == [
        0,
        5000,
        10_000,
        15_000,
        20_000,
        20_001,
    ]


def test_statistics_are_exact_across_distributions(spark, at_scale):
    rng = np.random.default_rng(0)
    columns = {
        "wide": (rng.normal(size=1000) * 10.0 ** rng.integers(-30, 30, 1000)).tolist(),
        "narrow": [1e12 + i for i in range(1000)],
        "apart": [-5.0] * 250 + [-0.0, 0.0] * 125 + [7.0] * 250 + [1e9] * 250,
        "gaps": [None, math.nan] * 200
        + rng.integers(-300, 900, 600).astype(float).tolist(),
        "endless": [-math.inf, math.inf, *map(float, range(1, 999))],
        "missing": [None, math.nan] * 500,
    }
    stats = {
        row["column_name"]: row
        for row in records(describe_result(spark.createDataFrame(pa.table(columns))))
    }
    assert [stats[name]["row_count"] for name in columns] == [1000] * len(columns)
    for name in ("wide", "narrow", "apart", "gaps"):
        values, row = np.array(columns[name], float), stats[name]
        expected = [
            np.nanmean(values),
            np.nanstd(values, ddof=1),
            *np.nanpercentile(values, [0, 25, 50, 75, 100]),
        ]
        assert [
            row[key] for key in ["mean", "std", *QUANTILE_COLUMNS]
        ] == pytest.approx(expected, rel=1e-9, abs=0)
        assert row["value_count"] == np.count_nonzero(~np.isnan(values))
    assert [stats["endless"][key] for key in QUANTILE_COLUMNS] == [
        -math.inf,
        249.75,
        499.5,
        749.25,
        math.inf,
    ]
    assert [
        stats["missing"][key]
        for key in ["value_count", "mean", "std", *QUANTILE_COLUMNS]
    ] == [0] + [None] * 7


def test_empty_result_has_zero_counts_and_null_statistics(spark):
    (stats,) = records(describe_result(spark.range(0)))
    expected = {
        "column_name": "id",
        "value_count": 0,
        **dict.fromkeys(["mean", "std", *QUANTILE_COLUMNS]),
        "row_count": 0,
    }
    assert list(stats.items()) == list(expected.items())
