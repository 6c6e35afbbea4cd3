"""Test write batching when the quarter count exceeds the per-task open file limit. All data is synthetic."""

import pytest

from quarterbook.operators.sizing import (
    MAX_OPEN_FILES_SETTING,
    split_into_quarter_batches,
    union_by_name,
)
from tests.support import assert_same_rows, records


@pytest.mark.parametrize(
    ("open_files", "sizes"),
    [(0, [11]), (1, [11]), (3, [4, 4, 3]), (5, [8, 3]), (9, [11])],
)
def test_batches_follow_max_open_files_setting_and_contain_each_row_once(
    spark, open_files, sizes
):
    quarters = [f"{year}Q1" for year in range(2024, 2019, -1)]
    df = spark.createDataFrame(
        [(quarter,) for quarter in [*quarters, *quarters, None]], "source_file string"
    )
    spark.conf.set(MAX_OPEN_FILES_SETTING, open_files)
    try:
        batches = split_into_quarter_batches(df, quarters)
    finally:
        spark.conf.unset(MAX_OPEN_FILES_SETTING)
    assert [batch.count() for batch in batches] == sizes
    assert_same_rows(union_by_name(batches), records(df))
