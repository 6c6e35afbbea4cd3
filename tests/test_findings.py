"""Tests that injected data anomalies are detected without false positives on similar, valid rows."""

from decimal import Decimal

from quarterbook.analytics.filings import find_reporting_gaps
from quarterbook.analytics.revisions import diff_amended_figures
from quarterbook.quality.audits import compare_republished_filings
from quarterbook.quality.profiles import profile_nulls, detect_null_drift
from tests.support import make_df


def test_null_drift_flags_all_null_column_but_not_single_null_in_small_quarter(spark):
    units = {"2023Q1": ["USD", None], "2023Q2": ["USD"] * 20, "2023Q4": [None] * 20}
    num = make_df(
        spark,
        "raw_num",
        [
            {"source_file": quarter, "uom": uom}
            for quarter in units
            for uom in units[quarter]
        ],
    )
    (drift,) = (
        detect_null_drift(profile_nulls({"raw_num": num})).filter("drifted").collect()
    )
    assert (drift["column_name"], drift["previous_quarter"], drift["source_file"]) == (
        "uom",
        "2023Q2",
        "2023Q4",
    )


def test_is_copy_ignores_row_order_but_not_duplicate_counts(spark):
    row_a, row_b = {"segments": "x"}, {"coreg": "x"}
    published = {
        "2023Q1": [row_a, row_a, row_b],
        "2023Q2": [row_b, row_a, row_a],
        "2023Q3": [row_a, row_b, row_b],
        "2023Q4": [row_b],
    }
    rows = [
        row | {"adsh": "a", "source_file": quarter}
        for quarter in published
        for row in published[quarter]
    ]
    result_df = compare_republished_filings(make_df(spark, "raw_num", rows)).select(
        "source_file", "is_copy"
    )
    assert dict(result_df.collect()) == {
        "2023Q2": True,
        "2023Q3": False,
        "2023Q4": False,
    }


def test_counts_repeated_new_and_dropped_rows_in_republished_filings(spark):
    published = {"2023Q1": [1, 2, 2, 3], "2023Q2": [1, 2, 2, 4], "2023Q3": [2, 2, 2]}
    rows = [
        {"adsh": "a", "source_file": quarter, "qtrs": qtrs}
        for quarter in published
        for qtrs in published[quarter]
    ]
    result_df = compare_republished_filings(
        make_df(spark, "raw_num", [*rows, {"adsh": "once"}])
    )
    counts = result_df.select(
        "source_file", "repeated_rows", "new_rows", "dropped_rows"
    ).collect()
    assert sorted(map(tuple, counts)) == [("2023Q2", 3, 1, 1), ("2023Q3", 2, 1, 2)]


def test_reporting_gaps_include_skipped_first_quarter_but_not_frequency_change(spark):
    filings = [
        (1, "20-F", 20201231),
        (1, "20-F", 20211231),
        (1, "20-F", 20221231),
        (1, "10-Q", 20230930),
        (2, "10-Q", 20210930),
        (2, "10-K", 20211231),
        (2, "10-K", 20221231),
        (2, "10-K", 20231231),
        (3, "10-Q", 20220930),
        (3, "10-K", 20221231),
        (3, "10-Q", 20230630),
    ]
    sub = make_df(
        spark, "raw_sub", [dict(zip(("cik", "form", "period"), row)) for row in filings]
    )
    assert list(map(tuple, find_reporting_gaps(sub).collect())) == [
        (3, 202212, 202306, 3, 1)
    ]


def test_chained_amendments_report_only_their_own_changes(spark):
    reported = {
        "a": {"Cash": 1, "Debt": 5},
        "b": {"Cash": 9, "Debt": 6},
        "c": {},
        "d": {"Cash": 1, "Debt": 6},
    }
    base_filing = {"cik": 1, "period": 20221231, "filed": 20230301}
    filings = [
        base_filing | {"adsh": adsh, "form": "10-K" if adsh == "a" else "10-K/A"}
        for adsh in reported
    ]
    num_rows = [
        {
            "adsh": adsh,
            "tag": tag,
            "ddate": 20221231,
            "qtrs": 0,
            "uom": "USD",
            "value": Decimal(value),
        }
        for adsh, figures in reported.items()
        for tag, value in figures.items()
    ]
    diff_df = diff_amended_figures(
        make_df(spark, "raw_num", num_rows), make_df(spark, "raw_sub", filings * 2)
    )
    changes = diff_df.select(
        "replaced_adsh", "amendment_adsh", "tag", "difference"
    ).collect()
    assert sorted(map(tuple, changes)) == [
        ("a", "b", "Cash", 8),
        ("a", "b", "Debt", 1),
        ("b", "d", "Cash", -8),
    ]


def test_reporting_gaps_use_company_filing_frequency(spark):
    filings = [
        (1, "10-Q", 20220331),
        (1, "10-K", 20221231),
        (1, "10-Q/A", 20230331),
        (1, "10-Q", 20220631),
        (2, "20-F", 20201231),
        (2, "20-F", 20211231),
        (2, None, 20231231),
        (None, "10-Q", 20220630),
    ]
    sub = make_df(
        spark, "raw_sub", [dict(zip(("cik", "form", "period"), row)) for row in filings]
    )
    assert sorted(map(tuple, find_reporting_gaps(sub).collect())) == [
        (1, 202203, 202212, 3, 2),
        (2, 202112, 202312, 12, 1),
    ]


def test_amendment_is_compared_with_original_unless_it_has_no_figures(spark):
    filings = [
        {
            "adsh": f"{cik}-{filed}",
            "cik": cik,
            "form": form,
            "period": 20221231,
            "filed": filed,
        }
        for cik in (1, 2)
        for filed, form in enumerate(("10-K", "10-K/A"))
    ]
    reported = {
        "1-0": {"Same": 1, "Cash": 2, "Gone": 3},
        "1-1": {"Same": 1, "Cash": 7, "New": 4},
        "2-0": {"Cash": 5},
    }
    num_rows = [
        {
            "adsh": adsh,
            "tag": tag,
            "ddate": 20221231,
            "qtrs": 0,
            "uom": "USD",
            "value": Decimal(value),
        }
        for adsh, figures in reported.items()
        for tag, value in figures.items()
    ]
    diff_df = diff_amended_figures(
        make_df(spark, "raw_num", num_rows), make_df(spark, "raw_sub", filings)
    )
    assert sorted(
        map(tuple, diff_df.select("cik", "tag", "change_type", "difference").collect())
    ) == [
        (1, "Cash", "changed", 5),
        (1, "Gone", "removed", None),
        (1, "New", "added", None),
    ]
