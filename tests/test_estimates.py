"""Tests that compare sketches, samples and inferred subtotals with exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from operator import itemgetter

import pytest

from quarterbook.analytics import layouts
from quarterbook.analytics.layouts import statement_hierarchy, build_subtotal_tree
from quarterbook.explore import lookups, summaries
from quarterbook.explore.sampling import filing_sample, is_sampled
from quarterbook.operators.windows import QUARTILES
from quarterbook.periods import Period, filter_by_period
from quarterbook.schemas import RAW_TABLES
from quarterbook.sources.tables import read_table, read_tables
from tests.support import assert_same_rows, count_jobs, make_df, read_records, records

COLUMNS = {
    "current": itemgetter("rolled_up_value", "current_value"),
    "prior": itemgetter("rolled_up_prior", "prior_value"),
}


def assert_quartiles_within_rank_error(quartiles: dict, values: list) -> None:
    for name, quantile in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        if not values:
            assert quartiles[name] is None
            continue
        min_rank = bisect_left(values, quartiles[name]) + 1
        max_rank = bisect_right(values, quartiles[name])
        tolerance = 0.01 * len(values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
        )


def test_approx_quartiles_are_input_values_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for row in read_records(data_dir, "raw_num"):
        if None not in (row["tag"], row["uom"], row["value"]):
            groups[row["tag"], row["uom"]].append(row["value"])
    result = records(summaries.approx_value_quantiles(spark, data_dir))
    assert len(result) == len(groups)
    for row in result:
        values = sorted(groups[row["tag"], row["uom"]])
        assert (row["value_count"], row["min_value"], row["max_value"]) == (
            len(values),
            values[0],
            values[-1],
        )
        assert_quartiles_within_rank_error(row, values)


def test_approx_distinct_filings_are_within_two_percent(spark, data_dir):
    filings, row_counts = defaultdict(set), Counter()
    for row in read_records(data_dir, "raw_num"):
        if row["tag"] is not None and row["adsh"] is not None:
            for key in ((row["tag"], row["source_file"]), (row["tag"], None)):
                filings[key].add(row["adsh"])
                row_counts[key] += 1
    estimates = records(summaries.approx_distinct_filings(spark, data_dir))
    result = {(row["tag"], row["source_file"]): row for row in estimates}
    assert {key: row["row_count"] for key, row in result.items()} == row_counts
    for key, row in result.items():
        assert abs(row["approx_filings"] - len(filings[key])) <= 0.02 * len(
            filings[key]
        )


def test_new_quarter_updates_stored_sketches_incrementally(spark, odd_dir, warehouse):
    num = read_table(spark, odd_dir, "raw_num")
    summaries.store_filing_sketches(warehouse, num.filter("source_file <> '2024Q1'"))
    sketches = summaries.store_filing_sketches(
        warehouse, filter_by_period(num, Period(2024, 1))
    )
    assert_same_rows(
        summaries.estimate_filing_counts(sketches),
        records(summaries.approx_distinct_filings(spark, odd_dir)),
    )


def test_approx_summary_matches_exact_summary_except_for_quartiles(spark, data_dir):
    approx_df = summaries.approx_numeric_summary(spark, data_dir)
    exact_df = summaries.numeric_summary(spark, data_dir)
    assert_same_rows(approx_df.drop(*QUARTILES), records(exact_df.drop(*QUARTILES)))
    tables = {name: read_records(data_dir, name) for name in RAW_TABLES.values()}
    for row in records(approx_df):
        values = (record[row["column_name"]] for record in tables[row["table_name"]])
        assert_quartiles_within_rank_error(
            row, sorted(float(value) for value in values if value is not None)
        )


@pytest.mark.parametrize(
    "describe", [summaries.describe_numbers, summaries.estimate_numbers]
)
def test_summarizes_numeric_columns_of_arbitrary_query(spark, describe):
    df = spark.sql("SELECT 5 AS `one value`, int(NULL) AS nothing, 'text' AS word")
    stats = {row["column_name"]: row for row in records(describe({"result": df}))}
    assert {
        name: (row["value_count"], row["p50"], row["std"])
        for name, row in stats.items()
    } == {
        "one value": (1, 5.0, None),
        "nothing": (0, None, None),
    }


def test_sample_includes_all_rows_of_sampled_filings(spark, data_dir):
    counts = {
        kind: Counter(
            (row["source_file"], row["adsh"])
            for row in read_records(data_dir, f"raw_{kind}")
        )
        for kind in ("sub", "num", "pre")
    }
    result = records(filing_sample(spark, data_dir))
    sampled_filings = {row["adsh"] for row in result}
    expected = [
        {"source_file": key[0], "adsh": key[1]}
        | {f"{kind}_rows": counts[kind][key] for kind in counts}
        for key in counts["sub"]
        if key[1] in sampled_filings
    ]
    assert sampled_filings
    assert_same_rows(result, expected)


def test_sample_size_is_close_to_requested_fraction(spark):
    filings = spark.range(40_000).selectExpr(
        "format_string('7000000000-23-%06d', id) AS adsh"
    )
    assert abs(filings.filter(is_sampled(0.1)).count() - 4000) <= 1.5 * math.sqrt(
        40_000
    )


def test_lookups_match_text_literally_and_apply_row_limits(spark, odd_dir):
    num, pre, sub = read_tables(spark, odd_dir, "raw_num", "raw_pre", "raw_sub")
    matches_df = (
        lookups.search_company(num, pre, sub, "% HAR_", limit=None)
        .select("company_name")
        .distinct()
    )
    assert [row[0] for row in matches_df.collect()] == ["100% har_bor"]
    assert lookups.company_facts(num, pre, sub, ["CF"]).count() == 100
    assert lookups.period_facts(num, pre, Period(1999, 1)).isEmpty()
    assert (
        lookups.preview(num, 10, "ddate").collect()
        == lookups.preview(num, 100, "ddate").collect()[:10]
    )


def infer_statement_tree(spark, line_items: list[tuple]) -> dict[int, dict]:
    """Infer the subtotal tree from (tag, current value, prior value) tuples and return its rows by line number."""
    key = {"adsh": "a", "version": "v"}
    pre_rows = [
        key | {"report": 1, "line": line, "stmt": "IS", "tag": row[0]}
        for line, row in enumerate(line_items, 1)
    ]
    num_rows = [
        key
        | {"tag": tag, "ddate": ddate, "qtrs": 4, "uom": "USD", "value": Decimal(value)}
        for tag, *period_values in line_items
        for ddate, value in zip((20231231, 20221231), period_values)
        if value is not None
    ]
    tree = build_subtotal_tree(
        make_df(spark, "raw_pre", pre_rows), make_df(spark, "raw_num", num_rows)
    )
    return {row["line"]: row for row in records(tree)}


def test_missing_value_falls_back_to_other_period_without_partial_sum(spark):
    get_rollup = itemgetter("basis", "leaf_count", "rolled_up_value", "rolled_up_prior")
    tree = infer_statement_tree(
        spark,
        [
            ("Goods", 70, 60),
            ("Fees", None, 5),
            ("Services", 31, 20),
            ("Revenue", 108, 85),
        ],
    )
    assert get_rollup(tree[4]) == ("prior", 3, None, 85)
    assert (tree[2]["current_value"], tree[2]["prior_value"]) == (None, 5)
    tree = infer_statement_tree(
        spark,
        [
            ("Goods", 70, 60),
            ("Fees", 7, None),
            ("Services", 31, 20),
            ("Revenue", 108, 85),
        ],
    )
    assert get_rollup(tree[4]) == ("current", 3, 108, None)


@pytest.mark.parametrize("in_slices", [False, True])
def test_infers_nested_sums_and_differences(spark, monkeypatch, in_slices):
    if in_slices:
        monkeypatch.setattr(layouts, "LINES_IN_ONE_TASK", 0)
    line_items = [
        ("Goods", 70, 60),
        ("Nothing", 0, 0),
        ("Services", 31, 20),
        ("Revenue", 101, 80),
        ("Wages", 40, 30),
        ("Rent", 13, 11),
        ("Costs", 53, 41),
        ("Profit", 48, 39),
        ("Shares", 1000, 1000),
        ("Shares", 1000, 1000),
    ]
    tree = infer_statement_tree(spark, line_items)
    parents = {
        line: (row["parent_line"], row["weight"])
        for line, row in tree.items()
        if row["parent_line"]
    }
    assert parents == {
        1: (4, 1),
        2: (4, 1),
        3: (4, 1),
        5: (7, 1),
        6: (7, 1),
        4: (8, 1),
        7: (8, -1),
    }
    assert [
        tree[8][name]
        for name in ("height", "leaf_count", "rolled_up_value", "rolled_up_prior")
    ] == [2, 5, 48, 39]


def test_slicing_long_statements_produces_identical_trees(spark, monkeypatch):
    rng = random.Random(4)
    keys = [{"adsh": str(filing), "version": "v"} for filing in range(150)]
    positions = [{"report": 1, "line": line, "stmt": "BS"} for line in range(7)]
    pre_rows = [
        key | position | {"tag": rng.choice("abcdefgh")}
        for key in keys
        for position in positions
    ]
    num_rows = [
        key
        | {
            "tag": tag,
            "ddate": ddate,
            "qtrs": 0,
            "uom": "USD",
            "value": Decimal(rng.randint(-2, 6)),
        }
        for key in keys
        for tag in "abcdefgh"
        for ddate in (20231231, 20221231)
        if rng.random() < 0.9
    ]
    tables = make_df(spark, "raw_pre", pre_rows), make_df(spark, "raw_num", num_rows)
    expected = records(build_subtotal_tree(*tables))
    assert max(row["height"] for row in expected) > 1
    monkeypatch.setattr(layouts, "LINES_IN_ONE_TASK", 6)
    assert_same_rows(build_subtotal_tree(*tables), expected)


def test_job_count_does_not_scale_with_tree_depth(spark):
    def count_jobs_at_depth(depth: int) -> int:
        amounts = [
            1,
            *(
                amount
                for level in range(depth)
                for amount in (10 ** (level + 1), int("1" * (level + 2)))
            ),
        ]
        with count_jobs(spark) as jobs:
            tree = infer_statement_tree(
                spark, [(f"T{i}", amount, None) for i, amount in enumerate(amounts)]
            )
        assert tree[len(amounts)]["height"] == depth
        return len(jobs)

    assert count_jobs_at_depth(9) <= count_jobs_at_depth(1) + 1


def test_inferred_subtotals_also_reconcile_in_prior_year(spark, sample_dir):
    tree = records(statement_hierarchy(spark, sample_dir))
    subtotals = [row for row in tree if row["height"] > 0]
    for row in subtotals:
        rolled_up, reported = COLUMNS[row["basis"]](row)
        assert abs(rolled_up - reported) <= Decimal("0.01") * row["leaf_count"]
    assert sum(
        row["rolled_up_prior"] == row["prior_value"] for row in subtotals
    ) > 0.8 * len(subtotals)
    assets_are_subtotals = [
        row["height"] > 0 for row in tree if row["tag"] == "TotalAssets"
    ]
    assert sum(assets_are_subtotals) > 0.8 * len(assets_are_subtotals)

    held_out = [
        getter(row)
        for row in subtotals
        for basis, getter in COLUMNS.items()
        if basis != row["basis"]
    ]
    complete_pairs = [pair for pair in held_out if None not in pair]
    assert len(complete_pairs) > 0.5 * len(subtotals)
    assert sum(
        rolled_up == reported for rolled_up, reported in complete_pairs
    ) > 0.9 * len(complete_pairs)
