"""Test how often jobs scan their tables and that shared scans preserve edge-case rows. All data is synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, spark_partition_id, struct, to_json

from quarterbook.models import facts
from quarterbook.operators.places import plan_partitions
from quarterbook.operators.sizing import materialize, union_by_name
from quarterbook.periods import distinct_quarters
from quarterbook.plans import refresh, warehouse_build
from quarterbook.quality import checks, quarantine
from quarterbook.schemas import FILE_NAMES, FILING_KEY, QUARTER
from quarterbook.sources.tables import read_raw_tables, read_tables
from quarterbook.storage.warehouse import Warehouse
from tests.odd_tables import make_zip
from tests.support import (
    assert_same_rows,
    count_jobs,
    make_df,
    records,
    rows_read,
    write_tables,
)

ITEMS = [
    {"adsh": str(filing), "tag": f"T{tag_index}", "stmt": "BS"}
    for filing in range(50)
    for tag_index in range(40)
]


@pytest.fixture(scope="module")
def even_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("even"), {"raw_num": ITEMS, "raw_pre": ITEMS}
    )


def test_row_counts_scans_once_with_null_quarters_duplicates_and_empty_tables(
    spark, tmp_path
):
    rows_by_table = {
        "raw_num": [{}, {}, {QUARTER: None}],
        "raw_tag": [{QUARTER: "2024Q1"}, {QUARTER: ""}],
    }
    tables = read_raw_tables(spark, write_tables(tmp_path, rows_by_table))
    with count_jobs(spark) as jobs:
        counts = records(warehouse_build.row_counts(tables))
    assert rows_read(spark, jobs) == 5 and len(counts) == 16
    assert_same_rows(
        warehouse_build.row_counts(tables, distinct_quarters(*tables.values())), counts
    )


def test_rebuild_facts_scans_unskewed_input_twice(spark, even_dir, warehouse, at_scale):
    for name, df in read_raw_tables(spark, even_dir).items():
        warehouse.replace_quarters(name, df, None, clustered=True)
    with count_jobs(spark) as jobs:
        refresh.rebuild_facts(warehouse, ["2023Q1"])
    # Allow two scans each of raw_num, raw_pre and the balance sheet facts, plus the per-filing counts.
    assert rows_read(spark, jobs) < 6.5 * len(ITEMS)
    assert warehouse.table(facts.METRICS_TABLE).count() == len(ITEMS)


@pytest.mark.parametrize("hot_table", ["raw_num", "raw_pre"])
def test_hot_tag_on_either_join_side_is_split_across_partitions(
    spark, tmp_path, at_scale, monkeypatch, hot_table
):
    monkeypatch.setattr("quarterbook.operators.places.ROWS_PER_PLACE", 500)
    hot_rows = [
        ITEMS[0] | {"value": Decimal(index), "plabel": str(index)}
        for index in range(2000)
    ]
    rows_by_table = {"raw_num": ITEMS, "raw_pre": ITEMS} | {hot_table: ITEMS + hot_rows}
    joined_df = facts.build_statement_facts(
        *read_tables(spark, write_tables(tmp_path, rows_by_table), "raw_num", "raw_pre")
    )
    sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == len(ITEMS) + len(hot_rows) and max(sizes) < len(hot_rows) / 2


def test_hot_filings_with_null_keys_get_totals_and_are_excluded_from_partition_plan(
    spark, at_scale
):
    hot_rows = [
        {"adsh": None},
        {"adsh": "a", QUARTER: None},
        {"adsh": "a", QUARTER: "2024Q1"},
    ] * 500
    num_rows = [item | {"value": Decimal(1)} for item in ITEMS + hot_rows]
    df = materialize(make_df(spark, "raw_num", num_rows))
    partition_plan = plan_partitions(FILING_KEY, df).without_crowded()
    assert partition_plan.total == len(ITEMS) and partition_plan.quarters == {
        "2023Q1": len(ITEMS)
    }
    totals_df = facts.with_filing_shares(df).groupBy("total_value").count()
    assert dict(totals_df.collect()) == {40: len(ITEMS), 500: len(hot_rows)}
    assert facts.with_filing_shares(df.filter("adsh = 'none'")).isEmpty()


def test_each_table_is_staged_from_its_own_file_only(spark, warehouse):
    content = make_zip(
        dict.fromkeys(FILE_NAMES.values(), b"adsh\ttag\n" + b"a\tCash\n" * 500)
    )
    # The second archive is deliberately truncated.
    rows = [
        {"archive_id": 0, "content": content},
        {"archive_id": 1, "content": content[:40]},
    ]
    with count_jobs(spark) as jobs:
        refresh.stage_archives(warehouse, make_df(spark, "zip_archives", rows))
    assert rows_read(spark, jobs) < 3.5 * 2000
    entries_df = (
        refresh.archive_history(warehouse)
        .entries()
        .selectExpr("row_count", "problem IS NULL")
    )
    assert sorted(entries_df.collect()) == [(0, False), (2000, True)]


@pytest.mark.parametrize(
    "content",
    [make_zip(dict.fromkeys(FILE_NAMES.values(), b"")), b""],
    ids=["empty", "rejected"],
)
def test_refresh_records_empty_or_rejected_archive_in_history(
    spark, warehouse, content
):
    history_df = refresh.refresh_warehouse(
        warehouse,
        make_df(spark, "zip_archives", [{"archive_id": 0, "content": content}]),
    )
    assert history_df.selectExpr("row_count", "problem IS NULL").collect() == [
        (0, bool(content))
    ]
    assert warehouse.table("raw_num").isEmpty()


def test_build_shares_scans_and_matches_standalone_quality_checks(
    spark, tmp_path, warehouse
):
    valid_row = {"adsh": "a", "tag": "T", "ddate": 20230331, "uom": "USD"}
    invalid_overrides = [
        {"adsh": None},
        {"adsh": "orphan", "uom": None},
        {"qtrs": -1},
        {"ddate": 2023},
        {QUARTER: None},
    ]
    num_rows = [valid_row | {QUARTER: "2023Q2"}] * 5000 + [
        valid_row | override for override in invalid_overrides * 2
    ]
    filings = [{"adsh": "a"}, {"adsh": "a", QUARTER: "2023Q2"}] * 2
    staged = read_raw_tables(
        spark, write_tables(tmp_path, {"raw_num": num_rows, "raw_sub": filings})
    )
    with count_jobs(spark) as jobs:
        counts_df = warehouse_build.build_warehouse(warehouse, staged)
    # Allow five scans of raw_num: count, load, recount, quality checks and join.
    assert rows_read(spark, jobs) < 5.5 * len(num_rows)
    num_counts_df = counts_df.filter("table_name = 'raw_num'").select(
        QUARTER, "row_count"
    )
    assert dict(num_counts_df.collect()) == {"2023Q1": 8, "2023Q2": 5000, None: 0}

    standalone = Warehouse.scratch(spark, "alone")
    checks.run_rules(standalone, staged)
    quarantine.quarantine_offenders(standalone, staged)

    def collect_stored_rows(store: Warehouse) -> list[dict]:
        row_json = to_json(struct("*")).alias("row")
        return records(
            union_by_name(
                store.table(name).select(lit(name).alias("of"), row_json)
                for name in standalone.stored_tables()
            )
        )

    assert_same_rows(collect_stored_rows(warehouse), collect_stored_rows(standalone))
