"""Test the physical plan properties that jobs need to scale to large tables."""

import re
from pathlib import Path

import pytest

from quarterbook.analytics import fundamentals, layouts
from quarterbook.explore import lookups
from quarterbook.models import documents, facts, json_tables, statements
from quarterbook.operators.skew import split_by_hot_keys
from quarterbook.periods import Period
from quarterbook.quality import audits, checks, landing, quarantine
from quarterbook.schemas import FILING_KEY
from quarterbook.sources import delimited
from quarterbook.sources.tables import read_table, read_tables


@pytest.fixture
def plan(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan as untruncated text."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def find_exchanges(plan_text: str) -> list[str]:
    return re.findall(r"\bExchange (.*)", plan_text)


@pytest.mark.parametrize(
    "job",
    [
        checks.dq_not_null,
        checks.dq_regex,
        delimited.standardize_num,
        landing.header_drift,
        lookups.basic_view,
    ],
    ids=lambda job: job.__name__,
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, sample_dir, plan, job):
    plan_text = plan(job(spark, sample_dir))
    assert (
        not find_exchanges(plan_text)
        and "Python" not in plan_text
        and "MapInArrow" not in plan_text
    )


@pytest.mark.parametrize(
    "job",
    [
        lookups.basic_view,
        audits.taxonomy_conformance,
        layouts.rendered_statements,
        fundamentals.revenue_growth,
    ],
    ids=lambda job: job.__name__,
)
def test_large_tables_avoid_broadcasts_cross_joins_and_single_partitions(
    spark, odd_dir, at_scale, plan, job
):
    assert not re.search(
        "Broadcast|CartesianProduct|SinglePartition", plan(job(spark, odd_dir))
    )


def test_statement_totals_aggregation_reuses_join_partitioning(
    spark, sample_dir, at_scale, plan
):
    plan_text = plan(
        statements.statement_totals(
            *read_tables(spark, sample_dir, "raw_num", "raw_sub", "raw_pre")
        )
    )
    assert len(find_exchanges(plan_text)) == 2


def test_statement_totals_excludes_small_filings_table_from_values_shuffle(
    spark, sample_dir, plan
):
    plan_text = plan(
        statements.statement_totals(
            *read_tables(spark, sample_dir, "raw_num", "raw_sub", "raw_pre")
        )
    )
    (values_exchange,) = (
        exchange for exchange in find_exchanges(plan_text) if "uom#" in exchange
    )
    assert "name#" not in values_exchange


def test_period_lookup_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, plan
):
    plan_text = plan(lookups.period_lookup(spark, sample_dir))
    assert (
        plan_text.count("EqualTo(source_file,2023Q4)") == 2
        and "EqualTo(stmt,BS)" in plan_text
    )
    assert "footnote" not in plan_text


def test_single_quarter_read_uses_partition_pruning(spark, odd_dir, warehouse, plan):
    warehouse.replace_quarters("raw_sub", read_table(spark, odd_dir, "raw_sub"), None)
    plan_text = plan(read_table(spark, warehouse.location, "raw_sub", Period(2023, 4)))
    assert re.search(r"PartitionFilters: \[[^]]*= 2023Q4", plan_text)


def test_hot_filing_filter_is_pushed_down_to_scan(spark, odd_dir, at_scale, plan):
    _, hot_df = split_by_hot_keys(read_table(spark, odd_dir, "raw_num"), FILING_KEY)
    assert "EqualTo(adsh,hot)" in plan(hot_df)


def test_hot_filing_total_uses_broadcast_join_instead_of_window(
    spark, odd_dir, at_scale, plan
):
    shares_df = facts.with_filing_shares(read_table(spark, odd_dir, "raw_num"))
    assert len(
        re.findall(r"\bWindow ", plan(shares_df))
    ) == 1 and "BroadcastHashJoin" in plan(shares_df)


def test_orphan_checks_avoid_shuffle_when_orphans_are_few(
    spark, sample_dir, at_scale, plan
):
    spark.conf.set(
        "spark.sql.autoBroadcastJoinThreshold",
        Path(sample_dir, "raw_sub.parquet").stat().st_size // 20,
    )
    for job in (quarantine.dq_num_orphan, quarantine.dq_num_offenders):
        assert not find_exchanges(plan(job(spark, sample_dir)))


def test_scan_json_document_uses_one_scan_and_no_join(spark, odd_dir, plan):
    plan_text = plan(json_tables.scan_json_document(spark, odd_dir))
    assert "Join" not in plan_text and plan_text.count("FileScan") == 1


def test_filing_pages_scans_each_table_once_without_generating_page_sequence(
    spark, odd_dir, plan
):
    plan_text = plan(
        documents.filing_pages(
            *read_tables(spark, odd_dir, "raw_sub", "raw_num", "raw_pre")
        )
    )
    assert (
        plan_text.count("raw_num.parquet") == plan_text.count("raw_pre.parquet") == 1
        and "sequence(" not in plan_text
    )


def test_statement_totals_samples_raw_num_once(spark, odd_dir, at_scale, monkeypatch):
    tables = read_tables(spark, odd_dir, "raw_num", "raw_sub", "raw_pre")
    sampled_files = []
    original_sample = type(tables[0]).sample

    def sample_spy(df, *args, **kwargs):
        sampled_files.extend(df.inputFiles())
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(type(tables[0]), "sample", sample_spy)
    statements.statement_totals(*tables)
    assert sum("raw_num" in path for path in sampled_files) == 1


def test_top_n_queries_apply_limit_before_shuffle(spark, sample_dir, plan):
    assert "TakeOrderedAndProject" in plan(lookups.table_preview(spark, sample_dir))
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan(fundamentals.top_companies(spark, sample_dir)),
    )
