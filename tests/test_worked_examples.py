"""Test each analysis and audit against hand-computed results on synthetic rows with ties, nulls and duplicates."""

from collections import Counter
from collections.abc import Callable
from decimal import Decimal

import pytest

from quarterbook.analytics import (
    companies,
    filings,
    fundamentals,
    layouts,
    revisions,
    taxonomy,
)
from quarterbook.quality import audits, checks, landing
from tests.support import write_tables

YEAR_END, YEAR_BEFORE = 20231231, 20221231


def value(tag: str, amount: float | None, adsh: str = "a", **overrides) -> dict:
    defaults = {
        "adsh": adsh,
        "tag": tag,
        "version": "v",
        "ddate": YEAR_END,
        "qtrs": 0,
        "uom": "USD",
    }
    return defaults | {"value": None if amount is None else Decimal(amount)} | overrides


def filing(adsh: str = "a", cik: int | None = 1, **overrides) -> dict:
    defaults = {
        "form": "10-K",
        "period": YEAR_END,
        "filed": 20240215,
        "fy": 2023,
        "fp": "FY",
        "sic": 1234,
    }
    return {"adsh": adsh, "cik": cik} | defaults | overrides


def line(tag: str | None, adsh: str = "a", **overrides) -> dict:
    return {
        "adsh": adsh,
        "tag": tag,
        "version": "v",
        "stmt": "BS",
        "report": 1,
    } | overrides


def entry(tag: str, **overrides) -> dict:
    return {"tag": tag, "version": "v", "custom": 0} | overrides


@pytest.fixture
def check(spark, tmp_path) -> Callable[..., None]:
    """Run a job on the given tables and compare the selected columns to the expected rows, ignoring row order."""

    def assert_job_output(
        job: Callable, columns: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        actual = (
            job(spark, write_tables(tmp_path, tables))
            .selectExpr(*columns.split())
            .collect()
        )
        assert Counter(map(tuple, actual)) == Counter(expected)

    return assert_job_output


def test_effective_filings_break_same_day_ties_by_highest_accession_number(check):
    sub = [
        *map(filing, "baa"),
        filing("c", form="10-K/A"),
        filing("d", form="10-K/A/A"),
        filing("e", None),
    ]
    expected = [("10-K", "a", "c", 3, True), ("10-K/A", "d", "d", 1, True)]
    columns = "base_form original_adsh effective_adsh filing_count amended"
    check(filings.effective_filings, columns, expected, raw_sub=sub)


def test_duplicate_key_with_null_value_is_not_a_conflict(check):
    num = [
        value("A", 1),
        value("A", None),
        value("B", 1),
        value("B", 2),
        value("B", 2),
        value("B", 3, coreg=""),
    ]
    expected = [("A", 2, 1, 1, False), ("B", 3, 2, 2, True)]
    check(
        audits.conflicting_values,
        "tag row_count distinct_values max_value conflicting",
        expected,
        raw_num=num,
    )


def test_duplicate_tag_definitions_do_not_inflate_counts(check):
    num = [value("Flow", 1)] * 2 + [
        value("Flow", 1, qtrs=None),
        value("Head", 1),
        value("Flow", 1, version=None),
    ]
    tag = [
        entry("Flow", iord="D"),
        entry("Flow", iord="D"),
        entry("Head", abstract=1, iord="I"),
    ]
    columns = "value_rows undefined_rows abstract_rows wrong_period_rows"
    check(
        audits.taxonomy_conformance, columns, [(5, 1, 1, 2)], raw_num=num, raw_tag=tag
    )


def test_taxonomy_changes_use_latest_tag_definition_per_version(check):
    tag = [
        entry("Gone", version="1"),
        entry("Same", version="1"),
        entry("Edited", version="1", crdr="C"),
    ]
    tag += [
        entry("New", version="2"),
        entry("Edited", version="2", iord="I"),
        entry("Own", version="2", custom=1),
    ]
    tag += [
        entry("Same", version="2", tlabel="typo"),
        entry("Same", version="2", source_file="2023Q2"),
    ]
    expected = [
        ("Gone", "removed", "[]"),
        ("New", "added", "[]"),
        ("Edited", "changed", "[crdr, iord]"),
    ]
    check(
        taxonomy.taxonomy_changes,
        "tag change_type string(changed_columns)",
        expected,
        raw_tag=tag,
    )


def test_fanout_counts_pairs_and_never_matches_null_tags(check):
    num = [value("Twice", 1), value("Twice", 1), value("Equity", 1), value(None, 1)]
    pre = [
        line("Twice"),
        line("Twice", stmt="CF"),
        line("Equity", stmt="EQ"),
        line(None),
        line("Alone", "b"),
    ]
    columns = "adsh value_rows line_rows joined_rows dropped_values multiplied_values empty_lines"
    expected = [("a", 4, 3, 4, 2, 2, 1), ("b", 0, 1, 0, 0, 0, 1)]
    check(audits.join_fanout_audit, columns, expected, raw_num=num, raw_pre=pre)


def test_balance_check_uses_max_consolidated_values(check):
    num = [
        value(tag, amount, adsh)
        for adsh in "ab"
        for tag, amount in (("TotalLiabilities", 6), ("TotalEquity", 4))
    ]
    num += [
        value("TotalAssets", 10),
        value("TotalAssets", 9),
        value("TotalAssets", 99, segments="x"),
    ]
    num += [
        value("TotalAssets", 9.5, "b"),
        value("TotalAssets", 1, "c"),
        value("TotalEquity", None, "c"),
    ]
    expected = [
        ("a", 0, "balanced"),
        ("b", -0.5, "unbalanced"),
        ("c", None, "incomplete"),
    ]
    check(audits.balance_check, "adsh difference status", expected, raw_num=num)


def test_segment_reconciliation_deduplicates_single_axis_members(check):
    segments = [
        ("Region=N;", 3),
        ("Region=N", 4),
        (";Region=S=1;", 5),
        ("Region=E;A=X;", 9),
        ("Region", 9),
        (None, 10),
    ]
    num = [value("Sales", amount, segments=text) for text, amount in segments] + [
        value("Cost", 2, segments="Kind=X")
    ]
    expected = [("Sales", "Region", 2, 9, 1), ("Cost", "Kind", 1, 2, None)]
    check(
        audits.segment_reconciliation,
        "tag axis member_count member_sum difference",
        expected,
        raw_num=num,
    )


def test_outliers_differ_from_lower_median_by_at_least_100x(check):
    num = [
        value("Long", amount, ddate=day)
        for day, amount in enumerate([2, 100, 200, 300, 19_999, -20_000, 0])
    ]
    num += [
        value("Short", amount, ddate=day) for day, amount in enumerate([1, 1, 1, 9000])
    ] * 2
    expected = [("Long", 2, 200), ("Long", -20_000, 200)]
    check(
        audits.value_outliers,
        "tag value typical_value",
        expected,
        raw_num=num,
        raw_sub=[filing()] * 2,
    )


def test_fundamentals_use_longest_revenue_period_and_keep_empty_filings(check):
    num = [
        value("TotalRevenue", 9, qtrs=1),
        value("TotalRevenue", 8, qtrs=4),
        value("TotalRevenue", 7, qtrs=5),
    ]
    num += [value("NetResult", 5, qtrs=1), value("NetResult", 2, qtrs=4)]
    num += [value("TotalAssets", 0), value("TotalLiabilities", 1)]
    expected = [("a", 4, 8, 0.25, None), ("b", None, None, None, None)]
    columns = "adsh flow_qtrs revenue net_margin debt_ratio"
    check(
        fundamentals.filing_fundamentals,
        columns,
        expected,
        raw_num=num,
        raw_sub=[filing(), filing(), filing("b")],
    )


def test_rendered_statements_match_prior_period_duration_and_negate_after_aggregation(
    check,
):
    num = [value("Cost", 5, qtrs=4), value("Cost", 6, qtrs=4), value("Cost", 9, qtrs=1)]
    num.append(value("Cost", 8, qtrs=1, ddate=20230930))
    num.append(value("Cost", 3, qtrs=4, ddate=YEAR_BEFORE))
    pre = [line("Cost", line=2, negating=1)] * 2 + [line("Heading", line=1)]
    expected = [
        (1, None, None, None),
        (2, -6, YEAR_BEFORE, -3),
        (2, -6, YEAR_BEFORE, -3),
    ]
    check(
        layouts.rendered_statements,
        "line current_value prior_ddate prior_value",
        expected,
        raw_num=num,
        raw_pre=pre,
    )


def test_revenue_growth_uses_latest_filing_and_absolute_prior_revenue(check):
    reported = [
        ("a", 20211231, 0),
        ("a", YEAR_BEFORE, 99),
        ("b", YEAR_BEFORE, -4),
        ("b", YEAR_END, 2),
    ]
    num = [
        value("TotalRevenue", amount, adsh, ddate=ddate, qtrs=4)
        for adsh, ddate, amount in reported
    ]
    expected = [(0, None, None), (-4, 0, None), (2, -4, 1.5)]
    sub = [filing(), filing("b")]
    check(
        fundamentals.revenue_growth,
        "revenue prior_revenue growth",
        expected,
        raw_num=num,
        raw_sub=sub,
    )


def test_quarterly_flows_are_derived_from_ytd_unless_reported(check):
    reported = [
        (20230331, 1, 10),
        (20230630, 2, 25),
        (20230930, 3, 45),
        (20230930, 1, 21),
        (YEAR_END, 4, 70),
    ]
    reported.append((20240630, 2, 9))
    num = [
        value("NetResult", amount, ddate=ddate, qtrs=qtrs)
        for ddate, qtrs, amount in reported
    ]
    expected = [
        (202303, 10, False, None),
        (202306, 15, True, None),
        (202309, 21, False, None),
        (202312, 25, True, 71),
    ]
    columns = "end_month quarter_value derived trailing_year"
    expected.append((202406, None, False, None))
    check(
        fundamentals.quarterly_flows, columns, expected, raw_num=num, raw_sub=[filing()]
    )


def test_reverted_value_is_not_a_restatement(check):
    num = [value("Back", amount, adsh) for adsh, amount in zip("abc", (1, 2, 1))]
    num += [value("Moved", amount, adsh) for adsh, amount in zip("aac", (1, 3, 7))]
    columns = "tag first_adsh last_adsh report_count difference"
    sub = list(map(filing, "abcc"))
    check(
        revisions.restated_values,
        columns,
        [("Moved", "a", "c", 2, 4)],
        raw_num=num,
        raw_sub=sub,
    )


def test_point_in_time_assets_apply_from_filing_date_and_prefer_latest_period(check):
    num = [
        value("TotalAssets", 5),
        value("TotalAssets", 9, "b", ddate=YEAR_BEFORE),
        value("TotalAssets", 6, "c"),
    ]
    sub = [
        filing(filed=20241031),
        filing("b", filed=20241101),
        filing("c", filed=20241201),
    ]
    expected = [(20241031, 5), (20241130, 5), (20241231, 6)]
    check(
        revisions.point_in_time_assets,
        "as_of assets",
        expected,
        raw_num=num,
        raw_sub=sub,
    )


def test_margin_percentiles_are_interpolated_and_exclude_zero_revenue(check):
    amounts = {"a": (4, -1), "b": (4, 1), "c": (0, 1)}
    tags = "TotalRevenue", "NetResult"
    num = [
        value(tag, amount, adsh, qtrs=4)
        for adsh in amounts
        for tag, amount in zip(tags, amounts[adsh])
    ]
    sub = [filing("a", 1), filing("b", 2, sic=1299), filing("c", 3)] * 2
    columns = "industry_group company_count p25 p50 p75 loss_share"
    check(
        fundamentals.industry_benchmarks,
        columns,
        [(12, 2, -0.125, 0, 0.125, 0.5)],
        raw_num=num,
        raw_sub=sub,
    )


def test_top_companies_break_ties_by_cik_and_compute_market_share_before_limit(check):
    num = [
        value("TotalRevenue", {11: 5, 12: -9}.get(cik, 1), str(cik), qtrs=4)
        for cik in range(13)
    ]
    expected = [(1, 11, 5 / 16), *((cik + 2, cik, 1 / 16) for cik in range(9))]
    sub = [filing(str(cik), cik) for cik in range(13)]
    check(
        fundamentals.top_companies,
        "position cik market_share",
        expected,
        raw_num=num,
        raw_sub=sub,
    )


def test_custom_tag_usage_groups_by_max_sic_per_filing(check):
    pre = [
        line("Own"),
        line("Own"),
        line("Own", version="w"),
        line("Usual"),
        line("Own", "unlisted"),
    ]
    tables = {
        "raw_pre": pre,
        "raw_sub": [filing(sic=7), filing(sic=None)],
        "raw_tag": [entry("Own", custom=1)] * 2,
    }
    columns = "sic line_count custom_lines custom_tags custom_share"
    check(taxonomy.custom_tag_usage, columns, [(7, 4, 2, 1, 0.5)], **tables)


def test_rollup_distinguishes_null_form_from_subtotal(check):
    sub = [filing(form=None, filed=20240110)] * 2 + [
        filing("b", None, form=None, filed=20240230),
        filing(None),
    ]
    expected = [(level, 2, 1, 10) for level in range(4)]
    check(
        filings.filing_activity_rollup,
        "level filing_count company_count mean_delay_days",
        expected,
        raw_sub=sub,
    )


def test_custom_tag_mapping_breaks_similarity_ties_alphabetically(check):
    tag = [entry("B", tlabel="Net sales"), entry("A", tlabel="Gross sales")]
    tag += [
        entry("Tie", custom=1, tlabel="SALES, sales"),
        entry("Far", custom=1, tlabel="sales tax due"),
    ]
    expected = [("Tie", "A", 0.5), ("Far", None, None)]
    check(
        taxonomy.custom_tag_mapping,
        "tag standard_tag similarity",
        expected,
        raw_tag=tag,
    )


def test_coregistrant_families_connect_transitively_through_non_filers(check):
    sub = [
        filing(cik=5, aciks="007 x 8,9"),
        filing(cik=3, aciks="7  3"),
        filing(cik=4),
        filing(cik=None, aciks="4 5"),
    ]
    expected = [(3, 3, 3, True), (5, 3, 3, True), (7, 3, 3, False), (4, 4, 1, True)]
    check(
        companies.coregistrant_families,
        "cik family_id family_size has_filed",
        expected,
        raw_sub=sub,
    )


def test_name_lineage_follows_latest_rename_and_detects_cycles(check):
    name_changes = [
        (" a ", "z", 1),
        ("a", "c", 2),
        ("A", "b", 2),
        ("b", "d", 3),
        ("d", "D", 4),
    ]
    name_changes += [("x", "y", 1), ("y", "x", 2)]
    sub = [
        filing(former=former, name=name, filed=filed)
        for former, name, filed in name_changes
    ]
    expected = [
        ("A", "D", 2, False),
        ("B", "D", 1, False),
        ("X", None, None, True),
        ("Y", None, None, True),
    ]
    check(
        companies.name_lineage,
        "former_name current_name hops cyclic",
        expected,
        raw_sub=sub,
    )


def test_filer_similarity_threshold_is_inclusive(check):
    pre = [
        line(str(tag), adsh)
        for adsh, count in (("a", 10), ("b", 9), ("c", 8), ("b", 3))
        for tag in range(count)
    ]
    sub = [filing("a", 1), filing("b", 2), filing("c", 3)]
    check(
        companies.similar_filers,
        "cik_a cik_b similarity",
        [(1, 2, 0.9)],
        raw_pre=[*pre, line(None)],
        raw_sub=sub,
    )


def test_advisory_format_checks_accept_valid_values_and_nulls(check):
    valid = filing(
        baph="+1 (555) 010-0",
        ein=1,
        afs="4-NON",
        form="10-K/A",
        accepted="2024-02-15 10:00:00.0",
    )
    invalid = filing(
        "b", baph="call", ein=0, afs="non", form="10 K", accepted="2024-02-15"
    )
    expected = [("b", name) for name in ("baph", "ein", "afs", "form", "accepted")]
    check(
        checks.dq_advisory,
        "adsh column_name",
        expected * 2,
        raw_sub=[valid, invalid, invalid, filing("c", form=None)],
    )


def test_load_reconciliation_accounts_for_every_input_line(check):
    raw_lines = [
        ("num.txt", 1, "h"),
        ("num.txt", 2, ""),
        ("num.txt", 4, "x"),
        ("pre.txt", 2, "x"),
        ("notes", 1, "x"),
    ]
    rows = [
        {"delivery_id": 1, "file_name": name, "line_no": line_no, "content": text}
        for name, line_no, text in raw_lines
    ]
    expected = [("num.txt", True, 1, 1, 0, 1), ("pre.txt", False, 0, 1, 1, 0)]
    columns = "file_name has_header empty_lines lost_lines skipped_lines loaded_rows"
    check(landing.load_reconciliation, columns, expected, tsv_lines=rows)
