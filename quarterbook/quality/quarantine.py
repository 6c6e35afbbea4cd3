"""Standalone data quality tests that quarantine failing rows in full for manual review."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, explode, expr, lit, struct

from quarterbook.functions.text import literal
from quarterbook.operators.sizing import materialize, union_by_name
from quarterbook.operators.skew import skew_join
from quarterbook.periods import counts_with_zeros, distinct_quarters
from quarterbook.quality import rules
from quarterbook.schemas import FILING_KEY, QUARTER
from quarterbook.session import run_concurrently
from quarterbook.sources.tables import read_raw_tables, read_table, read_tables
from quarterbook.storage.warehouse import TableRoutes, Warehouse

VALUE_TESTS = {
    "num_adsh_missing": rules.not_null("adsh")[0].breach,
    "num_date_length": rules.length_between("ddate", 8, 8).breach,
    "num_orphan": "is_orphan",
}
TAXONOMY_TESTS = {
    "tag_missing": rules.not_null("tag")[0].breach,
    "version_missing": rules.not_null("version")[0].breach,
    "tag_crdr": rules.accepted_values("crdr", rules.BALANCE_SIDES).breach,
    "tag_iord": rules.accepted_values("iord", rules.PERIOD_TYPES).breach,
    "tag_datatype": rules.accepted_values("datatype", rules.DATATYPES).breach,
}
POSITION_TEST = "pre_duplicate"
TEST_NAMES = (*VALUE_TESTS, POSITION_TEST, *TAXONOMY_TESTS)

_TABLE_PREFIX = "quarantine_"


def quarantine_table(test_name: str) -> str:
    """Return the name of the quarantine table for a test."""
    return _TABLE_PREFIX + test_name


def _find_orphan_filings(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Return the filing keys in `num` with no match in `sub` for the same quarter. Only the keys are shuffled."""
    return num.select(*FILING_KEY).distinct().join(sub, FILING_KEY, "left_anti")


def _join_orphan_filings(num: DataFrame, orphans: DataFrame, how: str) -> DataFrame:
    """Join `num` to `orphans`, materialized so their actual size determines whether `num` can avoid a shuffle."""
    join_key = struct(*FILING_KEY).alias("_filing")
    materialized_orphans = materialize(
        orphans.select(join_key, *orphans.drop(*FILING_KEY).columns)
    )
    return skew_join(
        num.select("*", join_key), materialized_orphans, ["_filing"], how
    ).drop("_filing")


def with_filing_status(
    num: DataFrame, sub: DataFrame, filings: DataFrame | None = None
) -> DataFrame:
    """Add `is_orphan`, true if the row's filing key is null or has no match in `sub` for the same quarter.

    Pass the `filings` that occur in `num` to avoid an extra scan.
    """
    orphans = _find_orphan_filings(num if filings is None else filings, sub).withColumn(
        "is_orphan", lit(True)
    )
    return _join_orphan_filings(num, orphans, "left").fillna({"is_orphan": False})


def find_orphan_values(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Return values with no filing in their quarter. `filed_elsewhere` distinguishes late rows from true orphans."""
    known_filings = sub.select("adsh", lit(True).alias("filed_elsewhere")).distinct()
    orphans = (
        _find_orphan_filings(num, sub)
        .join(known_filings, "adsh", "left")
        .fillna({"filed_elsewhere": False})
    )
    return _join_orphan_filings(num, orphans, "inner")


def find_duplicate_positions(pre: DataFrame) -> DataFrame:
    """Return duplicate (report, line) positions within each filing, treating nulls as equal."""
    counts = pre.groupBy(*FILING_KEY, "report", "line").agg(
        count("*").alias("row_count")
    )
    return counts.filter(col("row_count") > 1)


def find_failing_rows(rows: DataFrame, tests: Mapping[str, str]) -> DataFrame:
    """Return rows that match any test's failure condition, with the sorted test names in `failed_tests`."""
    failed_names_sql = ", ".join(
        f"if({tests[name]}, {literal(name)}, NULL)" for name in sorted(tests)
    )
    return rows.filter(" OR ".join(tests.values())).withColumn(
        "failed_tests", expr(f"array_compact(array({failed_names_sql}))")
    )


def find_suspect_values(
    num: DataFrame, sub: DataFrame, filings: DataFrame
) -> DataFrame:
    """Materialize the `with_filing_status` rows that fail a value test or may violate a column rule."""
    # A uniqueness rule has no row-level predicate, so it needs every row.
    conditions = [
        *VALUE_TESTS.values(),
        *(rule.breach or "true" for rule in rules.RAW_RULES["raw_num"]),
    ]
    return materialize(
        with_filing_status(num, sub, filings).filter(" OR ".join(conditions))
    )


def _write_quarantine(
    warehouse: Warehouse,
    rows: DataFrame,
    tests: Mapping[str, str],
    columns: list[str],
    scope: DataFrame,
) -> None:
    failures = find_failing_rows(rows, tests).select(
        *columns, explode("failed_tests").alias("test_name")
    )
    routes = TableRoutes(
        concat(lit(_TABLE_PREFIX), "test_name"),
        {quarantine_table(name): columns for name in tests},
    )
    warehouse.replace_quarters(routes, failures, scope)


def quarantine_offenders(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    suspect_values: DataFrame | None = None,
    quarters: DataFrame | None = None,
) -> None:
    """Run the nine tests on the four raw tables and write each test's failures to its own quarantine table.

    Tests on the same input share one scan. A rerun overwrites the quarantined rows for the quarters it tests.
    Pass precomputed `suspect_values` and the tables' `quarters`, if available, to avoid extra scans.
    """
    num, pre, sub, tag = (
        tables[name] for name in ("raw_num", "raw_pre", "raw_sub", "raw_tag")
    )
    scope = distinct_quarters(num, pre, sub, tag) if quarters is None else quarters
    values = with_filing_status(num, sub) if suspect_values is None else suspect_values
    run_concurrently(
        warehouse.spark,
        [
            partial(
                _write_quarantine, warehouse, values, VALUE_TESTS, num.columns, scope
            ),
            partial(
                _write_quarantine, warehouse, tag, TAXONOMY_TESTS, tag.columns, scope
            ),
            partial(
                warehouse.replace_quarters,
                quarantine_table(POSITION_TEST),
                find_duplicate_positions(pre),
                scope,
            ),
        ],
    )


def quarantine_counts(warehouse: Warehouse, quarters: DataFrame) -> DataFrame:
    """Count the quarantined rows for each of the given quarters and each test, including zero counts."""
    quarantined = union_by_name(
        warehouse.table(quarantine_table(name)).select(
            QUARTER, lit(name).alias("test_name")
        )
        for name in TEST_NAMES
    )
    return counts_with_zeros(
        quarantined, quarters, "test_name", list(TEST_NAMES), "failures"
    )


def dq_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that fail the standalone tests and return the failure counts."""
    warehouse = Warehouse.scratch(spark, "quarantine")
    tables = read_raw_tables(spark, data_dir)
    quarantine_offenders(warehouse, tables)
    return quarantine_counts(warehouse, distinct_quarters(*tables.values()))


def dq_num_orphan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported values whose filing is missing from their quarter."""
    num, sub = read_tables(spark, data_dir, "raw_num", "raw_sub")
    return find_orphan_values(num.select(*FILING_KEY, "tag", "ddate", "value"), sub)


def dq_num_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported values that fail any value test, with all columns and the failed test names."""
    num, sub = read_tables(spark, data_dir, "raw_num", "raw_sub")
    return find_failing_rows(with_filing_status(num, sub), VALUE_TESTS).select(
        *num.columns, "failed_tests"
    )


def dq_pre_duplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate statement positions."""
    return find_duplicate_positions(read_table(spark, data_dir, "raw_pre"))


def dq_tag_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxonomy entries that fail any taxonomy test, with all columns and the failed test names."""
    return find_failing_rows(read_table(spark, data_dir, "raw_tag"), TAXONOMY_TESTS)
