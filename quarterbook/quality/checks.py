"""Evaluate declarative data quality rules, and report their violations and failure counts.

All row-level rules for a table share a single scan, filtered to the rows that violate at least one rule.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    inline,
    length,
    lit,
    struct,
    to_json,
    when,
)

from quarterbook.functions.nulls import all_not_null
from quarterbook.functions.text import literal, quoted
from quarterbook.operators.sizing import materialize, union_by_name
from quarterbook.periods import distinct_quarters
from quarterbook.quality.rules import ADVISORY_RULES, RAW_RULES, WIDTH_RULES, Rule
from quarterbook.schemas import QUARTER
from quarterbook.session import run_concurrently
from quarterbook.sources.tables import read_raw_tables, read_table
from quarterbook.storage.warehouse import Warehouse

VIOLATIONS_TABLE = "rule_offenders"
REPORT_TABLE = "rule_report"

Tables = Mapping[str, DataFrame]
RulesByTable = Mapping[str, Sequence[Rule]]

_RULE_KEY = ["table_name", QUARTER, "column_name", "rule"]


def _rule_struct_sql(rule: Rule, **extra_fields: str) -> str:
    fields = {
        "column_name": literal(rule.column),
        "rule": literal(rule.kind),
        **extra_fields,
    }
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def find_violations(
    rows: DataFrame, rules: Sequence[Rule], *kept: str | Column
) -> DataFrame:
    """Return one row per input row and violated rule, with the `kept` columns, column_name, rule and bad_value."""
    violations_sql = ", ".join(
        f"if({rule.breach}, {_rule_struct_sql(rule, bad_value=f'string({quoted(rule.column)})')}, NULL)"
        for rule in rules
    )
    invalid_rows = rows.filter(" OR ".join(rule.breach for rule in rules))
    return invalid_rows.select(
        *kept, inline(expr(f"array_compact(array({violations_sql}))"))
    )


def count_invalid_values(
    rows: DataFrame, rules: Sequence[Rule], *within: str
) -> DataFrame:
    """Return each distinct invalid value (bad_value) and its row_count, grouped by the `within` columns."""
    row_count = count("*").alias("row_count")
    violation_counts = [
        rows.filter(all_not_null(rule.column))
        .groupBy(*within, col(rule.column).cast("string").alias("bad_value"))
        .agg(
            row_count,
            lit(rule.column).alias("column_name"),
            lit(rule.kind).alias("rule"),
        )
        .filter(col("row_count") > 1)
        for rule in rules
        if rule.kind == "unique"
    ]
    if predicate_rules := [rule for rule in rules if rule.kind != "unique"]:
        violations = find_violations(rows, predicate_rules, *within)
        violation_counts.append(violations.groupBy(*violations.columns).agg(row_count))
    return union_by_name(violation_counts)


def build_violation_records(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return violations per quarter: each invalid row as a JSON `record`, or each invalid value with its `row_count`."""
    violation_dfs = []
    if row_rules := [rule for rule in rules if not rule.counts_values]:
        record = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("record")
        violation_dfs.append(
            find_violations(
                rows,
                row_rules,
                QUARTER,
                record,
                lit(1).cast("bigint").alias("row_count"),
            )
        )
    if value_rules := [rule for rule in rules if rule.counts_values]:
        violation_dfs.append(
            count_invalid_values(rows, value_rules, QUARTER).withColumn(
                "record", lit(None).cast("string")
            )
        )
    return union_by_name(violation_dfs).select(
        QUARTER, "column_name", "rule", "bad_value", "row_count", "record"
    )


def _with_table_name(name: str, rows: DataFrame) -> DataFrame:
    return rows.select(lit(name).alias("table_name"), "*")


def _declared_rules_array(rules: Sequence[Rule]) -> Column:
    """Build an array column with one (column_name, rule) struct per rule."""
    return expr(f"array({', '.join(map(_rule_struct_sql, rules))})")


def _tested_quarters(tables: Tables, counts: DataFrame | None) -> DataFrame:
    if counts is not None:
        return counts.select("table_name", QUARTER)
    return materialize(
        union_by_name(
            _with_table_name(name, df.select(QUARTER)) for name, df in tables.items()
        ).distinct()
    )


def run_rules(
    warehouse: Warehouse,
    tables: Tables,
    rules: RulesByTable = RAW_RULES,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Write all rule violations and a report with one row per table, quarter and rule; return the report.

    Violations are recorded without failing the job or dropping rows. A rerun overwrites all results for the
    quarters it checks, so check a warehouse's tables together. Passing materialized `counts` (one row per
    table_name and quarter) avoids a scan to find the quarters; `tables` then only needs to contain the invalid rows.
    """
    violations = union_by_name(
        _with_table_name(name, build_violation_records(df, rules[name]))
        for name, df in tables.items()
    )
    scope = distinct_quarters(*tables.values()) if counts is None else counts
    write_violations = partial(
        warehouse.replace_quarters, VIOLATIONS_TABLE, violations, scope
    )
    _, tested_quarters = run_concurrently(
        warehouse.spark, [write_violations, partial(_tested_quarters, tables, counts)]
    )

    declared_rules = coalesce(
        *(
            when(col("table_name") == name, _declared_rules_array(rules[name]))
            for name in tables
        )
    )
    expected_checks = tested_quarters.select("*", inline(declared_rules))
    failure_counts = (
        warehouse.table(VIOLATIONS_TABLE)
        .groupBy(*_RULE_KEY)
        .agg(count("*").alias("failures"))
    )
    report = expected_checks.join(failure_counts, _RULE_KEY, "left").fillna(
        {"failures": 0}
    )
    warehouse.replace_quarters(
        REPORT_TABLE, report.withColumn("passed", col("failures") == 0), tested_quarters
    )
    return warehouse.table(REPORT_TABLE)


def _compute_model_results(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count rows and row-level violations in one scan, then append one result row per invalid value for value rules."""
    count_exprs = (
        _rule_struct_sql(
            rule, failures="0L" if rule.counts_values else f"count_if({rule.breach})"
        )
        for rule in rules
    )
    aggregated = rows.agg(
        count("*").alias("model_rows"),
        expr(f"array({', '.join(count_exprs)})").alias("results"),
    )
    results = [aggregated.select("model_rows", inline("results"))]
    if value_rules := [rule for rule in rules if rule.counts_values]:
        results.append(
            count_invalid_values(rows, value_rules).selectExpr(
                "column_name", "rule", "1L AS failures"
            )
        )
    return union_by_name(results)


def build_model_report(tables: Tables, rules: RulesByTable) -> DataFrame:
    """Return one row per table and rule across all quarters: model, column_name, rule, model_rows, failures, passed."""
    results = union_by_name(
        _compute_model_results(df, rules[name]).withColumn("model", lit(name))
        for name, df in tables.items()
    )
    report = results.groupBy("model", "column_name", "rule").agg(
        F.max("model_rows").alias("model_rows"), F.sum("failures").alias("failures")
    )
    return report.withColumn("passed", col("failures") == 0)


def list_violations(tables: Tables, rules: RulesByTable, kind: str) -> DataFrame:
    """Return violations of all rules of the given kind. `row_ref` is the accession number, or the tag for taxonomy rows."""
    violation_dfs = []
    for name, df in tables.items():
        if matching_rules := [rule for rule in rules[name] if rule.kind == kind]:
            row_ref = col("adsh" if "adsh" in df.columns else "tag").alias("row_ref")
            violation_dfs.append(
                _with_table_name(
                    name, find_violations(df, matching_rules, QUARTER, row_ref)
                )
            )
    return union_by_name(violation_dfs)


def find_duplicate_filings(sub: DataFrame) -> DataFrame:
    """Return duplicate accession numbers, flagging those duplicated within a single quarter."""
    per_quarter = sub.filter(col("adsh").isNotNull()).groupBy("adsh", QUARTER).count()
    totals = per_quarter.groupBy("adsh").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("quarter_count"),
        (F.max("count") > 1).alias("within_quarter"),
    )
    return totals.filter(col("row_count") > 1)


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality rules on the value, statement line and taxonomy tables."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("raw_num", "raw_pre", "raw_tag")
    }
    return run_rules(Warehouse.scratch(spark, "rules"), tables)


def dq_report_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality rules on the filings table."""
    tables = {"raw_sub": read_table(spark, data_dir, "raw_sub")}
    return run_rules(Warehouse.scratch(spark, "rules"), tables).drop("table_name")


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a null in a required column."""
    violations = list_violations(
        read_raw_tables(spark, data_dir), RAW_RULES, "not_null"
    )
    return violations.select("table_name", "column_name", QUARTER, "row_ref")


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accession numbers duplicated within or across quarters."""
    return find_duplicate_filings(read_table(spark, data_dir, "raw_sub"))


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values outside each categorical column's accepted set, with their row counts."""
    violations = list_violations(
        read_raw_tables(spark, data_dir), RAW_RULES, "accepted_values"
    )
    return violations.groupBy("table_name", "column_name", "bad_value").agg(
        count("*").alias("row_count")
    )


def dq_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with an out-of-range numeric value."""
    violations = list_violations(read_raw_tables(spark, data_dir), RAW_RULES, "between")
    return violations.selectExpr(
        "table_name",
        "column_name",
        QUARTER,
        "row_ref AS adsh",
        "bigint(bad_value) AS bad_value",
    )


def dq_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filing fields that do not match their expected regex."""
    violations = list_violations(
        {"raw_sub": read_table(spark, data_dir, "raw_sub")}, RAW_RULES, "regex"
    )
    return violations.select(
        "column_name", QUARTER, col("row_ref").alias("adsh"), "bad_value"
    )


def dq_length_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return label, date and text fields whose length is outside the allowed range."""
    violations = list_violations(
        read_raw_tables(spark, data_dir), WIDTH_RULES, "length_between"
    )
    return violations.select(
        "table_name",
        "column_name",
        QUARTER,
        "row_ref",
        length("bad_value").alias("text_length"),
    )


def dq_advisory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advisory violations for filings' phone numbers, tax IDs, filer statuses, form types and acceptance times."""
    return find_violations(
        read_table(spark, data_dir, "raw_sub"),
        ADVISORY_RULES["raw_sub"],
        QUARTER,
        "adsh",
    )
