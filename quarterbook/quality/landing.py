"""Landing data checks: header drift, malformed lines, and quarters that are incomplete or not yet loaded."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    bool_or,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    get,
    inline,
    lit,
    nullif,
    size,
    when,
)
from pyspark.sql.types import NumericType

from quarterbook.functions.numbers import safe_cast_sql
from quarterbook.functions.text import literal, matching_condition_names
from quarterbook.operators.sizing import union_by_name
from quarterbook.periods import Period, filter_by_period
from quarterbook.schemas import (
    AMOUNT,
    FILE_NAMES,
    FILE_SCHEMAS,
    INT,
    FILE_KINDS,
    LONG,
    QUARTER,
    REQUIRED_FILES,
)
from quarterbook.sources.delimited import FILE_KEY, parse_headers, split_records
from quarterbook.sources.tables import read_raw_tables, read_table, read_tables
from quarterbook.storage.warehouse import Warehouse

REJECTS_TABLE = "load_rejects"

# The segments column was added to num.txt later and is still missing from the documented header.
EXPECTED_HEADERS = {
    kind: [name for name in FILE_SCHEMAS[kind].names if name != "segments"]
    for kind in FILE_KINDS
}


def _case_by_file_name(sql_by_kind: Mapping[str, str]) -> Column:
    cases = " ".join(
        f"WHEN {literal(FILE_NAMES[kind])} THEN {sql}"
        for kind, sql in sql_by_kind.items()
    )
    return expr(f"CASE file_name {cases} END")


def detect_header_drift(
    lines: DataFrame, expected: Mapping[str, list[str]] = EXPECTED_HEADERS
) -> DataFrame:
    """Return the `missing`, `extra` and `repeated` column names in each file's header, ignoring column order."""
    expected_names = _case_by_file_name(
        {
            kind: f"array({', '.join(map(literal, names))})"
            for kind, names in expected.items()
        }
    )
    duplicate_names = F.filter(
        "names", lambda name, index: array_position("names", name) <= index
    )
    names_by_status = create_map(
        lit("missing"),
        array_except(expected_names, "names"),
        lit("extra"),
        array_except("names", expected_names),
        lit("repeated"),
        array_distinct(duplicate_names),
    )
    statuses = parse_headers(lines).select(
        *FILE_KEY, QUARTER, "names", explode(names_by_status).alias("status", "found")
    )
    first_position = nullif(array_position("names", col("column_name")), lit(0)).cast(
        "int"
    )
    return statuses.withColumn("column_name", explode("found")).select(
        *FILE_KEY,
        "column_name",
        "status",
        first_position.alias("first_position"),
        QUARTER,
    )


def _numeric_columns(kind: str) -> str:
    column_structs = [
        f"struct({literal(field.name)} AS column_name, {literal(field.dataType.simpleString())} AS type, "
        f"int(array_position(names, {literal(field.name)})) - 1 AS place)"
        for field in FILE_SCHEMAS[kind]
        if isinstance(field.dataType, NumericType)
    ]
    # The leading NULL is a placeholder for the line-level field count check.
    return f"array(NULL, {', '.join(column_structs)})"


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Find errors that a permissive load silently repairs: too few or too many fields, and unparseable numbers."""
    checks = _case_by_file_name({kind: _numeric_columns(kind) for kind in FILE_KINDS})
    records = split_records(lines, size("names").alias("width"), checks.alias("checks"))
    fields = records.select("*", inline("checks")).withColumn(
        "raw_text", get("fields", col("place"))
    )
    parseable_cases = " ".join(
        f"WHEN {literal(data_type.simpleString())} THEN {safe_cast_sql('raw_text', data_type)} IS NOT NULL"
        for data_type in (INT, LONG, AMOUNT)
    )
    reason = expr(
        f"""CASE WHEN column_name IS NULL AND size(fields) < width THEN 'too_few_fields'
                 WHEN column_name IS NULL AND size(fields) > width THEN 'too_many_fields'
                 WHEN raw_text <> '' AND NOT CASE type {parseable_cases} END THEN 'bad_number' END"""
    )
    check_results = fields.select(
        *FILE_KEY,
        "line_no",
        reason.alias("reason"),
        "column_name",
        "raw_text",
        "content",
        QUARTER,
    )
    return check_results.filter(col("reason").isNotNull())


def record_rejects(
    warehouse: Warehouse, lines: DataFrame, period: Period | None = None
) -> DataFrame:
    """Write the `find_malformed_lines` results, including the raw lines, overwriting the quarters checked."""
    lines = filter_by_period(lines, period)
    warehouse.replace_quarters(REJECTS_TABLE, find_malformed_lines(lines), lines)
    return filter_by_period(warehouse.table(REJECTS_TABLE), period)


def reconcile_line_counts(lines: DataFrame) -> DataFrame:
    """Reconcile each landed file's line count with its header, empty lines, lost lines and loaded rows.

    `lost_lines` counts missing line numbers. A file without a header loads no rows, and its records count as
    `skipped_lines`. Counts are pre-aggregated within each partition, so the lines themselves are never shuffled.
    """
    is_header = col("line_no") == 1
    is_empty = col("content") == ""
    line_counts = (
        lines.filter(col("file_name").isin(*REQUIRED_FILES))
        .groupBy(QUARTER, *FILE_KEY)
        .agg(
            count("*").alias("line_count"),
            bool_or(is_header).alias("has_header"),
            count_if(is_empty & ~is_header).alias("empty_lines"),
            (F.max("line_no") - count("*")).alias("lost_lines"),
            count_if(~is_empty & ~is_header).alias("records"),
        )
    )
    loaded_count = when(col("has_header"), col("records")).otherwise(0)
    return line_counts.withColumns(
        {"skipped_lines": col("records") - loaded_count, "loaded_rows": loaded_count}
    ).drop("records")


def file_coverage(lines: DataFrame, archives: DataFrame) -> DataFrame:
    """Report which of the four required files have landed per quarter, and how many deliveries contain all four."""
    has_file = [
        bool_or(col("file_name") == FILE_NAMES[kind]).alias(kind) for kind in FILE_KINDS
    ]
    deliveries = lines.groupBy(QUARTER, "delivery_id").agg(*has_file)
    quarters = (
        union_by_name([deliveries, archives.select(QUARTER)])
        .groupBy(QUARTER)
        .agg(
            *((count_if(kind) > 0).alias(kind) for kind in FILE_KINDS),
            count("delivery_id").alias("delivery_count"),
            count_if(expr(" AND ".join(FILE_KINDS))).alias("complete_deliveries"),
        )
    )
    present_files = matching_condition_names(
        {FILE_NAMES[kind]: col(kind) for kind in FILE_KINDS}
    )
    return quarters.select(
        QUARTER,
        present_files.alias("present"),
        array_except(lit(sorted(REQUIRED_FILES)), present_files).alias("missing"),
        expr(" AND ".join(FILE_KINDS)).alias("complete"),
        "delivery_count",
        "complete_deliveries",
    )


def find_unloaded_quarters(
    lines: DataFrame, archives: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the quarters that have landed as files or archives but are missing from at least one of `tables`."""
    deliveries = lines.groupBy(QUARTER, "delivery_id").agg(
        F.max("landed_at").alias("landed_at")
    )
    quarter_sources = [
        archives.select(QUARTER, "landed_at", lit("archive").alias("seen_in")),
        deliveries.withColumn("seen_in", lit("delivery")),
        *(
            df.select(QUARTER).distinct().withColumn("seen_in", lit(name))
            for name, df in tables.items()
        ),
    ]

    def count_from_source(source: str) -> Column:
        return count_if(col("seen_in") == source)

    quarters = (
        union_by_name(quarter_sources)
        .groupBy(QUARTER)
        .agg(
            matching_condition_names(
                {name: count_from_source(name) == 0 for name in tables}
            ).alias("missing_tables"),
            count_from_source("archive").alias("archive_count"),
            count_from_source("delivery").alias("delivery_count"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    return quarters.filter(
        (size("missing_tables") > 0)
        & (col("archive_count") + col("delivery_count") > 0)
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every landed file's header with the expected one."""
    return detect_header_drift(read_table(spark, data_dir, "tsv_lines")).drop(QUARTER)


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and return the field count mismatches and unparseable numbers in the landed files."""
    rejects = record_rejects(
        Warehouse.scratch(spark, "rejects"), read_table(spark, data_dir, "tsv_lines")
    )
    return rejects.drop("content", QUARTER)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed lines with loaded rows to explain why a table has fewer rows than its files have lines."""
    return reconcile_line_counts(read_table(spark, data_dir, "tsv_lines"))


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which quarters have all four required files."""
    return file_coverage(*read_tables(spark, data_dir, "tsv_lines", "zip_archives"))


def pending_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarters that an incremental run still needs to load."""
    lines, archives = read_tables(spark, data_dir, "tsv_lines", "zip_archives")
    return find_unloaded_quarters(lines, archives, read_raw_tables(spark, data_dir))
