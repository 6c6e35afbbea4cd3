"""Build a warehouse from staged Parquet files and run its data quality checks."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from quarterbook.models.facts import (
    FACT_TABLES,
    METRICS_TABLE,
    write_fact_tables,
    write_metrics_table,
)
from quarterbook.models.staging import STAGING_VIEWS, define_staging_view
from quarterbook.models.statements import write_statement_tables
from quarterbook.operators.sizing import materialize, union_by_name
from quarterbook.periods import (
    Period,
    counts_with_zeros,
    filter_by_period,
    list_quarters,
    distinct_quarters,
    fill_missing_counts,
)
from quarterbook.quality.checks import build_model_report, run_rules
from quarterbook.quality.quarantine import quarantine_offenders, find_suspect_values
from quarterbook.quality.rules import FACT_RULES
from quarterbook.schemas import FILING_KEY, QUARTER, RAW_TABLES, TABLE_SCHEMAS
from quarterbook.session import run_concurrently
from quarterbook.sources.tables import register_tables, read_raw_tables
from quarterbook.storage.warehouse import LoadMismatch, Warehouse

ROW_COUNTS_TABLE = "row_counts"

# Each model's upstream dependencies, with the models listed in topological order.
MODEL_DEPENDENCIES = {
    **{name: () for name in STAGING_VIEWS},
    **{name: tuple(STAGING_VIEWS) for name in FACT_TABLES.values()},
    METRICS_TABLE: (FACT_TABLES["BS"],),
}


def create_raw_tables(warehouse: Warehouse) -> None:
    """Create the four typed raw tables, initially empty, if they do not exist."""
    for name in RAW_TABLES.values():
        warehouse.create(name, TABLE_SCHEMAS[name])


def row_counts(
    tables: Mapping[str, DataFrame], quarters: DataFrame | None = None
) -> DataFrame:
    """Count rows per table and quarter, including zero counts. `quarters` defaults to those present in any table."""
    rows = union_by_name(
        table.select(QUARTER, lit(name).alias("table_name"))
        for name, table in tables.items()
    )
    return counts_with_zeros(rows, quarters, "table_name", list(tables), "row_count")


def _count_and_test(warehouse: Warehouse, raw: dict[str, DataFrame]) -> DataFrame:
    """Run all data quality checks on the loaded tables and return `row_count` per table and non-empty quarter.

    raw_num is scanned twice: once to count rows per filing and once to select the rows the checks need.
    """
    num = raw["raw_num"]
    filing_counts = materialize(
        num.groupBy(*FILING_KEY).agg(count("*").alias("row_count"))
    )
    count_inputs = {
        name: df.withColumn("row_count", lit(1)) for name, df in raw.items()
    } | {"raw_num": filing_counts}
    partial_counts = union_by_name(
        df.select(QUARTER, lit(name).alias("table_name"), "row_count")
        for name, df in count_inputs.items()
    )
    counts = materialize(
        partial_counts.groupBy(QUARTER, "table_name").agg(
            F.sum("row_count").alias("row_count")
        )
    )
    suspect_values = find_suspect_values(num, raw["raw_sub"], filing_counts)
    run_concurrently(
        warehouse.spark,
        [
            partial(
                run_rules,
                warehouse,
                raw | {"raw_num": suspect_values.select(*num.columns)},
                counts=counts,
            ),
            partial(
                quarantine_offenders, warehouse, raw, suspect_values, quarters=counts
            ),
        ],
    )
    return counts


def build_warehouse(
    warehouse: Warehouse, staged: Mapping[str, DataFrame], period: Period | None = None
) -> DataFrame:
    """Load the four `staged` tables, build the statement tables and run all checks, for one or all quarters.

    Check failures are recorded without dropping rows. Returns the row counts read back from the warehouse, and
    raises LoadMismatch if they differ from the staged counts. Other quarters are left unchanged.
    """
    staged = {name: filter_by_period(df, period) for name, df in staged.items()}
    staged_counts = materialize(row_counts(staged))
    scope = distinct_quarters(staged_counts)
    create_raw_tables(warehouse)
    write_table = partial(
        warehouse.replace_quarters,
        scope=scope,
        clustered=True,
        quarters=list_quarters(scope.dropna()),
    )
    run_concurrently(
        warehouse.spark, (partial(write_table, name, df) for name, df in staged.items())
    )

    raw = {name: filter_by_period(warehouse.table(name), period) for name in staged}
    statements, raw_counts = run_concurrently(
        warehouse.spark,
        [
            partial(
                write_statement_tables,
                warehouse,
                raw["raw_num"],
                raw["raw_sub"],
                raw["raw_pre"],
                period or scope,
            ),
            partial(_count_and_test, warehouse, raw),
        ],
    )

    statement_counts = row_counts(
        {name: filter_by_period(df, period) for name, df in statements.items()}
    )
    all_counts = fill_missing_counts(
        union_by_name([raw_counts, statement_counts]),
        scope,
        "table_name",
        [*raw, *statements],
        "row_count",
    )
    warehouse.replace_quarters(ROW_COUNTS_TABLE, all_counts, scope)
    stored_counts = filter_by_period(warehouse.table(ROW_COUNTS_TABLE), period)
    if mismatches := staged_counts.exceptAll(stored_counts).collect():
        raise LoadMismatch(
            f"The warehouse does not hold these staged rows: {mismatches}"
        )
    return stored_counts


def resolve_dependencies(models: Collection[str]) -> list[str]:
    """Return the selected models and their transitive dependencies in build order."""
    if unknown := set(models) - set(MODEL_DEPENDENCIES):
        raise ValueError(
            f"Unknown models {sorted(unknown)}; choose from {list(MODEL_DEPENDENCIES)}"
        )
    required = set(models)
    for name in reversed(MODEL_DEPENDENCIES):
        if name in required:
            required.update(MODEL_DEPENDENCIES[name])
    return [name for name in MODEL_DEPENDENCIES if name in required]


def build_models(
    warehouse: Warehouse,
    models: Collection[str] = tuple(MODEL_DEPENDENCIES),
    period: Period | None = None,
) -> dict[str, DataFrame]:
    """Build the selected models and their dependencies from the warehouse's raw_num and raw_pre; return them by name.

    If `period` is given, only that quarter is overwritten and returned.
    """
    required = resolve_dependencies(models)
    built_models = {
        name: filter_by_period(define_staging_view(warehouse, name), period)
        for name in STAGING_VIEWS
        if name in required
    }
    if statement_codes := [
        code for code, name in FACT_TABLES.items() if name in required
    ]:
        facts = write_fact_tables(
            warehouse,
            built_models["stg_num"],
            built_models["stg_pre"],
            statement_codes,
            period,
        )
        built_models |= {
            name: filter_by_period(df, period) for name, df in facts.items()
        }
    if METRICS_TABLE in required:
        built_models[METRICS_TABLE] = filter_by_period(
            write_metrics_table(warehouse, built_models[FACT_TABLES["BS"]], period),
            period,
        )
    return built_models


def warehouse_quarter_build(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Build a warehouse from the typed tables and return its row counts per quarter."""
    return build_warehouse(
        Warehouse.scratch(spark, "warehouse"), read_raw_tables(spark, data_dir), period
    )


def fact_tables_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models and return the data quality report for the written fact tables."""
    built_models = build_models(
        register_tables(
            Warehouse.scratch(spark, "models"), data_dir, "raw_num", "raw_pre"
        )
    )
    return build_model_report(
        {name: built_models[name] for name in FACT_RULES}, FACT_RULES
    )


def load_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw table and quarter, reporting 0 for quarters present only in other tables."""
    tables = read_raw_tables(spark, data_dir)
    return row_counts(tables, distinct_quarters(*tables.values()))
