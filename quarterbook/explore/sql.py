"""Run user-supplied SQL against the raw or fact schema."""

import threading
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.explore.summaries import describe_numbers
from quarterbook.functions.text import literal, quoted
from quarterbook.models.facts import FACT_TABLES, METRICS_TABLE
from quarterbook.models.json_tables import RECORDS_TABLE, define_section_views
from quarterbook.models.staging import STAGING_VIEWS, define_staging_view
from quarterbook.schemas import RAW_TABLES
from quarterbook.sources.tables import register_tables
from quarterbook.storage.exports import read_csv, write_csv
from quarterbook.storage.merged import register_merged_views
from quarterbook.storage.warehouse import Warehouse

VALUES_BY_FORM_SQL = """
    SELECT n.adsh, s.name AS company_name, n.tag, n.ddate, n.value, n.footnote
    FROM raw_num n JOIN raw_sub s ON n.source_file = s.source_file AND n.adsh = s.adsh
    WHERE s.form = :form
"""

FACTS_BY_FORM_SQL = """
    SELECT f.source_file, s.form, count(*) AS filing_count, sum(f.fact_count) AS fact_count
    FROM (SELECT source_file, adsh, count(*) AS fact_count FROM fact_balance_sheet GROUP BY source_file, adsh) f
    JOIN (SELECT DISTINCT source_file, adsh, form FROM sub) s ON f.source_file = s.source_file AND f.adsh = s.adsh
    GROUP BY f.source_file, s.form
"""

METRICS_WITH_NAMES_SQL = """
    SELECT *
    FROM financial_metrics m
    JOIN (SELECT source_file, adsh, sort_array(collect_set(name)) AS company_names FROM sub GROUP BY ALL) s
      ON m.source_file = s.source_file AND m.adsh = s.adsh
"""

EXPORT_SUMMARY_TABLE = "export_summary"

# The current schema is session-wide state, so statements that switch it must be serialized.
_current_schema_lock = threading.Lock()


class QueryError(Exception):
    """Raised when user-supplied SQL cannot be parsed, resolved or executed."""


def run_sql(
    spark: SparkSession,
    sql_text: str,
    schema: str,
    parameters: Mapping[str, object] | None = None,
    read_only: bool = False,
) -> DataFrame:
    """Run SQL against `schema` and return the result without collecting it to the driver.

    `parameters` are bound to the `:name` markers as values and are never parsed as SQL. The statement runs
    with the session's full privileges. `read_only` rejects non-query statements; it guards against mistakes
    and is not a security boundary.
    """
    with _current_schema_lock:
        previous_schema = spark.catalog.currentDatabase()
        try:
            if read_only:
                spark._jsparkSession.sessionState().sqlParser().parseQuery(sql_text)
            spark.sql(f"USE {quoted(schema)}")
            return spark.sql(sql_text, args=dict(parameters or {}))
        except PySparkException as error:
            raise QueryError(str(error)) from error
        finally:
            spark.sql(f"USE {quoted(previous_schema)}")


def export_sql(
    spark: SparkSession,
    sql_text: str,
    schema: str,
    path: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run SQL, export the full result as CSV and read it back. Nothing is exported on failure."""
    return export_result(run_sql(spark, sql_text, schema, parameters), path)


def export_result(result_df: DataFrame, path: str) -> DataFrame:
    """Export a `run_sql` result as CSV and read it back. Nothing is exported on failure."""
    try:
        write_csv(result_df, path)
    except (PySparkException, Py4JJavaError) as error:
        raise QueryError(str(error)) from error
    return read_csv(result_df.sparkSession, path, result_df.schema)


def describe_result(result_df: DataFrame) -> DataFrame:
    """Return summary statistics for each numeric column of a result, along with its `row_count`."""
    return describe_numbers({"result": result_df}, count_rows=True).drop("table_name")


def define_fact_views(fact_warehouse: Warehouse, raw_warehouse: Warehouse) -> Warehouse:
    """Define `num`, `pre`, `sub`, `tag` and all models as views over `raw_warehouse`, without materializing them."""
    for kind, table in RAW_TABLES.items():
        fact_warehouse.define_view(
            kind, f"SELECT * FROM {raw_warehouse.qualified(table)}"
        )
    for name in STAGING_VIEWS:
        define_staging_view(fact_warehouse, name, raw_warehouse)
    for code, name in FACT_TABLES.items():
        fact_warehouse.define_view(
            name,
            f"""SELECT source_file, adsh, tag, value, stmt, plabel
                FROM {fact_warehouse.qualified("stg_num")} JOIN {fact_warehouse.qualified("stg_pre")} USING (source_file, adsh, tag)
                WHERE stmt = {literal(code)}""",
        )
    # A window function would sort a skewed filing in a single task. Rebalancing the totals lets AQE split the skewed join.
    balance_sheet_view = fact_warehouse.qualified(FACT_TABLES["BS"])
    fact_warehouse.define_view(
        METRICS_TABLE,
        f"""SELECT *, double(value) / nullif(double(total_value), 0) * 100 AS percentage_of_total
            FROM {balance_sheet_view}
            JOIN (SELECT /*+ REBALANCE */ source_file, adsh, sum(value) AS total_value FROM {balance_sheet_view} GROUP BY ALL)
            USING (source_file, adsh)""",
    )
    return fact_warehouse


def register_tables_and_views(warehouse: Warehouse) -> Warehouse:
    """Register the warehouse tables persisted by earlier sessions in the catalog, along with their views."""
    warehouse.adopt_stored_tables()
    register_merged_views(warehouse)
    for kind, table in RAW_TABLES.items():
        if warehouse.has(table):
            warehouse.define_view(kind, f"SELECT * FROM {warehouse.qualified(table)}")
    for name, (table, _) in STAGING_VIEWS.items():
        if warehouse.has(table):
            define_staging_view(warehouse, name)
    if warehouse.has(RECORDS_TABLE):
        define_section_views(warehouse)
    return warehouse


def sql_query_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the values from all annual reports (10-K), with company names, as CSV."""
    raw_warehouse = register_tables(
        Warehouse.scratch(spark, "raw"), data_dir, "raw_num", "raw_sub"
    )
    return export_sql(
        spark,
        VALUES_BY_FORM_SQL,
        raw_warehouse.schema,
        raw_warehouse.folder("exports", "annual_values"),
        {"form": "10-K"},
    )


def _open_layer(spark: SparkSession, data_dir: str, layer: str) -> Warehouse:
    if layer not in ("raw", "facts"):
        raise ValueError(f"The layer is 'raw' or 'facts', not {layer!r}")
    raw_warehouse = register_tables(
        Warehouse.scratch(spark, "raw"), data_dir, *RAW_TABLES.values()
    )
    return (
        raw_warehouse
        if layer == "raw"
        else define_fact_views(Warehouse.scratch(spark, "facts"), raw_warehouse)
    )


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    sql_text: str = FACTS_BY_FORM_SQL,
    layer: str = "facts",
    read_only: bool = False,
) -> DataFrame:
    """Run ad hoc SQL against the `raw` or `facts` schema of a data folder.

    The default query counts balance sheet facts per quarter and form. Unless `read_only` is set, the
    statement can modify the folder's tables.
    """
    return run_sql(
        spark, sql_text, _open_layer(spark, data_dir, layer).schema, read_only=read_only
    )


def fact_schema_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the metrics with each filing's company names as CSV, store a summary, and return the rows read back."""
    fact_warehouse = _open_layer(spark, data_dir, "facts")
    exported_df = export_sql(
        spark,
        METRICS_WITH_NAMES_SQL,
        fact_warehouse.schema,
        fact_warehouse.folder("exports", "metrics"),
    )
    fact_warehouse.replace(EXPORT_SUMMARY_TABLE, describe_result(exported_df))
    return exported_df.toDF(
        *exported_df.columns[:-3], "filing_source_file", "filing_adsh", "company_names"
    )
