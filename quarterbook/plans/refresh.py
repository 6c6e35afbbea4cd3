"""Incrementally refresh a populated warehouse with new and late-arriving archives.

A refresh stages the new rows, records their archives in the load history, and only then moves the files into
the tables and rebuilds the facts. A failure before the history is written leaves the tables unchanged. After
a later failure, the next refresh first completes the remaining steps, which are idempotent.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, year

from quarterbook.models.facts import FACT_TABLES, write_fact_tables, write_metrics_table
from quarterbook.models.staging import stage_values
from quarterbook.operators.sizing import materialize, materialize_by, ensure_parallelism
from quarterbook.periods import filter_by_quarters, list_quarters, distinct_quarters
from quarterbook.plans.warehouse_build import create_raw_tables, row_counts
from quarterbook.schemas import QUARTER, RAW_TABLES
from quarterbook.session import run_concurrently
from quarterbook.sources.archives import unpack_lines
from quarterbook.sources.delimited import filter_record_lines, parse_typed_rows
from quarterbook.sources.tables import read_raw_tables, read_table
from quarterbook.storage import files
from quarterbook.storage.history import LoadHistory
from quarterbook.storage.warehouse import BATCH_ID_COLUMN, Warehouse

HISTORY_TABLE = "archive_history"

_FINISHED = "_FINISHED"


def archive_history(warehouse: Warehouse) -> LoadHistory:
    """Return the archive load history, with each archive's added row count or rejection reason (`problem`)."""
    schema = f"archive_id bigint, {QUARTER} string, row_count bigint, problem string"
    return LoadHistory(warehouse, HISTORY_TABLE, schema)


def _staging_path(warehouse: Warehouse, batch_id: int, name: str) -> str:
    return warehouse.folder("refreshes", str(batch_id), name)


def stage_archives(
    warehouse: Warehouse, archives: DataFrame, run_no: int | None = None
) -> None:
    """Stage typed rows from new, complete archives and record all new archives in the load history."""
    history = archive_history(warehouse)
    new_ids = materialize(
        archives.select("archive_id", QUARTER).join(
            history.entries(), "archive_id", "left_anti"
        )
    )
    if new_ids.isEmpty():
        return
    new_archives = ensure_parallelism(
        archives.join(new_ids, "archive_id", "left_semi"), QUARTER, "archive_id"
    )
    lines = materialize_by(unpack_lines(new_archives, require_all=True), "file_name")
    batch_id = history.next_batch()

    def stage_table(kind: str) -> None:
        typed_rows = parse_typed_rows(
            lines.withColumnRenamed("archive_id", "delivery_id"), kind
        ).drop("delivery_id", "line_no")
        writer = typed_rows.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            _staging_path(warehouse, batch_id, RAW_TABLES[kind]), "overwrite", QUARTER
        )

    run_concurrently(
        warehouse.spark, (partial(stage_table, kind) for kind in RAW_TABLES)
    )
    counts = (
        filter_record_lines(lines)
        .groupBy("archive_id")
        .agg(count("*").alias("row_count"))
    )
    errors = lines.filter("problem IS NOT NULL").select("archive_id", "problem")
    entries = new_ids.join(counts, "archive_id", "left").join(
        errors, "archive_id", "left"
    )
    history.record(entries.fillna({"row_count": 0}), run_no)


def rebuild_facts(warehouse: Warehouse, quarters: Sequence[str]) -> None:
    """Rebuild the given quarters of the three fact tables and the metrics table from the current raw tables."""
    num, pre = (
        filter_by_quarters(warehouse.table(name), quarters)
        for name in ("raw_num", "raw_pre")
    )
    facts = write_fact_tables(warehouse, stage_values(num), pre, scope=quarters)
    write_metrics_table(
        warehouse,
        filter_by_quarters(facts[FACT_TABLES["BS"]], quarters),
        scope=quarters,
    )


def finish_refresh(warehouse: Warehouse) -> None:
    """Move the last recorded batch from staging into the tables and rebuild its facts. No-op if already finished."""
    history = archive_history(warehouse)
    batch_id = history.next_batch() - 1
    if not batch_id or files.exists(
        warehouse.spark, _staging_path(warehouse, batch_id, _FINISHED)
    ):
        return
    for name in RAW_TABLES.values():
        warehouse.move_in(name, _staging_path(warehouse, batch_id, name))
    if quarters := list_quarters(
        history.entries().filter(
            (col(BATCH_ID_COLUMN) == batch_id) & (col("row_count") > 0)
        )
    ):
        rebuild_facts(warehouse, quarters)
    files.write_text(warehouse.spark, _staging_path(warehouse, batch_id, _FINISHED), "")


def refresh_warehouse(
    warehouse: Warehouse, archives: DataFrame, run_no: int | None = None
) -> DataFrame:
    """Load unprocessed archives, rebuild the facts for the affected quarters, and return the load history.

    Existing rows and the files of other quarters are preserved. Do not pass archives that were ingested by
    another loader: they are not in the load history, so their rows would be duplicated.
    """
    create_raw_tables(warehouse)
    finish_refresh(warehouse)
    stage_archives(warehouse, archives, run_no)
    finish_refresh(warehouse)
    return archive_history(warehouse).entries()


def _count_stored_rows(warehouse: Warehouse) -> DataFrame:
    return row_counts(
        {
            name: warehouse.table(name)
            for name in (*RAW_TABLES.values(), *FACT_TABLES.values())
        }
    )


def warehouse_refresh(
    spark: SparkSession, data_dir: str, cutoff_year: int = 2025
) -> DataFrame:
    """Populate a warehouse, load archives landed before `cutoff_year` and then the rest, and return row counts."""
    warehouse = Warehouse.scratch(spark, "refreshed")
    raw = read_raw_tables(spark, data_dir)
    quarters = list_quarters(distinct_quarters(*raw.values()).dropna())
    write_table = partial(
        warehouse.replace_quarters, scope=None, clustered=True, quarters=quarters
    )
    run_concurrently(
        spark, (partial(write_table, name, df) for name, df in raw.items())
    )
    rebuild_facts(warehouse, warehouse.quarters("raw_num"))
    initial_counts = materialize(
        _count_stored_rows(warehouse).withColumnRenamed("row_count", "before")
    )

    archives = read_table(spark, data_dir, "zip_archives")
    refresh_warehouse(
        warehouse, archives.filter(year("landed_at") < cutoff_year), run_no=1
    )
    history = refresh_warehouse(warehouse, archives, run_no=2)
    last_runs = (
        history.filter("row_count > 0")
        .groupBy(QUARTER)
        .agg(F.max("run_no").alias("last_run"))
    )
    comparison = (
        _count_stored_rows(warehouse)
        .join(initial_counts, [QUARTER, "table_name"], "left")
        .join(last_runs, QUARTER, "left")
    )
    added_rows = (col("row_count") - col("before")).alias("added_rows")
    return comparison.fillna(0).select(
        QUARTER, "table_name", "row_count", added_rows, "last_run"
    )
