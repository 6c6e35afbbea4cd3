"""Incrementally load landed JSON chunks and documents into a persistent warehouse, ingesting each file once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    col,
    count,
    count_distinct,
    lit,
    sha2,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
    year,
)

from quarterbook.functions.variants import string_field
from quarterbook.models.json_tables import (
    DOCUMENTS_TABLE,
    RECORDS_TABLE,
    UNREADABLE_CHUNKS_TABLE,
    UNREADABLE_DOCUMENTS_TABLE,
    define_section_views,
    parse_result_routes,
)
from quarterbook.operators.sizing import materialize, union_by_name, ensure_parallelism
from quarterbook.periods import Period, filter_by_period
from quarterbook.schemas import QUARTER
from quarterbook.session import run_concurrently
from quarterbook.sources.json_payloads import chunk_records, parsed_documents
from quarterbook.sources.tables import read_tables
from quarterbook.storage.history import LoadHistory
from quarterbook.storage.warehouse import BATCH_ID_COLUMN, Warehouse

HISTORY_TABLE = "json_load_history"

# File kind -> (parser, target table, error table for unreadable files).
_KINDS = {
    "chunk": (chunk_records, RECORDS_TABLE, UNREADABLE_CHUNKS_TABLE),
    "document": (
        partial(parsed_documents, any_value=True),
        DOCUMENTS_TABLE,
        UNREADABLE_DOCUMENTS_TABLE,
    ),
}

_FILE_KEY = ["kind", "file_id"]


def json_history(warehouse: Warehouse) -> LoadHistory:
    """Return the JSON load history. Each file's `status` is 'loaded', 'unreadable' or 'repeated'."""
    schema = (
        f"kind string, file_id bigint, {QUARTER} string, digest string, status string"
    )
    return LoadHistory(warehouse, HISTORY_TABLE, schema)


def _find_new_files(
    landed: DataFrame, kind: str, processed_files: DataFrame
) -> DataFrame:
    """Return the unprocessed files, with a hash of their content and metadata for deduplication."""
    new_ids = materialize(
        landed.select("file_id").join(
            processed_files.filter(col("kind") == kind), "file_id", "left_anti"
        )
    )
    metadata_columns = landed.drop("file_id", "landed_at", "content").columns
    digest = sha2(
        to_json(array(lit(kind), *metadata_columns, sha2("content", 256))), 256
    ).alias("digest")
    new_files = landed.join(new_ids, "file_id", "semi")
    return new_files.select(
        lit(kind).alias("kind"), "file_id", QUARTER, "landed_at", digest
    )


def _load_kind(
    warehouse: Warehouse,
    landed: DataFrame,
    kind: str,
    files_to_load: DataFrame,
    batch_id: int,
) -> DataFrame:
    """Parse and append the landed files in `files_to_load` as one batch; return those that failed to parse."""
    parse, target_table, error_table = _KINDS[kind]
    selected_files = landed.join(
        files_to_load.filter(col("kind") == kind), "file_id", "semi"
    ).drop("landed_at")
    parsed = parse(ensure_parallelism(selected_files, QUARTER, "file_id"))
    routes = parse_result_routes(parsed, ["file_id"], target_table, error_table)
    warehouse.discard_batch(routes.tables, batch_id, by=[QUARTER])
    warehouse.append_batch(routes, parsed, batch_id, by=[QUARTER], clustered=True)
    failed_files = warehouse.table(error_table).filter(col(BATCH_ID_COLUMN) == batch_id)
    return failed_files.select(lit(kind).alias("kind"), "file_id", "problem")


def load_landed_json(
    warehouse: Warehouse,
    chunks: DataFrame,
    documents: DataFrame,
    period: Period | None = None,
    run_no: int | None = None,
) -> None:
    """Load unprocessed files for one or all quarters and define the statement views.

    A chunk produces one row per array element; a document produces one row. Identical files are deduplicated,
    keeping the earliest arrival. Each run writes its own batch partitions under each quarter and updates the
    load history last; if it fails before that, the next run discards its rows. The tables are partitioned by
    batch, so this load requires a dedicated warehouse.
    """
    history = json_history(warehouse)
    processed_files = history.entries()
    batch_id = history.next_batch()
    landed = {
        "chunk": filter_by_period(chunks, period).withColumnRenamed(
            "chunk_id", "file_id"
        ),
        "document": filter_by_period(documents, period).withColumnRenamed(
            "document_id", "file_id"
        ),
    }
    new_files = materialize(
        union_by_name(
            _find_new_files(df, kind, processed_files) for kind, df in landed.items()
        )
    )
    earliest_file_id = F.min(struct("landed_at", "file_id"))["file_id"].alias("file_id")
    files_to_load = materialize(
        new_files.groupBy("kind", "digest")
        .agg(earliest_file_id)
        .join(processed_files, "digest", "left_anti")
        .select(*_FILE_KEY)
    )

    load_tasks = (
        partial(_load_kind, warehouse, df, kind, files_to_load, batch_id)
        for kind, df in landed.items()
    )
    statuses = files_to_load.join(
        union_by_name(run_concurrently(warehouse.spark, load_tasks)), _FILE_KEY, "left"
    ).select(
        *_FILE_KEY,
        when(col("problem").isNull(), "loaded").otherwise("unreadable").alias("status"),
    )
    history.record(
        new_files.drop("landed_at")
        .join(statuses, _FILE_KEY, "left")
        .fillna({"status": "repeated"}),
        run_no,
    )
    define_section_views(warehouse)


def summarize_loaded_files(warehouse: Warehouse) -> DataFrame:
    """Return the loaded row count and distinct filing count for each file in the load history."""
    chunk_counts = (
        warehouse.table(RECORDS_TABLE)
        .groupBy(lit("chunk").alias("kind"), "file_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct(string_field("data", "adsh")).alias("filing_count"),
        )
    )
    filing_ids = transform(
        try_variant_get("data", "$.sub", "array<variant>"),
        lambda row: string_field(row, "adsh"),
    )
    document_counts = (
        warehouse.table(DOCUMENTS_TABLE)
        .groupBy(lit("document").alias("kind"), "file_id")
        .agg(
            count("*").alias("row_count"),
            F.sum(array_size(array_distinct(array_compact(filing_ids)))).alias(
                "filing_count"
            ),
        )
    )
    processed_files = (
        json_history(warehouse)
        .entries()
        .select(*_FILE_KEY, QUARTER, col("run_no").alias("first_run"), "status")
    )
    return processed_files.join(
        chunk_counts.union(document_counts), _FILE_KEY, "left"
    ).fillna({"row_count": 0, "filing_count": 0})


def json_warehouse_load(
    spark: SparkSession, data_dir: str, cutoff_year: int = 2024
) -> DataFrame:
    """Load the JSON files landed before `cutoff_year`, rerun on all files, and return a per-file summary."""
    warehouse = Warehouse.scratch(spark, "json_warehouse")
    landed = read_tables(spark, data_dir, "json_chunks", "json_documents")
    load_landed_json(
        warehouse,
        *(df.filter(year("landed_at") < cutoff_year) for df in landed),
        run_no=1,
    )
    load_landed_json(warehouse, *landed, run_no=2)
    return summarize_loaded_files(warehouse)
