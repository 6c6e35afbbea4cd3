"""File streaming jobs: archive ingestion and delivery completion notices."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    sha2,
    size,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quarterbook.functions.text import matching_condition_names
from quarterbook.operators.sizing import union_by_name, ensure_parallelism
from quarterbook.plans.archive_loads import MEMBERS_TABLE, TEXT_TABLES, member_routes
from quarterbook.schemas import FILE_NAMES, FILE_KINDS, QUARTER, REQUIRED_FILES
from quarterbook.session import run_concurrently
from quarterbook.sources.archives import unpack_lines
from quarterbook.sources.delimited import parse_positional_rows
from quarterbook.storage.merged import MergedTable
from quarterbook.storage.warehouse import BATCH_ID_COLUMN, Warehouse
from quarterbook.streaming.feeds import ParquetStreamSource, await_queries, held, start

DIGESTS_TABLE = "archive_digests"
NOTICES_TABLE = "ready_notices"

_DELIVERY_KEY = [QUARTER, "delivery_id"]
_STATUS_SCHEMA = (
    "source_file string, delivery_id bigint, first_landed_at timestamp_ntz, completed_at timestamp_ntz, "
    "missing array<string>, line_count bigint"
)


def _deduplicate_archives(
    warehouse: Warehouse, archives: DataFrame, batch_id: int
) -> DataFrame:
    """Deduplicate archives within the batch and against earlier batches. Only digests are shuffled, never contents."""
    new_digests = archives.groupBy(QUARTER, sha2("content", 256).alias("digest")).agg(
        F.min("archive_id").alias("archive_id")
    )
    if batch_id > 0:
        new_digests = new_digests.join(
            warehouse.table(DIGESTS_TABLE).filter(col(BATCH_ID_COLUMN) < batch_id),
            [QUARTER, "digest"],
            "left_anti",
        )
    warehouse.append_batch(DIGESTS_TABLE, new_digests, batch_id, clustered=True)
    batch_digests = warehouse.view(DIGESTS_TABLE).filter(
        col(BATCH_ID_COLUMN) == batch_id
    )
    return archives.join(batch_digests.select("archive_id"), "archive_id", "left_semi")


def _ingest_batch(warehouse: Warehouse, archives: DataFrame, batch_id: int) -> None:
    new_archives = ensure_parallelism(
        _deduplicate_archives(warehouse, archives, batch_id), QUARTER, "archive_id"
    )
    append = partial(warehouse.append_batch, batch_id=batch_id, clustered=True)
    append(
        member_routes(), unpack_lines(new_archives, require_all=True), by=["file_name"]
    )
    lines = warehouse.view(MEMBERS_TABLE).filter(col(BATCH_ID_COLUMN) == batch_id)
    tables = {
        TEXT_TABLES[kind]: parse_positional_rows(lines, kind, "archive_id", "line_no")
        for kind in FILE_KINDS
    }
    run_concurrently(
        warehouse.spark,
        (partial(append, name, df, by=[QUARTER]) for name, df in tables.items()),
    )


def ingest_archives(
    warehouse: Warehouse, source: ParquetStreamSource, interval: str | None = None
) -> StreamingQuery:
    """Append incoming archives to the four string-typed tables, quarantining corrupt and incomplete archives.

    Pass a `DownloadStreamSource` to watch a directory of .zip files. Every archive's digest is stored in
    a table, so duplicates are dropped however late they arrive. The tables are partitioned by quarter and
    batch ID, so the stream needs a dedicated warehouse.
    """
    archives = source.read(warehouse.spark, "zip_archives").drop("landed_at")
    return start(
        archives,
        warehouse,
        "ingest_archives",
        partial(_ingest_batch, warehouse),
        interval,
    )


def ingested_counts(warehouse: Warehouse) -> DataFrame:
    """Count ingested rows and distinct source archives per quarter and table."""
    ingested_df = union_by_name(
        warehouse.table(name).select(
            QUARTER, lit(kind).alias("table_name"), "archive_id"
        )
        for kind, name in TEXT_TABLES.items()
    )
    return ingested_df.groupBy(QUARTER, "table_name").agg(
        count_distinct("archive_id").alias("archive_count"),
        count("*").alias("row_count"),
    )


def delivery_status_table(warehouse: Warehouse) -> MergedTable:
    """Return the table that tracks file arrivals for each delivery, partitioned by quarter."""
    return MergedTable(
        warehouse,
        "delivery_status",
        StructType.fromDDL(_STATUS_SCHEMA),
        _DELIVERY_KEY,
        col(QUARTER),
    )


def _append_ready_notices(
    warehouse: Warehouse, status_updates: DataFrame, batch_id: int
) -> None:
    notices = status_updates.filter(col("completed_at").isNotNull()).select(
        *_DELIVERY_KEY, "completed_at"
    )
    if batch_id > 0:
        notices = notices.join(
            warehouse.table(NOTICES_TABLE).filter(col(BATCH_ID_COLUMN) < batch_id),
            _DELIVERY_KEY,
            "left_anti",
        )
    warehouse.append_batch(NOTICES_TABLE, notices, batch_id)


def watch_deliveries(
    warehouse: Warehouse, source: ParquetStreamSource, interval: str | None = None
) -> StreamingQuery:
    """Upsert each delivery's status and write a single ready notice once all four of its files have arrived."""
    lines = source.read(warehouse.spark, "tsv_lines").filter(
        col("file_name").isin(*REQUIRED_FILES)
    )
    arrivals = lines.groupBy(*_DELIVERY_KEY).agg(
        *(
            F.min(when(col("file_name") == FILE_NAMES[kind], col("landed_at"))).alias(
                kind
            )
            for kind in FILE_KINDS
        ),
        count("*").alias("line_count"),
    )
    missing_files = matching_condition_names(
        {FILE_NAMES[kind]: col(kind).isNull() for kind in FILE_KINDS}
    )
    status = arrivals.select(
        *_DELIVERY_KEY,
        least(*FILE_KINDS).alias("first_landed_at"),
        when(size(missing_files) == 0, greatest(*FILE_KINDS)).alias("completed_at"),
        missing_files.alias("missing"),
        "line_count",
    )
    table = delivery_status_table(warehouse)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held(batch_df) as status_updates:
            table.upsert(status_updates)
            _append_ready_notices(warehouse, status_updates, batch_id)

    return start(status, warehouse, "watch_deliveries", write_batch, interval, "update")


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archives as a stream, skipping duplicates, and return the archive and row counts."""
    warehouse = Warehouse.scratch(spark, "archive_stream")
    await_queries(
        ingest_archives(
            warehouse, ParquetStreamSource.of_table(spark, data_dir, "zip_archives")
        )
    )
    return ingested_counts(warehouse)


def stream_delivery_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed lines as a stream and return each delivery's final status."""
    warehouse = Warehouse.scratch(spark, "delivery_stream")
    await_queries(
        watch_deliveries(
            warehouse, ParquetStreamSource.of_table(spark, data_dir, "tsv_lines")
        )
    )
    return delivery_status_table(warehouse).read()
