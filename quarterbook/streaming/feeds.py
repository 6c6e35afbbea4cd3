"""File stream sources and shared helpers for running streaming queries.

The jobs produce the same final tables regardless of file order or batching. Checkpoints are stored in
the warehouse, so a restarted job resumes where it stopped, and micro-batch writes are idempotent.
Late data must always be included, so no job sets a watermark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from quarterbook.operators.sizing import temporary_steps
from quarterbook.schemas import TABLE_SCHEMAS
from quarterbook.sources.folders import read_whole_files
from quarterbook.sources.tables import table_path
from quarterbook.storage import files
from quarterbook.storage.warehouse import Warehouse

# Caps the input size of a micro-batch, which also bounds the load a single hot key can put on a task.
BYTES_PER_BATCH = 64 * 1024**3


@dataclass(frozen=True)
class ParquetStreamSource:
    """A streaming source backed by a directory of incoming Parquet files or a single Parquet file."""

    path: str
    files_per_batch: int | None = None

    @classmethod
    def of_table(
        cls, spark: SparkSession, data_dir: str, table_name: str
    ) -> ParquetStreamSource:
        """Create a streaming source for a table in `data_dir`."""
        return cls(table_path(spark, data_dir, table_name))

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Return a streaming DataFrame with the declared schema of `table_name`."""
        path = files.qualify_path(spark, self.path)
        if files.is_file(spark, path):
            # Spark requires a plain path to be a directory, so use a glob pattern to match a single file.
            parent, file_name = files.escape_glob(path).rsplit("/", 1)
            path = f"{parent}/{{{file_name}}}"
        return self._reader(spark).schema(TABLE_SCHEMAS[table_name]).parquet(path)

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        if self.files_per_batch:
            return spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)
        return spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)


class DownloadStreamSource(ParquetStreamSource):
    """A streaming source for raw downloads, such as 2023q4.zip, that are moved into a landing directory once complete."""

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Return a streaming DataFrame with one row per file and the schema of `table_name`."""
        return read_whole_files(self._reader(spark), self.path, table_name)


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a query. It runs indefinitely given an `interval` such as '1 minute', otherwise until caught up."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps(warehouse.spark):
            write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", warehouse.folder("streams", checkpoint_name)
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.foreachBatch(run_batch).trigger(**trigger).start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


@contextmanager
def held(batch_df: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse. Partitions lost with an executor are recomputed from the files and state store."""
    try:
        yield batch_df.persist()
    finally:
        batch_df.unpersist()
