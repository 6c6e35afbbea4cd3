"""Persistent history of the files ingested by an incremental load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from quarterbook.storage.warehouse import BATCH_ID_COLUMN, Warehouse


class LoadHistory:
    """A table with one row per processed file, to which each run appends one batch.

    Each batch is a single directory, so it is committed atomically. A run records its batch after writing
    its data, and any files that an interrupted run did not record are treated as not loaded.
    """

    def __init__(self, warehouse: Warehouse, name: str, columns: str) -> None:
        self._warehouse, self._name = warehouse, name
        warehouse.create(
            name,
            StructType.fromDDL(f"{columns}, run_no int, {BATCH_ID_COLUMN} bigint"),
            [BATCH_ID_COLUMN],
        )

    def entries(self) -> DataFrame:
        """Return all recorded files, each with the `run_no` of the run that first processed it."""
        return self._warehouse.table(self._name)

    def next_batch(self) -> int:
        """Return the batch ID for the next run, starting at 1."""
        return max(self._warehouse.batches(self._name), default=0) + 1

    def record(self, entries_df: DataFrame, run_no: int | None = None) -> None:
        """Commit a run by appending its entries. `run_no` defaults to the batch ID."""
        batch_id = self.next_batch()
        batch_df = entries_df.withColumn(
            "run_no", lit(batch_id if run_no is None else run_no)
        )
        self._warehouse.append_batch(self._name, batch_df, batch_id)
