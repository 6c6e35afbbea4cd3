"""A resumable load that checkpoints completed quarters and loads the remaining ones after an interruption."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit
from pyspark.sql.types import StructField, StructType

from quarterbook.periods import Period, list_quarters
from quarterbook.schemas import INT, QUARTER, TEXT
from quarterbook.sources.tables import read_table
from quarterbook.storage.warehouse import Warehouse

_PROGRESS_SCHEMA = StructType(
    [StructField(QUARTER, TEXT), StructField("completed_in_run", INT)]
)


class QuarterLoader:
    """Copies `source` into a table by quarter, checkpointing completed quarters in a progress table.

    A quarter is checkpointed only after its rows are written. Quarters without a checkpoint are overwritten,
    replacing any partial output from an earlier run; checkpointed quarters are never reloaded.
    """

    def __init__(self, warehouse: Warehouse, name: str, source: DataFrame) -> None:
        self.warehouse = warehouse
        self.name = name
        self.source = source
        self._progress_table = f"{name}_progress"
        warehouse.create(name, source.schema)
        warehouse.create(self._progress_table, _PROGRESS_SCHEMA)

    @cached_property
    def available(self) -> list[str]:
        """The quarters present in the source, oldest first."""
        return list_quarters(self.source)

    def progress(self) -> DataFrame:
        """Return one row per completed quarter, with the run that completed it."""
        return self.warehouse.table(self._progress_table)

    def next_run_no(self) -> int:
        """Return the highest checkpointed run number plus one, or 1 if there is none."""
        return (self.progress().agg(F.max("completed_in_run")).first()[0] or 0) + 1

    def pending(self) -> list[str]:
        """Return the quarters that have not been checkpointed, oldest first."""
        completed = self.warehouse.quarters(self._progress_table)
        return [quarter for quarter in self.available if quarter not in completed]

    def write(self, quarters: Sequence[str]) -> None:
        """Overwrite the given quarter partitions without checkpointing them."""
        rows = self.source.filter(col(QUARTER).isin(*quarters))
        self.warehouse.replace_partitions(
            self.name, rows, [QUARTER], clustered=True, quarters=quarters
        )

    def run(
        self,
        run_no: int,
        quarters_per_step: int | None = 1,
        before: Period | None = None,
    ) -> list[str]:
        """Load and return the pending quarters, optionally only those earlier than `before`.

        Progress is checkpointed after every step. Larger steps scan the source less often but lose more work
        on failure; `quarters_per_step=None` loads everything in a single step.
        """
        quarters = [
            quarter
            for quarter in self.pending()
            if before is None or quarter < before.label
        ]
        step_size = quarters_per_step or max(len(quarters), 1)
        for start in range(0, len(quarters), step_size):
            step_quarters = quarters[start : start + step_size]
            self.write(step_quarters)
            progress_rows = self.warehouse.spark.range(1, numPartitions=1).select(
                explode(lit(step_quarters)).alias(QUARTER),
                lit(run_no).alias("completed_in_run"),
            )
            self.warehouse.replace_partitions(
                self._progress_table, progress_rows, [QUARTER], clustered=True
            )
        return quarters


def resumable_period_load(
    spark: SparkSession, data_dir: str, failure_period: Period = Period(2023, 4)
) -> DataFrame:
    """Simulate a raw_num load failing in `failure_period`, resume it, and return per-quarter totals."""
    warehouse = Warehouse.scratch(spark, "resumable_load")
    loader = QuarterLoader(warehouse, "raw_num", read_table(spark, data_dir, "raw_num"))
    loader.run(1, quarters_per_step=None, before=failure_period)
    loader.write([failure_period.label])
    for run_no in (2, 3):
        loader.run(run_no, quarters_per_step=None)
    quarter_totals = (
        warehouse.table(loader.name)
        .groupBy(QUARTER)
        .agg(
            count("*").alias("row_count"),
            count_distinct("adsh").alias("filing_count"),
            F.sum("value").alias("value_sum"),
        )
    )
    return loader.progress().join(quarter_totals, QUARTER)
