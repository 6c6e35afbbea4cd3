"""DataFrame size estimates and size-aware helpers for partitioning, materializing and writing."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from quarterbook.schemas import QUARTER
from quarterbook.session import scratch_folder, get_shuffle_partitions
from quarterbook.storage import files

# Salt each output partition across at least this many write tasks, provided that many input tasks hold its rows.
WRITE_SALT_BUCKETS = 4

# Once a task has files open in this many output partitions, it falls back to sorting its remaining rows.
DEFAULT_MAX_OPEN_FILES = 16
MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_materialized_paths: ContextVar[list[str]] = ContextVar("stored_steps")


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def _estimated_bytes(plan) -> int:
    # The estimate that explain("cost") prints. PySpark has no public API for it.
    return int(str(plan.stats().sizeInBytes()))


def largest_input_bytes(df: DataFrame) -> int:
    """Return the stored size in bytes of the largest source table of `df`."""
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(_estimated_bytes(inputs.apply(index)) for index in range(inputs.size()))


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether every source table of `df` is within the broadcast threshold, and so fits in one task."""
    return largest_input_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame, num_splits: int = 1) -> bool:
    """Return whether the estimated size of `df`, divided by `num_splits`, is within the broadcast threshold."""
    estimate = _estimated_bytes(df._jdf.queryExecution().optimizedPlan())
    return estimate <= num_splits * _get_sql_conf(df).autoBroadcastJoinThreshold()


def hint_hash_join_if_small(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a side without hot keys if its partitions are well within the broadcast threshold.

    This avoids sorting both sides. Larger inputs fall back to a sort-merge join, which can spill to disk.
    """
    return (
        df.hint("shuffle_hash")
        if fits_broadcast(df, get_shuffle_partitions(df.sparkSession) // 3 + 1)
        else df
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a new directory in the shared scratch location and read it back.

    This truncates the lineage, survives executor loss, and gives downstream joins accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "step")
    df.write.parquet(path)
    _materialized_paths.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_by(df: DataFrame, column: str) -> DataFrame:
    """Materialize `df` partitioned by a low-cardinality `column` to enable partition pruning."""
    spark = df.sparkSession
    path = scratch_folder(spark, "step")
    folder_writer(df, column).parquet(path)
    _materialized_paths.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize a result that will be read several times, unless recomputing it is cheaper."""
    return df if has_small_inputs(df) else materialize(df)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that `materialize` created inside the block.

    Write or collect the results within the block, since they may still read from those directories.
    """
    created_paths: list[str] = []
    context_token = _materialized_paths.set(created_paths)
    try:
        yield
    finally:
        _materialized_paths.reset(context_token)
        for path in created_paths:
            filesystem, hadoop_path = files.get_filesystem_and_path(spark, path)
            filesystem.delete(hadoop_path, True)


def ensure_parallelism(df: DataFrame, *order: str) -> DataFrame:
    """Repartition `df` across all cores if it has too few input splits to use them.

    Intended for compressed or markup content, where even a small input is expensive to process. Range
    partitioning by `order` keeps each quarter in few tasks, and so in few output files.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    too_few_splits = (
        largest_input_bytes(df) < cores * _get_sql_conf(df).filesMaxPartitionBytes()
    )
    return df.repartitionByRange(cores, *order) if too_few_splits else df


def grouped_for_writing(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Cluster rows by output partition to avoid every task writing a small file to every partition.

    Adaptive execution coalesces small partitions into one task and splits large ones across several.
    """
    salted_df = df.withColumn("_lane", spark_partition_id() % WRITE_SALT_BUCKETS)
    return salted_df.hint("rebalance", *partition_columns, "_lane").drop("_lane")


def _get_max_open_files(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_OPEN_FILES_SETTING, str(DEFAULT_MAX_OPEN_FILES)))


def folder_writer(df: DataFrame, *partition_columns: str) -> DataFrameWriter:
    """Return a writer partitioned by `partition_columns` that uses concurrent output writers to avoid a sort.

    By default each task first sorts all its rows by partition, decompressed to many times their stored size.
    The setting that prevents this persists in the session, and a user-configured value is never overridden.
    """
    conf = df.sparkSession.conf
    if conf.get(MAX_OPEN_FILES_SETTING, None) is None:
        conf.set(MAX_OPEN_FILES_SETTING, DEFAULT_MAX_OPEN_FILES)
    return df.write.partitionBy(*partition_columns)


def split_into_quarter_batches(
    df: DataFrame, quarters: Iterable[str]
) -> list[DataFrame]:
    """Split `df` into batches with few enough `quarters` that no `folder_writer` task has to sort.

    Every row is in exactly one batch. Each batch recomputes `df`, so pass a scan or a materialized result.
    """
    batch_size = _get_max_open_files(df.sparkSession) - 1
    batches = []
    bounds = sorted(quarters)[batch_size::batch_size] if batch_size > 0 else []
    for bound in bounds:
        batches.append(df.filter(col(QUARTER) < bound))
        df = df.filter((col(QUARTER) >= bound) | col(QUARTER).isNull())
    return [*batches, df]


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
