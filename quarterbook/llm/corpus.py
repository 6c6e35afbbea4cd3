"""Corpus table schemas and readers, with helpers for batching, broadcasting and partitioning."""

import math
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    make_valid_utf8,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

FOLDS = 5

# About 8 MB of IDs, and a few times that as a hash table.
MAX_BROADCAST_IDS = 1_000_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read one table from a corpus directory using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir.rstrip('/')}/{table_name}.parquet"
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training for evaluation."""
    return crc32(col("doc_id").cast("string")) % FOLDS == 0


def valid_utf8_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `mapInArrow` to a DataFrame whose rows contain whole texts.

    The JVM and the Python worker hold several copies of each batch (64 MB by default), so this sets
    a 4 MB limit on the session unless one is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, 4 << 20)
    return df.mapInArrow(func, schema)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Count a materialized DataFrame of IDs and add a broadcast hint if it is small, to avoid shuffling the texts."""
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def repartition_files(files_df: DataFrame, bytes_per_task: int = 32 << 20) -> DataFrame:
    """Repartition a file listing (`path`, `length`) based on total size and default parallelism, up to the file count."""
    num_files, total_bytes = files_df.agg(
        count("*"), coalesce(F.sum("length"), lit(0))
    ).first()
    target_partitions = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / bytes_per_task),
    )
    return files_df.repartition(max(min(num_files, target_partitions), 1))
