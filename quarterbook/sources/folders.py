"""Read downloaded or exported files into the landing table schemas.

A file's quarter is the last one that appears in its path: 2023q4.zip, 2023_Q4.zip and 2023/q4/num.txt
all map to 2023Q4. IDs are hashes of the path, so they are stable across reads of the same folder.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    convert_timezone,
    count,
    current_timezone,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from quarterbook.operators.sizing import materialize, materialize_if_needed
from quarterbook.operators.skew import skew_join
from quarterbook.schemas import QUARTER, TABLE_SCHEMAS
from quarterbook.storage import files

FILE_PATTERNS = {
    "zip_archives": "*.zip",
    "json_chunks": "*.gz",
    "json_documents": "*.json",
}

_LAST_QUARTER_IN_PATH = r"^.*([0-9]{4})[/_]?[Qq]([1-4]).*$"


def _extract_quarter(path: Column) -> Column:
    quarter = when(
        path.rlike(_LAST_QUARTER_IN_PATH),
        regexp_replace(path, _LAST_QUARTER_IN_PATH, "$1Q$2"),
    )
    return coalesce(
        quarter, raise_error(concat(lit("No year and quarter in the path "), path))
    )


def _file_metadata_columns(path: Column, modified_at: Column) -> dict[str, Column]:
    modified_at_utc = convert_timezone(
        current_timezone(), lit("UTC"), modified_at.cast("timestamp_ntz")
    )
    return {
        QUARTER: _extract_quarter(path),
        "file_name": substring_index(path, "/", -1),
        "landed_at": modified_at_utc,
    }


def read_whole_files(
    reader: DataFrameReader | DataStreamReader, folder: str, table: str
) -> DataFrame:
    """Read one row per file into the schema of a table in `FILE_PATTERNS`, in batch or streaming mode."""
    schema = TABLE_SCHEMAS[table]
    reader = reader.format("binaryFile").schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    files_df = reader.load(
        folder, pathGlobFilter=FILE_PATTERNS[table], recursiveFileLookup=True
    )
    columns = _file_metadata_columns(col("path"), col("modificationTime"))
    columns |= {
        schema.names[0]: xxhash64("path"),
        "content": col("content").cast(schema["content"].dataType),
    }
    return files_df.withColumns(columns).select(*schema.names)


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the .zip files under a folder as `zip_archives`."""
    return read_whole_files(spark.read, folder, "zip_archives")


def read_chunk_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the .gz files under a folder, each a gzipped JSON array, as `json_chunks`."""
    return read_whole_files(spark.read, folder, "json_chunks")


def read_document_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the .json files under a folder, each a single JSON object, as `json_documents`."""
    return read_whole_files(spark.read, folder, "json_documents")


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of the .txt files under a folder as `tsv_lines`, with one delivery per subfolder.

    Large files are split into blocks and read in parallel. Each task assigns sequential IDs to its lines,
    and the cumulative line counts of the blocks convert those IDs to line numbers within the file.
    """
    text_df = spark.read.text(
        folder, lineSep="\n", pathGlobFilter="*.txt", recursiveFileLookup=True
    )
    block_keys = ["path", "block_start"]
    lines_df = materialize(
        text_df.select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("block_start"),
            col("_metadata.file_modification_time").alias("modified"),
            monotonically_increasing_id().alias("serial"),
            regexp_replace(make_valid_utf8("value"), r"\r\z", "").alias("content"),
        )
    )
    blocks_df = lines_df.groupBy(*block_keys).agg(
        F.max("serial").alias("last_serial"), count("*").alias("length")
    )
    last_line_no = F.sum("length").over(
        Window.partitionBy("path").orderBy("block_start")
    )
    offsets_df = materialize_if_needed(
        blocks_df.select(
            *block_keys, (last_line_no - col("last_serial")).alias("offset")
        )
    )
    columns = _file_metadata_columns(col("path"), col("modified"))
    columns |= {
        "delivery_id": xxhash64(regexp_replace("path", "[^/]*$", "")),
        "line_no": col("serial") + col("offset"),
    }
    return (
        skew_join(lines_df, offsets_df, block_keys)
        .withColumns(columns)
        .select(*TABLE_SCHEMAS["tsv_lines"].names)
    )


FILE_READERS = {
    "zip_archives": read_archive_files,
    "tsv_lines": read_text_files,
    "json_chunks": read_chunk_files,
    "json_documents": read_document_files,
}


def ingest_files(spark: SparkSession, folder: str, table: str, path: str) -> None:
    """Append the files under `folder` to the input table at `path`, skipping those already ingested.

    Files are identified by path, so re-ingesting a folder adds only newly downloaded files.
    """
    df = FILE_READERS[table](spark, folder)
    schema = TABLE_SCHEMAS[table]
    if files.exists(spark, path):
        join_keys = [
            name for name in schema.names if name.endswith("_id") or name == "file_name"
        ]
        ingested_df = materialize(
            spark.read.schema(schema).parquet(path).select(*join_keys).distinct()
        )
        df = skew_join(df, ingested_df, join_keys, "left_anti").select(*schema.names)
    df.write.mode("append").parquet(path)
