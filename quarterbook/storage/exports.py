"""File exports for consumers outside Spark: CSV, JSON and gzipped JSON chunks."""

import re
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, to_json, unhex
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NullType,
    StructField,
    StructType,
    VariantType,
)

from quarterbook.operators.sizing import folder_writer
from quarterbook.schemas import QUARTER, TEXT
from quarterbook.session import unique_name
from quarterbook.storage import files

# Multiline CSV is not splittable, so each file is read by a single task.
ROWS_PER_CSV_FILE = 100_000

# Gzip is not splittable either, and one nested object is as large as many flat rows.
OBJECTS_PER_GZIP_FILE = 5_000

# Spark's default timestamp formats truncate to milliseconds.
_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Use RFC 4180 quoting and disable trimming so that arbitrary text round-trips.
_CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **_TIME_FORMATS,
}

_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)
_CANCEL_WAIT_SECONDS = 1


def rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to c0, c1, etc. to disambiguate duplicate column names."""
    return df.toDF(*(f"c{i}" for i in range(len(df.columns))))


def _encode_csv_column(field: StructField) -> Column:
    column = col(field.name)
    if isinstance(field.dataType, _NESTED_TYPES):
        return to_json(column, {"ignoreNullFields": "false", **_TIME_FORMATS})
    if isinstance(field.dataType, BinaryType):
        return F.hex(column)
    return column.cast(TEXT) if isinstance(field.dataType, NullType) else column


def _decode_csv_column(field: StructField) -> Column:
    column = col(field.name)
    data_type = field.dataType
    if isinstance(data_type, _NESTED_TYPES):
        # JSON supports only string keys, so maps with other key types remain JSON strings.
        return (
            column
            if re.search("map<(?!string)", data_type.simpleString())
            else from_json(column, data_type, _TIME_FORMATS)
        )
    return unhex(column) if isinstance(data_type, BinaryType) else column


def write_csv(df: DataFrame, path: str) -> None:
    """Atomically write `df` to a new directory of CSV files, each with a header.

    Duplicate column names are preserved. Nested columns are encoded as JSON and binary columns as hex.
    Each file holds at most `ROWS_PER_CSV_FILE` rows.
    """
    spark = df.sparkSession
    parent, name = files.qualify_path(spark, path).rsplit("/", 1)
    if files.exists(spark, path):
        raise FileExistsError(f"An export already lies at {path}")
    renamed_df = rename_columns_by_position(df)
    encoded_df = renamed_df.select(*map(_encode_csv_column, renamed_df.schema)).toDF(
        *df.columns
    )
    staging_path = f"{parent}/.{unique_name(name)}"
    try:
        encoded_df.write.options(
            **_CSV_FORMAT, quoteAll=True, maxRecordsPerFile=ROWS_PER_CSV_FILE
        ).csv(staging_path)
        files.publish(spark, staging_path, path)
    except BaseException:
        # Wait for cancelled tasks to exit; one that is just starting could recreate the staging directory.
        time.sleep(_CANCEL_WAIT_SECONDS)
        fs, hadoop_path = files.get_filesystem_and_path(spark, staging_path)
        fs.delete(hadoop_path, True)
        raise


def read_csv(spark: SparkSession, path: str, layout: StructType) -> DataFrame:
    """Read a `write_csv` export by column position. CSV conflates empty strings and nulls, so both read as null."""
    fields = [StructField(f"c{i}", field.dataType) for i, field in enumerate(layout)]
    encoded_types = (*_NESTED_TYPES, BinaryType, NullType)
    csv_fields = [
        (
            StructField(field.name, TEXT)
            if isinstance(field.dataType, encoded_types)
            else field
        )
        for field in fields
    ]
    encoded_df = (
        spark.read.options(**_CSV_FORMAT, multiLine=True)
        .schema(StructType(csv_fields))
        .csv(path)
    )
    return encoded_df.select(*map(_decode_csv_column, fields)).toDF(*layout.names)


def write_json_by_quarter(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write JSON Lines with explicit nulls, overwriting only the quarter partitions present in `df`.

    JSON repeats field names in every record, so set `compressed` to gzip large exports.
    """
    writer = (
        folder_writer(df, QUARTER)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    if compressed:
        writer = writer.options(
            compression="gzip", maxRecordsPerFile=OBJECTS_PER_GZIP_FILE
        )
    writer.json(path, ignoreNullFields=False)


def read_json(spark: SparkSession, path: str, layout: StructType) -> DataFrame:
    """Read an export written by `write_json_by_quarter`."""
    return spark.read.schema(layout).json(path, mode="FAILFAST").select(*layout.names)


def write_chunk_files(chunks_df: DataFrame, path: str) -> None:
    """Write each JSON array in the `text` column to a separate gzip file, partitioned by quarter."""
    writer = chunks_df.select(QUARTER, col("text")).write.mode("overwrite")
    writer.options(partitionOverwriteMode="dynamic", maxRecordsPerFile=1).partitionBy(
        QUARTER
    ).text(path, "gzip")
