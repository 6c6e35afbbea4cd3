"""Read input tables from a data directory.

A data directory contains one Parquet file or directory per table, named NAME.parquet. A warehouse
directory can also be used, so any job can read the tables written by a load.
"""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.periods import Period, filter_by_period
from quarterbook.schemas import RAW_TABLES, TABLE_SCHEMAS
from quarterbook.storage import files
from quarterbook.storage.warehouse import Warehouse, table_folder


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path for reading or writing a table in a data directory."""
    warehouse_path = table_folder(data_dir, name)
    return (
        warehouse_path
        if files.exists(spark, warehouse_path)
        else f"{data_dir.rstrip('/')}/{name}.parquet"
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, period: Period | None = None
) -> DataFrame:
    """Read a table with its declared schema. The `period` filter is pushed down to the scan."""
    return filter_by_period(
        spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            table_path(spark, data_dir, name)
        ),
        period,
    )


def read_tables(
    spark: SparkSession, data_dir: str, *names: str, period: Period | None = None
) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [read_table(spark, data_dir, name, period) for name in names]


def read_tables_or_empty(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Like `read_tables`, but return empty DataFrames for missing tables. At least one table must exist."""
    names_to_read = [
        name for name in names if files.exists(spark, table_path(spark, data_dir, name))
    ] or names
    return [
        (
            read_table(spark, data_dir, name)
            if name in names_to_read
            else spark.read.schema(TABLE_SCHEMAS[name]).parquet()
        )
        for name in names
    ]


def read_raw_tables(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> dict[str, DataFrame]:
    """Read the four typed raw tables, keyed by table name."""
    return {
        name: read_table(spark, data_dir, name, period) for name in RAW_TABLES.values()
    }


def register_tables(warehouse: Warehouse, data_dir: str, *names: str) -> Warehouse:
    """Register tables from a data directory in the warehouse so SQL queries and views can reference them."""
    for name in names:
        warehouse.attach(
            name, TABLE_SCHEMAS[name], table_path(warehouse.spark, data_dir, name)
        )
    return warehouse
