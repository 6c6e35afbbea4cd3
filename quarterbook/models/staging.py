"""Staging layer: light cleaning between the raw tables and the fact tables."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.schemas import QUARTER
from quarterbook.sources.tables import register_tables
from quarterbook.storage.warehouse import Warehouse

# View name -> (raw table, columns). A null value defaults to -1 and a null footnote to 'nan'.
STAGING_VIEWS = {
    "stg_num": (
        "raw_num",
        (
            "adsh",
            "tag",
            "version",
            "ddate",
            "qtrs",
            "uom",
            "segments",
            "coreg",
            "coalesce(value, -1) AS value",
            "coalesce(footnote, 'nan') AS footnote",
            QUARTER,
        ),
    ),
    "stg_pre": (
        "raw_pre",
        ("adsh", "report", "line", "stmt", "tag", "version", "plabel", QUARTER),
    ),
}


def stage_values(num: DataFrame) -> DataFrame:
    """Select the staging columns, filling null values and footnotes with their defaults."""
    return num.selectExpr(*STAGING_VIEWS["stg_num"][1])


def define_staging_view(
    warehouse: Warehouse, name: str, raw_warehouse: Warehouse | None = None
) -> DataFrame:
    """Define `stg_num` or `stg_pre` over its raw table in `raw_warehouse`, which defaults to `warehouse`."""
    source, columns = STAGING_VIEWS[name]
    return warehouse.define_view(
        name,
        f"SELECT {', '.join(columns)} FROM {(raw_warehouse or warehouse).qualified(source)}",
    )


def stg_num(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view of reported values, with defaults applied."""
    return define_staging_view(
        register_tables(Warehouse.scratch(spark, "staging"), data_dir, "raw_num"),
        "stg_num",
    )


def stg_pre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view of statement lines, with only the columns that the models use."""
    return define_staging_view(
        register_tables(Warehouse.scratch(spark, "staging"), data_dir, "raw_pre"),
        "stg_pre",
    )
