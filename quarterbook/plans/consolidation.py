"""Union quarterly datasets with differing schemas into a single dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quarterbook.functions.text import quoted
from quarterbook.schemas import QUARTER, RAW_TABLES, TABLE_SCHEMAS
from quarterbook.storage import files


def union_data_sets(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Union the Parquet datasets in `folder`, one per subfolder, by column name.

    Columns in the declared schema come first and are null where a quarter lacks them. Extra columns found
    only in the files follow. The quarter can come from the files or from `source_file=` partition directories.
    """
    declared_schema = TABLE_SCHEMAS[RAW_TABLES[kind]]
    dataset_paths = files.glob_paths(spark, folder, "[^_.]*")
    if not dataset_paths:
        return spark.createDataFrame([], declared_schema)
    options = (
        {"basePath": folder}
        if files.base_name(dataset_paths[0]).startswith(f"{QUARTER}=")
        else {}
    )
    df = spark.read.options(mergeSchema=True, **options).parquet(
        *map(files.escape_glob, dataset_paths)
    )
    declared_columns = [
        (col(field.name) if field.name in df.columns else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in declared_schema
    ]
    return df.select(
        *declared_columns,
        *(quoted(name) for name in df.columns if name not in declared_schema.names),
    )


def consolidate(
    spark: SparkSession, folder: str, kind: str, output_path: str
) -> DataFrame:
    """Write the union of the datasets of one kind (num, pre, sub or tag) to a new `output_path`, leaving the inputs intact."""
    df = union_data_sets(spark, folder, kind)
    df.write.parquet(output_path, compression="snappy")
    return spark.read.schema(df.schema).parquet(output_path)
