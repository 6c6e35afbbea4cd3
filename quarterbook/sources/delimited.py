"""Parsers for TSV files stored as one row per line: delivery_id, source_file, file_name, line_no, content.

Each file is keyed by delivery_id and file_name, and line 1 is its header. The files use no quoting, so
lines are split on every tab. Spark's CSV reader is not used because it applies one schema to all files,
and headers vary between files. Parsing never fails on a malformed line or field.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    expr,
    get,
    lit,
    map_from_arrays,
    nullif,
    split,
    to_json,
    transform,
)

from quarterbook.functions.numbers import safe_cast_sql
from quarterbook.functions.text import literal, quoted
from quarterbook.operators.sizing import materialize_if_needed
from quarterbook.operators.skew import skew_join
from quarterbook.schemas import FILE_NAMES, FILE_SCHEMAS, QUARTER, REQUIRED_FILES, TEXT
from quarterbook.sources.tables import read_table

FILE_KEY = ["delivery_id", "file_name"]


def _split_fields(content: Column | str = "content") -> Column:
    return split(content, "\t", -1)


def parse_headers(
    lines: DataFrame, file_names: Sequence[str] = REQUIRED_FILES
) -> DataFrame:
    """Return one row per file that has a header line, with its column names in `names`."""
    header_lines = lines.filter(
        (col("line_no") == 1) & col("file_name").isin(*file_names)
    )
    return header_lines.select(*FILE_KEY, QUARTER, _split_fields().alias("names"))


def filter_record_lines(
    lines: DataFrame, file_names: Sequence[str] = REQUIRED_FILES
) -> DataFrame:
    """Return the record lines, excluding headers and empty lines."""
    return lines.filter(
        (col("line_no") > 1)
        & (col("content") != "")
        & col("file_name").isin(*file_names)
    )


def build_header_metadata(
    lines: DataFrame, *header_exprs: Column, file_names: Sequence[str] = REQUIRED_FILES
) -> DataFrame:
    """Evaluate `header_exprs` on each header's `names`, returning one row per file to join to its records.

    The result is materialized if the input is large, so its actual size determines whether it is broadcast.
    Broadcasting it avoids shuffling the records.
    """
    return materialize_if_needed(
        parse_headers(lines, file_names).select(*FILE_KEY, *header_exprs)
    )


def split_records(
    lines: DataFrame, *header_exprs: Column, file_names: Sequence[str] = REQUIRED_FILES
) -> DataFrame:
    """Split each record line into `fields` and join the columns from `build_header_metadata`."""
    records = filter_record_lines(lines, file_names).select(
        *FILE_KEY, QUARTER, "line_no", "content"
    )
    header_metadata = build_header_metadata(lines, *header_exprs, file_names=file_names)
    return skew_join(records, header_metadata, FILE_KEY).withColumn(
        "fields", _split_fields()
    )


def parse_typed_rows(lines: DataFrame, kind: str) -> DataFrame:
    """Parse records of one file kind, mapping fields to its schema by header name and casting to the declared types.

    Duplicate header names resolve to the first occurrence. A column is null if it is missing from the header, the
    line is too short, or the field is empty or not a valid number of the declared type. Extra fields are dropped.
    """
    schema = FILE_SCHEMAS[kind]
    field_indices_sql = ", ".join(
        f"int(array_position(names, {literal(name)})) - 1" for name in schema.names
    )
    records = split_records(
        lines,
        expr(f"array({field_indices_sql})").alias("places"),
        file_names=[FILE_NAMES[kind]],
    )
    field_exprs = [
        f"nullif(get(fields, places[{index}]), '') AS {quoted(name)}"
        for index, name in enumerate(schema.names)
    ]
    return cast_to_declared_types(
        records.selectExpr("delivery_id", "line_no", *field_exprs, QUARTER), kind
    )


def parse_positional_rows(
    lines: DataFrame, kind: str, *passthrough_columns: str
) -> DataFrame:
    """Parse records of one file kind as strings, mapping fields to its schema by position and ignoring the header.

    Short lines are padded with nulls, long lines are truncated, and empty fields become null. The
    `passthrough_columns` from `lines` come first in the output.
    """
    records = filter_record_lines(lines, [FILE_NAMES[kind]]).withColumn(
        "fields", _split_fields()
    )
    column_names = FILE_SCHEMAS[kind].names
    field_exprs = [
        f"nullif(get(fields, {index}), '') AS {quoted(name)}"
        for index, name in enumerate(column_names)
    ]
    return records.selectExpr(*passthrough_columns, *field_exprs, QUARTER)


def cast_to_declared_types(df: DataFrame, kind: str) -> DataFrame:
    """Cast string columns to the types declared for the file kind. Unparseable values become null."""
    target_types = {
        field.name: field.dataType
        for field in FILE_SCHEMAS[kind]
        if field.dataType != TEXT
    }
    cast_exprs = {
        name: expr(safe_cast_sql(quoted(name), target_types[name]))
        for name in df.columns
        if name in target_types
    }
    return df.withColumns(cast_exprs)


def json_layout() -> list[Column]:
    """Derive the distinct JSON `keys` and their zero-based field indices (`places`) from a header's `names`."""
    keys = array_distinct("names")
    field_indices = transform(
        keys, lambda key: array_position("names", key).cast("int") - 1
    )
    return [keys.alias("keys"), field_indices.alias("places")]


def json_object(fields: Column) -> Column:
    """Convert a record's fields to a map for `to_json`, using the columns from `json_layout`.

    Duplicate names resolve to the first occurrence, empty or missing fields are null, and extra fields are dropped.
    """
    return map_from_arrays(
        "keys", transform("places", lambda index: nullif(get(fields, index), lit("")))
    )


def json_array(contents: Column) -> Column:
    """Serialize an array of lines to a JSON array string with one `json_object` per line."""
    return to_json(
        transform(
            transform(contents, lambda content: _split_fields(content)), json_object
        )
    )


def json_records(lines: DataFrame) -> DataFrame:
    """Serialize each record's `json_object` to a JSON string in the `record` column."""
    record = to_json(json_object(col("fields"))).alias("record")
    return split_records(lines, *json_layout()).select(
        QUARTER, *FILE_KEY, "line_no", record
    )


def standardize_num(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the reported values in the landed num.txt files into typed rows."""
    return parse_typed_rows(read_table(spark, data_dir, "tsv_lines"), "num")


def standardize_pre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the statement lines in the landed pre.txt files into typed rows."""
    return parse_typed_rows(read_table(spark, data_dir, "tsv_lines"), "pre")


def standardize_sub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the filings in the landed sub.txt files into typed rows."""
    return parse_typed_rows(read_table(spark, data_dir, "tsv_lines"), "sub")


def standardize_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the taxonomy entries in the landed tag.txt files into typed rows."""
    return parse_typed_rows(read_table(spark, data_dir, "tsv_lines"), "tag")
