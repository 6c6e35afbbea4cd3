"""Parse JSON chunks and documents, stored one per row, into semi-structured (variant) rows."""

import gzip
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    ltrim,
    posexplode_outer,
    raise_error,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructField, StructType

from quarterbook.functions.variants import (
    allow_duplicate_keys,
    exceeds_variant_limit,
    parse_single_json,
    parse_array_elements,
    unwrap_parsed_json,
)
from quarterbook.schemas import BINARY, TEXT

# Flush decompressed text to Spark once the buffer reaches this size, regardless of the input batch size.
MAX_DECOMPRESSED_BATCH_BYTES = 4 * 1024 * 1024


def _decompress(content: bytes) -> str | None:
    try:
        return gzip.decompress(content).decode("utf-8")
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough = batch.drop_columns("content")
        texts = []
        buffer_size = 0
        for end, content in enumerate(batch["content"], 1):
            texts.append(_decompress(content.as_py()))
            buffer_size += len(texts[-1] or "")
            if buffer_size >= MAX_DECOMPRESSED_BATCH_BYTES or end == batch.num_rows:
                yield passthrough.slice(end - len(texts), len(texts)).append_column(
                    "text", pa.array(texts, pa.string())
                )
                texts, buffer_size = [], 0


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Omit the gzip timestamp so that task retries produce identical bytes.
        contents = [
            gzip.compress(text.as_py().encode(), compresslevel=6, mtime=0)
            for text in batch["text"]
        ]
        yield batch.drop_columns("text").append_column(
            "content", pa.array(contents, pa.binary())
        )


def gunzip_contents(df: DataFrame) -> DataFrame:
    """Replace the gzipped `content` column with UTF-8 `text`, which is null if decompression or decoding fails."""
    return df.mapInArrow(
        _decompress_batches,
        StructType([*df.drop("content").schema, StructField("text", TEXT)]),
    )


def gzip_texts(df: DataFrame) -> DataFrame:
    """Replace the `text` column with a gzipped `content` column."""
    return df.mapInArrow(
        _compress_batches,
        StructType([*df.drop("text").schema, StructField("content", BINARY)]),
    )


def _starts_with_bracket(text: Column, bracket: str) -> Column:
    return ltrim(text, lit(" \t\r\n")).startswith(bracket)


def _parse_error_or_raise_if_oversized(
    text: Column, bracket: str, error_message: str, id_columns: list[str]
) -> Column:
    """Return `error_message` for text that failed to parse, or fail the job if it is valid but too large."""
    oversized_message = concat(
        lit("Well-formed JSON is too large for a variant in "),
        to_json(struct(*id_columns)),
    )
    return when(
        _starts_with_bracket(text, bracket) & exceeds_variant_limit(text),
        raise_error(oversized_message),
    ).otherwise(error_message)


def chunk_records(chunks_df: DataFrame) -> DataFrame:
    """Explode each gzipped JSON array in `content` into rows with the element as `data` and a 1-based `position`.

    Other columns are preserved. An unreadable chunk yields one row with the error in `problem`. A chunk
    that exceeds the variant size limit is parsed element by element; a single oversized element fails the job.
    """
    allow_duplicate_keys(chunks_df.sparkSession)
    passthrough_columns = [
        column for column in chunks_df.columns if column != "content"
    ]
    text = col("text")
    decompressed_df = gunzip_contents(chunks_df)
    parsed_array = unwrap_parsed_json(col("parsed"), "array<variant>")
    arrays_df = decompressed_df.withColumn(
        "parsed", parse_single_json(text)
    ).withColumn(
        "records",
        when(col("parsed").isNull(), parse_array_elements(text)).otherwise(
            parsed_array
        ),
    )
    parse_error = _parse_error_or_raise_if_oversized(
        text, "[", "not one JSON array", passthrough_columns
    )
    error = when(text.isNull(), "not complete gzip").when(
        col("records").isNull(), parse_error
    )
    records_df = arrays_df.withColumn("problem", error).select(
        *passthrough_columns,
        "problem",
        posexplode_outer("records").alias("index", "data")
    )
    return records_df.filter(
        col("index").isNotNull() | col("problem").isNotNull()
    ).select(
        *passthrough_columns, (col("index") + 1).alias("position"), "data", "problem"
    )


def parsed_documents(documents: DataFrame, any_value: bool = False) -> DataFrame:
    """Parse `content` into the variant column `data`, setting `problem` if it is not a single JSON object.

    With `any_value`, arrays and scalars are also accepted. A document that exceeds the variant size limit
    fails the job, so that it is never misreported as malformed.
    """
    allow_duplicate_keys(documents.sparkSession)
    passthrough_columns = [
        column for column in documents.columns if column != "content"
    ]
    text = col("content")
    bracket, error_message = (
        ("", "not one JSON value") if any_value else ("{", "not one JSON object")
    )
    parsed_df = documents.withColumn(
        "parsed", when(_starts_with_bracket(text, bracket), parse_single_json(text))
    )
    values_df = parsed_df.withColumn("data", unwrap_parsed_json(col("parsed")))
    parse_error = _parse_error_or_raise_if_oversized(
        text, bracket, error_message, passthrough_columns
    )
    return values_df.select(
        *passthrough_columns,
        "data",
        when(col("data").isNull(), parse_error).alias("problem")
    )
