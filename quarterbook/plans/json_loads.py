"""Convert landed text files to JSON chunks or whole documents, and load them into semi-structured tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    floor,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    try_element_at,
    try_variant_get,
    when,
)

from quarterbook.functions.text import matching_condition_names
from quarterbook.functions.variants import VARIANT_BYTES
from quarterbook.models.json_tables import (
    RECORDS_TABLE,
    SECTIONS,
    RECORD_STATEMENT_EXPR,
    UNREADABLE_DOCUMENTS_TABLE,
    define_section_views,
    load_chunks,
    load_documents,
)
from quarterbook.operators.sizing import (
    materialize,
    materialize_if_needed,
    union_by_name,
)
from quarterbook.operators.skew import skew_join
from quarterbook.operators.windows import with_running_total
from quarterbook.periods import Period, filter_by_period
from quarterbook.schemas import FILE_NAMES, FILE_KINDS, QUARTER, REQUIRED_FILES
from quarterbook.session import run_concurrently
from quarterbook.sources.delimited import (
    FILE_KEY,
    build_header_metadata,
    json_array,
    json_layout,
    json_records,
    filter_record_lines,
)
from quarterbook.sources.json_payloads import gzip_texts
from quarterbook.sources.tables import read_table
from quarterbook.storage.warehouse import LoadMismatch, Warehouse

RECORDS_PER_CHUNK = 200

CHUNKS_TABLE = "packed_chunks"
FAILED_FILES_TABLE = "failed_files"
PACKED_DOCUMENTS_TABLE = "packed_documents"
INCOMPLETE_TABLE = "incomplete_deliveries"

_DELIVERY_KEY = [QUARTER, "delivery_id"]
_LANDED_FILE_KEY = [QUARTER, *FILE_KEY]


class DeliveryTooLarge(Exception):
    """Raised when a delivery's JSON exceeds the size limit for a single document."""


def pack_chunks(
    lines: DataFrame, records_per_chunk: int = RECORDS_PER_CHUNK
) -> DataFrame:
    """Batch each file's records, in line order, into JSON arrays of up to `records_per_chunk` records.

    Each chunk has its array in `text` and a zero-based `chunk_no`. Lines are serialized only after the
    shuffle, because the JSON is about three times as large.
    """
    records = filter_record_lines(lines).select(*_LANDED_FILE_KEY, "line_no", "content")
    chunk_no = floor(col("before") / records_per_chunk).alias("chunk_no")
    contents = sort_array(collect_list(struct("line_no", "content")))["content"].alias(
        "contents"
    )
    chunks = (
        with_running_total(records, _LANDED_FILE_KEY, ["line_no"])
        .groupBy(*_LANDED_FILE_KEY, chunk_no)
        .agg(contents)
    )
    text = json_array(col("contents")).alias("text")
    return chunks.join(build_header_metadata(lines, *json_layout()), FILE_KEY).select(
        *_LANDED_FILE_KEY, "chunk_no", text
    )


def find_files_without_header(lines: DataFrame) -> DataFrame:
    """Return the files that cannot be converted because their header line is missing."""
    required_file_lines = lines.filter(col("file_name").isin(*REQUIRED_FILES))
    header_status = required_file_lines.groupBy(*_LANDED_FILE_KEY).agg(
        bool_or(col("line_no") == 1).alias("has_header")
    )
    return header_status.filter("NOT has_header").select(
        *_LANDED_FILE_KEY, lit("no header line").alias("problem")
    )


def _exclude_quarters(rows: DataFrame, quarters: list[str]) -> DataFrame:
    return rows.filter(~col(QUARTER).isin(quarters))


def load_as_chunks(
    warehouse: Warehouse, lines: DataFrame, period: Period | None = None
) -> DataFrame:
    """Convert landed files to gzipped JSON chunks, load them, define the statement views, and return the records.

    A quarter's chunks and its records are each written atomically. Quarters already written are
    skipped, so reruns are idempotent. Chunks are stored as rows partitioned by quarter, since one
    file per 200 records would create too many small files.
    """
    pending_lines = _exclude_quarters(
        filter_by_period(lines, period), warehouse.quarters(CHUNKS_TABLE)
    )
    chunks = gzip_texts(pack_chunks(pending_lines))
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.replace_quarters, CHUNKS_TABLE, chunks, pending_lines),
            partial(
                warehouse.replace_quarters,
                FAILED_FILES_TABLE,
                find_files_without_header(pending_lines),
                pending_lines,
            ),
        ],
    )
    pending_chunks = _exclude_quarters(
        filter_by_period(warehouse.table(CHUNKS_TABLE), period),
        warehouse.quarters(RECORDS_TABLE),
    )
    records = load_chunks(warehouse, pending_chunks, [*FILE_KEY, "chunk_no"])
    define_section_views(warehouse)
    return filter_by_period(records, period)


def find_missing_files(lines: DataFrame) -> DataFrame:
    """Return every delivery with its `missing` required files. A file without a header counts as missing."""
    is_header = col("line_no") == 1
    missing_conditions = {
        name: count_if(is_header & (col("file_name") == name)) == 0
        for name in REQUIRED_FILES
    }
    return lines.groupBy(*_DELIVERY_KEY).agg(
        matching_condition_names(missing_conditions).alias("missing")
    )


def _aggregate_json_member(kind: str) -> Column:
    """Aggregate the JSON records of one file kind, in line order, into a named JSON array."""
    matching_record = when(
        col("file_name") == FILE_NAMES[kind], struct("line_no", "record")
    )
    records = sort_array(collect_list(matching_record))["record"]
    return concat(lit(f'"{kind}":['), array_join(records, ","), lit("]"))


def pack_documents(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Serialize each delivery into `content` as one JSON object with the arrays num, pre, sub and tag.

    Sizes are checked before any document is built. Raises DeliveryTooLarge, listing deliveries over the variant size limit.
    """
    delivery_lines = skew_join(
        lines.select(*_LANDED_FILE_KEY, "line_no", "content"),
        deliveries,
        _DELIVERY_KEY,
        "left_semi",
    )
    records = materialize(json_records(delivery_lines))
    sizes = records.groupBy(*_DELIVERY_KEY).agg(
        F.sum(octet_length("record") + 1).alias("bytes")
    )
    if (
        oversized := sizes.filter(col("bytes") > VARIANT_BYTES)
        .orderBy(desc("bytes"))
        .take(20)
    ):
        details = ", ".join(
            "delivery {1} of {0} ({2} bytes)".format(*delivery)
            for delivery in oversized
        )
        raise DeliveryTooLarge(
            f"No single document can hold {details}; load such a quarter as chunks"
        )
    content = concat(
        lit("{"), concat_ws(",", *map(_aggregate_json_member, FILE_KINDS)), lit("}")
    )
    # The union ensures that a delivery with four header-only files still produces a document.
    return (
        union_by_name([records, deliveries])
        .groupBy(*_DELIVERY_KEY)
        .agg(content.alias("content"))
    )


def load_as_documents(
    warehouse: Warehouse, lines: DataFrame, period: Period | None = None
) -> DataFrame:
    """Serialize each complete delivery as a JSON document, load it as one row, and return the loaded rows.

    Incomplete deliveries and unreadable documents are recorded. Raises LoadMismatch if a written
    document is neither loaded nor recorded. A rerun overwrites the same quarters.
    """
    lines = filter_by_period(lines, period)
    missing_files = materialize_if_needed(find_missing_files(lines))
    documents = pack_documents(
        lines, missing_files.filter(size("missing") == 0).select(*_DELIVERY_KEY)
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(
                warehouse.replace_quarters, PACKED_DOCUMENTS_TABLE, documents, lines
            ),
            partial(
                warehouse.replace_quarters,
                INCOMPLETE_TABLE,
                missing_files.filter(size("missing") > 0),
                lines,
            ),
        ],
    )
    written = filter_by_period(warehouse.table(PACKED_DOCUMENTS_TABLE), period)
    loaded = filter_by_period(
        load_documents(warehouse, written, ["delivery_id"], scope=lines), period
    )
    skipped = filter_by_period(warehouse.table(UNREADABLE_DOCUMENTS_TABLE), period)
    counts = run_concurrently(
        warehouse.spark, [written.count, loaded.count, skipped.count]
    )
    if counts[0] != counts[1] + counts[2]:
        raise LoadMismatch(
            "{} documents were written, {} loaded and {} skipped".format(*counts)
        )
    return loaded


def summarize_documents(documents: DataFrame) -> DataFrame:
    """Return each loaded document's record count per array, and the filing ID (`adsh`) of its first and last num record."""
    arrays = (
        try_variant_get("data", f"$.{kind}", "array<variant>").alias(kind)
        for kind in FILE_KINDS
    )
    first_adsh, last_adsh = (
        try_variant_get(try_element_at("num", lit(index)), "$.adsh", "string")
        for index in (1, -1)
    )
    return documents.select(*_DELIVERY_KEY, *arrays).select(
        *_DELIVERY_KEY,
        *(size(kind).cast("bigint").alias(f"{kind}_records") for kind in FILE_KINDS),
        first_adsh.alias("first_adsh"),
        last_adsh.alias("last_adsh"),
    )


def json_chunk_load(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Load the landed files as JSON chunks, and count each file's chunks and records."""
    records = load_as_chunks(
        Warehouse.scratch(spark, "chunk_load"),
        read_table(spark, data_dir, "tsv_lines"),
        period,
    )
    return records.groupBy(*_LANDED_FILE_KEY).agg(
        count("*").alias("record_count"),
        count_if(col("position") == 1).alias("chunk_count"),
        *(
            count_if(expr(RECORD_STATEMENT_EXPR) == code).alias(
                f"{code.lower()}_records"
            )
            for code in SECTIONS
        ),
    )


def json_document_load(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Load each complete delivery as a JSON document, and summarize the loaded documents."""
    lines = read_table(spark, data_dir, "tsv_lines")
    return summarize_documents(
        load_as_documents(Warehouse.scratch(spark, "document_load"), lines, period)
    )
