"""Semi-structured tables with one variant per record or document, and the views and fields derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    posexplode,
    sort_array,
    struct,
    transform,
    try_variant_get,
    when,
)

from quarterbook.functions.arrays import binary_search_first, let
from quarterbook.functions.text import literal
from quarterbook.functions.variants import (
    count_non_null_fields,
    number_field,
    string_field,
    integer_field,
)
from quarterbook.operators.sizing import ensure_parallelism
from quarterbook.schemas import INT, LONG, QUARTER
from quarterbook.sources.json_payloads import chunk_records, parsed_documents
from quarterbook.sources.tables import read_table
from quarterbook.storage.warehouse import TableRoutes, Warehouse

RECORDS_TABLE = "json_records"
UNREADABLE_CHUNKS_TABLE = "unreadable_chunks"
DOCUMENTS_TABLE = "loaded_documents"
UNREADABLE_DOCUMENTS_TABLE = "unreadable_documents"

# Statement code -> (view name, section label in the union view).
SECTIONS = {
    "BS": ("json_balance_sheet", "Balance Sheet"),
    "CF": ("json_cash_flow", "Cash Flow"),
    "IS": ("json_income_statement", "Income Statement"),
}
SECTIONS_VIEW = "json_sections"

RECORD_STATEMENT_EXPR = "try_variant_get(data, '$.stmt', 'string')"


def parse_result_routes(
    parsed_df: DataFrame, id_columns: Sequence[str], table: str, error_table: str
) -> TableRoutes:
    """Route parsed rows to `table`, and the `id_columns` and error of each unreadable file to `error_table`."""
    return TableRoutes(
        when(col("problem").isNull(), table).otherwise(error_table),
        {
            table: [column for column in parsed_df.columns if column != "problem"],
            error_table: [*id_columns, "problem"],
        },
    )


def _repartition_payloads(payloads: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    return ensure_parallelism(
        payloads.select(QUARTER, *id_columns, "content"), QUARTER, *id_columns
    )


def load_chunks(
    warehouse: Warehouse, chunks: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Load gzipped JSON arrays as one row per record, overwriting their quarters, and record unreadable chunks.

    `id_columns` uniquely identify a chunk and are kept on every record.
    """
    records = chunk_records(_repartition_payloads(chunks, id_columns))
    routes = parse_result_routes(
        records, id_columns, RECORDS_TABLE, UNREADABLE_CHUNKS_TABLE
    )
    warehouse.replace_quarters(routes, records, chunks, clustered=True)
    return warehouse.table(RECORDS_TABLE)


def load_documents(
    warehouse: Warehouse,
    documents: DataFrame,
    id_columns: Sequence[str],
    scope: DataFrame,
) -> DataFrame:
    """Load JSON objects as one row each, overwriting the quarters in `scope`, and record unreadable documents."""
    parsed_df = parsed_documents(_repartition_payloads(documents, id_columns))
    routes = parse_result_routes(
        parsed_df, id_columns, DOCUMENTS_TABLE, UNREADABLE_DOCUMENTS_TABLE
    )
    warehouse.replace_quarters(routes, parsed_df, scope, clustered=True)
    return warehouse.table(DOCUMENTS_TABLE)


def define_section_views(warehouse: Warehouse) -> DataFrame:
    """Define one view of the records per statement, then define and return their labelled union.

    The sections are disjoint, so the union needs only one scan.
    """
    records_table = warehouse.qualified(RECORDS_TABLE)
    for code, (view, _) in SECTIONS.items():
        warehouse.define_view(
            view,
            f"SELECT * FROM {records_table} WHERE {RECORD_STATEMENT_EXPR} = {literal(code)}",
        )
    label_cases = " ".join(
        f"WHEN {literal(code)} THEN {literal(label)}"
        for code, (_, label) in SECTIONS.items()
    )
    return warehouse.define_view(
        SECTIONS_VIEW,
        f"""SELECT *, CASE {RECORD_STATEMENT_EXPR} {label_cases} END AS section_type FROM {records_table}
            WHERE {RECORD_STATEMENT_EXPR} IN ({", ".join(map(literal, SECTIONS))})""",
    )


def _extract_array(field_name: str) -> Column:
    return try_variant_get("data", f"$.{field_name}", "array<variant>")


def extract_document_values(documents: DataFrame) -> DataFrame:
    """Flatten each document's values, adding the company name from its first filing with the same `adsh`.

    Names are looked up within the document's own row to avoid a shuffle.
    """

    def build_filing_entry(record: Column, index: Column) -> Column:
        return struct(
            string_field(record, "adsh"),
            index.alias("index"),
            string_field(record, "name"),
        )

    def enrich_values(filings: Column) -> Column:
        def add_company_name(record: Column) -> Column:
            name = binary_search_first(
                filings, string_field(record, "adsh"), key=lambda filing: filing["adsh"]
            )["name"]
            return struct(record.alias("record"), name.alias("company_name"))

        return transform(_extract_array("num"), add_company_name)

    filings = sort_array(
        F.filter(
            transform(_extract_array("sub"), build_filing_entry),
            lambda filing: filing["adsh"].isNotNull(),
        )
    )
    values = documents.select(
        "document_id",
        QUARTER,
        posexplode(let(filings, enrich_values)).alias("index", "named"),
    )
    adsh, tag, uom = (
        string_field("named.record", key) for key in ("adsh", "tag", "uom")
    )
    position = (col("index") + 1).alias("position")
    value = number_field("named.record", "value")
    return values.select(
        "document_id", position, QUARTER, adsh, "named.company_name", tag, uom, value
    )


def scan_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported chunks and extract typed fields from every record."""
    chunks = read_table(spark, data_dir, "json_chunks")
    return load_chunks(
        Warehouse.scratch(spark, "json_records"), chunks, ["chunk_id", "file_name"]
    ).select(
        "chunk_id",
        "position",
        QUARTER,
        count_non_null_fields(col("data")).alias("field_count"),
        *(string_field("data", key) for key in ("adsh", "tag", "stmt")),
        integer_field("data", "cik", LONG),
        integer_field("data", "ddate", INT),
        number_field("data", "value"),
    )


def json_section_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported chunks and return their statement lines, labelled by statement."""
    warehouse = Warehouse.scratch(spark, "json_sections")
    load_chunks(
        warehouse, read_table(spark, data_dir, "json_chunks"), ["chunk_id", "file_name"]
    )
    return define_section_views(warehouse).select(
        "chunk_id",
        "position",
        QUARTER,
        "section_type",
        string_field("data", "adsh"),
        *(integer_field("data", key, INT) for key in ("report", "line")),
        *(string_field("data", key) for key in ("tag", "plabel")),
    )


def scan_json_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full JSON documents and flatten their reported values."""
    warehouse = Warehouse.scratch(spark, "json_documents")
    documents = read_table(spark, data_dir, "json_documents")
    return extract_document_values(
        load_documents(warehouse, documents, ["document_id"], scope=documents)
    )
