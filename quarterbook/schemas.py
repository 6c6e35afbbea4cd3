"""Schemas for every table that the library reads."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
AMOUNT = DecimalType(38, 10)
TIMESTAMP = TimestampNTZType()
BINARY = BinaryType()

# The quarter in which a row was published, such as 2023Q4. Joins match rows within the same quarter.
QUARTER = "source_file"
FILING_KEY = [QUARTER, "adsh"]


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Schemas of the four quarterly files, with columns in published order. Dates are yyyymmdd integers.
FILE_SCHEMAS = {
    "num": _build_schema(
        adsh=TEXT,
        tag=TEXT,
        version=TEXT,
        ddate=INT,
        qtrs=INT,
        uom=TEXT,
        segments=TEXT,
        coreg=TEXT,
        value=AMOUNT,
        footnote=TEXT,
    ),
    "pre": _build_schema(
        adsh=TEXT,
        report=INT,
        line=INT,
        stmt=TEXT,
        inpth=INT,
        rfile=TEXT,
        tag=TEXT,
        version=TEXT,
        plabel=TEXT,
        negating=INT,
    ),
    "sub": _build_schema(
        adsh=TEXT,
        cik=LONG,
        name=TEXT,
        sic=INT,
        countryba=TEXT,
        stprba=TEXT,
        cityba=TEXT,
        zipba=TEXT,
        bas1=TEXT,
        bas2=TEXT,
        baph=TEXT,
        countryma=TEXT,
        stprma=TEXT,
        cityma=TEXT,
        zipma=TEXT,
        mas1=TEXT,
        mas2=TEXT,
        countryinc=TEXT,
        stprinc=TEXT,
        ein=LONG,
        former=TEXT,
        changed=INT,
        afs=TEXT,
        wksi=INT,
        fye=INT,
        form=TEXT,
        period=INT,
        fy=INT,
        fp=TEXT,
        filed=INT,
        accepted=TEXT,
        prevrpt=INT,
        detail=INT,
        instance=TEXT,
        nciks=LONG,
        aciks=TEXT,
    ),
    "tag": _build_schema(
        tag=TEXT,
        version=TEXT,
        custom=INT,
        abstract=INT,
        datatype=TEXT,
        iord=TEXT,
        crdr=TEXT,
        tlabel=TEXT,
        doc=TEXT,
    ),
}

FILE_KINDS = tuple(FILE_SCHEMAS)
FILE_NAMES = {kind: f"{kind}.txt" for kind in FILE_KINDS}
RAW_TABLES = {kind: f"raw_{kind}" for kind in FILE_KINDS}
REQUIRED_FILES = tuple(FILE_NAMES.values())

TABLE_SCHEMAS = {
    **{
        RAW_TABLES[kind]: StructType([*schema.fields, StructField(QUARTER, TEXT)])
        for kind, schema in FILE_SCHEMAS.items()
    },
    "tsv_lines": _build_schema(
        delivery_id=LONG,
        source_file=TEXT,
        file_name=TEXT,
        line_no=LONG,
        content=TEXT,
        landed_at=TIMESTAMP,
    ),
    "zip_archives": _build_schema(
        archive_id=LONG, source_file=TEXT, landed_at=TIMESTAMP, content=BINARY
    ),
    "json_chunks": _build_schema(
        chunk_id=LONG,
        source_file=TEXT,
        file_name=TEXT,
        landed_at=TIMESTAMP,
        content=BINARY,
    ),
    "json_documents": _build_schema(
        document_id=LONG, source_file=TEXT, landed_at=TIMESTAMP, content=TEXT
    ),
    "index_pages": _build_schema(
        page_id=LONG, url=TEXT, landed_at=TIMESTAMP, html=TEXT
    ),
}

# Codes for the balance sheet, income statement and cash flow statement.
STATEMENTS = ("BS", "IS", "CF")
