"""Simple, unoptimized reference implementations of the file readers, used to verify the Spark jobs."""

import gzip
import io
import json
import re
import zipfile
import zlib
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql.types import DataType

from quarterbook.schemas import AMOUNT, FILE_SCHEMAS, INT, LONG, TEXT

HIGH_PRECISION_CONTEXT = Context(prec=200)


def typed(text: str | None, data_type: DataType):
    """Cast a text field to the given type, returning None if it is empty, invalid or out of range."""
    if not text or data_type == TEXT:
        return text or None
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return None
    number = Decimal(text)
    if number and number.adjusted() > 40:
        return None
    if data_type == AMOUNT:
        amount = number.quantize(
            Decimal("1e-10"), ROUND_HALF_UP, HIGH_PRECISION_CONTEXT
        )
        return amount if amount.copy_abs() < 10**28 else None
    limit = {INT: 2**31, LONG: 2**63}[data_type]
    return (
        int(number)
        if number == number.to_integral_value() and -limit <= number < limit
        else None
    )


def read_archive_members(content: bytes) -> dict[str, bytes] | None:
    """Return the files in a ZIP archive keyed by name, or None if any part of it is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return {
            member.filename: archive.read(member)
            for member in archive.infolist()
            if not member.is_dir()
        }
    except (zipfile.BadZipFile, zlib.error):
        return None


def text_lines(content: bytes) -> list[str]:
    """Decode an archive member as UTF-8, replacing invalid bytes, and split it into lines."""
    return re.split(r"\r?\n", content.decode("utf-8", "replace"))


def parse_by_position(lines: list[str], kind: str) -> list[tuple[int, list]]:
    """Return each record's line number and fields, truncated or padded to the schema's column count."""
    num_columns = len(FILE_SCHEMAS[kind])
    return [
        (
            line_no,
            [
                field or None
                for field in (line.split("\t") + [""] * num_columns)[:num_columns]
            ],
        )
        for line_no, line in enumerate(lines[1:], 2)
        if line
    ]


def parse_by_header(lines: list[str], kind: str) -> list[dict]:
    """Parse TSV lines into typed records, matching columns by header name."""
    header, rows = lines[0].split("\t"), []
    for line in filter(None, lines[1:]):
        fields = dict(
            reversed(list(zip(header, line.split("\t") + [""] * len(header))))
        )
        rows.append(
            {
                column.name: typed(fields.get(column.name), column.dataType)
                for column in FILE_SCHEMAS[kind]
            }
        )
    return rows


def parse_json(text: str):
    """Parse JSON, mapping NaN and Infinity to None. Return None for malformed input."""
    try:
        return json.loads(text, parse_constant=lambda _: None)
    except ValueError:
        return None


def chunk_elements(content: bytes) -> list:
    """Return the elements of a gzipped JSON array, or an empty list if it is unreadable."""
    try:
        value = parse_json(gzip.decompress(content).decode())
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return []
    return value if isinstance(value, list) else []


def json_field(record, key: str, data_type: DataType | type):
    """Return the value at `key` if it fits `data_type` (str, float or a Spark integer type), otherwise None."""
    value = record.get(key) if isinstance(record, dict) else None
    if data_type is str:
        return value if isinstance(value, str) else None
    if type(value) not in (int, float):
        return None
    return float(value) if data_type is float else typed(repr(value), data_type)
