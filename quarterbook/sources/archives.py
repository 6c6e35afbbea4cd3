"""Readers for zip archives stored one per row in a binary `content` column.

Decompression is the only step done in Python. Members are read in blocks, so task memory is limited to
the compressed archive, `KEPT_BYTES` of decompressed text and one additional block.
"""

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quarterbook.operators.sizing import ensure_parallelism
from quarterbook.schemas import QUARTER, REQUIRED_FILES
from quarterbook.sources.tables import read_table

BLOCK_BYTES = 8 * 1024 * 1024

# Maximum text a task buffers while verifying an archive. Members that do not fit are decompressed a second time.
KEPT_BYTES = 128 * 1024 * 1024

# Exceptions that zipfile and its decompressors raise for corrupt, encrypted or unsupported content.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_LINE_SCHEMA = "archive_id bigint, source_file string, file_name string, line_no bigint, content string, problem string"
_MEMBER_SCHEMA = (
    "archive_id bigint, source_file string, readable boolean, member_name string, "
    "byte_count bigint, line_count bigint, sha256 string"
)


def _read_blocks(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> Iterator[bytes]:
    with archive.open(member) as stream:
        while block := stream.read(BLOCK_BYTES):
            yield block


def _read_verified_members(content: bytes) -> dict[str, Iterable[bytes]]:
    """Return each table file's blocks. All members are read first because checksums are only verified at EOF."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    members = {}
    remaining_bytes = KEPT_BYTES
    for member in archive.infolist():
        if member.filename in REQUIRED_FILES and member.file_size <= remaining_bytes:
            members[member.filename], remaining_bytes = (
                list(_read_blocks(archive, member)),
                remaining_bytes - member.file_size,
            )
        else:
            for _ in _read_blocks(archive, member):
                pass
            members[member.filename] = _read_blocks(archive, member)
    return {name: members[name] for name in REQUIRED_FILES if name in members}


def _decode_utf8(content: bytes) -> pa.Array:
    try:
        return pa.array([content], pa.binary()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([content.decode("utf-8", "replace")], pa.string())


def _iter_line_chunks(blocks: Iterable[bytes]) -> Iterator[pa.Array]:
    partial_line = b""
    for block in blocks:
        complete_lines, newline, partial_line = (partial_line + block).rpartition(b"\n")
        if b"\r" in complete_lines:
            complete_lines = complete_lines.replace(b"\r\n", b"\n").removesuffix(b"\r")
        if newline:
            yield pc.split_pattern(_decode_utf8(complete_lines), "\n").flatten()
    if partial_line:
        yield _decode_utf8(partial_line)


def _build_line_batch(
    source: dict,
    name: str | None,
    first: int,
    lines: pa.Array,
    problem: str | None = None,
) -> pa.RecordBatch:
    def repeat_scalar(value, data_type):
        return pa.repeat(pa.scalar(value, data_type), len(lines))

    return pa.record_batch(
        {
            "archive_id": repeat_scalar(source["archive_id"], pa.int64()),
            QUARTER: repeat_scalar(source[QUARTER], pa.string()),
            "file_name": repeat_scalar(name, pa.string()),
            "line_no": np.arange(first, first + len(lines), dtype=np.int64),
            "content": lines,
            "problem": repeat_scalar(problem, pa.string()),
        }
    )


def _build_rejection_batch(source: dict, problem: str) -> pa.RecordBatch:
    return _build_line_batch(source, None, 0, pa.nulls(1, pa.string()), problem)


def _read_archive_lines(source: dict, require_all: bool) -> Iterator[pa.RecordBatch]:
    try:
        members = _read_verified_members(source["content"])
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield _build_rejection_batch(source, f"unreadable: {error}")
        return
    if require_all and (
        missing := [name for name in REQUIRED_FILES if name not in members]
    ):
        yield _build_rejection_batch(source, f"incomplete: lacks {', '.join(missing)}")
        return
    for name, blocks in members.items():
        line_no = 1
        for lines in _iter_line_chunks(blocks):
            yield _build_line_batch(source, name, line_no, lines)
            line_no += len(lines)


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], require_all: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source in batch.to_pylist():
            yield from _read_archive_lines(source, require_all)


def unpack_lines(archives: DataFrame, require_all: bool) -> DataFrame:
    """Extract each archive's four table files as one row per line, numbered from 1, with line endings stripped.

    Invalid UTF-8 is replaced with U+FFFD. An archive that is corrupt, or is missing a file when `require_all`
    is set, produces no lines, only a single row with the reason in `problem`.
    """
    sources = archives.select("archive_id", QUARTER, "content")
    return sources.mapInArrow(
        partial(_unpack_batches, require_all=require_all), _LINE_SCHEMA
    )


def _describe_member(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> dict:
    digest = hashlib.sha256()
    byte_count = 0
    newline_count = 0
    last_byte = b"\n"
    for block in _read_blocks(archive, member):
        digest.update(block)
        byte_count = byte_count + len(block)
        newline_count = newline_count + block.count(b"\n")
        last_byte = block[-1:]
    return {
        "readable": True,
        "member_name": member.filename,
        "byte_count": byte_count,
        "line_count": newline_count + (last_byte != b"\n"),
        "sha256": digest.hexdigest(),
    }


def _describe_archive(content: bytes) -> list[dict]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [
            member for member in archive.infolist() if not member.filename.endswith("/")
        ]
        return list(
            {
                member.filename: _describe_member(archive, member) for member in members
            }.values()
        )
    except _CORRUPT_ARCHIVE_ERRORS:
        return [{"readable": False}]


def _describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "archive_id": pa.int64(),
            QUARTER: pa.string(),
            "readable": pa.bool_(),
            "member_name": pa.string(),
            "byte_count": pa.int64(),
            "line_count": pa.int64(),
            "sha256": pa.string(),
        }
    )
    for batch in batches:
        rows = [
            source | member
            for source in batch.to_pylist()
            for member in _describe_archive(source["content"])
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def list_members(archives: DataFrame) -> DataFrame:
    """List each archived file's size, line count and SHA-256. A corrupt archive produces one row marked unreadable."""
    sources = ensure_parallelism(
        archives.select("archive_id", QUARTER, "content"), "archive_id"
    )
    is_required = col("member_name").isin(*REQUIRED_FILES).alias("wanted")
    return sources.mapInArrow(_describe_batches, _MEMBER_SCHEMA).select(
        "archive_id",
        QUARTER,
        "readable",
        "member_name",
        is_required,
        "byte_count",
        "line_count",
        "sha256",
    )


def scan_zip_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the contents of the downloaded archives and identify corrupt ones before loading."""
    return list_members(read_table(spark, data_dir, "zip_archives"))
