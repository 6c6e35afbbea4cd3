"""Read ARC (v1 and v2) records, and read and encode WARC 1.1 records. Only one record is in memory at a time."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

from quarterbook.llm.blobs import open_file

# Record header patterns by ARC version. Old crawlers left spaces in URLs and content types.
_SHARED_FIELDS = r"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?)"
_ARC_HEADERS = {
    1: re.compile(_SHARED_FIELDS + r" ?(?<= )(?P<length>\d+)"),
    2: re.compile(
        _SHARED_FIELDS
        + r" (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) \S+ \S+ (?P<length>\d+)"
    ),
}
_MAX_LINE_BYTES = 1 << 20
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_UNSAFE_IN_URL = re.compile("[\x00-\x20\x7f\udc80-\udcff]")
_GZIP_ERRORS = (EOFError, zlib.error, gzip.BadGzipFile)


def warc_sha1_digest(content: bytes) -> str:
    """Return the Base32 SHA-1 digest in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_id(path: str, offset: int) -> str:
    """Derive a deterministic record ID from an ARC path and offset, so it is stable across retries."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{offset}').urn}>"


def escape_url(url: str) -> str:
    """Percent-encode spaces, control characters and undecodable bytes so the URL is safe in a header line."""
    return _UNSAFE_IN_URL.sub(lambda match: f"%{ord(match[0]) & 0xFF:02X}", url)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the blank line) and payload. A non-HTTP block is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = match.end() if (match := _HTTP_HEADER_END.search(block)) else len(block)
    return block[:end], block[end:]


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if it is gzipped."""
    with open_file(path) as file:
        is_gzip = file.read(2) == b"\x1f\x8b"
        file.seek(0)
        buffered = io.BufferedReader(file, 1 << 20)
        yield gzip.GzipFile(fileobj=buffered) if is_gzip else buffered


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length cannot trigger a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, 1 << 24))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


@dataclass(frozen=True)
class ArcRecord:
    """A single ARC record. `offset` is in uncompressed bytes, and `fields` holds the parsed header line."""

    offset: int
    fields: Mapping[str, str]
    timestamp: str
    block: bytes

    @property
    def url(self) -> str:
        """The escaped URL of the captured resource."""
        return escape_url(self.fields["url"])

    @property
    def kind(self) -> str:
        """The equivalent WARC record type."""
        if self.fields["url"].startswith("filedesc:"):
            return "warcinfo"
        return "response" if self.block.startswith(b"HTTP/") else "resource"

    @property
    def is_truncated(self) -> bool:
        """Whether the file ended before the declared length."""
        return len(self.block) < int(self.fields["length"])


def _to_warc_timestamp(arc_date: str) -> str | None:
    """Convert an ARC date (time and fractional seconds optional) to a WARC timestamp, or None if invalid."""
    try:
        return (
            datetime.fromisoformat(f"{arc_date[:8]}T{arc_date[8:14]:0<6}").isoformat()
            + "Z"
        )
    except ValueError:
        return None


class ArcReader:
    """Iterates over the records of an ARC file, detecting the format version from its `filedesc` record.

    Lines that fail to parse where a header is expected are counted in `skipped_lines`, and reading resumes at
    the next valid header. A decompression error stops iteration and sets `is_cut_off`.
    """

    def __init__(self, path: str):
        self.path = path
        self.skipped_lines = 0
        self.is_cut_off = False

    def __iter__(self) -> Iterator[ArcRecord]:
        with open_archive(self.path) as stream:
            try:
                yield from self._records(stream)
            except _GZIP_ERRORS:
                self.is_cut_off = True

    def _records(self, stream: BinaryIO) -> Iterator[ArcRecord]:
        version, position = 1, 0
        while raw_line := stream.readline(_MAX_LINE_BYTES):
            offset = position
            position = position + len(raw_line)
            if not (line := raw_line.strip().decode(errors="surrogateescape")):
                continue
            header = _ARC_HEADERS[
                1 if line.startswith("filedesc:") else version
            ].fullmatch(line)
            if not header or not (timestamp := _to_warc_timestamp(header["date"])):
                self.skipped_lines += 1
                continue
            record = ArcRecord(
                offset,
                header.groupdict(),
                timestamp,
                _read_block(stream, int(header["length"])),
            )
            position += len(record.block)
            self.is_cut_off = record.is_truncated
            if record.kind == "warcinfo":
                version = 2 if record.block.startswith(b"2") else 1
            yield record


def encode_warc_record(
    headers: Mapping[str, str | None], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as its own gzip member so an index can point to it. Headers without a value are omitted."""
    headers = {
        **headers,
        "WARC-Block-Digest": warc_sha1_digest(block),
        "Content-Length": str(len(block)),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value
    )
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (
        header_text.encode(errors="replace"),
        block,
    )
    return gzip.compress(record, compression_level, mtime=0)


def read_warc_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (keyed by lowercase name) and block. Raise ValueError if the file is not WARC."""
    with open_archive(path) as stream:
        while line := stream.readline(_MAX_LINE_BYTES):
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(
                    f"{path} holds {line[:40]!r} where a record should begin"
                )
            headers = {}
            while line := stream.readline().strip():
                name, _, value = line.decode(errors="replace").partition(":")
                headers[name.lower()] = value.strip()
            yield headers, _read_block(stream, int(headers["content-length"]))
