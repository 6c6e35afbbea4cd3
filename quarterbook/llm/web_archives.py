"""Convert legacy ARC crawls to WARC with payload deduplication, and read WARC files.

Tasks stream the files directly, one at a time. The first pass computes payload digests, Spark identifies
the duplicate captures, and the second pass writes one WARC file per ARC file. Payloads are never shuffled.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct
from pyspark.sql.pandas.types import from_arrow_schema

from quarterbook.llm.archive_records import (
    ArcReader,
    ArcRecord,
    record_id,
    warc_sha1_digest,
    split_http,
    encode_warc_record,
    read_warc_records,
)
from quarterbook.llm.blobs import create_file, create_output_dir
from quarterbook.llm.corpus import Batches, repartition_files
from quarterbook.operators.sizing import materialize
from quarterbook.operators.skew import skew_join

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_TEXT = pa.string()
_NUMBER = pa.int64()
_FLAG = pa.bool_()
_CAPTURE_COLUMNS = {
    "digest": _TEXT,
    "serial": _NUMBER,
    "timestamp": _TEXT,
    "path": _TEXT,
    "offset": _NUMBER,
    "url": _TEXT,
}
_CONVERSION_COLUMNS = {
    "arc_path": _TEXT,
    "warc_path": _TEXT,
    "n_records": _NUMBER,
    "n_revisits": _NUMBER,
    "skipped_lines": _NUMBER,
    "is_cut_off": _FLAG,
}
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "timestamp": "warc-date",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "truncated": "warc-truncated",
}
_RECORD_COLUMNS = {
    **dict.fromkeys(["path", *_HEADER_COLUMNS, "http_head"], _TEXT),
    "payload_bytes": _NUMBER,
    "is_intact": _FLAG,
}
_BATCH_BYTES, _ROW_BYTES = 4 << 20, 1024


@dataclass(frozen=True)
class Conversion:
    """Deduplication and compression settings for ARC to WARC conversion.

    Among responses with identical payloads of at least `least_revisit_bytes`, one is kept as the original and
    the rest become revisits. The original is chosen by lowest serial number in the HTTP header `serial_header`,
    if the crawler wrote one, then by earliest timestamp, then by path and offset. `compression` is the gzip level.
    """

    least_revisit_bytes: int = 0
    serial_header: str | None = None
    compression: int = 1


def _list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    listing = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return listing.select("path", "length")


def _to_record_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _ROW_BYTES + len(row.get("payload", b""))
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _flat_map_files(
    listing: DataFrame, process_file: partial, columns: dict[str, pa.DataType]
) -> DataFrame:
    """Apply `process_file` to each row of a file listing and flatten the results into one DataFrame."""
    schema = pa.schema(columns)

    def process_partition(batches: Batches) -> Batches:
        files = chain.from_iterable(batch.to_pylist() for batch in batches)
        return _to_record_batches(chain.from_iterable(map(process_file, files)), schema)

    return repartition_files(listing).mapInArrow(
        process_partition, from_arrow_schema(schema)
    )


def _list_captures(file: dict, conversion: Conversion) -> Iterator[dict]:
    header_name = re.escape(conversion.serial_header or "").encode()
    serial_pattern = re.compile(
        rb"^%b: *(-?\d{1,19})\r?$" % header_name, re.IGNORECASE | re.MULTILINE
    )
    for record in ArcReader(file["path"]):
        http_head, payload = split_http(record.block)
        if (
            record.kind == "response"
            and not record.is_truncated
            and len(payload) >= conversion.least_revisit_bytes
        ):
            match = serial_pattern.search(http_head)
            serial = (
                int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None
            )
            location = {
                "path": file["path"],
                "offset": record.offset,
                "url": record.url,
            }
            yield {
                "digest": warc_sha1_digest(payload),
                "serial": serial,
                "timestamp": record.timestamp,
            } | location


def _find_revisits_by_file(captures: DataFrame) -> DataFrame:
    """Collect the duplicate captures of each `path` into `revisits`, a list of `offset` and `original` structs.

    Each list is bounded by the number of records in one file.
    """
    sort_key = struct(
        col("serial").isNull().alias("unnumbered"),
        "serial",
        "timestamp",
        "path",
        "offset",
        "url",
    )
    originals = captures.groupBy("digest").agg(
        F.min(sort_key).alias("original"), count("*").alias("copies")
    )
    duplicates = skew_join(captures, originals.where("copies > 1"), ["digest"])
    revisits = duplicates.where("path != original.path OR offset != original.offset")
    return revisits.groupBy("path").agg(
        collect_list(struct("offset", "original")).alias("revisits")
    )


def _translate(
    record: ArcRecord, path: str, original: dict | None
) -> tuple[dict, bytes]:
    """Convert an ARC record to WARC headers and a content block, as a revisit if `original` is given."""
    arc_fields = {
        name: value
        for name, value in record.fields.items()
        if value not in ("-", "0.0.0.0", "no-type")
    }
    identifier = record_id(path, record.offset)
    headers = {
        "WARC-Type": record.kind,
        "WARC-Record-ID": identifier,
        "WARC-Date": record.timestamp,
    }
    if record.kind == "warcinfo":
        return headers | {"Content-Type": "text/plain"}, record.block
    http_head, payload = split_http(record.block)
    headers |= {
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": arc_fields.get("ip"),
        "WARC-Payload-Digest": warc_sha1_digest(payload),
        "WARC-Truncated": "unspecified" if record.is_truncated else None,
        "Content-Type": (
            "application/http;msgtype=response"
            if http_head
            else arc_fields.get("content_type")
        ),
        "ARC-Result-Code": arc_fields.get("status"),
        "ARC-Checksum": arc_fields.get("checksum"),
        "ARC-Location": arc_fields.get("location"),
    }
    if original is None:
        return headers, record.block
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": record_id(original["path"], original["offset"]),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["timestamp"],
    }
    return headers, http_head


def _convert_file(file: dict, folder: str, conversion: Conversion) -> Iterator[dict]:
    path, type_counts = file["path"], Counter()
    stem = path.rsplit("/", 1)[-1].removesuffix(".gz").removesuffix(".arc")
    warc_path = (
        f"{folder}/{stem}-{hashlib.sha1(path.encode()).hexdigest()[:16]}.warc.gz"
    )
    reader = ArcReader(path)
    originals = {
        revisit["offset"]: revisit["original"] for revisit in file["revisits"] or ()
    }
    with create_file(warc_path) as archive:
        for record in reader:
            headers, block = _translate(record, path, originals.get(record.offset))
            archive.write(encode_warc_record(headers, block, conversion.compression))
            type_counts[headers["WARC-Type"]] += 1
    counts = {
        "n_records": type_counts.total(),
        "n_revisits": type_counts["revisit"],
        "skipped_lines": reader.skipped_lines,
    }
    yield {
        "arc_path": path,
        "warc_path": warc_path,
        "is_cut_off": reader.is_cut_off,
    } | counts


def convert_archives(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    conversion: Conversion = Conversion(),
) -> DataFrame:
    """Convert each `*.arc` or `*.arc.gz` file to a WARC file in a new folder, and return one report row per file.

    The ARC file header becomes `warcinfo`, an HTTP capture `response` or `revisit`, and any other capture
    `resource`. Payloads of any length, including empty ones, are preserved in full. Corrupt input does not
    fail the job: an incomplete record is marked as truncated and never deduplicated, and the report counts
    `skipped_lines` and flags truncated files with `is_cut_off`. Zero-byte files are skipped, and the report
    is empty if there are no input files.
    """
    listing = _list_files(spark, arc_folder, "*.{arc,arc.gz}")
    folder = create_output_dir(spark, warc_folder)
    captures = materialize(
        _flat_map_files(
            listing, partial(_list_captures, conversion=conversion), _CAPTURE_COLUMNS
        )
    )
    joined = listing.join(_find_revisits_by_file(captures), "path", "left")
    return materialize(
        _flat_map_files(
            joined,
            partial(_convert_file, folder=folder, conversion=conversion),
            _CONVERSION_COLUMNS,
        )
    )


def _digest_matches(expected_digest: str | None, content: bytes) -> bool:
    return not (expected_digest or "").startswith(
        "sha1:"
    ) or expected_digest == warc_sha1_digest(content)


def _list_records(file: dict, with_payload: bool) -> Iterator[dict]:
    for headers, block in read_warc_records(file["path"]):
        row = {column: headers.get(name) for column, name in _HEADER_COLUMNS.items()}
        http_head, payload = split_http(block)
        is_intact = len(block) == int(headers["content-length"]) and _digest_matches(
            headers.get("warc-block-digest"), block
        )
        is_intact &= row["record_type"] == "revisit" or _digest_matches(
            row["payload_digest"], payload
        )
        row |= {
            "path": file["path"],
            "http_head": http_head.decode("latin-1"),
            "payload_bytes": len(payload),
        }
        yield row | {"is_intact": is_intact} | (
            {"payload": payload} if with_payload else {}
        )


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Read `*.warc` and `*.warc.gz` files as one row per record: main headers, `http_head` and optionally `payload`.

    `is_intact` is true if the record matches its declared length and SHA-1 digests. A revisit has no payload.
    """
    columns = _RECORD_COLUMNS | ({"payload": pa.binary()} if with_payload else {})
    listing = _list_files(spark, folder, "*.{warc,warc.gz}")
    return _flat_map_files(
        listing, partial(_list_records, with_payload=with_payload), columns
    )
