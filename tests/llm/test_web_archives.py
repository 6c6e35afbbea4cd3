"""Test ARC-to-WARC conversion on hand-written files. All captures, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import random
import uuid

import pytest

from quarterbook.llm.archive_records import read_warc_records
from quarterbook.llm.web_archives import (
    REVISIT_PROFILE,
    Conversion,
    convert_archives,
    read_warc,
)
from tests.support import records

HEADER_LIKE_PAYLOAD = b"\nhttp://inside.example/ 1.1.1.1 19990101000000 text/html 5\r\n\r\nWARC/1.1\x00\xff\n"
LARGE_PAYLOAD = random.Random(22).randbytes(5_000_000)


def record(header: str, block: bytes) -> bytes:
    return b"%b %d\n%b\n" % (header.encode(errors="surrogateescape"), len(block), block)


def response(payload: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.0 200 OK", *headers, "", ""]).encode() + payload


ARC_V1_RECORDS = [
    record(
        "filedesc://one.arc 0.0.0.0 19960923142103 text/plain",
        b"1 0 test\nURL IP-address Archive-date\n",
    ),
    record(
        "http://a.example/late 10.0.0.1 19971104142103 text/html",
        response(HEADER_LIKE_PAYLOAD),
    ),
    record(
        "http://a.example/a b\udce9 10.0.0.1 199611041421 text/html; charset=x",
        response(b""),
    ),
    record("http://a.example/tie 10.0.0.1 19961104142100 text/html", response(b"")),
    b"not a header\n",
    record("dns:a.example 10.0.0.9 19961104 text/dns", b"a.example. IN A 10.0.0.1"),
    record(
        "http://a.example/large 10.0.0.1 19961104142103 no-type",
        response(LARGE_PAYLOAD),
    ),
    record(
        "http://a.example/cut 10.0.0.1 19961104142103 text/html",
        response(HEADER_LIKE_PAYLOAD + b"lost"),
    )[:-5],
]
ARC_V2_RECORDS = [
    record(
        "filedesc://two.arc 0.0.0.0 19960923142103 text/plain 200 - - 0 two.arc",
        b"2 0 test\nURL IP-address\n",
    ),
    record(
        "http://b.example/early 10.0.0.2 19961104142103 text/html 302 abc /to 77 two.arc",
        response(HEADER_LIKE_PAYLOAD),
    ),
    record(
        "http://b.example/serial - 20001104142103 text/html 200 - - 99 two.arc",
        response(HEADER_LIKE_PAYLOAD, "X-No: 4"),
    ),
]


@pytest.fixture(scope="module")
def crawl(tmp_path_factory):
    arc_dir = tmp_path_factory.mktemp("crawl") / "old files"
    (arc_dir / "deeper").mkdir(parents=True)
    (arc_dir / "one.arc").write_bytes(b"".join(ARC_V1_RECORDS))
    (arc_dir / "deeper/two.arc.gz").write_bytes(
        b"".join(map(gzip.compress, ARC_V2_RECORDS))
    )
    (arc_dir / "broken.arc.gz").write_bytes(
        gzip.compress(ARC_V1_RECORDS[0]) + gzip.compress(ARC_V1_RECORDS[1])[:30]
    )
    (arc_dir / "empty.arc").write_bytes(b"")
    (arc_dir / "notes.txt").write_bytes(b"no archive")
    return arc_dir


@pytest.fixture(scope="module")
def converted(spark, crawl) -> tuple[dict, dict]:
    """Return the conversion report keyed by file name and the converted captures keyed by last URL segment."""
    report = records(
        convert_archives(spark, str(crawl), str(crawl.parent / "new files"))
    )
    warc_records = records(read_warc(spark, str(crawl.parent / "new files")))
    assert all(row["is_intact"] for row in warc_records) and sum(
        row["n_records"] for row in report
    ) == len(warc_records)
    assert len(
        {uuid.UUID(row["record_id"].strip("<>")) for row in warc_records}
    ) == len(warc_records)
    report_by_file = {row["arc_path"].rsplit("/", 1)[1]: row for row in report}
    return report_by_file, {
        row["url"].rsplit("/", 1)[-1]: row
        for row in warc_records
        if row["record_type"] != "warcinfo"
    }


def test_reads_payloads_by_declared_length_and_computes_digests(converted):
    _, captures = converted
    payloads = {
        "early": HEADER_LIKE_PAYLOAD,
        "large": LARGE_PAYLOAD,
        "a%20b%E9": b"",
        "dns:a.example": b"a.example. IN A 10.0.0.1",
    }
    for name, payload in payloads.items():
        assert captures[name]["payload"] == payload
        assert (
            captures[name]["payload_digest"]
            == f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
        )
    dns_metadata = [
        captures["dns:a.example"][name]
        for name in ("record_type", "content_type", "timestamp")
    ]
    assert dns_metadata == ["resource", "text/dns", "1996-11-04T00:00:00Z"]


def test_deduplication_keeps_earliest_capture_and_breaks_ties_by_position(converted):
    _, captures = converted
    names_by_id = {row["record_id"]: name for name, row in captures.items()}
    revisits = {
        name: names_by_id[row["refers_to"]]
        for name, row in captures.items()
        if row["record_type"] == "revisit"
    }
    assert revisits == {"late": "early", "serial": "early", "tie": "a%20b%E9"}
    assert (
        captures["late"]["payload"] == b""
        and captures["late"]["payload_digest"] == captures["early"]["payload_digest"]
    )


def test_preserves_arc_v2_fields(converted):
    report, _ = converted
    _, (early_headers, _), (serial_headers, _) = read_warc_records(
        report["two.arc.gz"]["warc_path"]
    )
    assert (
        early_headers["arc-result-code"],
        early_headers["arc-location"],
        early_headers["warc-ip-address"],
    ) == ("302", "/to", "10.0.0.2")
    assert (serial_headers["warc-profile"], serial_headers["warc-refers-to-date"]) == (
        REVISIT_PROFILE,
        "1996-11-04T14:21:03Z",
    )
    assert "warc-ip-address" not in serial_headers


def test_reports_corruption_without_dropping_valid_records(converted):
    report, captures = converted
    counts = {
        name: (row["n_records"], row["skipped_lines"], row["is_cut_off"])
        for name, row in report.items()
    }
    assert counts == {
        "one.arc": (7, 1, True),
        "two.arc.gz": (3, 0, False),
        "broken.arc.gz": (1, 0, True),
    }
    assert (captures["cut"]["record_type"], captures["cut"]["truncated"]) == (
        "response",
        "unspecified",
    )


def test_deduplication_can_prefer_serial_number_over_date_and_skip_small_payloads(
    spark, crawl, tmp_path
):
    convert_archives(
        spark,
        str(crawl),
        str(tmp_path / "new"),
        Conversion(least_revisit_bytes=1, serial_header="x-no"),
    )
    revisits_df = read_warc(spark, str(tmp_path / "new"), with_payload=False).filter(
        "record_type = 'revisit'"
    )
    assert sorted(row["url"] for row in records(revisits_df)) == [
        "http://a.example/late",
        "http://b.example/early",
    ]


def test_empty_input_returns_no_records_and_existing_output_dir_raises(spark, tmp_path):
    assert convert_archives(spark, str(tmp_path), str(tmp_path / "new")).collect() == []
    assert read_warc(spark, str(tmp_path / "new")).collect() == []
    with pytest.raises(FileExistsError):
        convert_archives(spark, str(tmp_path), str(tmp_path / "new"))
