"""Tests for incremental warehouse loads: parity with a pure-Python reference and crash recovery."""

import gzip
import json
import zlib
from collections import Counter
from datetime import datetime
from operator import itemgetter

import pytest

from quarterbook.models.facts import FACT_TABLES, METRICS_TABLE
from quarterbook.periods import Period
from quarterbook.plans import json_warehouse, refresh
from quarterbook.plans.warehouse_build import build_models
from quarterbook.schemas import FILE_NAMES, RAW_TABLES
from quarterbook.session import unique_name
from quarterbook.storage import files
from quarterbook.storage.history import LoadHistory
from quarterbook.storage.warehouse import Warehouse
from tests import plain_python as plain
from tests.odd_tables import make_zip
from tests.support import assert_same_rows, make_df, read_records, records


class SimulatedCrash(Exception):
    """Raised to simulate a crash during a load."""


def stop(*args, **kwargs) -> None:
    raise SimulatedCrash


def reference_contents(kind: str, content: bytes | str) -> tuple[int, list] | None:
    """Return a file's row count and the records that identify its filings, or None if it is unreadable."""
    try:
        text = gzip.decompress(content).decode() if kind == "chunk" else content
        parsed = json.loads(text, parse_constant=lambda _: None)
    except (OSError, EOFError, zlib.error, ValueError):
        return None
    if kind == "chunk":
        return (len(parsed), parsed) if isinstance(parsed, list) else None
    filings = parsed.get("sub") if isinstance(parsed, dict) else None
    return 1, filings if isinstance(filings, list) else []


def test_json_load_reports_status_of_every_file(spark, data_dir):
    expected, seen = [], set()
    for kind in ("chunk", "document"):
        for file in sorted(
            read_records(data_dir, f"json_{kind}s"),
            key=itemgetter("landed_at", f"{kind}_id"),
        ):
            dedup_key = (
                kind,
                file["source_file"],
                file.get("file_name"),
                file["content"],
            )
            contents = (
                None if dedup_key in seen else reference_contents(kind, file["content"])
            )
            row_count, filings = contents or (0, [])
            expected.append(
                {
                    "kind": kind,
                    "file_id": file[f"{kind}_id"],
                    "source_file": file["source_file"],
                    "first_run": 1 if file["landed_at"].year < 2024 else 2,
                    "status": (
                        "repeated"
                        if dedup_key in seen
                        else "loaded" if contents else "unreadable"
                    ),
                    "row_count": row_count,
                    "filing_count": len(
                        {plain.json_field(record, "adsh", str) for record in filings}
                        - {None}
                    ),
                }
            )
            seen.add(dedup_key)
    assert_same_rows(json_warehouse.json_warehouse_load(spark, data_dir), expected)


def test_json_load_creates_no_duplicates_after_crash(spark, warehouse, monkeypatch):
    chunk = {
        "file_name": "n",
        "landed_at": datetime(2024, 1, 1),
        "content": gzip.compress(b'[{"adsh": "a"}, 1]'),
    }
    quarters = ["2023Q1", "2023Q2", "2023Q3", "2023Q1"]
    rows = [
        chunk | {"chunk_id": i, "source_file": quarter}
        for i, quarter in enumerate(quarters)
    ]
    chunks = make_df(spark, "json_chunks", rows)
    documents = make_df(
        spark, "json_documents", [{"document_id": 0, "content": "null"}]
    )
    json_warehouse.load_landed_json(warehouse, chunks.filter("chunk_id = 3"), documents)
    initial_files = set(warehouse.table("json_records").inputFiles())
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(LoadHistory, "record", stop)
        json_warehouse.load_landed_json(warehouse, chunks, documents)

    reopened = Warehouse(spark, warehouse.location, unique_name("reopened"))
    for period in (Period(2023, 2), None):
        json_warehouse.load_landed_json(reopened, chunks, documents, period)
    summary_df = json_warehouse.summarize_loaded_files(reopened).select(
        "kind", "file_id", "first_run", "status", "row_count"
    )
    assert sorted(map(tuple, summary_df.collect())) == [
        ("chunk", 0, 3, "repeated", 0),
        ("chunk", 1, 2, "loaded", 2),
        ("chunk", 2, 3, "loaded", 2),
        ("chunk", 3, 1, "loaded", 2),
        ("document", 0, 1, "loaded", 1),
    ]
    assert initial_files < set(reopened.table("json_records").inputFiles())


def reference_counts(tables: dict[str, list[dict]]) -> Counter:
    counts = Counter(
        (row["source_file"], RAW_TABLES[kind])
        for kind, rows in tables.items()
        for row in rows
    )
    num_counts = Counter(
        (row["source_file"], row["adsh"], row["tag"]) for row in tables["num"]
    )
    for line in tables["pre"]:
        if line["stmt"] in FACT_TABLES and None not in (
            join_key := (line["source_file"], line["adsh"], line["tag"])
        ):
            counts[line["source_file"], FACT_TABLES[line["stmt"]]] += num_counts[
                join_key
            ]
    return counts


def test_refreshed_tables_contain_existing_and_new_rows(spark, data_dir):
    tables = {kind: read_records(data_dir, name) for kind, name in RAW_TABLES.items()}
    before = reference_counts(tables)
    last_runs = Counter()
    for archive in read_records(data_dir, "zip_archives"):
        members, quarter = (
            plain.read_archive_members(archive["content"]) or {},
            archive["source_file"],
        )
        for kind, name in (
            FILE_NAMES.items() if set(FILE_NAMES.values()) <= set(members) else ()
        ):
            for row in plain.parse_by_header(
                plain.text_lines(members[name]) or [""], kind
            ):
                tables[kind].append(row | {"source_file": quarter})
                last_runs[quarter] = max(
                    last_runs[quarter], 1 if archive["landed_at"].year < 2025 else 2
                )
    after = reference_counts(tables)
    expected = [
        {"source_file": quarter, "table_name": name, "row_count": after[quarter, name]}
        | {
            "added_rows": after[quarter, name] - before[quarter, name],
            "last_run": last_runs[quarter],
        }
        for quarter in {quarter for quarter, _ in after}
        for name in (*RAW_TABLES.values(), *FACT_TABLES.values())
    ]
    assert_same_rows(refresh.warehouse_refresh(spark, data_dir), expected)


def test_refresh_matches_full_rebuild_after_crash_at_each_step(
    spark, warehouse, monkeypatch
):
    content = make_zip(
        dict.fromkeys(FILE_NAMES.values(), b"adsh\ttag\tstmt\tvalue\na\tCash\tBS\t5\n")
    )
    quarters = ["2023Q1", "2023Q2", "2023Q2"]
    rows = [
        {"archive_id": i, "source_file": quarter, "content": content}
        for i, quarter in enumerate(quarters)
    ]
    archives = make_df(
        spark, "zip_archives", [*rows, {"archive_id": 3, "content": content[:40]}]
    )
    refresh.refresh_warehouse(warehouse, archives.filter("archive_id < 2"))
    initial_files = (
        warehouse.table("raw_num").inputFiles()
        + warehouse.table(METRICS_TABLE).inputFiles()
    )
    unaffected_files = [path for path in initial_files if "2023Q1" in path]

    def crash_during_publish(
        session, staging_path: str, path: str, publish=files.publish
    ) -> None:
        (stop if "raw_pre" in path else publish)(session, staging_path, path)

    crash_before_history = (LoadHistory, "record", stop)
    crash_before_metrics = (refresh, "write_metrics_table", stop)
    for crash_point in (
        crash_before_history,
        (files, "publish", crash_during_publish),
        crash_before_metrics,
    ):
        with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
            patched.setattr(*crash_point)
            refresh.refresh_warehouse(warehouse, archives)
    for _ in range(2):
        history = refresh.refresh_warehouse(
            Warehouse(spark, warehouse.location, unique_name("reopened")), archives
        )

    assert dict(history.selectExpr("archive_id", "problem IS NULL").collect()) == {
        0: True,
        1: True,
        2: True,
        3: False,
    }
    assert warehouse.table("raw_num").count() == warehouse.table("raw_pre").count() == 3
    assert all(files.exists(spark, path) for path in unaffected_files)
    refreshed = records(warehouse.table(METRICS_TABLE))
    assert len(refreshed) == 5
    assert_same_rows(build_models(warehouse)[METRICS_TABLE], refreshed)
