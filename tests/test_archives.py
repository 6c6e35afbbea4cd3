"""Test the archive ingestion jobs against pure-Python reference implementations."""

import hashlib
import random
from collections import Counter, defaultdict
from decimal import Decimal, localcontext

import pytest

from quarterbook.periods import Period
from quarterbook.plans import archive_loads
from quarterbook.plans.statement_flow import quarter_statement_flow
from quarterbook.schemas import (
    AMOUNT,
    FILE_NAMES,
    FILE_KINDS,
    REQUIRED_FILES,
    STATEMENTS,
)
from quarterbook.sources import archives
from quarterbook.sources.tables import read_table
from quarterbook.streaming.arrivals import stream_file_ingest
from tests import plain_python as plain
from tests.odd_tables import make_zip
from tests.support import assert_same_rows, make_df, read_records, records


def readable(data_dir: str, complete: bool):
    """Yield each archive with its table files' lines keyed by kind. If `complete`, skip archives missing a file."""
    for archive in read_records(data_dir, "zip_archives"):
        members = plain.read_archive_members(archive["content"]) or {}
        files = {
            kind: plain.text_lines(members[name])
            for kind, name in FILE_NAMES.items()
            if name in members
        }
        if len(files) == len(FILE_KINDS) or not complete:
            yield archive, files


def test_lists_members_with_checksums(spark, data_dir):
    expected = []
    for archive in read_records(data_dir, "zip_archives"):
        key = {
            "archive_id": archive["archive_id"],
            "source_file": archive["source_file"],
        }
        members = plain.read_archive_members(archive["content"])
        if members is None:
            null_fields = dict.fromkeys(
                ["member_name", "wanted", "byte_count", "line_count", "sha256"]
            )
            expected.append(key | {"readable": False} | null_fields)
        for name, content in (members or {}).items():
            expected.append(
                key
                | {
                    "readable": True,
                    "member_name": name,
                    "wanted": name in REQUIRED_FILES,
                    "byte_count": len(content),
                    "line_count": content.count(b"\n")
                    + (content[-1:] not in (b"", b"\n")),
                    "sha256": hashlib.sha256(content).hexdigest(),
                }
            )
    assert_same_rows(archives.scan_zip_members(spark, data_dir), expected)


def test_raw_load_parses_every_record_by_position(spark, data_dir):
    expected = [
        {
            "archive_id": archive["archive_id"],
            "source_file": archive["source_file"],
            "table_name": kind,
            "line_no": line_no,
            "fields": fields,
        }
        for archive, files in readable(data_dir, complete=True)
        for kind, lines in files.items()
        for line_no, fields in plain.parse_by_position(lines, kind)
    ]
    assert_same_rows(archive_loads.archive_raw_load(spark, data_dir), expected)


def test_facts_join_values_to_presentation_lines_across_archives(spark, data_dir):
    values, labels = [], defaultdict(list)
    for archive, files in readable(data_dir, complete=True):
        for _, fields in plain.parse_by_position(files["num"], "num"):
            values.append(
                (
                    (archive["source_file"], fields[0], fields[1]),
                    plain.typed(fields[8], AMOUNT),
                )
            )
        for _, fields in plain.parse_by_position(files["pre"], "pre"):
            if fields[0] and fields[6] and fields[3] in STATEMENTS:
                labels[archive["source_file"], fields[0], fields[6]].append(
                    (fields[3], fields[8])
                )
    columns = ["source_file", "adsh", "tag", "value", "stmt", "plabel"]
    expected = [
        dict(zip(columns, [*join_key, -1 if value is None else value, *line]))
        for join_key, value in values
        for line in labels[join_key]
    ]
    assert expected
    assert_same_rows(archive_loads.archive_to_facts(spark, data_dir), expected)


def test_typed_parquet_load_reports_row_and_null_counts(spark, data_dir):
    row_counts, null_counts = Counter(), Counter()
    for archive, files in readable(data_dir, complete=False):
        for kind, lines in files.items():
            for record in plain.parse_by_header(lines, kind):
                row_counts.update(
                    (archive["source_file"], kind, column) for column in record
                )
                null_counts.update(
                    (archive["source_file"], kind, column)
                    for column in record
                    if record[column] is None
                )
    columns = ["source_file", "table_name", "column_name", "row_count", "null_count"]
    expected = [
        dict(zip(columns, [*key, count, null_counts[key]]))
        for key, count in row_counts.items()
    ]
    assert_same_rows(archive_loads.archive_to_typed_parquet(spark, data_dir), expected)


def typed_records_by_quarter(
    data_dir: str,
) -> dict[tuple[str, str], dict[str, list[dict]]]:
    """Return typed records grouped by (quarter, origin), then by file kind."""
    files = defaultdict(dict)
    for line in read_records(data_dir, "tsv_lines"):
        files[line["source_file"], line["delivery_id"], line["file_name"]][
            line["line_no"]
        ] = line["content"]
    landed_files = {(quarter, name) for quarter, _, name in files}
    complete_quarters = {
        quarter
        for quarter, _ in landed_files
        if all((quarter, name) in landed_files for name in REQUIRED_FILES)
    }
    tables = defaultdict(lambda: defaultdict(list))
    for (quarter, _, name), lines in files.items():
        if quarter in complete_quarters and name in REQUIRED_FILES and 1 in lines:
            kind = name.removesuffix(".txt")
            tables[quarter, "landed"][kind] += plain.parse_by_header(
                [lines[line_no] for line_no in sorted(lines)], kind
            )
    for archive, members in readable(data_dir, complete=False):
        for kind, lines in members.items():
            if archive["source_file"] not in complete_quarters:
                tables[archive["source_file"], "archive"][
                    kind
                ] += plain.parse_by_header(lines, kind)
    return tables


def test_statement_flow_falls_back_to_archives(spark, data_dir):
    joined_values = defaultdict(list)
    for (quarter, origin), tables in typed_records_by_quarter(data_dir).items():
        filing_counts = Counter(row["adsh"] for row in tables["sub"] if row["adsh"])
        line_counts = Counter(
            (row["adsh"], row["tag"], row["stmt"])
            for row in tables["pre"]
            if row["tag"]
        )
        for row in tables["num"]:
            for stmt in STATEMENTS:
                fanout = (
                    filing_counts[row["adsh"]]
                    * line_counts[row["adsh"], row["tag"], stmt]
                )
                joined_values[quarter, row["adsh"], stmt, origin] += [
                    row["value"]
                ] * fanout
    with localcontext(plain.HIGH_PRECISION_CONTEXT):
        expected = [
            dict(zip(["source_file", "adsh", "statement_type", "origin"], key))
            | {
                "total_value": (
                    sum(filter(None, values), Decimal(0))
                    if set(values) != {None}
                    else None
                )
            }
            for key, values in joined_values.items()
            if values
        ]
    assert {row["origin"] for row in expected} == {"landed", "archive"}
    assert_same_rows(quarter_statement_flow(spark, data_dir), expected)


def test_stream_loads_each_distinct_archive_once(spark, data_dir):
    distinct_archives = {
        (archive["source_file"], archive["content"]): files
        for archive, files in readable(data_dir, True)
    }
    row_counts = defaultdict(list)
    for (quarter, _), files in distinct_archives.items():
        for kind, lines in files.items():
            if rows := plain.parse_by_position(lines, kind):
                row_counts[quarter, kind].append(len(rows))
    expected = [
        {
            "source_file": quarter,
            "table_name": kind,
            "archive_count": len(counts),
            "row_count": sum(counts),
        }
        for (quarter, kind), counts in row_counts.items()
    ]
    assert_same_rows(stream_file_ingest(spark, data_dir), expected)


def test_unpacks_lines_and_multibyte_characters_across_block_boundaries(
    spark, monkeypatch
):
    monkeypatch.setattr(archives, "BLOCK_BYTES", 3)
    content = make_zip(
        {"num.txt": "é€😀\r\n\r\na long line\nlone\rreturn\nend".encode()}
    )
    lines_df = archives.unpack_lines(
        make_df(spark, "zip_archives", [{"archive_id": 1, "content": content}]), False
    )
    actual = {row["line_no"]: row["content"] for row in records(lines_df)}
    assert actual == {1: "é€😀", 2: "", 3: "a long line", 4: "lone\rreturn", 5: "end"}


@pytest.mark.parametrize("kept_bytes", [0, 60, 1000])
def test_lines_match_whether_member_is_cached_or_decompressed_again(
    spark, monkeypatch, kept_bytes
):
    def split_lines(content: bytes) -> list[str]:
        *terminated_lines, remainder = plain.text_lines(content)
        return [*terminated_lines, remainder] if remainder else terminated_lines

    monkeypatch.setattr(archives, "BLOCK_BYTES", 7)
    monkeypatch.setattr(archives, "KEPT_BYTES", kept_bytes)
    # Synthetic content with invalid UTF-8 and mixed line endings.
    rng = random.Random(5)
    fragments = [
        b"a",
        b"\n",
        b"\r",
        b"\r\n",
        b"\xff",
        b"\xe2\x82",
        b"\xed\xa0\x80",
        "é😀".encode(),
    ]
    archive_members = [
        {
            name: b"".join(rng.choices(fragments, k=rng.randrange(30)))
            for name in REQUIRED_FILES
        }
        for _ in range(40)
    ]
    source_df = make_df(
        spark,
        "zip_archives",
        [
            {"archive_id": i, "content": make_zip(members)}
            for i, members in enumerate(archive_members)
        ],
    )
    expected = [
        {"archive_id": i, "file_name": name, "line_no": line_no, "content": line}
        for i, members in enumerate(archive_members)
        for name, content in members.items()
        for line_no, line in enumerate(split_lines(content), 1)
    ]
    assert_same_rows(
        archives.unpack_lines(source_df, True).select(*expected[0]), expected
    )


def test_fact_load_is_idempotent_and_records_rejected_archives(
    spark, odd_dir, warehouse
):
    source_df = read_table(spark, odd_dir, "zip_archives")
    initial_rows = records(
        archive_loads.build_facts_from_archives(warehouse, source_df)["fact_cashflow"]
    )
    rerun_tables = archive_loads.build_facts_from_archives(
        warehouse, source_df, Period(2023, 4)
    )
    assert {row["source_file"] for row in records(rerun_tables["fact_cashflow"])} == {
        "2023Q4"
    }
    assert_same_rows(warehouse.table("fact_cashflow"), initial_rows)

    reasons = {
        row["archive_id"]: row["problem"]
        for row in records(warehouse.table(archive_loads.REJECTED_TABLE))
    }
    assert sorted(reasons) == [5, 7, 8, 9, 10, 11]
    assert reasons[5] == "incomplete: lacks tag.txt" and reasons[10].startswith(
        "unreadable"
    )
    results = records(warehouse.table(archive_loads.FACT_TESTS_TABLE))
    assert Counter(row["tested"] for row in results) == {"all": 8, "2023Q4": 8}


LOAD_JOBS = {
    "typed": archive_loads.convert_to_typed_parquet,
    "raw": archive_loads.load_text_tables,
    "facts": archive_loads.build_facts_from_archives,
}


@pytest.mark.parametrize(
    "order", ["typed raw typed", "raw typed raw", "facts typed facts"]
)
def test_loading_one_quarter_preserves_other_partitions(spark, warehouse, order):
    def list_q1_files() -> set[str]:
        paths = (
            path
            for name in warehouse.stored_tables()
            for path in warehouse.table(name).inputFiles()
        )
        return {path for path in paths if "source_file=2023Q1" in path}

    members = dict.fromkeys(REQUIRED_FILES, b"adsh\ttag\na\tT\t1\tBS\t0\tH\tT\n")
    contents = make_zip(members), make_zip({"num.txt": b"adsh\nb"})
    q1_archives = [
        {"archive_id": i, "content": content} for i, content in enumerate(contents)
    ]
    *initial_loads, final_load = (LOAD_JOBS[name] for name in order.split())
    for load in initial_loads:
        load(warehouse, make_df(spark, "zip_archives", q1_archives))
    files_before = list_q1_files()
    loaded_tables = final_load(
        warehouse,
        make_df(
            spark,
            "zip_archives",
            [q1_archives[0] | {"archive_id": 3, "source_file": "2023Q2"}],
        ),
    )
    assert list_q1_files() == files_before
    assert {
        row["source_file"] for df in loaded_tables.values() for row in records(df)
    } == {"2023Q2"}


def test_reports_unknown_columns(spark, warehouse):
    content = make_zip({"tag.txt": b"tag\tcolour\nT\tred\n"})
    source_df = make_df(spark, "zip_archives", [{"archive_id": 1, "content": content}])
    tables = archive_loads.convert_to_typed_parquet(warehouse, source_df)
    assert [row["tag"] for row in records(tables["tag"])] == ["T"] and tables[
        "num"
    ].isEmpty()
    assert [
        row["column_name"]
        for row in records(warehouse.table(archive_loads.UNKNOWN_COLUMNS_TABLE))
    ] == ["colour"]
