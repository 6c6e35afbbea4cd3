"""Tests for reading and writing JSON, using Python's json module as the reference."""

import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, to_json

from quarterbook.functions.variants import (
    parse_single_json,
    parse_array_elements,
    unwrap_parsed_json,
)
from quarterbook.models import json_tables
from quarterbook.operators.sizing import union_by_name
from quarterbook.plans import json_loads
from quarterbook.schemas import INT, LONG
from quarterbook.sources.folders import read_chunk_files
from quarterbook.sources.json_payloads import chunk_records
from quarterbook.sources.tables import read_table
from quarterbook.storage.exports import write_chunk_files
from tests import plain_python as plain
from tests.support import assert_same_rows, make_df, read_records, records, write_tables

SECTION_LABELS = {"BS": "Balance Sheet", "CF": "Cash Flow", "IS": "Income Statement"}


def chunk_rows(data_dir: str):
    for chunk in read_records(data_dir, "json_chunks"):
        for position, record in enumerate(plain.chunk_elements(chunk["content"]), 1):
            yield {
                "chunk_id": chunk["chunk_id"],
                "position": position,
                "source_file": chunk["source_file"],
            }, record


def fields(record, **field_types) -> dict:
    return {
        key: plain.json_field(record, key, field_type)
        for key, field_type in field_types.items()
    }


def landed(spark, *lines: str, file_name: str = "num.txt", first: int = 1):
    file_key = {"delivery_id": 1, "file_name": file_name}
    rows = (
        file_key | {"line_no": line_no, "content": content}
        for line_no, content in enumerate(lines, first)
    )
    return make_df(spark, "tsv_lines", rows)


def test_only_unquoted_nan_becomes_null(spark):
    expected = {
        "[NaN,NaN]": "[null,null]",
        '{"NaN":"a NaN"}': '{"NaN":"a NaN"}',
        r'[NaN,"\"NaN",{"NaN":NaN}]': r'[null,"\"NaN",{"NaN":null}]',
        "[1NaN]": None,
        "[-NaN]": None,
        "NaN NaN": None,
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(
            df.select(
                "text", to_json(unwrap_parsed_json(parse_single_json(col("text"))))
            ).collect()
        )
        == expected
    )


def test_records_have_strictly_typed_fields(spark, data_dir):
    expected = [
        key
        | {
            "field_count": (
                sum(value is not None for value in record.values())
                if isinstance(record, dict)
                else 0
            )
        }
        | fields(record, adsh=str, tag=str, stmt=str, cik=LONG, ddate=INT, value=float)
        for key, record in chunk_rows(data_dir)
    ]
    assert_same_rows(json_tables.scan_json_records(spark, data_dir), expected)


def test_sections_label_each_statement_line_once(spark, data_dir):
    expected = [
        key
        | {"section_type": label}
        | fields(record, adsh=str, report=INT, line=INT, tag=str, plabel=str)
        for key, record in chunk_rows(data_dir)
        if (label := SECTION_LABELS.get(plain.json_field(record, "stmt", str)))
    ]
    assert_same_rows(json_tables.json_section_union(spark, data_dir), expected)


def test_document_values_use_first_matching_company_name(spark, data_dir):
    expected = []
    for document in read_records(data_dir, "json_documents"):
        parsed = plain.parse_json(document["content"])
        members = parsed if isinstance(parsed, dict) else {}
        arrays = {
            key: value for key, value in members.items() if isinstance(value, list)
        }
        filings = [
            fields(record, adsh=str, name=str) for record in arrays.get("sub", [])
        ]
        for position, record in enumerate(arrays.get("num", []), 1):
            adsh = plain.json_field(record, "adsh", str)
            name = next(
                (
                    filing["name"]
                    for filing in filings
                    if adsh is not None and filing["adsh"] == adsh
                ),
                None,
            )
            key = {
                "document_id": document["document_id"],
                "position": position,
                "source_file": document["source_file"],
            }
            expected.append(
                key
                | {"adsh": adsh, "company_name": name}
                | fields(record, tag=str, uom=str, value=float)
            )
    assert_same_rows(json_tables.scan_json_document(spark, data_dir), expected)


def test_unreadable_chunks_are_recorded_but_empty_ones_are_not(
    spark, odd_dir, warehouse
):
    json_tables.load_chunks(
        warehouse, read_table(spark, odd_dir, "json_chunks"), ["chunk_id"]
    )
    unreadable = records(warehouse.table(json_tables.UNREADABLE_CHUNKS_TABLE))
    assert sorted(row["chunk_id"] for row in unreadable) == [5, 6, 7, 8, 9, 10, 11, 12]


def test_pack_chunks_preserves_line_order(spark, at_scale):
    lines = landed(
        spark, "a\tb\ta", '1\t"x\\\tignored\tsurplus', "", "2", *map(str, range(3, 8))
    )
    chunks = {
        row["chunk_no"]: json.loads(row["text"])
        for row in records(json_loads.pack_chunks(lines, 3))
    }
    assert chunks[0] == [
        {"a": "1", "b": '"x\\'},
        {"a": "2", "b": None},
        {"a": "3", "b": None},
    ]
    assert [[record["a"] for record in chunks[chunk_no]] for chunk_no in (1, 2)] == [
        ["4", "5", "6"],
        ["7"],
    ]


def test_chunk_files_round_trip(spark, tmp_path):
    write_chunk_files(
        json_loads.pack_chunks(landed(spark, "a", *map(str, range(450)))), str(tmp_path)
    )
    sizes = [
        len(json.loads(gzip.decompress(path.read_bytes())))
        for path in Path(tmp_path).glob("*/part-*.gz")
    ]
    assert sorted(sizes) == [50, 200, 200]
    assert [
        row["source_file"] for row in records(read_chunk_files(spark, str(tmp_path)))
    ] == ["2023Q1"] * 3


def test_chunk_load_is_idempotent(spark, warehouse):
    lines = landed(spark, "stmt", "BS", "CF", "EQ").union(
        landed(spark, "no header", file_name="pre.txt", first=2)
    )
    initial_files = json_loads.load_as_chunks(warehouse, lines).inputFiles()
    assert json_loads.load_as_chunks(warehouse, lines).inputFiles() == initial_files
    assert [
        warehouse.view(view).count() for view, _ in json_tables.SECTIONS.values()
    ] == [1, 1, 0]
    assert [
        row["file_name"]
        for row in records(warehouse.table(json_loads.FAILED_FILES_TABLE))
    ] == ["pre.txt"]


def test_delivery_loads_as_one_document_or_raises_if_too_large(
    spark, odd_dir, warehouse, monkeypatch
):
    lines = read_table(spark, odd_dir, "tsv_lines")
    loaded_df = json_loads.load_as_documents(warehouse, lines)
    assert (
        loaded_df.count()
        == loaded_df.select("source_file", "delivery_id").distinct().count()
    )
    assert sorted(
        row["delivery_id"]
        for row in records(warehouse.table(json_loads.INCOMPLETE_TABLE))
    ) == [2, 3, 6]
    monkeypatch.setattr(json_loads, "VARIANT_BYTES", 4000)
    with pytest.raises(json_loads.DeliveryTooLarge, match=r"delivery \d+ of 20\d\dQ\d"):
        json_loads.load_as_documents(warehouse, lines)


def test_40_mb_delivery_resolves_company_name_for_every_row(spark, warehouse):
    num_lines = landed(spark, "adsh\tfootnote", *["a\t" + "x" * 1000] * 40_000)
    other_lines = [
        landed(spark, "adsh\tname", "a\tHarbor", file_name=f"{kind}.txt")
        for kind in ("pre", "sub", "tag")
    ]
    loaded_df = json_loads.load_as_documents(
        warehouse, union_by_name([num_lines, *other_lines])
    )
    by_company = json_tables.extract_document_values(
        loaded_df.withColumnRenamed("delivery_id", "document_id")
    ).groupBy("company_name")
    assert loaded_df.count() == 1 and dict(by_company.count().collect()) == {
        "Harbor": 40_000
    }


def test_duplicate_json_keys_keep_last_value_without_dropping_rows(spark, tmp_path):
    payload = '[{"adsh": "old", "stmt": "BS", "adsh": "new"}, {"adsh": "other", "stmt": "BS"}]'
    tables = {
        "json_chunks": [{"chunk_id": 1, "content": gzip.compress(payload.encode())}],
        "json_documents": [
            {"document_id": 1, "content": f'{{"num": [], "num": {payload}}}'}
        ],
    }
    for job in (
        json_tables.scan_json_records,
        json_tables.json_section_union,
        json_tables.scan_json_document,
    ):
        spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
        assert sorted(
            row["adsh"] for row in records(job(spark, write_tables(tmp_path, tables)))
        ) == ["new", "other"]


def test_parse_array_elements_accepts_only_well_formed_arrays(spark):
    malformed = ["[1],2", "[1] [2]", "[1", "['a']", "[Infinity]", "[1,]", "{}", "7", ""]
    texts = ["[]", '[NaN, null, {"a": "NaN"}, [1]]', *malformed]
    result_df = spark.createDataFrame(zip(texts), "text string").select(
        to_json(parse_array_elements(col("text")))
    )
    assert [row[0] for row in result_df.collect()] == [
        "[]",
        '[null,null,{"a":"NaN"},[1]]',
        *[None] * 9,
    ]


def test_oversized_files_are_not_marked_unreadable(spark, warehouse):
    content = gzip.compress(
        json.dumps([{"footnote": "x" * 1_000_000}] * 140).encode(), 1
    )
    chunks = make_df(spark, "json_chunks", [{"chunk_id": 1, "content": content}])
    assert chunk_records(chunks).filter("problem IS NULL").count() == 140

    # Spark's JSON parser also rejects strings longer than 20 million characters.
    documents = make_df(
        spark,
        "json_documents",
        [{"document_id": 7, "content": json.dumps({"num": ["x" * 21_000_000]})}],
    )
    with pytest.raises(Exception, match='too large for a variant in .*"document_id":7'):
        json_tables.load_documents(warehouse, documents, ["document_id"], documents)
