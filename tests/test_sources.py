"""Test value parsing, HTML link extraction and file ingestion."""

import logging
import re
from decimal import Decimal, localcontext
from html import unescape

import pytest
from pyspark.sql.functions import col, lit

from quarterbook.functions.dates import to_calendar_date
from quarterbook.functions.numbers import (
    subtract_amounts,
    add_amounts,
    multiply_amount,
    safe_cast_sql,
)
from quarterbook.periods import Period
from quarterbook.plans.downloads import (
    extract_archive_links,
    plan_downloads,
    select_quarter_archives,
)
from quarterbook.schemas import AMOUNT, INT, LONG
from quarterbook.sources import folders
from quarterbook.sources.delimited import parse_typed_rows
from quarterbook.sources.pages import extract_links, extract_page_links
from tests import plain_python as plain
from tests.odd_tables import NUMBER_TEXTS, make_zip
from tests.support import assert_same_rows, make_df, read_records, records

EDGE_CASE_NUMBERS = [
    "1.00000000000000000000001",
    "1e-999999999",
    "1e999999999",
    "0e50",
    "-0.0",
    "100e-2",
    "150e-2",
    "0.001e3",
    "1d",
    "0x1F",
    "\t7",
    "7\n",
    "٣",
    "e3",
    ".",
    "2147483647",
    "2147483648",
    "-2147483648",
    "9223372036854775807",
    "9223372036854775808.0",
    "9007199254740993.0",
    "-0.00000000005",
    "0.00000000004999",
    "9" * 28,
    "9" * 28 + ".99999999995",
    "0" * 60 + "1",
]


def page(
    spark,
    html: str | None,
    url: str = "https://example.org/data/sets/index.html?page=1",
):
    return make_df(spark, "index_pages", [{"page_id": 1, "url": url, "html": html}])


@pytest.mark.parametrize(
    "kind", [INT, LONG, AMOUNT], ids=lambda kind: kind.simpleString()
)
def test_safe_cast_parses_numbers_exactly_or_returns_null(spark, kind):
    df = spark.createDataFrame(
        [(text,) for text in NUMBER_TEXTS + EDGE_CASE_NUMBERS], "text string"
    )
    actual = dict(df.selectExpr("text", safe_cast_sql("text", kind)).collect())
    assert actual == {
        text: plain.typed(text, kind) for text in NUMBER_TEXTS + EDGE_CASE_NUMBERS
    }


def test_arithmetic_preserves_ten_decimal_places(spark):
    amounts = [
        Decimal(text)
        for text in (
            "0.0000000001",
            "-7.9999999999",
            "12345678901234567890123.0123456789",
        )
    ]
    df = spark.createDataFrame(
        [(a, b) for a in amounts for b in amounts],
        "a decimal(38, 10), b decimal(38, 10)",
    )
    a, b = col("a"), col("b")
    results = df.select(
        a, b, add_amounts(a, b), subtract_amounts(a, b), multiply_amount(a, lit(37))
    ).collect()
    with localcontext(plain.HIGH_PRECISION_CONTEXT):
        for left, right, total, difference, product in results:
            assert (total, difference, product) == (
                left + right,
                left - right,
                left * 37,
            )


def test_to_calendar_date_accepts_only_valid_yyyymmdd(spark):
    df = spark.createDataFrame(
        [20240229, 20230229, 20231301, 20230100, 2023011, -2023123], "int"
    ).toDF("n")
    assert [str(row[0]) for row in df.select(to_calendar_date(col("n"))).collect()] == [
        "2024-02-29",
        *["None"] * 5,
    ]


def test_period_parses_all_supported_formats():
    assert {
        Period.parse(text).label for text in ("2023Q4", "2023q4", "2023_Q4", "2023_4")
    } == {"2023Q4"}
    with pytest.raises(ValueError):
        Period.parse("2023Q5")


def test_link_extraction_matches_browser_parsing(spark):
    html = """<A title="a > b" HREF='/x?a=1&amp;b=2'> <b>One</b>  &lt;two&gt;&nbsp;</A><a name=top>none</a>
        <!-- <a href=no>no</a> --><script>'<a href=no>no</a>'</script><a href=bare href=second><img src=i></a>
        <a href>open<a href="last">end"""
    actual = sorted(
        (row["position"], row["href"], row["link_text"])
        for row in records(extract_page_links(page(spark, html)))
    )
    assert actual == [
        (1, "/x?a=1&b=2", "One  <two>"),
        (2, "bare", ""),
        (3, "", "open"),
        (4, "last", "end"),
    ]
    assert extract_page_links(page(spark, None)).isEmpty()


def test_sample_page_links_match_regex_reference(spark, sample_dir):
    anchor_re = re.compile(r"""(?is)<a\s((?:"[^"]*"|'[^']*'|[^>])*)>(.*?)</a>""")
    href_re = re.compile(r"""(?i)(?<![\w-])href\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*))""")
    expected = []
    for page_row in read_records(sample_dir, "index_pages"):
        cleaned_html = re.sub(
            r"(?is)<!--.*?-->|<script.*?</script>", "", page_row["html"] or ""
        )
        links = [
            (href_match, text)
            for attributes, text in anchor_re.findall(cleaned_html)
            if (href_match := href_re.search(attributes))
        ]
        expected += [
            {
                "page_id": page_row["page_id"],
                "position": position,
                "href": unescape("".join(href_match.groups(""))),
                "link_text": unescape(re.sub("<[^>]*>", "", text)).strip(),
            }
            for position, (href_match, text) in enumerate(links, 1)
        ]
    assert_same_rows(extract_links(spark, sample_dir), expected)
    assert (
        select_quarter_archives(spark, sample_dir)
        .filter("file_url NOT LIKE 'http%.zip'")
        .isEmpty()
    )


def test_archive_links_are_filtered_by_extension_year_and_quarter_token(spark):
    links = [
        ("../a.zip", "2023&nbsp;q4"),
        ("/data/a.zip", "2023 Q4 again"),
        ("//other.example/b.zip", "\n2023  Q1"),
        ("c.ZIP", "2023 Q2"),
        ("d.zip", "2023Q3"),
        ("e.zip", "2022 Q3"),
        ("f.zip", "Notes for 2023"),
    ]
    pages_df = page(
        spark, "".join(f'<a href="{href}">{text}</a>' for href, text in links)
    )
    assert sorted(map(tuple, extract_archive_links(pages_df, 2023).collect())) == [
        ("Q1", "https://other.example/b.zip", "2023_Q1.zip", 1),
        ("Q4", "https://example.org/data/a.zip", "2023_Q4.zip", 2),
    ]
    assert [
        row["quarter"] for row in extract_archive_links(pages_df, 2023, 1).collect()
    ] == ["Q1"]


def test_empty_download_plan_logs_warning(spark, warehouse, caplog):
    with caplog.at_level(logging.WARNING):
        assert plan_downloads(warehouse, page(spark, "<p>Moved</p>"), 2023, 2).isEmpty()
    assert "No archives found for 2023 Q2" in caplog.text


def test_line_numbers_are_continuous_across_input_splits(spark, tmp_path):
    (tmp_path / "2023/q4").mkdir(parents=True)
    lines = [
        b"qtrs\tadsh\tadsh",
        b"",
        *(b"%d\ta\xff\tignored" % line_no for line_no in range(3, 400)),
    ]
    (tmp_path / "2023/q4/num.txt").write_bytes(b"\r\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        lines_df = folders.read_text_files(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    actual = (
        parse_typed_rows(lines_df, "num")
        .select("line_no", "qtrs", "adsh", "source_file")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (line_no, line_no, "a�", "2023Q4") for line_no in range(3, 400)
    ]


def test_archive_and_document_readers_infer_quarter_from_path(spark, tmp_path):
    (tmp_path / "2020q1").mkdir()
    (tmp_path / "2020q1/2023_Q4.zip").write_bytes(make_zip({}))
    (tmp_path / "2020q1/all.json").write_text("{}")
    assert [
        row["source_file"]
        for row in records(folders.read_archive_files(spark, str(tmp_path)))
    ] == ["2023Q4"]
    documents = records(folders.read_document_files(spark, str(tmp_path)))
    assert [(row["source_file"], row["content"]) for row in documents] == [
        ("2020Q1", "{}")
    ]
