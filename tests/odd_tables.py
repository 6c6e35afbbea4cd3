"""Generate small synthetic input tables with nulls, duplicates, ties and corrupt data.

Values are drawn from short lists so that keys collide often. The data is skewed: one filing, one company
and one landed file each account for about a third of their table.
"""

import gzip
import io
import json
import random
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal

from quarterbook.schemas import FILE_SCHEMAS, STATEMENTS

QUARTERS = ["2022Q4", "2023Q3", "2023Q4", "2024Q1"]
HOT_FILING = {"adsh": "hot", "source_file": "2023Q4"}
FILINGS = [{"adsh": f"a{i}", "source_file": QUARTERS[i % 4]} for i in range(24)]
KEY_TAGS = [
    "TotalAssets",
    "TotalLiabilities",
    "TotalEquity",
    "TotalRevenue",
    "NetResult",
    "OperatingCashFlow",
]
TAGS = [*KEY_TAGS, "TotalRevenue", "Custom", "totalassets", "", None]
DATES = [
    20221231,
    20230331,
    20230630,
    20230930,
    20231231,
    20231231,
    20231231,
    20230230,
    -2023123,
    2147483647,
    None,
]
AMOUNTS = [
    *map(
        Decimal,
        [
            "0",
            "1",
            "-1",
            "2",
            "100",
            "250.5",
            "-3000",
            "0.0000000001",
            "12345678901234567890.1234567891",
        ],
    ),
    None,
]
NAMES = [
    "Harbor One",
    "seaHARBORs",
    "HÄRBOR",
    "100% har_bor",
    " alpha ",
    "Alpha",
    "beta",
    "Gamma",
    "é" * 151,
    "",
    None,
]
TEXTS = [
    'say "a, b"',
    "back\\slash\\",
    "two\nlines\r\nmore\r",
    " padded ",
    "nan",
    "#€😀",
    "x" * 513,
    "",
    None,
    None,
]
LABELS = [
    "Net sales",
    "net  SALES net",
    "Sales, net of tax",
    "Total assets",
    "Assets",
    "Été",
    "x" * 513,
    "",
    None,
]
NUMBER_TEXTS = [
    "1",
    "0",
    "20231231",
    " 7 ",
    "1e3",
    "4.0",
    "+5",
    "-2.50",
    ".5",
    "1.",
    "12E-1",
    "n/a",
    "NaN",
    "inf",
    "1,234",
    "3000000000",
    "9007199254740993",
    "1e30",
    "0.00000000005",
    "1 2",
    " ",
    "",
]
LANDED_AT = datetime(2024, 1, 1)


def _filing(rng: random.Random) -> dict:
    edge_case_keys = [
        {
            "adsh": rng.choice([None, "", "a1", "unknown"]),
            "source_file": rng.choice(QUARTERS),
        }
    ]
    return rng.choices([HOT_FILING, rng.choice(FILINGS), *edge_case_keys], [33, 60, 7])[
        0
    ]


def _random_record(rng: random.Random, **choices: list) -> dict:
    return {name: rng.choice(values) for name, values in choices.items()}


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 10)


def _generate_values(rng: random.Random) -> list[dict]:
    choices = {
        "tag": TAGS,
        "version": ["v1"] * 6 + ["v2", None],
        "ddate": DATES,
        "qtrs": [0, 0, 0, 1, 1, 2, 3, 4, 4, -1, None],
        "uom": ["USD"] * 8 + ["EUR", None],
        "segments": [None] * 24
        + ["A=1;", "A=2;", "A=1", ";A=x=y;", "B=1;", "A=1;B=2;", "nonsense", ""],
        "coreg": [None] * 12 + ["Co", ""],
        "value": AMOUNTS,
        "footnote": TEXTS,
    }
    return [_filing(rng) | _random_record(rng, **choices) for _ in range(5000)]


def _generate_presentation_lines(rng: random.Random) -> list[dict]:
    choices = {
        "report": [1, 2, None],
        "line": [1, 2, 3, 4, None],
        "stmt": [*STATEMENTS, *STATEMENTS, "EQ", "bs", None],
        "inpth": [0, 1, 2, None],
        "tag": TAGS,
        "version": ["v1"] * 6 + ["v2", None],
        "plabel": LABELS,
        "negating": [0, 1, None],
    }
    return [_filing(rng) | _random_record(rng, **choices) for _ in range(300)]


def _generate_filings(rng: random.Random) -> list[dict]:
    keys = [
        HOT_FILING,
        *FILINGS,
        *FILINGS[:12],
        {"adsh": "a1", "source_file": "2024Q1"},
        {"adsh": None},
        {"adsh": ""},
    ]
    choices = {
        "cik": [1, 1, 1, 1, 2, 3, 4, 5, 7, 14, None],
        "name": NAMES,
        "former": NAMES,
        "sic": [100, 150, 2000, 99, -1, None],
        "countryba": ["US", "us", "US\n", None],
        "stprba": ["NY", None],
        "cityba": ["A", "", None],
        "zipba": ["1-2 a", "é", ""],
        "countryinc": ["USA", "U"],
        "fye": [930, 1231, 1341, None],
        "afs": ["1-LAF", "4-NON", None],
        "wksi": [0, 1, 2, None],
        "form": ["10-K", "10-K", "10-K/A", "10-K/A/A", "10-Q", None],
        "period": [20231231] * 3 + DATES[:2] + [202312, None],
        "fy": [2022, 2023, 2023, 1899, None],
        "fp": ["FY", "FY", "FY", "Q1", "", None],
        "prevrpt": [0, 1, -1, None],
        "filed": [
            20230215,
            20230215,
            20230801,
            20240131,
            20240301,
            20240230,
            20251231,
            None,
        ],
        "nciks": [0, 1, None],
        "accepted": [
            "2023-02-15 10:00:00.0",
            "2023-02-15 23:59:59",
            "2024-02-30 10:00:00",
            "2023-02-15 24:00:00",
            "2023-02-15 10:00:00.",
            "2024-03-01 00:00:00.123",
            None,
        ],
        "aciks": [
            None,
            None,
            None,
            "",
            "2",
            "9  10",
            "0011 x 3,4",
            "1234567890123456789",
        ],
    }
    return [key | _random_record(rng, **choices) for key in keys]


def _generate_taxonomy(rng: random.Random) -> list[dict]:
    choices = {
        "source_file": [*QUARTERS, "2021Q1"],
        "tag": TAGS,
        "version": ["v1", "v1", "v2", "v3", "é", None],
        "custom": [0, 0, 0, 1, 1, 2, None],
        "abstract": [0, 0, 1, 5, None],
        "datatype": ["monetary", "monetary", "Text", None],
        "iord": ["I", "D", "", None],
        "crdr": ["C", "C", "c", None],
        "tlabel": LABELS,
    }
    return [_random_record(rng, **choices) for _ in range(90)]


def _generate_file_lines(
    rng: random.Random, kind: str, num_rows: int, usual_header: bool = False
) -> list[str]:
    schema = FILE_SCHEMAS[kind]
    header = (
        schema.names
        if usual_header
        else rng.choice(
            [
                schema.names,
                schema.names,
                schema.names[::-1],
                schema.names[1:],
                [*schema.names, "tag", "remark", "remark", ""],
                [name.title() for name in schema.names[:2]] + schema.names[2:],
            ]
        )
    )
    numeric_columns = {
        field.name for field in schema if field.dataType.typeName() != "string"
    }
    choices = {
        "adsh": ["a1", "a2", "a1 ", ""],
        "tag": ["T", "U", ""],
        "stmt": [*STATEMENTS, "EQ", ""],
    }
    choices |= dict.fromkeys(numeric_columns, NUMBER_TEXTS)
    lines = ["\t".join(header)]
    for _ in range(num_rows):
        fields = [
            rng.choice(choices.get(name, ['"q', "é\\", " x", ""])) for name in header
        ]
        (line_fields,) = rng.choices(
            [fields, fields[:3], fields * 2, [], header], [20, 2, 2, 1, 1]
        )
        lines.append("\t".join(line_fields))
    return lines


def _generate_tsv_line_records(rng: random.Random) -> list[dict]:
    rows = []
    for delivery_id in range(9):
        row_counts = {
            "num": 450 if delivery_id == 1 else 30,
            "pre": 12,
            "sub": 4,
            "tag": 5,
        }
        files = {
            f"{kind}.txt": _generate_file_lines(
                rng,
                kind,
                0 if delivery_id == 4 else num_rows,
                usual_header=delivery_id == 0,
            )
            for kind, num_rows in row_counts.items()
        }
        files["NUM.TXT"] = ["unrelated", "lines"]
        if delivery_id % 4 == 2:
            del files["tag.txt"]
        for name, lines in files.items():
            landed_at = LANDED_AT + timedelta(hours=rng.randrange(100))
            first_line_no = 2 if (delivery_id, name) == (3, "pre.txt") else 1
            quarter = [*QUARTERS[:3], "2025Q1"][delivery_id % 4]
            file_metadata = {
                "delivery_id": delivery_id,
                "source_file": quarter,
                "file_name": name,
            }
            for line_no, line in enumerate(lines, first_line_no):
                line_landed_at = landed_at + timedelta(microseconds=rng.randrange(9))
                rows.append(
                    file_metadata
                    | {"line_no": line_no, "content": line, "landed_at": line_landed_at}
                )
    return rows


def make_zip(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive from a mapping of member names to contents."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def _generate_archives(rng: random.Random) -> list[dict]:
    def generate_members(
        line_sep: bytes = b"\n", suffix: bytes = b"\n"
    ) -> dict[str, bytes]:
        return {
            f"{kind}.txt": line_sep.join(
                line.encode() for line in _generate_file_lines(rng, kind, 14)
            )
            + suffix
            for kind in FILE_SCHEMAS
        }

    valid_zip = make_zip(
        generate_members() | {"readme.htm": b"<p>", "old/": b"", "old/num.txt": b"x"}
    )
    contents = [
        valid_zip,
        make_zip(generate_members(b"\r\n", b"\r\n")),
        make_zip(generate_members(suffix=b"")),
        valid_zip,
        make_zip(
            {
                name: text.replace("é".encode(), b"\xe4\xff")
                for name, text in generate_members().items()
            }
        ),
        make_zip(
            {
                name: text
                for name, text in generate_members().items()
                if name != "tag.txt"
            }
        ),
        make_zip(generate_members() | {"tag.txt": b""}),
        valid_zip[: len(valid_zip) // 2],
        b"",
        b"<html>Not found</html>",
        make_zip(
            generate_members() | {"readme.htm": b"checked last"}, zipfile.ZIP_STORED
        ).replace(b"checked", b"changed"),
        make_zip({}),
    ]
    quarters = ["2023Q4", "2023Q4", "2021Q2"]
    return [
        {
            "archive_id": archive_id,
            "source_file": quarters[archive_id % 3],
            "landed_at": LANDED_AT,
            "content": content,
        }
        for archive_id, content in enumerate(contents)
    ]


def _generate_json_records(rng: random.Random, count: int) -> list:
    numeric_choices = [
        3,
        3.0,
        20231231.0,
        1.5,
        3e9,
        1e30,
        -0.0,
        "12.5",
        float("nan"),
        None,
        True,
        [1],
    ]
    string_choices = [
        "a1",
        "a2",
        "NaN",
        'say "NaN", NaN\\',
        "é😀",
        "",
        7,
        float("nan"),
        None,
        {"nested": 1},
    ]
    choices = {
        **dict.fromkeys(["adsh", "tag", "uom", "name", "plabel"], string_choices),
        "stmt": [*STATEMENTS, "bs", 1, None],
        **dict.fromkeys(["cik", "ddate", "report", "line", "value"], numeric_choices),
        "ADSH": string_choices,
    }
    rows = [_random_record(rng, **choices) for _ in range(count)]
    return [{key: row[key] for key in row if rng.random() < 0.9} for row in rows] + [
        None,
        5,
        "text",
        [],
        {},
    ]


def _generate_chunks(rng: random.Random) -> list[dict]:
    text = json.dumps(_generate_json_records(rng, 150))
    parseable = [
        text,
        text,
        json.dumps(_generate_json_records(rng, 40), ensure_ascii=False),
        "[]",
        " [1]\n",
    ]
    malformed = [text[:-9], "[{}] []", "[1],2", "{}", ""]
    contents = [gzip.compress(text.encode()) for text in parseable + malformed]
    contents += [contents[0][:-6], gzip.compress(b'["\xff"]'), b""]
    file_metadata = {"file_name": "num_0.json.gz", "landed_at": LANDED_AT}
    return [
        file_metadata
        | {
            "chunk_id": chunk_id,
            "source_file": QUARTERS[chunk_id % 2],
            "content": content,
        }
        for chunk_id, content in enumerate(contents)
    ]


def _generate_documents(rng: random.Random) -> list[dict]:
    full_doc = json.dumps(
        {
            "num": _generate_json_records(rng, 60),
            "sub": _generate_json_records(rng, 20),
            "pre": [],
            "tag": [],
        }
    )
    num_only_doc = json.dumps({"num": _generate_json_records(rng, 9)})
    texts = [
        full_doc,
        num_only_doc,
        full_doc[:-3],
        full_doc + "}",
        f"[{full_doc}]",
        '{"num": 1}',
        '{"num": []}',
        "",
    ]
    return [
        {"document_id": doc_id, "landed_at": LANDED_AT, "content": text}
        for doc_id, text in enumerate(texts)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate records for every table except the index pages, keyed by table name."""
    rng = random.Random(seed)
    return {
        "raw_num": _with_duplicates(rng, _generate_values(rng)),
        "raw_pre": _with_duplicates(rng, _generate_presentation_lines(rng)),
        "raw_sub": _with_duplicates(rng, _generate_filings(rng)),
        "raw_tag": _with_duplicates(rng, _generate_taxonomy(rng)),
        "tsv_lines": _generate_tsv_line_records(rng),
        "zip_archives": _generate_archives(rng),
        "json_chunks": _generate_chunks(rng),
        "json_documents": _generate_documents(rng),
    }
