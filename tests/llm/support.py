"""Helpers for building small test corpora. All words, names and numbers are synthetic."""

import io
import random
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from importlib.resources import files
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "north": "ka lo mi ren tu sva ob hel ni dor".split(),
    "south": "bé qua zi ção pa ul fe gri ño ja".split(),
    "east": "ба ло ни ст ву ря ко же ми да".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "\x00",
    "\ufeffé😀 中文\u00a0İß",
    "x" * 60_000,
    "12 34",
]

_DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def random_words(
    rng: random.Random, num_words: int, language: str = "north"
) -> list[str]:
    """Generate `num_words` random words of one to four syllables."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 2, 3, 3, 4, 4])))
        for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    """Generate a text of `num_words` random words."""
    return " ".join(random_words(rng, num_words, language))


def random_texts_from_parts(
    rng: random.Random,
    parts: list[str],
    num_texts: int,
    repeats: tuple[int, ...] = (1, 1, 1, 2, 3),
) -> list[str]:
    """Generate texts by concatenating random edge-case fragments from `parts`."""
    return [
        "".join(
            rng.choice(parts) * rng.choice(repeats) for _ in range(rng.randrange(16))
        )
        for _ in range(num_texts)
    ]


def document_table(rows: Iterable[str | dict | None]) -> pa.Table:
    """Build an Arrow table of documents from texts or records. `doc_id` defaults to the row index."""
    records = [
        {"doc_id": index} | (row if isinstance(row, dict) else {"text": row})
        for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(records, _DOCUMENTS)


def documents(
    spark: SparkSession, rows: Iterable[str | dict | None], *conflicting_columns: str
) -> DataFrame:
    """Build a DataFrame from `document_table`, adding columns whose names collide with those an operator creates."""
    extra_columns = {name: lit("extra") for name in conflicting_columns}
    return (
        spark.createDataFrame(document_table(rows))
        .coalesce(3)
        .withColumns(extra_columns)
    )


def write_documents(folder: Path, rows: Iterable[str | dict | None]) -> str:
    """Write the documents to `folder` as Parquet and return the corpus directory."""
    pq.write_table(document_table(rows), folder / "documents.parquet")
    return str(folder)


def run_reference_sql(data_dir: str, query_name: str) -> list[dict]:
    """Run the named SQL file in DuckDB against the documents in `data_dir` and return the result rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        result = connection.sql(
            files("quarterbook.llm").joinpath(f"{query_name}.sql").read_text()
        )
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def is_jvm_only(df: DataFrame) -> bool:
    """Return whether the physical plan of `df` runs entirely in the JVM."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return not re.search("Python|Arrow|Pandas", plan.getvalue())
