"""Scalability tests: file sizes, shuffles and task memory stay small as tables grow. All data is synthetic."""

import gzip
import json
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import input_file_name, lit, spark_partition_id

from quarterbook.analytics import revisions
from quarterbook.explore.lookups import company_facts
from quarterbook.explore.sql import export_sql
from quarterbook.models import documents, facts, statements
from quarterbook.operators.places import plan_partitions
from quarterbook.operators.sizing import (
    DEFAULT_MAX_OPEN_FILES,
    MAX_OPEN_FILES_SETTING,
    grouped_for_writing,
    materialize,
)
from quarterbook.plans import warehouse_build
from quarterbook.plans.refresh import rebuild_facts
from quarterbook.plans.resumable_load import QuarterLoader
from quarterbook.schemas import FILING_KEY, RAW_TABLES
from quarterbook.sources import json_payloads
from quarterbook.sources.tables import read_table, read_tables
from quarterbook.storage import exports
from tests.support import (
    assert_same_rows,
    duckdb_records,
    make_df,
    spy_on_quarters_per_write,
    records,
    sorts_before_writing,
)


def expected_records(data_dir: str, module, name: str) -> list[dict]:
    return duckdb_records(
        data_dir, Path(module.__file__).with_name(f"{name}.sql").read_text()
    )


def rows_per_file(df) -> list[int]:
    return sorted(
        row["count"] for row in df.groupBy(input_file_name()).count().collect()
    )


@pytest.mark.parametrize("text", ["one line", "two\nlines"])
def test_large_export_is_split_into_files_for_parallel_reads(
    spark, tmp_path: Path, text
):
    df = spark.range(100_001, numPartitions=1).select("id", lit(text).alias("note"))
    exports.write_csv(df, str(tmp_path / "export"))
    exported_df = exports.read_csv(spark, str(tmp_path / "export"), df.schema)
    assert (
        rows_per_file(exported_df) == [1, 100_000]
        and df.exceptAll(exported_df).isEmpty()
    )


@pytest.fixture
def regrouped(monkeypatch) -> set[str]:
    """Record the column names of every DataFrame that is repartitioned solely for a write."""
    columns: set[str] = set()

    def spy(df, *partition_cols):
        columns.update(df.columns)
        return grouped_for_writing(df, *partition_cols)

    monkeypatch.setattr("quarterbook.storage.warehouse.grouped_for_writing", spy)
    return columns


def test_rebuild_facts_reuses_join_shuffle_for_write(
    spark, odd_dir, warehouse, at_scale, regrouped
):
    for name in ("raw_num", "raw_pre"):
        warehouse.replace_quarters(
            name, read_table(spark, odd_dir, name), None, clustered=True
        )
    rebuild_facts(warehouse, warehouse.quarters("raw_num"))
    assert not regrouped
    assert_same_rows(
        warehouse.table(facts.METRICS_TABLE),
        expected_records(odd_dir, facts, "financial_metrics"),
    )


def test_partition_plan_colocates_filings_separates_quarters_and_splits_hot_keys(
    spark, monkeypatch
):
    monkeypatch.setattr("quarterbook.operators.places.ROWS_PER_PLACE", 1000)
    df = spark.range(8000).selectExpr(
        "concat('2023Q', id % 4 + 1) AS source_file",
        "if(id % 4 = 0, 'hot', string(id % 400)) AS adsh",
        "id",
    )
    result_pdf = (
        plan_partitions(FILING_KEY, df)
        .assign(df, "id")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    partitions_per_filing = result_pdf.groupby("adsh")["task"].nunique()
    assert sorted(result_pdf["id"]) == list(range(8000))
    assert (
        partitions_per_filing["hot"] == 2
        and partitions_per_filing.drop("hot").max() == 1
    )
    assert result_pdf.groupby("task")["source_file"].nunique().max() == 1
    monkeypatch.setattr("quarterbook.operators.places.MOST_ROWS_PER_PLACE", 400)
    monkeypatch.setattr("quarterbook.operators.places.ROWS_PER_PLACE", 200)
    assert plan_partitions(FILING_KEY, df).count == 20


def test_statement_tables_shuffle_each_join_side_once_despite_skew(
    spark, odd_dir, warehouse, at_scale, regrouped, capsys
):
    num, sub, pre = read_tables(spark, odd_dir, "raw_num", "raw_sub", "raw_pre")
    statements.statement_totals(num, sub, pre).explain()
    assert capsys.readouterr().out.count("Exchange ") == 2
    tables = statements.write_statement_tables(warehouse, num, sub, pre, num)
    assert not regrouped
    assert_same_rows(
        tables["balance_sheet"], expected_records(odd_dir, statements, "statement_bs")
    )


def test_chunks_are_decompressed_in_size_bounded_batches():
    texts = [None if i == 7 else f'["{i:0100000}"]' for i in range(200)]
    # The chunk whose text is None is intentionally corrupt.
    contents = [gzip.compress(text.encode()) if text else b"not gzip" for text in texts]
    batches = list(
        json_payloads._decompress_batches(
            iter([pa.record_batch({"id": range(200), "content": contents})])
        )
    )
    assert (
        max(batch.nbytes for batch in batches)
        < json_payloads.MAX_DECOMPRESSED_BATCH_BYTES + 200_000
    )
    assert pa.Table.from_batches(batches).to_pydict() == {
        "id": list(range(200)),
        "text": texts,
    }


def test_filing_documents_are_stored_as_gzip_json(spark, odd_dir):
    pages = documents.nested_filing_documents(spark, odd_dir)
    compressed_files = [
        Path(path.removeprefix("file:")).read_bytes() for path in pages.inputFiles()
    ]
    lines = [
        line
        for content in compressed_files
        for line in gzip.decompress(content).splitlines()
    ]
    assert sorted(json.loads(line)["adsh"] for line in lines) == sorted(
        row["adsh"] for row in pages.collect()
    )
    assert 4 * sum(map(len, compressed_files)) < sum(map(len, lines))


def test_merge_latest_values_keeps_each_company_in_one_partition(
    spark, warehouse, at_scale
):
    table = revisions.latest_values_table(warehouse)
    figures = [
        {"tag": f"T{i}", "ddate": 20230331, "qtrs": 0, "uom": "USD"} for i in range(20)
    ]
    for filed, reported in (
        (20230501, figures),
        (20230601, figures[:5]),
        (20230401, figures[3:8]),
    ):
        sub = make_df(
            spark,
            "raw_sub",
            [{"adsh": str(cik), "cik": cik, "filed": filed} for cik in range(40)],
        )
        num = make_df(
            spark,
            "raw_num",
            [{"adsh": str(cik), **figure} for cik in range(40) for figure in reported],
        )
        revisions.merge_latest_values(table, num, sub)
    result_pdf = table.read().withColumn("task", spark_partition_id()).toPandas()
    assert result_pdf["filed"].value_counts().to_dict() == {
        20230501: 600,
        20230601: 200,
    }
    assert (
        result_pdf["task"].nunique() > 1
        and result_pdf.groupby("cik")["task"].nunique().max() == 1
    )


def test_export_sql_limits_rows_per_file_regardless_of_partitioning(spark, warehouse):
    query = "SELECT id, :form AS form FROM range(0, 200001, 1, 1)"
    path = warehouse.folder("exports", "long")
    exported_df = export_sql(spark, query, warehouse.schema, path, {"form": "10-K"})
    assert rows_per_file(exported_df) == [1, 100_000, 100_000]


def test_quarter_loader_avoids_sort_and_keeps_all_rows_above_open_file_limit(
    spark, warehouse
):
    quarters = [f"{2000 + i}Q1" for i in range(DEFAULT_MAX_OPEN_FILES + 4)]
    source_df = make_df(
        spark, "raw_num", [{"source_file": quarter} for quarter in quarters * 3]
    ).coalesce(1)
    spark.conf.unset(MAX_OPEN_FILES_SETTING)
    assert sorts_before_writing(warehouse)
    assert (
        QuarterLoader(warehouse, "t", source_df).run(1, quarters_per_step=None)
        == quarters
    )
    assert not sorts_before_writing(warehouse)
    assert_same_rows(warehouse.table("t"), records(source_df))


def test_company_facts_joins_each_company_in_one_partition(spark, at_scale):
    rows = [
        {"adsh": str(filing), "tag": f"T{i}", "stmt": "BS"}
        for filing in range(40)
        for i in range(20)
    ]
    sub = make_df(
        spark,
        "raw_sub",
        [{"adsh": str(filing), "name": f"C{filing}"} for filing in range(40)],
    )
    facts_df = company_facts(
        make_df(spark, "raw_num", rows),
        make_df(spark, "raw_pre", rows),
        sub,
        limit=None,
    )
    result_pdf = facts_df.withColumn("task", spark_partition_id()).toPandas()
    assert len(result_pdf) == len(rows)
    assert (
        result_pdf["task"].nunique() > 1
        and result_pdf.groupby("company_name")["task"].nunique().max() == 1
    )


def test_chunk_ids_are_preserved_when_batch_is_split(spark, capsys):
    texts = spark.range(12, numPartitions=1).selectExpr(
        "id", "concat('[', id, repeat(' ', 1000000), ']') AS text"
    )
    result_df = json_payloads.chunk_records(
        materialize(json_payloads.gzip_texts(texts))
    )
    result_df.explain()
    assert "ArrowEvalPython" not in capsys.readouterr().out
    assert sorted(result_df.selectExpr("id", "int(data)").collect()) == [
        (i, i) for i in range(12)
    ]


def test_models_are_written_without_a_second_shuffle(
    spark, odd_dir, at_scale, regrouped
):
    report = warehouse_build.fact_tables_build(spark, odd_dir)
    assert_same_rows(
        report, expected_records(odd_dir, warehouse_build, "fact_tables_build")
    )
    assert not regrouped


@pytest.fixture
def long_history(spark):
    """Return a single-partition raw_num DataFrame with just enough interleaved quarters to trigger a sort on write."""
    num_rows = [
        {"adsh": str(i), "source_file": f"{2000 + i % DEFAULT_MAX_OPEN_FILES}Q1"}
        for i in range(48)
    ]
    return make_df(spark, "raw_num", num_rows * 2).coalesce(1)


def test_quarter_loader_batches_writes_to_avoid_sort(
    warehouse, long_history, monkeypatch
):
    quarters_per_write = spy_on_quarters_per_write(
        monkeypatch, "quarterbook.storage.warehouse"
    )
    loader = QuarterLoader(warehouse, "t", long_history)
    assert (
        len(loader.run(1, quarters_per_step=None)) == DEFAULT_MAX_OPEN_FILES
        and not loader.pending()
    )
    assert_same_rows(warehouse.view("t"), records(long_history))
    assert quarters_per_write == [DEFAULT_MAX_OPEN_FILES - 1, 1]


def test_build_warehouse_batches_writes_to_avoid_sort(
    spark, warehouse, long_history, monkeypatch
):
    quarters_per_write = spy_on_quarters_per_write(
        monkeypatch, "quarterbook.storage.warehouse"
    )
    staged = {name: make_df(spark, name, []) for name in RAW_TABLES.values()} | {
        "raw_num": long_history
    }
    warehouse_build.build_warehouse(warehouse, staged)
    assert_same_rows(warehouse.table("raw_num"), records(long_history))
    assert quarters_per_write[:2] == [DEFAULT_MAX_OPEN_FILES - 1, 1]
