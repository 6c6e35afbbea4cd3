"""Storage tests: reruns, failures and restarts must not lose or duplicate rows."""

import json
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error

from quarterbook.analytics import companies, revisions
from quarterbook.explore.sql import (
    QueryError,
    adhoc_sql,
    describe_result,
    export_sql,
    run_sql,
)
from quarterbook.models import facts
from quarterbook.models.documents import export_filing_pages
from quarterbook.operators.sizing import materialize, temporary_steps
from quarterbook.periods import Period, filter_by_period, list_quarters
from quarterbook.plans.consolidation import consolidate
from quarterbook.plans.resumable_load import QuarterLoader
from quarterbook.plans.warehouse_build import (
    build_models,
    build_warehouse,
    resolve_dependencies,
)
from quarterbook.quality import checks, quarantine
from quarterbook.session import run_concurrently, unique_name
from quarterbook.sources.tables import (
    register_tables,
    read_raw_tables,
    read_table,
    read_tables,
)
from quarterbook.storage import merged
from quarterbook.storage.warehouse import NameTaken, Warehouse
from tests.support import (
    assert_same_rows,
    duckdb_records,
    make_df,
    read_records,
    records,
    write_tables,
)


def values(spark, *quarters: str):
    return make_df(
        spark,
        "raw_num",
        [{"source_file": quarter, "adsh": "a"} for quarter in quarters],
    )


def read_reference_sql(module, name: str) -> str:
    return Path(module.__file__).with_name(f"{name}.sql").read_text()


def test_replace_quarters_overwrites_only_partitions_in_scope(spark, warehouse):
    initial_df = values(spark, "2023Q1", "2023Q2", "2023Q3")
    warehouse.replace_quarters("t", initial_df, initial_df)
    warehouse.replace_quarters(
        "t", values(spark, "2023Q1", "2023Q1"), scope=values(spark, "2023Q1", "2023Q2")
    )
    for df in (warehouse.table("t"), warehouse.view("t")):
        assert sorted(row["source_file"] for row in df.collect()) == [
            "2023Q1",
            "2023Q1",
            "2023Q3",
        ]
    warehouse.replace_quarters("t", values(spark), scope=None)
    assert warehouse.table("t").isEmpty() and warehouse.view("t").isEmpty()


def test_failed_write_preserves_existing_rows(spark, warehouse):
    df = values(spark, "2023Q1")
    warehouse.replace_quarters("t", df, df)
    failing_df = df.withColumn("tag", raise_error("stopped").cast("string"))
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace_quarters("t", failing_df, df, clustered=True)
    assert warehouse.table("t").count() == 1


def test_stored_tables_can_be_registered_in_new_schema(spark, warehouse):
    df = values(spark, "2023Q1", "2023Q2")
    warehouse.replace_quarters("t", df, df)
    warehouse.create("never_filled", df.schema)
    reopened = Warehouse(spark, warehouse.location, unique_name("reopened"))
    reopened.adopt_stored_tables()
    assert_same_rows(run_sql(spark, "SELECT * FROM t", reopened.schema), records(df))
    assert reopened.table("never_filled").dtypes == df.dtypes
    with pytest.raises(LookupError, match="no table absent"):
        reopened.table("absent")


def test_warehouses_in_same_session_are_isolated(spark, tmp_path):
    row_counts = {"with space": 3, "other": 7}
    for dir_name, row_count in row_counts.items():
        Warehouse(spark, str(tmp_path / dir_name)).replace("t", spark.range(row_count))
    for dir_name, row_count in row_counts.items():
        reopened = Warehouse(spark, str(tmp_path / dir_name))
        assert reopened.table("t").count() == reopened.view("t").count() == row_count


def test_write_rejects_table_registered_at_different_location(
    spark, odd_dir, tmp_path, warehouse
):
    warehouse.replace("t", spark.range(3))
    conflicting_warehouse = Warehouse(spark, str(tmp_path), warehouse.schema)
    with pytest.raises(NameTaken):
        conflicting_warehouse.replace("t", spark.range(7))
    assert warehouse.table("t").count() == 3 and not conflicting_warehouse.has("t")

    register_tables(warehouse, odd_dir, "raw_num", "raw_num")
    with pytest.raises(NameTaken):
        warehouse.replace_quarters("raw_num", values(spark), scope=None)


def test_append_batch_rejects_table_with_different_partitioning(spark, warehouse):
    df = values(spark, "2023Q1")
    warehouse.replace_quarters("t", df, df)
    with pytest.raises(NameTaken, match="stored by"):
        warehouse.append_batch("t", df, 0, by=["source_file"])
    assert_same_rows(warehouse.table("t"), records(df))


def test_write_rejects_schema_mismatch_but_allows_reordered_columns(spark, warehouse):
    df = values(spark, "2023Q1")
    warehouse.replace_quarters("t", df, df)
    for mismatched_df in (
        df.withColumnRenamed("tag", "concept"),
        df.withColumn("qtrs", lit("4")),
        df.drop("uom"),
    ):
        for target in (
            warehouse,
            Warehouse(spark, warehouse.location, unique_name("reopened")),
        ):
            with pytest.raises(NameTaken, match="differ in the columns"):
                target.replace_quarters("t", mismatched_df, mismatched_df)
    warehouse.replace("pairs", spark.sql("SELECT 1 AS a, 2 AS b"))
    warehouse.replace("pairs", spark.sql("SELECT 4 AS b, 3 AS a"))
    assert records(warehouse.table("pairs")) == [{"a": 3, "b": 4}]


def test_quarter_rebuild_preserves_counts_and_other_partitions(
    spark, odd_dir, warehouse
):
    raw_tables = read_raw_tables(spark, odd_dir)
    initial_counts = records(build_warehouse(warehouse, raw_tables))
    other_quarter_files = {
        path
        for path in warehouse.table("balance_sheet").inputFiles()
        if "2023Q4" not in path
    }
    rebuilt_df = build_warehouse(warehouse, raw_tables, Period(2023, 4))
    assert_same_rows(
        rebuilt_df, [row for row in initial_counts if row["source_file"] == "2023Q4"]
    )
    assert other_quarter_files < set(warehouse.table("balance_sheet").inputFiles())
    report_df = warehouse.table(checks.REPORT_TABLE).filter("table_name <> 'raw_sub'")
    assert_same_rows(
        report_df, duckdb_records(odd_dir, read_reference_sql(checks, "dq_report"))
    )


def test_corrected_rows_are_removed_from_quarantine(spark, tmp_path, warehouse):
    for run_index, crdr in enumerate("XC"):
        data_dir = write_tables(
            tmp_path / str(run_index),
            {"raw_tag": [{"tag": "T", "version": "v", "crdr": crdr}]},
        )
        quarantine.quarantine_offenders(warehouse, read_raw_tables(spark, data_dir))
        counts = [
            warehouse.table(quarantine.quarantine_table(name)).count()
            for name in quarantine.TEST_NAMES
        ]
        assert sum(counts) == 1 - run_index


def test_builds_only_selected_models_and_their_dependencies(odd_dir, warehouse):
    assert resolve_dependencies(["financial_metrics"]) == [
        "stg_num",
        "stg_pre",
        "fact_balance_sheet",
        "financial_metrics",
    ]
    build_models(
        register_tables(warehouse, odd_dir, "raw_num", "raw_pre"), ["fact_cashflow"]
    )
    assert warehouse.has("fact_cashflow") and not warehouse.has("fact_balance_sheet")


def test_incremental_model_build_matches_full_build(spark, odd_dir, warehouse):
    register_tables(warehouse, odd_dir, "raw_num", "raw_pre")
    for quarter in [*list_quarters(read_table(spark, odd_dir, "raw_num")), "2023Q4"]:
        build_models(warehouse, ["financial_metrics"], Period.parse(quarter))
    expected = duckdb_records(odd_dir, read_reference_sql(facts, "financial_metrics"))
    assert_same_rows(warehouse.table("financial_metrics"), expected)


def test_interrupted_load_resumes_with_uncommitted_quarters(spark, warehouse):
    source_df = values(spark, "2023Q1", "2023Q2", "2023Q2", "2023Q3")
    interrupted_loader = QuarterLoader(warehouse, "t", source_df)
    assert interrupted_loader.run(1, before=Period(2023, 2)) == ["2023Q1"]
    committed_files = set(warehouse.table("t").inputFiles())
    interrupted_loader.write(["2023Q2"])

    restarted_loader = QuarterLoader(
        Warehouse(spark, warehouse.location, unique_name("restarted")), "t", source_df
    )
    assert (
        restarted_loader.run(2) == ["2023Q2", "2023Q3"]
        and restarted_loader.run(3) == []
    )
    assert_same_rows(warehouse.table("t"), records(source_df))
    assert committed_files < set(warehouse.table("t").inputFiles())


def test_merges_are_order_independent_and_idempotent(spark, odd_dir, warehouse):
    num, sub = read_tables(spark, odd_dir, "raw_num", "raw_sub")
    latest = revisions.latest_values_table(warehouse)
    history = companies.company_history_table(warehouse)
    quarters = list_quarters(sub)
    for period in map(Period.parse, [*reversed(quarters), quarters[-2]]):
        revisions.merge_latest_values(
            latest, filter_by_period(num, period), filter_by_period(sub, period)
        )
        companies.merge_company_history(history, filter_by_period(sub, period))
    assert_same_rows(
        latest.read(),
        duckdb_records(odd_dir, read_reference_sql(revisions, "latest_value_upsert")),
    )
    expected_history = duckdb_records(
        odd_dir, read_reference_sql(companies, "company_history_merge")
    )
    assert_same_rows(history.read().drop("filings"), expected_history)


def test_uncommitted_merge_is_not_visible_and_can_be_retried(spark, warehouse):
    def make_filing(filed: int):
        return make_df(
            spark, "raw_sub", [{"cik": 1, "filed": filed, "name": str(filed)}]
        )

    table = companies.company_history_table(warehouse)
    companies.merge_company_history(table, make_filing(1))
    companies.merge_company_history(table, make_filing(2))
    # Simulate a merge that failed after writing its data but before writing the commit marker.
    max(Path(table.location.removeprefix("file:")).glob("slot*/_layer.json")).unlink()
    assert [row["name"] for row in table.read().collect()] == ["1"]
    companies.merge_company_history(table, make_filing(2))
    assert sorted(
        (row["name"], row["is_current"]) for row in table.read().collect()
    ) == [("1", False), ("2", True)]


def test_merge_writes_only_affected_companies(spark, warehouse):
    table = companies.company_history_table(warehouse)
    for filed, company_count in enumerate((600, 30)):
        filings_df = make_df(
            spark,
            "raw_sub",
            [{"cik": cik, "filed": filed} for cik in range(company_count)],
        )
        companies.merge_company_history(table, filings_df)
    assert [layer.row_count for layer in table.layers()] == [600, 30]
    expected = records(table.read())
    table.compact()
    assert [layer.row_count for layer in table.layers()] == [600]
    assert_same_rows(table.read(), expected)


def test_repeated_upserts_bound_file_count_without_rewriting_base_layer(
    spark, warehouse
):
    def make_batch(batch_id: int, *key_range: int):
        return spark.range(*key_range, numPartitions=1).selectExpr(
            "nullif(id, 3) AS key", f"{batch_id} AS batch"
        )

    table = merged.MergedTable(warehouse, "t", make_batch(0, 1).schema, ["key"])
    table.upsert(make_batch(0, 5000))
    base_files = set(table.read().inputFiles())
    for batch_id in range(1, 51):
        table.upsert(make_batch(batch_id, batch_id, batch_id + 3))
    table_dir = Path(table.location.removeprefix("file:"))
    assert (
        len(list(table_dir.glob("slot*"))) <= merged.MAX_LAYERS + 1
        and len(list(table_dir.rglob("part-*"))) < 20
    )
    assert base_files < set(table.read().inputFiles())
    assert dict(table.read().collect()) == {
        None if key == 3 else key: min(key, 50) * (key < 53) for key in range(5000)
    }
    assert table.read().count() == 5000


def test_consolidate_unions_different_schemas_by_name(spark, odd_dir, tmp_path):
    tag = read_table(spark, odd_dir, "raw_tag")
    is_before_2023 = col("source_file") < "2023Q1"
    tag.filter(is_before_2023).select(*reversed(tag.columns)).drop(
        "crdr"
    ).write.parquet(str(tmp_path / "quarters/old"))
    tag.filter(~is_before_2023).withColumn("remark", lit("new")).write.parquet(
        str(tmp_path / "quarters/new")
    )
    expected = [
        row
        | (
            {"crdr": None, "remark": None}
            if row["source_file"] < "2023Q1"
            else {"remark": "new"}
        )
        for row in read_records(odd_dir, "raw_tag")
    ]
    assert_same_rows(
        consolidate(spark, str(tmp_path / "quarters"), "tag", str(tmp_path / "all")),
        expected,
    )
    assert (tmp_path / "quarters/old/_SUCCESS").exists()


def test_run_sql_binds_parameters_and_restores_current_schema(
    spark, odd_dir, warehouse
):
    register_tables(warehouse, odd_dir, "raw_sub")
    original_schema = spark.catalog.currentDatabase()
    # Synthetic SQL injection payload that would match every row if interpolated into the query.
    parameters = {"form": "' OR '' = '"}
    assert run_sql(
        spark, "SELECT * FROM raw_sub WHERE form = :form", warehouse.schema, parameters
    ).isEmpty()
    with pytest.raises(QueryError, match="nowhere"):
        run_sql(spark, "SELECT * FROM nowhere", warehouse.schema)
    assert spark.catalog.currentDatabase() == original_schema


def test_failed_export_leaves_no_partial_output(spark, warehouse, tmp_path):
    with pytest.raises(QueryError, match="DIVIDE_BY_ZERO"):
        export_sql(
            spark,
            "SELECT 1 / (id - 900) AS share FROM range(1000)",
            warehouse.schema,
            str(tmp_path / "out"),
        )
    assert not list(tmp_path.iterdir())
    assert (
        export_sql(
            spark, "SELECT id FROM range(1000)", warehouse.schema, str(tmp_path / "out")
        ).count()
        == 1000
    )


def test_export_preserves_duplicate_column_names_and_nested_types(
    spark, warehouse, tmp_path
):
    query = """SELECT *, array('', NULL, ' a"\\n') AS names, named_struct('x', 0.10BD, 'y', map('k', 1)) AS nested,
                     X'00FF' AS bytes, TIMESTAMP_NTZ'2024-01-01 00:00:00.000001' AS moment, NULL AS nothing
              FROM range(3) a JOIN range(3) b ON a.id = b.id + 1"""
    exported_df = export_sql(spark, query, warehouse.schema, str(tmp_path / "out"))
    assert sorted(map(tuple, exported_df.collect())) == sorted(
        map(tuple, spark.sql(query).collect())
    )
    assert all(
        path.read_text().startswith('"id","id","names"')
        for path in (tmp_path / "out").glob("part-*")
    )
    column_stats = (
        describe_result(exported_df)
        .select("column_name", "max_value", "row_count")
        .collect()
    )
    assert sorted(map(tuple, column_stats)) == [("id", 1, 2), ("id", 2, 2)]


def test_adhoc_sql_exposes_metrics_and_enforces_read_only(spark, tmp_path):
    data_dir = write_tables(tmp_path, {})
    assert (
        "percentage_of_total"
        in adhoc_sql(spark, data_dir, "TABLE financial_metrics", read_only=True).columns
    )
    for query in (
        "INSERT INTO raw_sub (adsh) VALUES ('a')",
        "WITH a AS (TABLE raw_sub) INSERT INTO raw_sub TABLE a",
    ):
        with pytest.raises(QueryError, match="PARSE_SYNTAX_ERROR"):
            adhoc_sql(spark, data_dir, query, "raw", read_only=True)


def test_filing_pages_are_strict_json_with_explicit_nulls(spark, tmp_path):
    num = make_df(
        spark, "raw_num", [{"adsh": "a", "tag": "T", "value": Decimal("0.0000000001")}]
    )
    export_filing_pages(
        make_df(spark, "raw_sub", [{"adsh": "a"}]),
        num,
        make_df(spark, "raw_pre", []),
        str(tmp_path),
    )
    (output_file,) = tmp_path.glob("source_file=2023Q1/part-*")
    document = json.loads(
        output_file.read_text(), parse_float=Decimal, parse_constant=pytest.fail
    )
    assert document["company_name"] is None and document["lines"] == []
    assert document["entries"][0]["uom"] is None and document["entries"][0][
        "value"
    ] == Decimal("0.0000000001")


def test_temporary_steps_cleans_up_only_results_materialized_in_scope(spark):
    unscoped_df = materialize(spark.range(3))
    with temporary_steps(spark):
        scoped_dfs = run_concurrently(spark, [lambda: materialize(spark.range(3))]) + [
            materialize(spark.range(3))
        ]
        temp_dirs = [
            Path(urlparse(df.inputFiles()[0]).path).parent for df in scoped_dfs
        ]
        assert all(temp_dir.exists() for temp_dir in temp_dirs)
    assert not any(temp_dir.exists() for temp_dir in temp_dirs)
    assert unscoped_df.count() == 3
