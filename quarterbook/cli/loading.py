"""Commands that ingest data into a warehouse and build, test and update its tables."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.analytics import companies, revisions
from quarterbook.cli.options import (
    DATA_OPTION,
    PERIOD_OPTION,
    WAREHOUSE_OPTION,
    Arguments,
    command,
    open_warehouse,
    option,
)
from quarterbook.explore.summaries import store_filing_sketches
from quarterbook.models.statements import build_combined_statements
from quarterbook.periods import filter_by_period
from quarterbook.plans import archive_loads, consolidation, json_loads
from quarterbook.plans.downloads import plan_downloads
from quarterbook.plans.json_warehouse import load_landed_json
from quarterbook.plans.refresh import refresh_warehouse
from quarterbook.plans.resumable_load import QuarterLoader
from quarterbook.plans.statement_flow import build_statements_from_files
from quarterbook.plans.warehouse_build import (
    MODEL_DEPENDENCIES,
    build_models,
    build_warehouse,
)
from quarterbook.quality.checks import build_model_report, run_rules
from quarterbook.quality.landing import record_rejects
from quarterbook.quality.quarantine import quarantine_offenders
from quarterbook.quality.rules import FACT_RULES
from quarterbook.schemas import FILE_KINDS, RAW_TABLES
from quarterbook.sources.folders import FILE_READERS, ingest_files
from quarterbook.sources.tables import (
    register_tables,
    read_tables_or_empty,
    read_raw_tables,
    read_table,
    read_tables,
    table_path,
)
from quarterbook.streaming import arrivals, submissions, values
from quarterbook.streaming.feeds import (
    DownloadStreamSource,
    ParquetStreamSource,
    await_queries,
)

# Load name -> (job, input tables). Each load runs for one quarter or all quarters.
LOADS = {
    "raw": (archive_loads.load_text_tables, ["zip_archives"]),
    "facts": (archive_loads.build_facts_from_archives, ["zip_archives"]),
    "typed": (archive_loads.convert_to_typed_parquet, ["zip_archives"]),
    "statements": (build_statements_from_files, ["tsv_lines", "zip_archives"]),
    "rejects": (record_rejects, ["tsv_lines"]),
    "json-chunks": (json_loads.load_as_chunks, ["tsv_lines"]),
    "json-documents": (json_loads.load_as_documents, ["tsv_lines"]),
    "landed-json": (load_landed_json, ["json_chunks", "json_documents"]),
}

# Stream name -> (job, streaming input tables, static input tables).
STREAMS = {
    "archives": (arrivals.ingest_archives, ["zip_archives"], []),
    "deliveries": (arrivals.watch_deliveries, ["tsv_lines"], []),
    "daily-filings": (submissions.count_daily_filings, ["raw_sub"], []),
    "companies": (submissions.maintain_company_directory, ["raw_sub"], []),
    "statement-totals": (values.total_statements, ["raw_num"], ["raw_pre"]),
    "quality": (values.monitor_values, ["raw_num"], ["raw_sub"]),
    "matching": (values.match_values, ["raw_num", "raw_sub"], []),
}

INTERVAL_OPTION = option(
    "--interval",
    help="look for files this often, such as '1 minute'; by default stop once caught up",
)


@command(option("table", choices=FILE_READERS), option("folder"), DATA_OPTION)
def land(spark: SparkSession, args: Arguments) -> None:
    """Ingest a folder of downloaded files into an input table, skipping files already ingested."""
    ingest_files(
        spark, args.folder, args.table, table_path(spark, args.data, args.table)
    )


@command(
    option("year", type=int),
    option("--quarter", type=int, choices=range(1, 5)),
    DATA_OPTION,
    WAREHOUSE_OPTION,
)
def downloads(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the archives linked from the fetched index pages for a year."""
    pages_df = read_table(spark, args.data, "index_pages")
    return plan_downloads(
        open_warehouse(spark, args), pages_df, args.year, args.quarter
    )


@command(option("into", choices=LOADS), DATA_OPTION, WAREHOUSE_OPTION, PERIOD_OPTION)
def load(spark: SparkSession, args: Arguments) -> None:
    """Load archives or landed files into the warehouse."""
    job, input_tables = LOADS[args.into]
    job(
        open_warehouse(spark, args),
        *read_tables_or_empty(spark, args.data, *input_tables),
        args.period,
    )


@command(DATA_OPTION, WAREHOUSE_OPTION, PERIOD_OPTION)
def refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load new and late-arriving archives into the typed tables and rebuild the facts for the affected quarters."""
    archives_df = read_table(spark, args.data, "zip_archives", args.period)
    return refresh_warehouse(open_warehouse(spark, args), archives_df).orderBy(
        "batch_id", ascending=False
    )


@command(DATA_OPTION, WAREHOUSE_OPTION, PERIOD_OPTION)
def build(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the typed tables, build the statement tables, run all data tests and verify the row counts."""
    return build_warehouse(
        open_warehouse(spark, args), read_raw_tables(spark, args.data), args.period
    )


@command(option("table", choices=RAW_TABLES.values()), DATA_OPTION, WAREHOUSE_OPTION)
def resume(spark: SparkSession, args: Arguments) -> DataFrame:
    """Resume loading a typed table, skipping quarters already marked complete in the warehouse."""
    source_df = read_table(spark, args.data, args.table)
    loader = QuarterLoader(open_warehouse(spark, args), args.table, source_df)
    loader.run(loader.next_run_no())
    return loader.progress()


@command(DATA_OPTION, WAREHOUSE_OPTION, PERIOD_OPTION)
def combine(spark: SparkSession, args: Arguments) -> None:
    """Build a single table combining the three financial statements."""
    build_combined_statements(open_warehouse(spark, args), args.data, args.period)


@command(
    option(
        "models",
        nargs="*",
        help=f"any of {', '.join(MODEL_DEPENDENCIES)}; by default all",
    ),
    DATA_OPTION,
    WAREHOUSE_OPTION,
    PERIOD_OPTION,
)
def models(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Build staging views, fact tables and metrics, and run data tests on the fact tables."""
    warehouse = register_tables(
        open_warehouse(spark, args), args.data, "raw_num", "raw_pre"
    )
    built_models = build_models(
        warehouse, args.models or tuple(MODEL_DEPENDENCIES), args.period
    )
    fact_tables = {name: df for name, df in built_models.items() if name in FACT_RULES}
    return build_model_report(fact_tables, FACT_RULES) if fact_tables else None


@command(DATA_OPTION, WAREHOUSE_OPTION, PERIOD_OPTION)
def check(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run all data quality checks on the typed tables, quarantine invalid rows, and show the failed rules."""
    warehouse = open_warehouse(spark, args)
    tables = read_raw_tables(spark, args.data, args.period)
    quarantine_offenders(warehouse, tables)
    return filter_by_period(run_rules(warehouse, tables), args.period).filter(
        "NOT passed"
    )


@command(
    option("table", choices=["latest-values", "company-history", "filing-sketches"]),
    DATA_OPTION,
    WAREHOUSE_OPTION,
    PERIOD_OPTION,
)
def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge one quarter or all quarters into a cross-quarter table."""
    warehouse = open_warehouse(spark, args)
    num, sub = read_tables(spark, args.data, "raw_num", "raw_sub", period=args.period)
    if args.table == "latest-values":
        revisions.merge_latest_values(
            revisions.latest_values_table(warehouse), num, sub
        )
    elif args.table == "company-history":
        companies.merge_company_history(companies.company_history_table(warehouse), sub)
    else:
        store_filing_sketches(warehouse, num)


@command(option("kind", choices=FILE_KINDS), option("folder"), option("target"))
def consolidate(spark: SparkSession, args: Arguments) -> None:
    """Union per-quarter Parquet datasets into a new dataset."""
    consolidation.consolidate(spark, args.folder, args.kind, args.target)


@command(
    option("name", choices=STREAMS), DATA_OPTION, WAREHOUSE_OPTION, INTERVAL_OPTION
)
def stream(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a streaming job that processes new files in an input table."""
    job, streaming_tables, static_tables = STREAMS[args.name]
    sources = [
        ParquetStreamSource.of_table(spark, args.data, name)
        for name in streaming_tables
    ]
    static_dfs = read_tables(spark, args.data, *static_tables)
    queries = job(open_warehouse(spark, args), *sources, *static_dfs, args.interval)
    await_queries(*(queries if isinstance(queries, list) else [queries]))


@command(option("folder"), WAREHOUSE_OPTION, INTERVAL_OPTION)
def watch(spark: SparkSession, args: Arguments) -> None:
    """Watch a folder and load new .zip files into the string-typed tables, skipping duplicate archives."""
    source = DownloadStreamSource(args.folder)
    await_queries(
        arrivals.ingest_archives(open_warehouse(spark, args), source, args.interval)
    )


COMMANDS = [
    land,
    downloads,
    load,
    refresh,
    build,
    resume,
    combine,
    models,
    check,
    merge,
    consolidate,
    stream,
    watch,
]
