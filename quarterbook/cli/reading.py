"""Commands for querying and exporting data, and for model training and scoring."""

import inspect

from pyspark.sql import DataFrame, SparkSession

from quarterbook.analytics import (
    companies,
    filings,
    fundamentals,
    layouts,
    revisions,
    taxonomy,
)
from quarterbook.cli.options import (
    DATA_OPTION,
    OUTPUT_OPTION,
    PERIOD_OPTION,
    WAREHOUSE_OPTION,
    Arguments,
    command,
    kept,
    open_warehouse,
    option,
)
from quarterbook.explore import lookups, summaries
from quarterbook.explore.sampling import write_sample
from quarterbook.explore.sql import (
    describe_result,
    export_result,
    register_tables_and_views,
    run_sql,
)
from quarterbook.learning import (
    amendments,
    anomalies,
    classifiers,
    forecasts,
    peers,
    scoring,
)
from quarterbook.models.documents import export_filing_pages
from quarterbook.models.facts import FACT_TABLES
from quarterbook.models.statements import report_rank
from quarterbook.operators.sizing import union_by_name
from quarterbook.periods import filter_by_period
from quarterbook.plans.json_loads import RECORDS_PER_CHUNK, pack_chunks
from quarterbook.plans.warehouse_build import load_row_count
from quarterbook.quality import audits, checks, landing, profiles, quarantine
from quarterbook.sources.archives import scan_zip_members
from quarterbook.sources.pages import extract_links
from quarterbook.sources.tables import read_table, read_tables
from quarterbook.storage.exports import write_chunk_files

# Report name -> job. Each job reads a data folder and returns one DataFrame.
REPORTS = {
    job.__name__: job
    for job in (
        scan_zip_members,
        extract_links,
        load_row_count,
        landing.header_drift,
        landing.load_reconciliation,
        landing.period_coverage,
        landing.pending_quarters,
        checks.dq_not_null,
        checks.dq_unique,
        checks.dq_accepted_values,
        checks.dq_between,
        checks.dq_regex,
        checks.dq_length_between,
        checks.dq_advisory,
        quarantine.dq_num_orphan,
        quarantine.dq_num_offenders,
        quarantine.dq_pre_duplicate,
        quarantine.dq_tag_offenders,
        audits.conflicting_values,
        audits.taxonomy_conformance,
        audits.join_fanout_audit,
        audits.balance_check,
        audits.segment_reconciliation,
        audits.value_outliers,
        audits.republished_filings,
        profiles.null_share_drift,
        summaries.numeric_summary,
        summaries.approx_numeric_summary,
        summaries.approx_value_quantiles,
        summaries.approx_distinct_filings,
        report_rank,
        layouts.rendered_statements,
        layouts.statement_hierarchy,
        filings.effective_filings,
        filings.filing_activity_rollup,
        filings.reporting_gaps,
        fundamentals.filing_fundamentals,
        fundamentals.revenue_growth,
        fundamentals.quarterly_flows,
        fundamentals.industry_benchmarks,
        fundamentals.top_companies,
        revisions.restated_values,
        revisions.amendment_changes,
        revisions.point_in_time_assets,
        companies.coregistrant_families,
        companies.name_lineage,
        companies.similar_filers,
        taxonomy.taxonomy_changes,
        taxonomy.custom_tag_usage,
        taxonomy.custom_tag_mapping,
        peers.peer_clusters,
        anomalies.filing_anomaly_scores,
    )
}

# Model name -> (training job, scoring job that uses the saved model).
MODELS = {
    "amendment": (amendments.predict_amendment, scoring.score_amendments),
    "industry": (classifiers.classify_industry, scoring.score_industries),
    "statement-line": (
        classifiers.classify_statement_line,
        scoring.score_statement_lines,
    ),
    "revenue": (forecasts.forecast_revenue, scoring.score_revenues),
    "anomaly": (anomalies.filing_anomaly_scores, scoring.score_anomalies),
}


def _parameter(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _prepare_query_schema(spark: SparkSession, args: Arguments) -> str:
    return register_tables_and_views(open_warehouse(spark, args)).schema


@command(WAREHOUSE_OPTION)
def tables(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the tables and views of a warehouse."""
    return run_sql(spark, "SHOW TABLES", _prepare_query_schema(spark, args)).select(
        "tableName"
    )


@command(
    option("text"),
    WAREHOUSE_OPTION,
    option(
        "--parameter",
        type=_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="fills :NAME",
    ),
    option("--csv", help="a new folder to export the whole result to"),
    option(
        "--describe",
        action="store_true",
        help="show the row count and statistics of the numeric columns",
    ),
    option("--read-only", action="store_true", help="refuse any statement but a query"),
)
def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run SQL against the warehouse; show, describe or export its result."""
    schema = _prepare_query_schema(spark, args)
    parameters = dict(args.parameter)
    result_df = run_sql(spark, args.text, schema, parameters, args.read_only)
    if args.csv:
        result_df = export_result(result_df, args.csv)
    return describe_result(result_df) if args.describe else result_df


@command(
    option("table"),
    WAREHOUSE_OPTION,
    PERIOD_OPTION,
    option("--newest-by", help="a column to order by, descending"),
)
def preview(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the first rows of a warehouse table."""
    df = filter_by_period(open_warehouse(spark, args).table(args.table), args.period)
    return lookups.preview(df, args.rows, args.newest_by)


@command(
    option(
        "--company", help="a text that the company's name must contain, in any case"
    ),
    option("--statement", choices=FACT_TABLES, help="by default all three"),
    DATA_OPTION,
    WAREHOUSE_OPTION,
    PERIOD_OPTION,
)
def facts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show warehouse facts joined to company names from the filings in the data folder."""
    warehouse = open_warehouse(spark, args)
    facts_df = union_by_name(
        warehouse.table(name)
        for code, name in FACT_TABLES.items()
        if args.statement in (None, code)
    )
    sub = read_table(spark, args.data, "raw_sub", args.period)
    return lookups.query_fact_tables(
        filter_by_period(facts_df, args.period), sub, args.company, args.rows
    )


@command()
def reports(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the built-in reports."""
    descriptions = [
        (name, inspect.getdoc(job).splitlines()[0]) for name, job in REPORTS.items()
    ]
    return spark.createDataFrame(descriptions, "name string, purpose string")


@command(option("name", choices=REPORTS, metavar="NAME"), DATA_OPTION, OUTPUT_OPTION)
def report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a built-in report."""
    return kept(REPORTS[args.name](spark, args.data), args)


@command(option("folder"), DATA_OPTION, PERIOD_OPTION)
def export(spark: SparkSession, args: Arguments) -> None:
    """Export filings as paginated nested JSON, partitioned by quarter."""
    sub, num, pre = read_tables(
        spark, args.data, "raw_sub", "raw_num", "raw_pre", period=args.period
    )
    export_filing_pages(sub, num, pre, args.folder)


@command(
    option("folder"),
    option("--records", type=int, default=RECORDS_PER_CHUNK, help="per file"),
    DATA_OPTION,
    PERIOD_OPTION,
)
def chunks(spark: SparkSession, args: Arguments) -> None:
    """Export the landed text files as gzipped JSON with one array per file, partitioned by quarter."""
    lines_df = read_table(spark, args.data, "tsv_lines", args.period)
    write_chunk_files(pack_chunks(lines_df, args.records), args.folder)


@command(option("--fraction", type=float, default=0.1), DATA_OPTION, WAREHOUSE_OPTION)
def sample(spark: SparkSession, args: Arguments) -> None:
    """Write a deterministic sample of filings, with all their rows, for testing queries."""
    sub, num, pre = read_tables(spark, args.data, "raw_sub", "raw_num", "raw_pre")
    write_sample(open_warehouse(spark, args), sub, num, pre, args.fraction)


@command(
    option("name", choices=MODELS),
    option("model", help="a new folder to save the model to"),
    DATA_OPTION,
    OUTPUT_OPTION,
)
def train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and save a model, and show its predictions."""
    job, _ = MODELS[args.name]
    return kept(job(spark, args.data, args.model), args)


@command(
    option("name", choices=MODELS),
    option("model", help="the folder of the saved model"),
    DATA_OPTION,
    PERIOD_OPTION,
    OUTPUT_OPTION,
)
def score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score one quarter or all quarters with a saved model."""
    _, job = MODELS[args.name]
    return kept(job(spark, args.data, args.model, args.period), args)


COMMANDS = [
    tables,
    sql,
    preview,
    facts,
    reports,
    report,
    export,
    chunks,
    sample,
    train,
    score,
]
