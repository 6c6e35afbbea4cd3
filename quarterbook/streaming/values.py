"""Streaming jobs for reported values: running statement totals, validation, and matching with filings.

Values are by far the largest stream and can be heavily skewed toward one filing. These jobs therefore keep
state in tables rather than the state store, so each micro-batch can pre-aggregate and distribute hot keys.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quarterbook.functions.nulls import all_not_null
from quarterbook.functions.numbers import multiply_amount
from quarterbook.models.facts import ITEM_KEY, select_statement_lines
from quarterbook.operators.sizing import materialize_if_needed, union_by_name
from quarterbook.operators.skew import skew_join
from quarterbook.periods import filter_by_quarters, list_quarters
from quarterbook.quality.quarantine import VALUE_TESTS, with_filing_status
from quarterbook.schemas import FILING_KEY, QUARTER, TABLE_SCHEMAS
from quarterbook.sources.tables import read_table
from quarterbook.storage.merged import MergedTable
from quarterbook.storage.warehouse import BATCH_ID_COLUMN, TableRoutes, Warehouse
from quarterbook.streaming.feeds import ParquetStreamSource, await_queries, start

CLEAN_TABLE = "clean_values"
QUARANTINE_TABLE = "quarantined_values"

HEADERS_TABLE = "filing_headers"
MATCHED_TABLE = "matched_values"
PENDING_VALUES_TABLE = "waiting_values"
VALUE_INDEX_TABLE = "value_batches"

_VALUE_COLUMNS = TABLE_SCHEMAS["raw_num"].names
_HEADER_COLUMNS = ["filing_quarter", "adsh", "cik"]
_TOTALS_KEY = [*FILING_KEY, "stmt", "uom"]
_TOTALS_SCHEMA = "source_file string, adsh string, stmt string, uom string, fact_count bigint, total_value decimal(38, 10)"


def statement_totals_table(warehouse: Warehouse) -> MergedTable:
    """Return the table of totals per filing, statement and unit, partitioned by quarter."""
    return MergedTable(
        warehouse,
        "statement_totals",
        StructType.fromDDL(_TOTALS_SCHEMA),
        _TOTALS_KEY,
        col(QUARTER),
    )


def _merge_totals(existing_totals: DataFrame, batch_totals: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("fact_count", "total_value"))
    return existing_totals.unionByName(batch_totals).groupBy(*_TOTALS_KEY).agg(*sums)


def total_statements(
    warehouse: Warehouse,
    source: ParquetStreamSource,
    pre: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Join incoming values to the statement lines in the static table `pre` and update the running totals."""
    table = statement_totals_table(warehouse)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = select_statement_lines(filter_by_quarters(pre, list_quarters(batch_df)))
        batch_totals = (
            skew_join(batch_df, lines.groupBy(*ITEM_KEY, "stmt").count(), ITEM_KEY)
            .groupBy(*_TOTALS_KEY)
            .agg(
                F.sum("count").alias("fact_count"),
                F.sum(multiply_amount(col("value"), col("count"))).alias("total_value"),
            )
        )
        table.merge(batch_totals, _merge_totals, batch_id)

    stream_df = source.read(warehouse.spark, "raw_num").select(
        *ITEM_KEY, "uom", "value"
    )
    return start(stream_df, warehouse, "statement_totals", write_batch, interval)


def _validation_outcome() -> Column:
    return (
        when(~all_not_null("adsh", "tag", "ddate", "uom"), "missing_field")
        .when(expr(VALUE_TESTS["num_date_length"]), "bad_date")
        .when(col("qtrs") < 0, "negative_qtrs")
        .when(col("is_orphan"), "orphan")
        .otherwise("clean")
    )


def monitor_values(
    warehouse: Warehouse,
    source: ParquetStreamSource,
    sub: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Route valid values to the clean table and quarantine the rest, with the first failed check as `outcome`."""
    routes = TableRoutes(
        when(col("outcome") == "clean", CLEAN_TABLE).otherwise(QUARANTINE_TABLE),
        {CLEAN_TABLE: _VALUE_COLUMNS, QUARANTINE_TABLE: [*_VALUE_COLUMNS, "outcome"]},
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        filings = filter_by_quarters(sub, list_quarters(batch_df))
        validated_df = with_filing_status(batch_df, filings).select(
            *_VALUE_COLUMNS, _validation_outcome().alias("outcome")
        )
        warehouse.append_batch(
            routes, validated_df, batch_id, by=[QUARTER], clustered=True
        )

    return start(
        source.read(warehouse.spark, "raw_num"),
        warehouse,
        "monitor_values",
        write_batch,
        interval,
    )


def outcome_counts(warehouse: Warehouse) -> DataFrame:
    """Count rows per quarter and outcome across the clean and quarantine tables."""
    clean_df = warehouse.table(CLEAN_TABLE).select(
        QUARTER, lit("clean").alias("outcome")
    )
    outcomes = clean_df.union(
        warehouse.table(QUARANTINE_TABLE).select(QUARTER, "outcome")
    )
    return outcomes.groupBy(QUARTER, "outcome").agg(count("*").alias("row_count"))


def _read_prior_values(
    warehouse: Warehouse, filings: DataFrame, batch_id: int
) -> DataFrame:
    """Read one copy of each value from earlier batches, scanning only the batches that have values for `filings`."""
    value_index = warehouse.table(VALUE_INDEX_TABLE).filter(
        col(BATCH_ID_COLUMN) < batch_id
    )
    batch_ids = [
        row[BATCH_ID_COLUMN]
        for row in value_index.join(filings, "adsh", "left_semi")
        .select(BATCH_ID_COLUMN)
        .distinct()
        .collect()
    ]
    value_dfs = (
        warehouse.table(PENDING_VALUES_TABLE),
        warehouse.table(MATCHED_TABLE).filter("first_match"),
    )
    return union_by_name(
        df.filter(col(BATCH_ID_COLUMN).isin(batch_ids)).select(*_VALUE_COLUMNS)
        for df in value_dfs
    )


def _append_headers_and_value_index(
    warehouse: Warehouse, batch_df: DataFrame, batch_id: int
) -> None:
    """Write a batch's filing headers and the accession numbers of its values in a single pass."""
    is_header = all_not_null("cik")
    batch_keys = batch_df.select(
        when(is_header, col(QUARTER)).alias("filing_quarter"), "adsh", "cik"
    ).distinct()
    destination = when(is_header, HEADERS_TABLE).otherwise(VALUE_INDEX_TABLE)
    routes = TableRoutes(
        destination, {HEADERS_TABLE: _HEADER_COLUMNS, VALUE_INDEX_TABLE: ["adsh"]}
    )
    warehouse.append_batch(routes, batch_keys, batch_id, clustered=True)


def _read_affected_headers(warehouse: Warehouse, batch_id: int) -> DataFrame:
    """Read all known headers for filings with a value or header in this batch. `since` is each header's first batch ID."""
    headers = warehouse.table(HEADERS_TABLE)
    if batch_id > 0:
        seen_keys = union_by_name(
            warehouse.view(name) for name in (HEADERS_TABLE, VALUE_INDEX_TABLE)
        )
        headers = headers.join(
            seen_keys.filter(col(BATCH_ID_COLUMN) == batch_id).select("adsh"),
            "adsh",
            "left_semi",
        )
    return headers.groupBy(*_HEADER_COLUMNS).agg(F.min(BATCH_ID_COLUMN).alias("since"))


def _match_batch(warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
    values = batch_df.filter(col("cik").isNull()).select(*_VALUE_COLUMNS)
    _append_headers_and_value_index(warehouse, batch_df, batch_id)
    affected_headers = _read_affected_headers(warehouse, batch_id)
    # A value that matches on arrival is stored once per header. `first_match` flags the copy that later batches read.
    header_key = struct("filing_quarter", "cik")
    headers = materialize_if_needed(
        affected_headers.withColumn(
            "first_match",
            header_key == F.min(header_key).over(Window.partitionBy("adsh")),
        )
    )
    matches = skew_join(values, headers.drop("since"), ["adsh"], "left")
    if batch_id > 0:
        new_headers = headers.filter(col("since") == batch_id).select(
            *_HEADER_COLUMNS, lit(False).alias("first_match")
        )
        matches = matches.unionByName(
            skew_join(
                _read_prior_values(warehouse, new_headers, batch_id),
                new_headers,
                ["adsh"],
            )
        )
    routes = TableRoutes(
        when(all_not_null("cik"), MATCHED_TABLE).otherwise(PENDING_VALUES_TABLE),
        {MATCHED_TABLE: matches.columns, PENDING_VALUES_TABLE: _VALUE_COLUMNS},
    )
    warehouse.append_batch(routes, matches, batch_id, clustered=True)


def match_values(
    warehouse: Warehouse,
    values: ParquetStreamSource,
    filings: ParquetStreamSource,
    interval: str | None = None,
) -> StreamingQuery:
    """Join values to filing headers on accession number, appending each match once regardless of arrival order.

    Unmatched values are buffered in a pending table. Matched values remain available for later joins,
    because the filing may be republished in another quarter.
    """
    spark = warehouse.spark
    headers = (
        filings.read(spark, "raw_sub")
        .filter(all_not_null("adsh", "cik"))
        .select(*FILING_KEY, "cik")
    )
    combined_df = union_by_name([values.read(spark, "raw_num"), headers])
    return start(
        combined_df,
        warehouse,
        "match_values",
        partial(_match_batch, warehouse),
        interval,
    )


def match_counts(warehouse: Warehouse) -> DataFrame:
    """Count matched values per filing header, including how many were published in a later or earlier quarter."""
    return (
        warehouse.table(MATCHED_TABLE)
        .groupBy(*_HEADER_COLUMNS)
        .agg(
            count("*").alias("value_rows"),
            count_if(col(QUARTER) > col("filing_quarter")).alias("late_rows"),
            count_if(col(QUARTER) < col("filing_quarter")).alias("early_rows"),
        )
    )


def stream_statement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the values as a stream and return the final statement totals."""
    warehouse = Warehouse.scratch(spark, "totals_stream")
    source = ParquetStreamSource.of_table(spark, data_dir, "raw_num")
    pre = read_table(spark, data_dir, "raw_pre")
    await_queries(total_statements(warehouse, source, pre))
    return statement_totals_table(warehouse).read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the values as a stream and count the outcomes."""
    warehouse = Warehouse.scratch(spark, "monitor_stream")
    source = ParquetStreamSource.of_table(spark, data_dir, "raw_num")
    sub = read_table(spark, data_dir, "raw_sub")
    await_queries(monitor_values(warehouse, source, sub))
    return outcome_counts(warehouse)


def stream_value_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the values stream to the filings stream and count the matches."""
    warehouse = Warehouse.scratch(spark, "matching_stream")
    values, filings = (
        ParquetStreamSource.of_table(spark, data_dir, name)
        for name in ("raw_num", "raw_sub")
    )
    await_queries(match_values(warehouse, values, filings))
    return match_counts(warehouse)
