"""Streaming jobs for filings: daily counts and the company directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, substring, when, year
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quarterbook.functions.nulls import all_not_null
from quarterbook.operators.windows import top_row_per_key
from quarterbook.schemas import TABLE_SCHEMAS
from quarterbook.storage.merged import MergedTable
from quarterbook.storage.warehouse import Warehouse
from quarterbook.streaming.feeds import ParquetStreamSource, await_queries, start

UNDATED_FILINGS_TABLE = "undated_filings"

# Company directory columns, in sort priority order for selecting a company's latest filing.
DIRECTORY_COLUMNS = ["filed", "adsh", "name", "sic", "countryba", "cityba"]

_DAILY_COUNTS_KEY = ["accepted_day", "form"]
_ACCEPTED_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?\z"


def accepted_day() -> Column:
    """Return a filing's acceptance date without time zone conversion, or null if `accepted` is not a valid timestamp."""
    return when(
        col("accepted").rlike(_ACCEPTED_TIMESTAMP_PATTERN),
        substring("accepted", 1, 10).try_cast("date"),
    )


def daily_counts_table(warehouse: Warehouse) -> MergedTable:
    """Return the table of filing counts per day and form, partitioned by year."""
    schema = StructType.fromDDL("accepted_day date, form string, filing_count bigint")
    return MergedTable(
        warehouse, "daily_filings", schema, _DAILY_COUNTS_KEY, year("accepted_day")
    )


def count_daily_filings(
    warehouse: Warehouse, source: ParquetStreamSource, interval: str | None = None
) -> list[StreamingQuery]:
    """Start two queries: one counts distinct filings per day and form, the other quarantines invalid rows."""
    filings = source.read(warehouse.spark, "raw_sub").withColumn(
        "accepted_day", accepted_day()
    )
    is_valid = all_not_null("adsh", "accepted_day")
    distinct_filings = (
        filings.filter(is_valid).select(*_DAILY_COUNTS_KEY, "adsh").dropDuplicates()
    )
    counts = distinct_filings.groupBy(*_DAILY_COUNTS_KEY).agg(
        count("*").alias("filing_count")
    )
    table = daily_counts_table(warehouse)

    def write_counts(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df)

    def quarantine_filings(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append_batch(
            UNDATED_FILINGS_TABLE, batch_df, batch_id, clustered=True
        )

    return [
        start(counts, warehouse, "daily_filings", write_counts, interval, "update"),
        start(
            filings.filter(~is_valid).drop("accepted_day"),
            warehouse,
            "undated_filings",
            quarantine_filings,
            interval,
        ),
    ]


def company_directory_table(warehouse: Warehouse) -> MergedTable:
    """Return the table of company attributes as of each company's latest filing."""
    schema = StructType(
        [TABLE_SCHEMAS["raw_sub"][name] for name in ("cik", *DIRECTORY_COLUMNS)]
    )
    return MergedTable(warehouse, "company_directory", schema, ["cik"])


def _keep_latest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    return top_row_per_key(
        existing_df.unionByName(updates_df), ["cik"], DIRECTORY_COLUMNS
    )


def maintain_company_directory(
    warehouse: Warehouse, source: ParquetStreamSource, interval: str | None = None
) -> StreamingQuery:
    """Upsert each company's latest filing into the company directory. Older and replayed filings have no effect."""
    filings = source.read(warehouse.spark, "raw_sub").filter(
        all_not_null("cik", "adsh", "filed")
    )
    table = company_directory_table(warehouse)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df, _keep_latest)

    return start(
        filings.select("cik", *DIRECTORY_COLUMNS),
        warehouse,
        "company_directory",
        write_batch,
        interval,
    )


def stream_daily_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the filings as a stream and return the final counts per day and form."""
    warehouse = Warehouse.scratch(spark, "daily_stream")
    await_queries(
        *count_daily_filings(
            warehouse, ParquetStreamSource.of_table(spark, data_dir, "raw_sub")
        )
    )
    return daily_counts_table(warehouse).read()


def stream_company_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the filings as a stream and return the final company directory."""
    warehouse = Warehouse.scratch(spark, "directory_stream")
    await_queries(
        maintain_company_directory(
            warehouse, ParquetStreamSource.of_table(spark, data_dir, "raw_sub")
        )
    )
    return company_directory_table(warehouse).read()
