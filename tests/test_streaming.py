"""Streaming jobs must produce the same tables despite incremental, out-of-order input, restarts and replays."""

import random
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quarterbook.plans.archive_loads import REJECTED_TABLE
from quarterbook.sources.tables import read_table
from quarterbook.streaming import arrivals, submissions, values
from quarterbook.streaming.feeds import ParquetStreamSource, await_queries
from tests.support import (
    arrow_table,
    assert_same_rows,
    duckdb_records,
    read_records,
    records,
)

NUM_SPLITS = 3


def expected_records(data_dir: str, name: str) -> list[dict]:
    return duckdb_records(
        data_dir, Path(values.__file__).with_name(f"{name}.sql").read_text()
    )


@pytest.fixture
def deliver(odd_dir, tmp_path, warehouse) -> Callable:
    """Run a streaming job on randomly ordered input splits, restarting it for each and replaying the middle one."""

    def delete_last_checkpoint_commit() -> None:
        for commits_dir in Path(warehouse.folder("streams").removeprefix("file:")).glob(
            "*/commits"
        ):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for file_name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / file_name).unlink(missing_ok=True)

    def run_job(start_job: Callable, *tables: str) -> None:
        for split in range(NUM_SPLITS):
            for table in tables:
                rows = read_records(odd_dir, table)
                random.Random(3).shuffle(rows)
                (tmp_path / table).mkdir(exist_ok=True)
                pq.write_table(
                    arrow_table(table, rows[split::NUM_SPLITS]),
                    tmp_path / table / f"{split}.parquet",
                )
            queries = start_job(
                *(
                    ParquetStreamSource(str(tmp_path / table), files_per_batch=1)
                    for table in tables
                )
            )
            await_queries(*(queries if isinstance(queries, list) else [queries]))
            if split == 1:
                delete_last_checkpoint_commit()

    return run_job


def test_archive_ingestion(spark, odd_dir, warehouse, deliver):
    deliver(lambda source: arrivals.ingest_archives(warehouse, source), "zip_archives")
    assert_same_rows(
        arrivals.ingested_counts(warehouse),
        records(arrivals.stream_file_ingest(spark, odd_dir)),
    )
    assert warehouse.table(REJECTED_TABLE).count() == 6


def test_delivery_completion_notices_are_emitted_exactly_once(
    odd_dir, warehouse, deliver
):
    deliver(lambda source: arrivals.watch_deliveries(warehouse, source), "tsv_lines")
    expected_status = expected_records(odd_dir, "stream_delivery_completion")
    assert_same_rows(arrivals.delivery_status_table(warehouse).read(), expected_status)
    notice_counts = Counter(
        row["delivery_id"] for row in records(warehouse.table(arrivals.NOTICES_TABLE))
    )
    assert notice_counts == {
        row["delivery_id"]: 1 for row in expected_status if row["completed_at"]
    }


def test_daily_filings(spark, odd_dir, warehouse, deliver):
    deliver(
        lambda source: submissions.count_daily_filings(warehouse, source), "raw_sub"
    )
    assert_same_rows(
        submissions.daily_counts_table(warehouse).read(),
        expected_records(odd_dir, "stream_daily_filings"),
    )
    sub = read_table(spark, odd_dir, "raw_sub").withColumn(
        "day", submissions.accepted_day()
    )
    assert (
        warehouse.table(submissions.UNDATED_FILINGS_TABLE).count()
        == sub.filter("day IS NULL OR adsh IS NULL").count()
    )


def test_company_directory(odd_dir, warehouse, deliver):
    deliver(
        lambda source: submissions.maintain_company_directory(warehouse, source),
        "raw_sub",
    )
    assert_same_rows(
        submissions.company_directory_table(warehouse).read(),
        expected_records(odd_dir, "stream_company_upsert"),
    )


def test_statement_totals(spark, odd_dir, warehouse, deliver):
    deliver(
        lambda source: values.total_statements(
            warehouse, source, read_table(spark, odd_dir, "raw_pre")
        ),
        "raw_num",
    )
    assert_same_rows(
        values.statement_totals_table(warehouse).read(),
        expected_records(odd_dir, "stream_statement_totals"),
    )


def test_quality_monitor(spark, odd_dir, warehouse, deliver):
    deliver(
        lambda source: values.monitor_values(
            warehouse, source, read_table(spark, odd_dir, "raw_sub")
        ),
        "raw_num",
    )
    assert_same_rows(
        values.outcome_counts(warehouse),
        expected_records(odd_dir, "stream_quality_monitor"),
    )


def test_values_are_matched_to_late_arriving_filings(odd_dir, warehouse, deliver):
    deliver(
        lambda *sources: values.match_values(warehouse, *sources), "raw_num", "raw_sub"
    )
    assert_same_rows(
        values.match_counts(warehouse),
        expected_records(odd_dir, "stream_value_matching"),
    )
