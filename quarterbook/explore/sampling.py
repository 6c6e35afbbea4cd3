"""Sample filings consistently across tables to build a small dataset for testing queries."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, shiftrightunsigned, xxhash64

from quarterbook.operators.sizing import materialize_if_needed, union_by_name
from quarterbook.operators.skew import skew_join
from quarterbook.schemas import FILING_KEY
from quarterbook.session import run_concurrently
from quarterbook.sources.tables import read_tables
from quarterbook.storage.warehouse import Warehouse

SAMPLE_TABLES = {"sub": "sample_sub", "num": "sample_num", "pre": "sample_pre"}


def is_sampled(fraction: float, seed: int = 0) -> Column:
    """Return a predicate that is true when a row's filing is in the sample.

    Only the accession number and seed are hashed, so the sample is consistent across tables and runs.
    """
    normalized_hash = shiftrightunsigned(xxhash64("adsh", lit(seed)), 11) / 2**53
    return col("adsh").isNotNull() & (normalized_hash < fraction)


def write_sample(
    warehouse: Warehouse,
    sub: DataFrame,
    num: DataFrame,
    pre: DataFrame,
    fraction: float = 0.1,
    seed: int = 0,
) -> dict[str, DataFrame]:
    """Write a sample of filings with all their values and lines, and return the three tables keyed by file kind."""
    in_sample = is_sampled(fraction, seed)
    filing_ids_df = materialize_if_needed(
        sub.filter(in_sample).select("adsh").distinct()
    )
    samples = {"sub": sub.filter(in_sample)}
    for kind, df in (("num", num), ("pre", pre)):
        samples[kind] = skew_join(
            df.filter(in_sample), filing_ids_df, ["adsh"], "left_semi"
        ).select(*df.columns)
    write_tasks = (
        partial(warehouse.replace_quarters, SAMPLE_TABLES[kind], df, None)
        for kind, df in samples.items()
    )
    run_concurrently(warehouse.spark, write_tasks)
    return {kind: warehouse.table(name) for kind, name in SAMPLE_TABLES.items()}


def filing_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of the filings and count the rows written per filing and table."""
    tables = read_tables(spark, data_dir, "raw_sub", "raw_num", "raw_pre")
    samples = write_sample(Warehouse.scratch(spark, "sample"), *tables)
    combined_df = union_by_name(
        df.select(*FILING_KEY, lit(kind).alias("kind")) for kind, df in samples.items()
    )
    counts_df = combined_df.groupBy(*FILING_KEY).agg(
        *(count_if(col("kind") == kind).alias(f"{kind}_rows") for kind in samples)
    )
    return counts_df.filter(col("sub_rows") > 0)
