"""Company analytics: name and address history, corporate families and similarity."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lag,
    lead,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    trim,
)
from pyspark.sql.types import StructType

from quarterbook.analytics.figures import join_filing_columns
from quarterbook.functions.nulls import all_not_null
from quarterbook.functions.text import ascii_upper
from quarterbook.operators.graphs import connected_components, follow_pointers
from quarterbook.operators.similarity import find_similar_pairs
from quarterbook.operators.skew import skew_join
from quarterbook.operators.windows import top_row_per_key
from quarterbook.periods import backfill_and_recent_filters
from quarterbook.schemas import FILING_KEY
from quarterbook.sources.tables import read_table, read_tables
from quarterbook.storage.merged import MergedTable
from quarterbook.storage.warehouse import Warehouse

TRACKED_COLUMNS = ["name", "countryba", "stprba", "cityba"]

# Each version stores its filing dates (at most one entry per day) so a late-arriving filing can split it.
_HISTORY_SCHEMA = (
    "cik bigint, version_no int, name string, countryba string, stprba string, cityba string, "
    "valid_from int, valid_to int, is_current boolean, filings array<struct<filed: int, adsh: string>>"
)

_CIK_PATTERN = r"(?<![^ ])[0-9]{1,18}(?![^ ])"


def company_history_table(warehouse: Warehouse) -> MergedTable:
    """Return the SCD Type 2 table of company names and business addresses."""
    schema = StructType.fromDDL(_HISTORY_SCHEMA)
    return MergedTable(warehouse, "company_history", schema, ["cik"])


def _build_history_versions(filings: DataFrame) -> DataFrame:
    # Deduplicate to one row per company and day to bound the window partition size for frequent filers.
    daily_filings = top_row_per_key(
        filings, ["cik", "filed"], ["adsh", *TRACKED_COLUMNS]
    )
    company_window = Window.partitionBy("cik").orderBy("filed")
    attributes = struct(*TRACKED_COLUMNS)
    flagged = daily_filings.withColumn(
        "opens",
        (~attributes.eqNullSafe(lag(attributes).over(company_window))).cast("int"),
    )
    numbered = flagged.withColumn(
        "version_no", F.sum("opens").over(company_window).cast("int")
    )
    versions = numbered.groupBy("cik", "version_no", *TRACKED_COLUMNS).agg(
        F.min("filed").alias("valid_from"),
        sort_array(collect_list(struct("filed", "adsh"))).alias("filings"),
    )
    valid_to = lead("valid_from").over(Window.partitionBy("cik").orderBy("version_no"))
    return versions.withColumn("valid_to", valid_to).withColumn(
        "is_current", col("valid_to").isNull()
    )


def merge_company_history(table: MergedTable, sub: DataFrame) -> None:
    """Merge filings into the history table, rebuilding versions only for the companies in the batch.

    A new version starts when a tracked column differs from the previous filing. The merge is idempotent,
    handles late-arriving filings and does not depend on how they are batched.
    """

    def rebuild_versions(existing: DataFrame, filings: DataFrame) -> DataFrame:
        return _build_history_versions(
            existing.select("cik", *TRACKED_COLUMNS, inline("filings")).unionByName(
                filings
            )
        )

    table.merge(
        sub.filter(all_not_null("cik", "filed")).select(
            "cik", "filed", "adsh", *TRACKED_COLUMNS
        ),
        rebuild_versions,
    )


def group_corporate_families(sub: DataFrame) -> DataFrame:
    """Group companies, including those seen only as co-registrants, into connected components of joint filings."""
    filers = sub.filter(all_not_null("cik"))
    coregistrant_ciks = regexp_extract_all(
        coalesce("aciks", lit("")), lit(_CIK_PATTERN), 0
    ).cast("array<bigint>")
    # Add a self-loop for every filer so that those without co-registrants still appear in the graph.
    edges = filers.select(
        col("cik").alias("a"),
        explode(array_append(coregistrant_ciks, col("cik"))).alias("b"),
    )
    members = connected_components(edges.distinct()).withColumnRenamed("node", "cik")
    families = members.groupBy("component").agg(
        F.min("cik").alias("family_id"), count("*").alias("family_size")
    )
    filer_flags = filers.select("cik", lit(True).alias("has_filed")).distinct()
    return (
        skew_join(members, families, ["component"])
        .join(filer_flags, "cik", "left")
        .select(
            "cik",
            "family_id",
            "family_size",
            all_not_null("has_filed").alias("has_filed"),
        )
    )


def resolve_current_names(sub: DataFrame) -> DataFrame:
    """Resolve each former name to its current name by following name changes transitively.

    Names are trimmed, uppercased and matched across all companies. The latest filing determines a name's
    successor. Names that are part of a cycle, or lead into one, are flagged as `cyclic`.
    """
    name_changes = sub.filter(all_not_null("filed")).select(
        ascii_upper(trim("former")).alias("node"),
        ascii_upper(trim("name")).alias("next"),
        (-col("filed").cast("bigint")).alias("age"),
    )
    valid_changes = name_changes.filter("node <> '' AND next <> '' AND node <> next")
    pointers = valid_changes.groupBy("node").agg(
        F.min(struct("age", "next"))["next"].alias("next")
    )
    return follow_pointers(pointers).select(
        col("node").alias("former_name"),
        col("next").alias("next_name"),
        col("last").alias("current_name"),
        col("hops").cast("int"),
        col("last").isNull().alias("cyclic"),
    )


def company_tags(pre: DataFrame, sub: DataFrame) -> DataFrame:
    """Return the (`cik`, `tag`) pairs from each company's statement lines, including duplicates."""
    return join_filing_columns(
        pre.filter(all_not_null("tag")).select(*FILING_KEY, "tag"), sub, ["cik"]
    ).select("cik", "tag")


def find_similar_companies(
    pre: DataFrame, sub: DataFrame, threshold: Fraction = Fraction(9, 10)
) -> DataFrame:
    """Return all company pairs whose tag sets have a Jaccard similarity of at least `threshold`."""
    company_tokens = company_tags(pre, sub).distinct().toDF("id", "token")
    return find_similar_pairs(company_tokens, threshold).toDF(
        "cik_a", "cik_b", "similarity"
    )


def company_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the company history from the earlier quarters, then merge in the recent ones."""
    sub = read_table(spark, data_dir, "raw_sub")
    table = company_history_table(Warehouse.scratch(spark, "company_history"))
    for batch_filter in backfill_and_recent_filters(sub):
        merge_company_history(table, sub.filter(batch_filter))
    return table.read().drop("filings")


def coregistrant_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corporate family of every company."""
    return group_corporate_families(read_table(spark, data_dir, "raw_sub"))


def name_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every former name to its current name to support searching by former names."""
    return resolve_current_names(read_table(spark, data_dir, "raw_sub"))


def similar_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of companies that use nearly the same statement tags."""
    return find_similar_companies(*read_tables(spark, data_dir, "raw_pre", "raw_sub"))
