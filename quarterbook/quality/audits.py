"""Audit reported values for consistency with each other, the taxonomy and the statements."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    col,
    count,
    count_if,
    get,
    greatest,
    least,
    lit,
    md5,
    size,
    split,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from quarterbook.analytics.figures import (
    BALANCES,
    filter_consolidated_figures,
    max_value_where,
    join_filing_columns,
)
from quarterbook.functions.nulls import all_not_null
from quarterbook.functions.numbers import subtract_amounts, multiply_amount
from quarterbook.models.facts import ITEM_KEY, select_statement_lines
from quarterbook.operators.sizing import materialize
from quarterbook.operators.skew import skew_join
from quarterbook.operators.windows import with_lower_median
from quarterbook.schemas import FILING_KEY, QUARTER
from quarterbook.sources.tables import read_table, read_tables

FIGURE_KEY = [*ITEM_KEY, "ddate", "qtrs", "uom"]


def find_duplicate_figures(num: DataFrame) -> DataFrame:
    """Return figures reported more than once in a filing, flagged as `conflicting` if their values differ.

    Duplicates are rare, so a first pass shuffles only a hash of the wide key to filter out unique figures.
    """
    key = [*ITEM_KEY, "version", "ddate", "qtrs", "uom", "segments", "coreg"]
    hashed = num.select(*key, "value", xxhash64(*key).alias("hash"))
    duplicate_hashes = materialize(
        hashed.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    candidates = skew_join(hashed, duplicate_hashes, ["hash"], "left_semi")
    figure_stats = (
        candidates.groupBy(*key, "value")
        .count()
        .groupBy(*key)
        .agg(
            F.sum("count").alias("row_count"),
            count("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return figure_stats.filter(col("row_count") > 1).withColumn(
        "conflicting", col("distinct_values") > 1
    )


def compare_republished_filings(num: DataFrame) -> DataFrame:
    """Compare a filing's values in each later quarter, row by row, with those in its first quarter.

    `repeated_rows` appear in both and are double-counted in any total across quarters. `new_rows` are late or
    corrected, and `dropped_rows` were not republished. Only filings that appear in multiple quarters are
    compared, using a hash of each row.
    """
    filing_window = Window.partitionBy("adsh")
    first_publication = F.min(
        struct(
            col(QUARTER).alias("first_quarter"), col("value_rows").alias("first_rows")
        )
    )
    filing_counts = (
        num.filter(all_not_null("adsh"))
        .groupBy(*FILING_KEY)
        .agg(count("*").alias("value_rows"))
    )
    filing_stats = filing_counts.withColumns(
        {
            "first": first_publication.over(filing_window),
            "quarters": count("*").over(filing_window),
        }
    )
    publications = materialize(
        filing_stats.filter("quarters > 1").select(*FILING_KEY, "value_rows", "first.*")
    )

    digest = md5(to_json(struct(*num.drop(*FILING_KEY).columns))).alias("digest")
    digest_counts = (
        skew_join(num, publications, FILING_KEY)
        .groupBy(*publications.columns, digest)
        .count()
    )
    is_first_quarter = col(QUARTER) == col("first_quarter")
    first_quarter_count = F.max(when(is_first_quarter, col("count")).otherwise(0)).over(
        Window.partitionBy("adsh", "digest")
    )
    republished = digest_counts.withColumn(
        "repeated", least("count", first_quarter_count)
    ).filter(~is_first_quarter)
    return (
        republished.groupBy(*publications.columns)
        .agg(F.sum("repeated").alias("repeated_rows"))
        .selectExpr(
            "*",
            "value_rows - repeated_rows AS new_rows",
            "first_rows - repeated_rows AS dropped_rows",
            "value_rows = repeated_rows AND first_rows = repeated_rows AS is_copy",
        )
    )


def conformance_by_filing(num: DataFrame, tag: DataFrame) -> DataFrame:
    """Count values per filing whose tag is undefined, abstract or of the wrong period type (instant or duration)."""
    concept_key = [QUARTER, "tag", "version"]
    definitions = tag.groupBy(*concept_key).agg(
        lit(True).alias("defined"),
        bool_or(col("abstract") == 1).alias("heading"),
        bool_or(col("iord") == "I").alias("instant"),
        bool_or(col("iord") == "D").alias("duration"),
    )
    values = num.filter(all_not_null("adsh")).select(*concept_key, "adsh", "qtrs")
    is_wrong_period = ((col("qtrs") > 0) & col("instant")) | (
        (col("qtrs") == 0) & col("duration")
    )
    return (
        skew_join(values, definitions, concept_key, "left")
        .groupBy(*FILING_KEY)
        .agg(
            count("*").alias("value_rows"),
            count_if(col("defined").isNull()).alias("undefined_rows"),
            count_if("heading").alias("abstract_rows"),
            count_if(is_wrong_period).alias("wrong_period_rows"),
        )
    )


def fanout_by_filing(num: DataFrame, pre: DataFrame) -> DataFrame:
    """For each filing, count the values dropped or duplicated by the statement line join, and the unmatched lines.

    Join cardinality is computed by multiplying per-tag counts, without running the join.
    """
    join_inputs = num.selectExpr(*ITEM_KEY, "true AS is_value").union(
        select_statement_lines(pre).selectExpr(*ITEM_KEY, "false")
    )
    tag_counts = (
        join_inputs.filter(all_not_null("adsh"))
        .groupBy(*ITEM_KEY)
        .agg(
            count_if("is_value").alias("values"),
            count_if(~col("is_value")).alias("lines"),
        )
    )
    value_count = col("values")
    line_count = col("lines")
    joined_count = when(all_not_null("tag"), value_count * line_count).otherwise(0)
    return tag_counts.groupBy(*FILING_KEY).agg(
        F.sum(value_count).alias("value_rows"),
        F.sum(line_count).alias("line_rows"),
        F.sum(joined_count).alias("joined_rows"),
        F.sum(when(joined_count == 0, value_count).otherwise(0)).alias(
            "dropped_values"
        ),
        F.sum(when(joined_count > value_count, value_count).otherwise(0)).alias(
            "multiplied_values"
        ),
        F.sum(when(joined_count == 0, line_count).otherwise(0)).alias("empty_lines"),
    )


def check_balance_equations(num: DataFrame) -> DataFrame:
    """Check that assets equal liabilities plus equity for each filing, balance sheet date and unit."""
    balance_rows = filter_consolidated_figures(num, *BALANCES.values()).filter(
        col("qtrs") == 0
    )
    balances = balance_rows.groupBy(*FILING_KEY, "ddate", "uom").agg(
        *(
            max_value_where(col("tag") == tag).alias(name)
            for name, tag in BALANCES.items()
        )
    )
    difference = col("difference")
    status = (
        when(difference.isNull(), "incomplete")
        .when(difference == 0, "balanced")
        .otherwise("unbalanced")
    )
    return balances.withColumn(
        "difference",
        subtract_amounts(
            subtract_amounts(col("assets"), col("liabilities")), col("equity")
        ),
    ).withColumn("status", status)


def reconcile_segment_totals(num: DataFrame) -> DataFrame:
    """Compare the sum of single-axis segment values with the reported total for each figure and axis."""
    registrant_values = num.filter(
        col("coreg").isNull() & all_not_null(*FIGURE_KEY, "value")
    )
    segment_values = registrant_values.filter(all_not_null("segments")).withColumn(
        "pieces", array_remove(split("segments", ";"), "")
    )
    first_segment = get("pieces", 0)
    member_values = (
        segment_values.filter((size("pieces") == 1) & first_segment.contains("="))
        .groupBy(*FIGURE_KEY, first_segment.alias("member"))
        .agg(F.max("value").alias("value"))
    )
    axis_totals = member_values.groupBy(
        *FIGURE_KEY, substring_index("member", "=", 1).alias("axis")
    ).agg(count("*").alias("member_count"), F.sum("value").alias("member_sum"))
    reported_totals = (
        registrant_values.filter(col("segments").isNull())
        .groupBy(*FIGURE_KEY)
        .agg(F.max("value").alias("reported_total"))
    )
    difference = subtract_amounts(col("reported_total"), col("member_sum"))
    return axis_totals.join(reported_totals, FIGURE_KEY, "left").withColumn(
        "difference", difference
    )


def find_scaling_errors(
    num: DataFrame, sub: DataFrame, factor: int = 100, min_observations: int = 5
) -> DataFrame:
    """Return values at least `factor` times larger or smaller in magnitude than the company's median for that series."""
    series_key = ["cik", "tag", "uom", "qtrs"]
    observation_columns = [*series_key, "adsh", "ddate", "value"]
    reported = join_filing_columns(
        filter_consolidated_figures(num).filter(col("value") != 0),
        sub,
        ["cik"],
        reread=True,
    )
    observations = reported.select(*observation_columns, F.abs("value").alias("size"))
    magnitude, median = col("size"), col("median")
    is_outlier = multiply_amount(least(magnitude, median), lit(factor)) <= greatest(
        magnitude, median
    )
    with_median = with_lower_median(observations, series_key, "size", distinct=True)
    outliers = with_median.filter((col("group_size") >= min_observations) & is_outlier)
    return outliers.select(*observation_columns, median.alias("typical_value"))


def conflicting_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate figures and flag those with conflicting values."""
    return find_duplicate_figures(read_table(spark, data_dir, "raw_num"))


def republished_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings with values in several quarters, and count their repeated, new and dropped rows."""
    return compare_republished_filings(read_table(spark, data_dir, "raw_num"))


def taxonomy_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each filing's values against the taxonomy of its quarter."""
    return conformance_by_filing(*read_tables(spark, data_dir, "raw_num", "raw_tag"))


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the per-filing fan-out of the many-to-many join used to build the statement tables."""
    return fanout_by_filing(*read_tables(spark, data_dir, "raw_num", "raw_pre"))


def balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the balance sheet equation on every reported date."""
    return check_balance_equations(read_table(spark, data_dir, "raw_num"))


def segment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each segment breakdown with the company's reported total."""
    return reconcile_segment_totals(read_table(spark, data_dir, "raw_num"))


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag values that were probably reported in the wrong scale."""
    return find_scaling_errors(*read_tables(spark, data_dir, "raw_num", "raw_sub"))
