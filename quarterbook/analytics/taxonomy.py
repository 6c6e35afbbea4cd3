"""Analyze standard tag changes between taxonomy versions and companies' use of custom tags."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count_distinct, lit, struct, when

from quarterbook.functions.nulls import all_not_null
from quarterbook.functions.text import ascii_words, matching_condition_names
from quarterbook.operators.similarity import find_best_matches
from quarterbook.operators.sizing import materialize_if_needed
from quarterbook.operators.skew import skew_join
from quarterbook.operators.windows import top_row_per_key, with_running_total
from quarterbook.schemas import FILING_KEY, QUARTER
from quarterbook.sources.tables import read_table, read_tables

DEFINITION_COLUMNS = ["datatype", "iord", "crdr", "tlabel"]


def _pair_consecutive_versions(tags_df: DataFrame) -> DataFrame:
    """Pair each version except the first with its predecessor in sort order."""
    versions_df = materialize_if_needed(
        tags_df.select("version", lit(0).alias("all")).distinct()
    )
    indexed_df = with_running_total(versions_df, ["all"], ["version"]).select(
        "version", "before"
    )
    previous_df = indexed_df.select(
        col("version").alias("previous_version"), (col("before") + 1).alias("before")
    )
    return indexed_df.join(previous_df, "before").drop("before")


def diff_taxonomy_versions(tag: DataFrame) -> DataFrame:
    """Return the standard tags added, removed or changed between consecutive taxonomy versions.

    Uses the most recently published definition of each tag within a version.
    """
    standard_df = tag.filter((col("custom") == 0) & all_not_null("tag", "version"))
    latest_df = top_row_per_key(
        standard_df, ["version", "tag"], [QUARTER, *DEFINITION_COLUMNS]
    )
    definitions_df = materialize_if_needed(
        latest_df.select(
            "version", "tag", struct(*DEFINITION_COLUMNS).alias("definition")
        )
    )
    version_pairs_df = materialize_if_needed(_pair_consecutive_versions(standard_df))
    comparison_df = skew_join(
        definitions_df.toDF("version", "tag", "new"), version_pairs_df, ["version"]
    ).join(
        skew_join(
            definitions_df.toDF("previous_version", "tag", "old"),
            version_pairs_df,
            ["previous_version"],
        ),
        ["version", "tag", "previous_version"],
        "full",
    )
    new, old = col("new"), col("old")
    change_conditions = {
        name: all_not_null("new", "old") & ~new[name].eqNullSafe(old[name])
        for name in DEFINITION_COLUMNS
    }
    return comparison_df.filter(~new.eqNullSafe(old)).select(
        "version",
        "tag",
        "previous_version",
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change_type"),
        matching_condition_names(change_conditions).alias("changed_columns"),
    )


def custom_share_by_industry(
    pre: DataFrame, sub: DataFrame, tag: DataFrame
) -> DataFrame:
    """Compute the count and share of lines that use a custom tag, per quarter, industry and statement."""
    tag_key = [QUARTER, "tag", "version"]
    custom_df = (
        tag.filter(col("custom") == 1)
        .select(*tag_key, col("tag").alias("custom_tag"))
        .distinct()
    )
    flagged_df = skew_join(
        pre.select(*tag_key, "adsh", "stmt"), custom_df, tag_key, "left"
    )
    line_counts_df = materialize_if_needed(
        flagged_df.groupBy(*FILING_KEY, "stmt", "custom_tag").count()
    )
    industries_df = sub.groupBy(*FILING_KEY).agg(F.max("sic").alias("sic"))
    usage_df = (
        skew_join(line_counts_df, industries_df, FILING_KEY)
        .groupBy(QUARTER, "sic", "stmt")
        .agg(
            count_distinct("adsh").alias("filing_count"),
            F.sum("count").alias("line_count"),
            F.sum(when(all_not_null("custom_tag"), col("count")).otherwise(0)).alias(
                "custom_lines"
            ),
            count_distinct("custom_tag").alias("custom_tags"),
        )
    )
    return usage_df.withColumn("custom_share", col("custom_lines") / col("line_count"))


def find_nearest_standard_tags(
    tag: DataFrame, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Match each custom tag and label to the standard tag whose label has the highest token similarity."""

    def tokenize_labels(custom_flag: int) -> DataFrame:
        labels_df = (
            tag.filter((col("custom") == custom_flag) & all_not_null("tag", "tlabel"))
            .select("tag", "tlabel")
            .distinct()
        )
        return labels_df.withColumn(
            "tokens", array_distinct(ascii_words(col("tlabel")))
        )

    standard_df = tokenize_labels(0).select(col("tag").alias("name"), "tokens")
    return find_best_matches(
        tokenize_labels(1), ["tag", "tlabel"], standard_df, threshold
    ).withColumnRenamed("match", "standard_tag")


def taxonomy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes between consecutive taxonomy versions."""
    return diff_taxonomy_versions(read_table(spark, data_dir, "raw_tag"))


def custom_tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report custom tag usage by industry."""
    return custom_share_by_industry(
        *read_tables(spark, data_dir, "raw_pre", "raw_sub", "raw_tag")
    )


def custom_tag_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a standard tag for each custom tag so that companies can be compared."""
    return find_nearest_standard_tags(read_table(spark, data_dir, "raw_tag"))
