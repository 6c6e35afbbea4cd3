"""Rank filings by how anomalous their statement figures are for their industry.

Figures are normalized by the filing's total assets and compared on a log scale. Baselines use the
median and interquartile range, so they are robust to the outliers being detected.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    expr,
    floor,
    greatest,
    inline,
    lit,
    map_from_entries,
    percentile_approx,
    sqrt,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from quarterbook.analytics.figures import ASSETS
from quarterbook.functions.nulls import all_not_null
from quarterbook.models.facts import ITEM_KEY, select_statement_lines
from quarterbook.operators.sizing import materialize, materialize_if_needed
from quarterbook.operators.skew import skew_join
from quarterbook.operators.windows import top_row_per_key, with_running_total
from quarterbook.schemas import FILING_KEY
from quarterbook.sources.tables import read_tables
from quarterbook.storage.warehouse import Warehouse

BASELINES_TABLE = "industry_norms"

# Pseudo-count for shrinking each baseline toward its parent: industry toward tag, and tag toward global.
# This lets rare tags and small industries be scored too.
PRIOR_PEER_COUNT = 3
ALL_INDUSTRIES = -1

# Weight of a figure's squared deviation if it is not a current, consolidated figure on a statement.
SECONDARY_FIGURE_WEIGHT = 0.1

# Prevents low-variance tags from turning small differences into huge deviations.
MIN_SPREAD = 0.25

# The interquartile range of a normal distribution, in standard deviations.
_STANDARD_NORMAL_IQR = 1.349


def filing_industries(sub: DataFrame) -> DataFrame:
    """Return one row per filing with its company, two-digit `industry` code and balance sheet date."""
    industry = floor(F.max(when(col("sic").between(100, 9999), col("sic"))) / 100).cast(
        "int"
    )
    return (
        sub.filter(all_not_null("adsh"))
        .groupBy(*FILING_KEY)
        .agg(
            F.max("cik").alias("cik"),
            industry.alias("industry"),
            F.max("period").alias("period"),
        )
    )


def normalize_by_assets(
    num: DataFrame, filings: DataFrame, pre: DataFrame
) -> DataFrame:
    """Select one non-null figure per filing and tag, returning its `size` relative to total assets and a `weight`.

    Prefers the consolidated figure at the balance sheet date, then the latest available. Flows are annualized.
    If total assets are missing, the denominator falls back to the filing's largest balance, then its largest figure.
    `size` is the inverse hyperbolic sine of the percentage: like a logarithm, but defined for zero and negatives.
    """
    is_consolidated = (col("segments").isNull() & col("coreg").isNull()).alias(
        "is_whole"
    )
    values = num.filter(all_not_null("adsh", "value")).select(
        *ITEM_KEY, is_consolidated, "ddate", "qtrs", "uom", "value"
    )
    enriched = skew_join(
        values.fillna({"tag": ""}),
        filings.select(*FILING_KEY, "industry", "period"),
        FILING_KEY,
        "left",
    )
    annualized = col("value").cast("double") * when(
        col("qtrs") > 0, 4 / col("qtrs")
    ).otherwise(1)
    is_current = expr(
        "is_whole AND ddate = period AND qtrs BETWEEN 0 AND 4 AND uom <> 'shares'"
    ).eqNullSafe(True)
    order_by = ["is_current", "is_whole", "ddate", "qtrs", "uom", "amount"]
    amounts = enriched.withColumns({"amount": annualized, "is_current": is_current})
    statement_items = (
        select_statement_lines(pre)
        .select(*ITEM_KEY, lit(True).alias("shown"))
        .distinct()
    )
    figures = materialize_if_needed(
        top_row_per_key(amounts, [*ITEM_KEY, "industry"], order_by).join(
            statement_items, ITEM_KEY, "left"
        )
    )

    base_conditions = (
        col("tag") == ASSETS,
        col("is_current") & (col("qtrs") == 0),
        lit(True),
    )
    base = coalesce(
        *(F.max(when(condition, F.abs("amount"))) for condition in base_conditions)
    ).alias("base")
    size = asinh(100 * col("amount") / greatest("base", lit(1.0))).alias("size")
    weight = (
        when(col("is_current") & col("shown"), 1.0)
        .otherwise(SECONDARY_FIGURE_WEIGHT)
        .alias("weight")
    )
    return skew_join(
        figures, figures.groupBy(*FILING_KEY).agg(base), FILING_KEY
    ).select(*ITEM_KEY, "industry", size, weight)


def fit_baselines(figures: DataFrame) -> DataFrame:
    """Compute the median size (`usual`) and its `spread` per tag and industry, per tag, and globally (null tag)."""
    grouping_sets = f"array((tag, industry), (tag, {ALL_INDUSTRIES} AS industry), (NULL AS tag, {ALL_INDUSTRIES} AS industry))"
    peers = figures.select("size", inline(expr(grouping_sets))).filter(
        all_not_null("industry")
    )
    quartiles = peers.groupBy("tag", "industry").agg(
        count("*").alias("peers"),
        percentile_approx("size", [0.25, 0.5, 0.75], 1000).alias("quartiles"),
    )
    lower, median, upper = (col("quartiles")[index] for index in range(3))
    spread = greatest((upper - lower) / _STANDARD_NORMAL_IQR, lit(MIN_SPREAD))
    return quartiles.select(
        "tag", "industry", "peers", median.alias("usual"), spread.alias("spread")
    )


def _compute_deviations(figures: DataFrame, baselines: DataFrame) -> DataFrame:
    global_baseline = baselines.filter("tag IS NULL").first() or {
        "usual": 0.0,
        "spread": 1.0,
    }
    # One row per tag, with at most one baseline for each of the 100 industries.
    entries = collect_list(struct("industry", struct("peers", "usual", "spread")))
    tag_baselines = materialize_if_needed(
        baselines.filter(all_not_null("tag"))
        .groupBy("tag")
        .agg(map_from_entries(entries).alias("norms"))
    )

    def apply_shrinkage(statistic: str) -> Column:
        estimate = lit(global_baseline[statistic])
        for baseline in (
            try_element_at("norms", key)
            for key in (lit(ALL_INDUSTRIES), col("industry"))
        ):
            peer_count = zeroifnull(baseline["peers"])
            total = zeroifnull(baseline["peers"] * baseline[statistic])
            estimate = (total + PRIOR_PEER_COUNT * estimate) / (
                peer_count + PRIOR_PEER_COUNT
            )
        return estimate

    deviation = F.abs(col("size") - apply_shrinkage("usual")) / apply_shrinkage(
        "spread"
    )
    return skew_join(figures, tag_baselines, ["tag"], "left").select(
        *ITEM_KEY, "weight", deviation.alias("deviation")
    )


def rank_filings(
    filings: DataFrame, figures: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Return each filing's `score`, the weighted root mean square of its deviations, and its 1-based `review_rank`.

    `top_tag` identifies the figure to review first. Only filings with no values have a null score; they rank last.
    """
    weighted_square = col("weight") * F.pow("deviation", 2)
    scores = (
        _compute_deviations(figures, baselines)
        .groupBy(*FILING_KEY)
        .agg(
            count("*").alias("figure_count"),
            # Round to six decimal places so floating-point summation order cannot change the ranking.
            F.round(sqrt(avg(weighted_square)), 6).alias("score"),
            F.max(struct(weighted_square, "deviation", "tag")).alias("top"),
        )
    )
    scored = materialize_if_needed(
        filings.drop("period")
        .join(scores, FILING_KEY, "full")
        .withColumn("all", lit(0))
    )
    return with_running_total(
        scored, ["all"], [desc_nulls_last("score"), *FILING_KEY]
    ).select(
        *FILING_KEY,
        "cik",
        "industry",
        coalesce("figure_count", lit(0)).alias("figure_count"),
        "score",
        col("top.tag").alias("top_tag"),
        col("top.deviation").alias("top_deviation"),
        (col("before") + 1).alias("review_rank"),
    )


def build_review_queue(
    warehouse: Warehouse,
    num: DataFrame,
    sub: DataFrame,
    pre: DataFrame,
    learn: bool = True,
) -> DataFrame:
    """Rank filings against the stored baselines. If `learn` is set, first refit the baselines on these filings."""
    filings = materialize_if_needed(filing_industries(sub))
    figures = materialize(normalize_by_assets(num, filings, pre))
    if learn:
        warehouse.replace(BASELINES_TABLE, fit_baselines(figures))
    return rank_filings(filings, figures, warehouse.table(BASELINES_TABLE))


def filing_anomaly_scores(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit and save the industry baselines, and rank all filings for review by descending anomaly score."""
    warehouse = (
        Warehouse(spark, model_path)
        if model_path
        else Warehouse.scratch(spark, "anomalies")
    )
    return build_review_queue(
        warehouse, *read_tables(spark, data_dir, "raw_num", "raw_sub", "raw_pre")
    )
