"""Cluster companies into peer groups by size and leverage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, least, lit, log10, stddev_pop

from quarterbook.analytics.figures import (
    ASSETS,
    CURRENCY,
    LIABILITIES,
    filter_consolidated_figures,
    max_value_where,
    join_filing_columns,
)
from quarterbook.functions.nulls import all_not_null
from quarterbook.functions.numbers import safe_divide
from quarterbook.operators.sizing import materialize
from quarterbook.operators.windows import top_row_per_key
from quarterbook.sources.tables import read_tables

FEATURES = ["log_assets", "debt_ratio"]

# Higher ratios are mostly scaling errors and would form their own outlier clusters.
MAX_DEBT_RATIO = 2.0


def build_peer_features(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Compute log10 assets and capped debt ratio from each company's latest balance sheet with assets and liabilities."""
    figures = filter_consolidated_figures(
        num, ASSETS, LIABILITIES, uom=CURRENCY
    ).filter((col("qtrs") == 0) & (col("value") > 0))
    current = join_filing_columns(figures, sub, ["cik", "period"]).filter(
        col("ddate") == col("period")
    )
    balance_sheets = current.groupBy("cik", "ddate", "adsh").agg(
        max_value_where(col("tag") == ASSETS).alias("assets"),
        max_value_where(col("tag") == LIABILITIES).alias("liabilities"),
    )
    complete = balance_sheets.filter(all_not_null("assets", "liabilities"))
    latest = top_row_per_key(
        complete, ["cik"], ["ddate", "adsh", "assets", "liabilities"]
    )
    debt_ratio = least(
        safe_divide(col("liabilities"), col("assets")), lit(MAX_DEBT_RATIO)
    )
    return latest.select(
        "cik", log10("assets").alias("log_assets"), debt_ratio.alias("debt_ratio")
    )


def with_cluster(
    companies: DataFrame, num_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Add a k-means `cluster` column, fitted on the features standardized to zero mean and unit variance."""
    companies = materialize(companies)
    stats = companies.agg(
        *(array(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    if stats[0][0] is None:
        return companies.withColumn("cluster", lit(0))
    scaled = [
        (col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(FEATURES, stats)
    ]
    features_df = companies.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=20, tol=0.02, predictionCol="cluster"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the companies into eight peer groups."""
    return with_cluster(
        build_peer_features(*read_tables(spark, data_dir, "raw_num", "raw_sub"))
    )
