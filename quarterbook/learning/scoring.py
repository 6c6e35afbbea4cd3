"""Batch scoring of later quarters with models saved by the training jobs. Without a period, all quarters are scored."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, quarter, year

from quarterbook.functions.dates import to_calendar_date
from quarterbook.learning import amendments, anomalies, classifiers, forecasts
from quarterbook.periods import Period
from quarterbook.sources.tables import read_table, read_tables
from quarterbook.storage.warehouse import Warehouse


def score_amendments(
    spark: SparkSession, data_dir: str, model_path: str, period: Period | None = None
) -> DataFrame:
    """Predict the probability that each filing in the period will be amended."""
    features = amendments.build_filing_features(
        read_table(spark, data_dir, "raw_sub", period)
    )
    return amendments.score_filings(features, PipelineModel.load(model_path))


def score_industries(
    spark: SparkSession, data_dir: str, model_path: str, period: Period | None = None
) -> DataFrame:
    """Predict each company's industry division from the tags it used in the period."""
    profiles = classifiers.build_company_profiles(
        *read_tables(spark, data_dir, "raw_sub", "raw_pre", period=period)
    )
    return classifiers.predict_divisions(profiles, PipelineModel.load(model_path)).drop(
        "role"
    )


def score_statement_lines(
    spark: SparkSession, data_dir: str, model_path: str, period: Period | None = None
) -> DataFrame:
    """Predict the financial statement for each line item label in the period."""
    pre = read_table(spark, data_dir, "raw_pre", period)
    return classifiers.predict_statements(pre, PipelineModel.load(model_path))


def score_revenues(
    spark: SparkSession, data_dir: str, model_path: str, period: Period | None = None
) -> DataFrame:
    """Return forecast and reported revenue for each company's quarter ending in the period."""
    actuals = forecasts.first_reported_revenue(
        *read_tables(spark, data_dir, "raw_num", "raw_sub")
    )
    inputs = forecasts.build_forecast_inputs(actuals)
    if period is not None:
        end_date = to_calendar_date(col("ddate"))
        inputs = inputs.filter(
            (year(end_date) == period.year) & (quarter(end_date) == period.quarter)
        )
    return forecasts.forecasts(inputs, LinearRegressionModel.load(model_path))


def score_anomalies(
    spark: SparkSession, data_dir: str, model_path: str, period: Period | None = None
) -> DataFrame:
    """Rank the filings in the period by their deviation from the saved industry baselines."""
    tables = read_tables(
        spark, data_dir, "raw_num", "raw_sub", "raw_pre", period=period
    )
    return anomalies.build_review_queue(
        Warehouse(spark, model_path), *tables, learn=False
    )
