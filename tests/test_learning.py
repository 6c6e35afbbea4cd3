"""Test the ML models on held-out data, edge cases and empty input."""

import math
import os
from collections import Counter
from decimal import Decimal
from statistics import median

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import col, crc32, expr, lit, when

from quarterbook.learning import (
    amendments,
    anomalies,
    classifiers,
    forecasts,
    peers,
    scoring,
)
from quarterbook.periods import Period
from quarterbook.sources.tables import read_table, read_tables
from tests.support import assert_same_rows, make_df, records

JOBS = {
    amendments.predict_amendment: "score",
    classifiers.classify_industry: "predicted_division",
    classifiers.classify_statement_line: "predicted_stmt",
    forecasts.forecast_revenue: "forecast",
    peers.peer_clusters: "cluster",
    anomalies.filing_anomaly_scores: "review_rank",
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_handle_edge_cases_and_empty_input(
    spark, odd_dir, empty_dir, at_scale, job
):
    assert all(row[JOBS[job]] is not None for row in records(job(spark, odd_dir)))
    assert job(spark, empty_dir).isEmpty()


def test_amendment_model_meets_auc_threshold_and_reloads(
    spark, large_sample_dir, tmp_path
):
    scored = records(
        amendments.predict_amendment(spark, large_sample_dir, str(tmp_path / "model"))
    )
    amended, unamended = (
        np.array([row["score"] for row in scored if row["label"] == label])
        for label in (1, 0)
    )
    score_diffs = amended[:, None] - unamended
    assert ((score_diffs > 0) + 0.5 * (score_diffs == 0)).mean() >= 0.7

    holdout_df = read_table(spark, large_sample_dir, "raw_sub").filter(
        "source_file >= '2024Q1'"
    )
    holdout_df = holdout_df.withColumn("prevrpt", lit(0))
    rescored_df = amendments.score_filings(
        amendments.build_filing_features(holdout_df),
        PipelineModel.load(str(tmp_path / "model")),
    )
    assert_same_rows(rescored_df, [row | {"label": 0} for row in scored])
    quarter_df = scoring.score_amendments(
        spark, large_sample_dir, str(tmp_path / "model"), Period(2024, 3)
    )
    assert_same_rows(
        quarter_df, [row for row in scored if row["source_file"] == "2024Q3"]
    )


def test_industry_classifier_beats_majority_class_baseline(
    spark, large_sample_dir, tmp_path
):
    classified_df = classifiers.classify_industry(
        spark, large_sample_dir, str(tmp_path / "model")
    )
    rescored_df = scoring.score_industries(
        spark, large_sample_dir, str(tmp_path / "model")
    )
    assert_same_rows(rescored_df, records(classified_df.drop("role")))

    companies = records(classified_df)
    train_counts = Counter(
        row["division"] for row in companies if row["role"] == "train"
    )
    held_out = [row for row in companies if row["role"] == "test"]
    assert {row["predicted_division"] for row in companies} <= set(train_counts)
    accuracy = np.mean(
        [row["predicted_division"] == row["division"] for row in held_out]
    )
    assert (
        accuracy
        >= np.mean(
            [row["division"] == train_counts.most_common(1)[0][0] for row in held_out]
        )
        + 0.3
    )


def test_statement_classifier_is_accurate_and_case_insensitive(
    spark, sample_dir, tmp_path
):
    labels = records(
        classifiers.classify_statement_line(spark, sample_dir, str(tmp_path / "model"))
    )
    eval_rows = [row for row in labels if row["stmt"] in ("BS", "IS", "CF")]
    correct_count = sum(
        row["line_count"] for row in eval_rows if row["predicted_stmt"] == row["stmt"]
    )
    assert correct_count >= 0.88 * sum(row["line_count"] for row in eval_rows)

    variants_df = make_df(
        spark,
        "raw_pre",
        [{"plabel": label} for label in ("Tax charge", " TAX CHARGE  ", "tax charge")],
    )
    predictions_df = classifiers.predict_statements(
        variants_df, PipelineModel.load(str(tmp_path / "model"))
    )
    assert [row["predicted_stmt"] for row in records(predictions_df)] == ["IS"] * 3

    prediction_by_label = {row["plabel"]: row["predicted_stmt"] for row in labels}
    rescored = records(
        scoring.score_statement_lines(
            spark, sample_dir, str(tmp_path / "model"), Period(2024, 3)
        )
    )
    assert rescored and all(
        row["predicted_stmt"] == prediction_by_label[row["plabel"]] for row in rescored
    )


def test_peer_clusters_have_low_within_cluster_variance(spark, sample_dir):
    companies = records(peers.peer_clusters(spark, sample_dir))
    points = np.array([[row[name] for name in peers.FEATURES] for row in companies])
    points, clusters = (points - points.mean(0)) / points.std(0), np.array(
        [row["cluster"] for row in companies]
    )
    groups = [points[clusters == cluster_id] for cluster_id in set(clusters)]
    inertia = sum(((group - group.mean(0)) ** 2).sum() for group in groups)
    assert set(clusters) <= set(range(8)) and inertia <= 0.25 * (points**2).sum()


def test_forecasts_beat_naive_baseline(spark, sample_dir, tmp_path):
    rows = records(
        forecasts.forecast_revenue(spark, sample_dir, str(tmp_path / "model"))
    )
    errors = {
        name: median(
            abs(math.log(float(row[name]) / float(row["actual"]))) for row in rows
        )
        for name in ("forecast", "previous")
    }
    assert len(rows) >= 50 and errors["forecast"] <= 0.6 * errors["previous"]
    rescored_df = scoring.score_revenues(
        spark, sample_dir, str(tmp_path / "model"), Period(2024, 3)
    )
    assert_same_rows(
        rescored_df, [row for row in rows if 20240701 <= row["ddate"] <= 20240930]
    )


def test_forecast_model_is_saved_with_little_or_no_training_data(
    spark, empty_dir, tmp_path
):
    smallest_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = records(
        forecasts.forecast_revenue(spark, smallest_dir, str(tmp_path / "few"))
    )
    rescored_df = scoring.score_revenues(spark, smallest_dir, str(tmp_path / "few"))
    assert_same_rows(rescored_df.filter("ddate DIV 10000 = 2024"), rows)
    forecasts.forecast_revenue(spark, empty_dir, str(tmp_path / "none"))
    weights = LinearRegressionModel.load(str(tmp_path / "none")).coefficients
    assert list(weights) == pytest.approx(
        [float(name == "seasonal") for name in forecasts.SIGNALS], abs=1e-9
    )


def test_growth_feature_includes_oldest_observation(spark):
    def compute_growth(first_actual: int) -> float:
        dates = [
            year * 10000 + month_day
            for year in range(2018, 2025)
            for month_day in (331, 630, 930, 1231)
        ]
        rows = [
            (1, ddate, Decimal(100 if index else first_actual))
            for index, ddate in enumerate(dates)
        ]
        actuals_df = spark.createDataFrame(
            rows, "cik bigint, ddate int, actual decimal(38, 10)"
        )
        return (
            forecasts.build_forecast_inputs(actuals_df)
            .filter("ddate = 20241231")
            .first()["growth"]
        )

    assert compute_growth(100) == 0 < compute_growth(50) < math.log(2) / 23


def test_anomaly_scores_cover_every_filing_and_tag_with_values(spark, data_dir):
    values_df = read_table(spark, data_dir, "raw_num").filter(
        "adsh IS NOT NULL AND value IS NOT NULL"
    )
    expected_df = values_df.groupBy("source_file", "adsh").agg(
        expr("count(DISTINCT coalesce(tag, '')) AS figure_count")
    )
    scored_df = anomalies.filing_anomaly_scores(spark, data_dir).filter(
        "score IS NOT NULL"
    )
    assert_same_rows(scored_df.select(*expected_df.columns), records(expected_df))


def test_most_filings_with_one_injected_error_rank_high_in_review_queue(
    spark, sample_dir, warehouse
):
    num, sub, pre = read_tables(spark, sample_dir, "raw_num", "raw_sub", "raw_pre")
    # Inject errors: multiply total liabilities by 1,000 in about 5% of filings.
    is_sampled = crc32("adsh") % 20 == 0
    corrupted_value = when(
        is_sampled & (col("tag") == "TotalLiabilities"), col("value") * 1000
    ).otherwise(col("value"))
    corrupted_df = num.withColumn("value", corrupted_value)
    queue = records(
        anomalies.build_review_queue(warehouse, corrupted_df, sub, pre).withColumn(
            "bad", is_sampled
        )
    )
    ranks = [row["review_rank"] / len(queue) for row in queue if row["bad"]]
    assert len(ranks) >= 15 and np.mean(np.array(ranks) <= 0.15) >= 0.8


def test_forecast_features_do_not_leak_future_data(spark, sample_dir):
    actuals_df = forecasts.first_reported_revenue(
        *read_tables(spark, sample_dir, "raw_num", "raw_sub")
    )
    altered_df = actuals_df.withColumn(
        "actual", expr("if(ddate >= 20240630, 1, actual)")
    )
    before_df, after_df = (
        forecasts.build_forecast_inputs(df)
        .filter("ddate = 20240630")
        .drop("actual", "label")
        for df in (actuals_df, altered_df)
    )
    assert_same_rows(after_df, records(before_df))


def test_injected_errors_move_median_filing_near_top_of_review_queue(
    spark, sample_dir, warehouse
):
    num, sub, pre = read_tables(spark, sample_dir, "raw_num", "raw_sub", "raw_pre")
    queue = records(anomalies.build_review_queue(warehouse, num, sub, pre))
    assert sorted(row["review_rank"] for row in queue) == list(range(1, len(queue) + 1))
    (median_filing,) = (row for row in queue if row["review_rank"] == len(queue) // 2)
    is_target = (col("source_file") == median_filing["source_file"]) & (
        col("adsh") == median_filing["adsh"]
    )

    # Inject errors: multiply the filing's values for three tags by 1,000.
    should_corrupt = is_target & col("tag").isin(
        "TotalRevenue", "CashOnHand", "TradePayables"
    )
    corrupted_df = num.withColumn(
        "value", when(should_corrupt, col("value") * 1000).otherwise(col("value"))
    )
    (result,) = records(
        anomalies.build_review_queue(warehouse, corrupted_df, sub, pre).filter(
            is_target
        )
    )
    assert result["review_rank"] <= 0.05 * len(queue)
    assert result["top_tag"] in ("TotalRevenue", "CashOnHand", "TradePayables")


def test_saved_baselines_reproduce_anomaly_scores_for_one_quarter(
    spark, sample_dir, tmp_path
):
    scored_df = anomalies.filing_anomaly_scores(
        spark, sample_dir, str(tmp_path / "norms")
    )
    expected = records(scored_df.filter("source_file = '2024Q3'").drop("review_rank"))
    rescored_df = scoring.score_anomalies(
        spark, sample_dir, str(tmp_path / "norms"), Period(2024, 3)
    )
    assert any(row["score"] for row in expected)
    assert_same_rows(rescored_df.drop("review_rank"), expected)
