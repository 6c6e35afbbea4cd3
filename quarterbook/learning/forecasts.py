"""Forecast quarterly revenue from each company's history, using one model for all companies.

Revenue has company-specific seasonality and trend, and figures are occasionally off by a factor of a
thousand. The model therefore uses log revenue relative to the recency-weighted median of the company's
full history, and excludes outliers far from that median from both its features and its training data.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    exp,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    min_by,
    size,
    struct,
    transform,
    when,
)

from quarterbook.analytics.figures import (
    CURRENCY,
    REVENUE,
    filter_consolidated_figures,
    join_filing_columns,
)
from quarterbook.functions.dates import to_calendar_date, to_month_index
from quarterbook.operators.sizing import materialize
from quarterbook.session import scratch_folder
from quarterbook.sources.tables import read_tables

MIN_HISTORY = 3

# Half-life of an observation's weight, in months.
HALF_LIFE = 18

# Outlier threshold in natural log units: a factor of about 4.5 from the median.
MAX_LOG_DEVIATION = 1.5

# Training adds synthetic examples in which one feature is this far from 0 and the label is the seasonal baseline.
# They act as a prior on the coefficients, dominating when real data is scarce and fading as it grows.
PRIOR_STEP = 0.3

SIGNALS = ["seasonal", "older_seasonal", "latest", "growth", "latest_growth"]


def _null_if_outlier_sql(log_expr: str) -> str:
    return f"if(abs({log_expr} - level) <= {MAX_LOG_DEVIATION}, {log_expr}, NULL)"


def _array_sum_sql(array_expr: str, term: str) -> str:
    return f"aggregate({array_expr}, 0D, (total, point) -> total + {term})"


# SQL expressions that derive features from each date's `history`. Each may reference the ones before it.
_FORMULAS = {
    "level": f"""aggregate(
        sort_array(history),
        named_struct('below_half', {_array_sum_sql("history", "point.weight")} / 2, 'log', 0D),
        (walk, point) -> if(walk.below_half < 0, walk, (walk.below_half - point.weight AS below_half, point.log AS log))
    ).log""",
    "believed": f"filter(history, point -> {_null_if_outlier_sql('point.log')} IS NOT NULL)",
    "latest": "element_at(believed, -1).log - level",
    "yearly": f"filter(believed, point -> {_null_if_outlier_sql('point.log - point.change')} IS NOT NULL)",
    "growth": f"""coalesce(try_divide(
        {_array_sum_sql("yearly", "point.weight * point.change")}, {_array_sum_sql("yearly", "point.weight")}), 0)""",
    "latest_growth": "coalesce(try_element_at(yearly, -1).change, 0)",
    "seasonal": f"coalesce({_null_if_outlier_sql('year_before')} + growth - level, latest)",
    "older_seasonal": f"coalesce({_null_if_outlier_sql('two_years_before')} + 2 * growth - level, seasonal)",
}


def first_reported_revenue(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Return the first reported single-quarter revenue for each company and date as `actual`."""
    revenue = filter_consolidated_figures(num, REVENUE, uom=CURRENCY).filter(
        (col("qtrs") == 1) & (col("value") > 0)
    )
    reported = join_filing_columns(
        revenue.filter(to_calendar_date(col("ddate")).isNotNull()),
        sub,
        ["cik", "filed"],
    )
    return reported.groupBy("cik", "ddate").agg(
        F.min(struct("filed", "adsh", "value"))["value"].alias("actual")
    )


def build_forecast_inputs(actuals: DataFrame) -> DataFrame:
    """Compute the `previous` actual, weighted median `level` and lag features for dates with enough history."""
    date_window = Window.partitionBy("cik").orderBy("ddate")
    observations = actuals.withColumns(
        {"month": to_month_index(to_calendar_date(col("ddate"))), "log": log("actual")}
    )
    month_window = Window.partitionBy("cik").orderBy("month")
    for name, month_offset in (("year_before", -12), ("two_years_before", -24)):
        observations = observations.withColumn(
            name,
            min_by("log", "ddate").over(
                month_window.rangeBetween(month_offset, month_offset)
            ),
        )
    observation = struct(
        "log", "month", (col("log") - col("year_before")).alias("change")
    )
    history = collect_list(observation).over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    lag_columns = {
        "previous": lag("actual").over(date_window),
        "last_month": lag("month").over(date_window),
        "history": history,
    }

    def add_decay_weight(entry: Column) -> Column:
        return entry.withField(
            "weight", F.pow(0.5, (col("last_month") - entry["month"]) / HALF_LIFE)
        )

    inputs = observations.withColumns(lag_columns).filter(
        size("history") >= MIN_HISTORY
    )
    inputs = inputs.withColumn("history", transform("history", add_decay_weight))
    for name, formula in _FORMULAS.items():
        inputs = inputs.withColumn(name, expr(formula))
    return inputs.selectExpr(
        "cik", "ddate", "actual", "previous", "level", "log - level AS label", *SIGNALS
    )


def _with_features(inputs: DataFrame) -> DataFrame:
    return inputs.withColumn("features", array_to_vector(array(*SIGNALS)))


def train_revenue_model(inputs: DataFrame) -> LinearRegressionModel:
    """Fit a least-squares regression in one pass, shrinking toward the seasonal baseline when data is scarce."""
    step = when(col("id") % 2 == 0, PRIOR_STEP).otherwise(-PRIOR_STEP)
    perturbed_index = floor(col("id") / 2)
    prior_features = {
        name: when(perturbed_index == index, step).otherwise(0.0)
        for index, name in enumerate(SIGNALS)
    }
    prior_examples = inputs.sparkSession.range(
        2 * len(SIGNALS), numPartitions=1
    ).withColumns(prior_features)
    examples = inputs.filter(F.abs("label") <= MAX_LOG_DEVIATION).select(
        *SIGNALS, "label"
    )
    return LinearRegression(solver="normal").fit(
        _with_features(examples.union(prior_examples.select(*SIGNALS, "seasonal")))
    )


def forecasts(inputs: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Return the `forecast` for each company and date, with the actual and previous revenue."""
    predictions = model.transform(_with_features(inputs))
    clipped_prediction = least(
        greatest("prediction", lit(-MAX_LOG_DEVIATION)), lit(MAX_LOG_DEVIATION)
    )
    return predictions.select(
        "cik",
        "ddate",
        "actual",
        "previous",
        exp(col("level") + clipped_prediction).alias("forecast"),
    )


def forecast_revenue(
    spark: SparkSession, data_dir: str, model_path: str | None = None, year: int = 2024
) -> DataFrame:
    """Train the revenue model on dates before `year`, save it, and forecast each quarter of that year."""
    inputs = materialize(
        build_forecast_inputs(
            first_reported_revenue(*read_tables(spark, data_dir, "raw_num", "raw_sub"))
        )
    )
    period_year = floor(col("ddate") / 10000)
    model = train_revenue_model(inputs.filter(period_year < year))
    model.save(model_path or scratch_folder(spark, "revenue_model"))
    return forecasts(inputs.filter(period_year == year), model)
