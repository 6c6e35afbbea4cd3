"""Predict which filings are likely to be amended."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from quarterbook.analytics.filings import base_form, filing_delay_days
from quarterbook.functions.nulls import all_not_null
from quarterbook.learning.classifiers import FIRST_SCORED_QUARTER
from quarterbook.operators.sizing import materialize
from quarterbook.periods import Period
from quarterbook.schemas import FILING_KEY, QUARTER
from quarterbook.session import scratch_folder
from quarterbook.sources.tables import read_table

# Latest filing deadline for each form, in days after the period end.
FILING_DEADLINE_DAYS = {"10-K": 90, "20-F": 120}
DEFAULT_DEADLINE_DAYS = 45

FEATURES = ["base_form", "afs", "is_amendment", "is_late"]

# Without training data, treat both classes as equally likely.
DEFAULT_SCORE = 0.5


def build_filing_features(sub: DataFrame) -> DataFrame:
    """Return one row per filing with its features and a `label` that is 1 if it was later amended."""
    form_deadlines = (
        when(base_form() == form, days) for form, days in FILING_DEADLINE_DAYS.items()
    )
    deadline_days = coalesce(*form_deadlines, lit(DEFAULT_DEADLINE_DAYS))
    is_amendment = col("form").endswith("/A")
    return (
        sub.filter(all_not_null("adsh"))
        .groupBy(*FILING_KEY)
        .agg(
            (count_if(col("prevrpt") == 1) > 0).cast("int").alias("label"),
            F.max(base_form()).alias("base_form"),
            F.max("afs").alias("afs"),
            F.max(is_amendment).alias("is_amendment"),
            # Amendments are always filed long after the period end, so their delay says nothing about quality.
            F.max((filing_delay_days() > deadline_days) & ~is_amendment).alias(
                "is_late"
            ),
        )
    )


def train_amendment_model(features: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression, or return None if there are no filings.

    Filings with the same features and label become one weighted example, so iterations never rescan the filings.
    """
    examples = materialize(
        features.groupBy(*FEATURES, "label").agg(count("*").alias("weight"))
    )
    if examples.isEmpty():
        return None
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=1024)
    regression = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=0.002,
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    return PipelineModel([hasher, regression.fit(hasher.transform(examples))])


def score_filings(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each filing's estimated probability of being amended as `score`."""
    if model is None:
        return features.select(*FILING_KEY, "label", lit(DEFAULT_SCORE).alias("score"))
    return model.transform(features).select(
        *FILING_KEY, "label", vector_to_array(col("probability"))[1].alias("score")
    )


def predict_amendment(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    score_from: Period = FIRST_SCORED_QUARTER,
) -> DataFrame:
    """Train the amendment model on quarters before `score_from`, save it, and score the remaining filings."""
    sub = read_table(spark, data_dir, "raw_sub")
    is_train = col(QUARTER) < score_from.label
    if model := train_amendment_model(build_filing_features(sub.filter(is_train))):
        model.save(model_path or scratch_folder(spark, "amendment_model"))
    return score_filings(build_filing_features(sub.filter(~is_train)), model)
