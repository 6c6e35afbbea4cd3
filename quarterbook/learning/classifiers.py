"""Classifiers that impute missing codes: a company's industry and a line item's statement type."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    lit,
    pmod,
    trim,
    try_element_at,
    when,
    xxhash64,
)

from quarterbook.analytics.companies import company_tags
from quarterbook.functions.nulls import all_not_null
from quarterbook.functions.text import ascii_upper, ascii_words
from quarterbook.operators.sizing import materialize
from quarterbook.periods import Period
from quarterbook.schemas import QUARTER, STATEMENTS
from quarterbook.session import scratch_folder
from quarterbook.sources.tables import read_table, read_tables

NUM_FEATURES = 2**15

# Most hashed features never occur, so the default smoothing of 1 would dominate the observed counts.
SMOOTHING = 0.03

# Hold out one in seven companies as a test set for measuring accuracy.
HOLD_OUT_EVERY = 7

FIRST_SCORED_QUARTER = Period(2024, 1)


def fit_token_classifier(examples: DataFrame) -> PipelineModel | None:
    """Fit a classifier from `tokens` to the low-cardinality `answer` on weighted examples; None if there are none.

    Naive Bayes trains in a single pass, and feature hashing keeps the model size independent of the vocabulary.
    """
    classes = sorted(
        row["answer"] for row in examples.select("answer").distinct().collect()
    )
    if not classes:
        return None
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    train_df = examples.withColumn(
        "label", array_position(lit(classes), col("answer")) - 1
    )
    nb_model = NaiveBayes(smoothing=SMOOTHING, weightCol="weight").fit(
        hasher.transform(train_df)
    )
    return PipelineModel(
        [
            hasher,
            nb_model,
            IndexToString(inputCol="prediction", outputCol="predicted", labels=classes),
        ]
    )


def with_prediction(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add a `predicted` column with the token classifier's predicted class, or null if `model` is None."""
    if model is None:
        return df.withColumn("predicted", lit(None).cast("string"))
    return model.transform(df).select(*df.columns, "predicted")


def build_company_profiles(sub: DataFrame, pre: DataFrame) -> DataFrame:
    """Return each company's industry `division`, dataset split (`role`) and hashed tags (`tokens`)."""
    division = floor(
        F.max(when(col("sic").between(100, 9999), col("sic"))) / 1000
    ).cast("int")
    companies = (
        sub.filter(all_not_null("cik")).groupBy("cik").agg(division.alias("division"))
    )
    # Hash tags before collecting them, so each company's list is bounded by the number of features.
    tags = company_tags(pre, sub).select(
        "cik", pmod(xxhash64("tag"), lit(NUM_FEATURES)).alias("token")
    )
    tokens = tags.distinct().groupBy("cik").agg(collect_list("token").alias("tokens"))
    is_test = col("cik") % HOLD_OUT_EVERY == 0
    split = (
        when(col("division").isNull(), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )
    return companies.join(tokens, "cik", "left").select(
        "cik",
        split.alias("role"),
        "division",
        coalesce("tokens", array()).alias("tokens"),
    )


def train_industry_model(profiles: DataFrame) -> PipelineModel | None:
    """Train an industry division classifier on the tags of companies in the 'train' split."""
    train_df = profiles.filter(col("role") == "train")
    return fit_token_classifier(
        train_df.selectExpr("tokens", "string(division) AS answer", "1 AS weight")
    )


def predict_divisions(profiles: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Predict each company's industry division."""
    predictions = with_prediction(profiles, model)
    return predictions.select(
        "cik",
        "role",
        "division",
        col("predicted").cast("int").alias("predicted_division"),
    )


def tokenize_label(label: Column) -> Column:
    """Tokenize a line label into its words, first and last word, and full text, ignoring case and surrounding spaces."""
    words = ascii_words(label)
    boundary_tokens = [
        concat(lit(prefix), try_element_at(words, lit(index)))
        for prefix, index in (("^", 1), ("$", -1))
    ]
    return concat(
        words,
        array_compact(
            array(*boundary_tokens, concat(lit("="), ascii_upper(trim(label))))
        ),
    )


def _label_counts(pre: DataFrame) -> DataFrame:
    counts = (
        pre.filter(all_not_null("plabel"))
        .groupBy("plabel", "stmt")
        .agg(count("*").alias("line_count"))
    )
    return counts.withColumn("tokens", tokenize_label(col("plabel")))


def train_statement_model(pre: DataFrame) -> PipelineModel | None:
    """Train a classifier for the three statement types on line labels. Duplicates become one weighted example."""
    examples = _label_counts(pre.filter(col("stmt").isin(*STATEMENTS)))
    return fit_token_classifier(
        materialize(
            examples.selectExpr("tokens", "stmt AS answer", "line_count AS weight")
        )
    )


def predict_statements(pre: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Predict the statement type for each distinct label and reported code, defaulting to BS if `model` is None."""
    predicted_stmt = coalesce("predicted", lit("BS")).alias("predicted_stmt")
    return with_prediction(_label_counts(pre), model).select(
        "plabel", "stmt", "line_count", predicted_stmt
    )


def classify_industry(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train the industry model on the tags that companies use, save it, and classify every company."""
    profiles = materialize(
        build_company_profiles(*read_tables(spark, data_dir, "raw_sub", "raw_pre"))
    )
    if model := train_industry_model(profiles):
        model.save(model_path or scratch_folder(spark, "industry_model"))
    return predict_divisions(profiles, model)


def classify_statement_line(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    score_from: Period = FIRST_SCORED_QUARTER,
) -> DataFrame:
    """Train the statement model on quarters before `score_from`, save it, and classify the remaining line labels."""
    pre = read_table(spark, data_dir, "raw_pre")
    is_train = col(QUARTER) < score_from.label
    if model := train_statement_model(pre.filter(is_train)):
        model.save(model_path or scratch_folder(spark, "statement_model"))
    return predict_statements(pre.filter(~is_train), model)
