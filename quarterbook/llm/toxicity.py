"""Toxicity scoring that is robust to obfuscated spelling: texts are normalised, then classified by their terms.

Labelled documents are used to fit a character model for deobfuscation, a lexicon of the words and prefixes
associated with toxicity, and a logistic regression over that lexicon.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    count,
    count_if,
    lit,
    log,
    try_divide,
    when,
)

from quarterbook.llm.arrays import (
    Ragged,
    find_words,
    is_alphanumeric,
    lengths_to_offsets,
    sum_by_key,
    slice_text_batches,
)
from quarterbook.llm.char_models import fit_char_models
from quarterbook.llm.corpus import (
    Batches,
    broadcast_if_small,
    is_held_out,
    map_batches,
    read_corpus,
    valid_utf8_text,
)
from quarterbook.llm.deobfuscation import Deobfuscator
from quarterbook.operators.sizing import materialize

# Word prefixes of these lengths are also terms, so that inflected forms share their counts.
_STEM_LENGTHS = range(3, 8)

# Longer texts match more terms by chance, so the bit length of the word count is a feature.
_SIZE_FEATURES = [f"#{bits}" for bits in range(32)]

_PATTERNS_PER_TASK = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted character model (None if no labelled text contained a letter), lexicon and logistic regression."""

    characters: pa.Table | None
    lexicon: list[str]
    regression: LogisticRegressionModel


def _normalise_batches(batches: Batches, characters: pa.Table | None) -> Batches:
    normalise = pc.utf8_lower if characters is None else Deobfuscator(characters)
    for batch in slice_text_batches(batches):
        yield batch.drop_columns("text").append_column("text", normalise(batch["text"]))


def normalise_texts(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and lowercased `text`, with leetspeak, spacing and repetition normalised."""
    texts = documents.select(col("doc_id").cast("bigint"), valid_utf8_text())
    return map_batches(
        texts,
        partial(_normalise_batches, characters=model.characters),
        "doc_id bigint, text string",
    )


def _distinct_per_row(row_idx: np.ndarray, values: np.ndarray, n_rows: int) -> Ragged:
    pairs = np.sort(row_idx << 32 | values)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return Ragged(
        pairs & 0xFFFFFFFF, np.searchsorted(pairs, np.arange(n_rows + 1) << 32)
    )


def _extract_terms(
    texts: pa.Array, lexicon: pa.Array | None = None
) -> tuple[pa.Array, Ragged, np.ndarray]:
    """Return the vocabulary, the distinct term ids of each text, and the word count of each text.

    The vocabulary is `lexicon` if given, otherwise all terms found in `texts`.
    """
    content = Ragged.of_texts(texts)
    is_word_char = is_alphanumeric(content.values)
    starts, lengths = find_words(content, is_word_char)
    words = (
        Ragged(content.values[is_word_char], lengths_to_offsets(lengths))
        .texts()
        .dictionary_encode()
    )
    word_lengths = pc.utf8_length(words.dictionary).to_numpy()
    word_ids = [np.arange(len(word_lengths))]
    forms = [words.dictionary]
    for length in _STEM_LENGTHS:
        word_ids.append(np.flatnonzero(word_lengths >= length))
        stems = pc.utf8_slice_codeunits(words.dictionary.take(word_ids[-1]), 0, length)
        forms.append(pc.binary_join_element_wise(stems, "*", ""))
    word_ids = np.concatenate(word_ids)
    forms = pa.concat_arrays(forms)
    terms = forms.unique() if lexicon is None else lexicon
    term_ids = pc.index_in(forms, terms).fill_null(-1).to_numpy()
    word_terms = _distinct_per_row(
        word_ids[term_ids >= 0], term_ids[term_ids >= 0], len(word_lengths)
    )
    occurrences = word_terms.take(words.indices.to_numpy())
    doc_terms = _distinct_per_row(
        np.repeat(starts.owners(), occurrences.lengths), occurrences.values, len(texts)
    )
    return terms, doc_terms, starts.lengths


def _count_terms(batches: Batches) -> Batches:
    def count_per_batch() -> Iterator[pa.Table]:
        for batch in slice_text_batches(batches):
            terms, doc_terms, _ = _extract_terms(batch["text"])
            n_toxic = np.bincount(
                doc_terms.values,
                batch["toxic"].to_numpy()[doc_terms.owners()],
                len(terms),
            ).astype(np.int64)
            yield pa.table(
                {
                    "term": terms,
                    "toxic": n_toxic,
                    "texts": np.bincount(doc_terms.values, minlength=len(terms)),
                }
            )

    return sum_by_key(count_per_batch(), ["term"])


def _select_lexicon(normalised: DataFrame, max_terms: int) -> list[str]:
    """Select the terms that are overrepresented in toxic texts, using a likelihood-ratio test.

    The threshold increases with the number of terms tested, to correct for multiple comparisons.
    """
    counts = map_batches(
        normalised, _count_terms, "term string, toxic bigint, texts bigint"
    )
    counts = materialize(
        counts.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
        )
    )
    base_rate, n_tests = counts.agg(
        try_divide(F.sum("toxic"), F.sum("texts")), count_if(col("texts") > 2)
    ).first()
    if not base_rate or base_rate == 1:
        return []

    def weighted_log_ratio(observed: Column, rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (rate * col("texts")))
        ).otherwise(0.0)

    n_toxic, n_texts = col("toxic"), col("texts")
    log_likelihood_ratio = weighted_log_ratio(n_toxic, base_rate) + weighted_log_ratio(
        n_texts - n_toxic, 1 - base_rate
    )
    significant = counts.filter(
        (n_toxic > base_rate * n_texts)
        & (log_likelihood_ratio >= float(np.log1p(n_tests)))
    )
    return [
        row["term"]
        for row in significant.orderBy(log_likelihood_ratio.desc(), "term").take(
            max_terms
        )
    ]


def _match_lexicon(
    batches: Batches, characters: pa.Table | None, lexicon: list[str]
) -> Batches:
    vocabulary = pa.array(lexicon, pa.string())
    for batch in _normalise_batches(batches, characters):
        _, doc_terms, n_words = _extract_terms(batch["text"], vocabulary)
        terms = pa.ListArray.from_arrays(
            doc_terms.offsets.astype(np.int32), vocabulary.take(doc_terms.values)
        )
        size_buckets = pa.array(np.frexp(n_words)[1])
        yield batch.drop_columns("text").append_column("terms", terms).append_column(
            "size", size_buckets
        )


def _with_features(matched: DataFrame, lexicon: list[str]) -> DataFrame:
    active_features = array_append("terms", concat(lit("#"), "size"))
    encoder = CountVectorizerModel.from_vocabulary(
        [*lexicon, *_SIZE_FEATURES], "present", "features"
    )
    return encoder.transform(matched.withColumn("present", active_features))


def fit_toxicity(
    examples: DataFrame,
    order: int = 4,
    max_ngrams: int = 400_000,
    max_terms: int = 5000,
    l2_penalty: float = 0.3,
) -> ToxicityModel:
    """Fit a model on the `text` of all rows whose `toxic` label is 0 or 1, after deduplication.

    The character model keeps at most `max_ngrams` n-grams and the lexicon `max_terms` terms. One synthetic
    example per class keeps the regression well defined, so an empty training set gives a score of 0.5.
    """
    labelled = examples.filter(col("toxic").isin(0, 1)).select(
        col("toxic").cast("int"), valid_utf8_text()
    )
    labelled = materialize(labelled.distinct())
    characters = fit_char_models(
        labelled.withColumn("label", lit("any")), order, max_ngrams
    ).get("any")
    normalised = materialize(
        map_batches(
            labelled,
            partial(_normalise_batches, characters=characters),
            "toxic int, text string",
        )
    )
    lexicon = _select_lexicon(normalised, max_terms)

    match_terms = partial(_match_lexicon, characters=None, lexicon=lexicon)
    matched = map_batches(
        normalised, match_terms, "toxic int, terms array<string>, size int"
    )
    synthetic = examples.sparkSession.range(2).select(
        col("id").cast("int"), array(), lit(-1)
    )
    patterns = materialize(
        matched.union(synthetic).groupBy("toxic", "terms", "size").count()
    )
    n_patterns, n_examples = patterns.agg(count("*"), F.sum("count")).first()
    regression = LogisticRegression(
        labelCol="toxic",
        weightCol="count",
        regParam=l2_penalty / n_examples,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    features = _with_features(
        patterns.coalesce(n_patterns // _PATTERNS_PER_TASK + 1), lexicon
    )
    return ToxicityModel(characters, lexicon, regression.fit(features))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each `text`, returning `doc_id`, the probability `score`, `predicted` and the matched lexicon `terms`.

    `predicted` is 1 when the score is at least 0.5. A null text is scored as an empty one, and texts are
    never truncated. Every input row produces an output row, including duplicates and rows with a null
    `doc_id`. Other columns are ignored.
    """
    match_terms = partial(
        _match_lexicon, characters=model.characters, lexicon=model.lexicon
    )
    texts = documents.select(col("doc_id").cast("bigint"), valid_utf8_text())
    matched = map_batches(
        texts, match_terms, "doc_id bigint, terms array<string>, size int"
    )
    score = vector_to_array(col("probability"))[1]
    scored = model.regression.transform(_with_features(matched, model.lexicon))
    return scored.select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        "terms",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the 80% training split, and score all documents."""
    documents = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    train_labels = broadcast_if_small(
        labels.filter(~is_held_out()).select("doc_id", "toxic")
    )
    scored = score_toxicity(
        documents, fit_toxicity(documents.join(train_labels, "doc_id"))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
