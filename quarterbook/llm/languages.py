"""Language identification: predict the language whose character model gives the lowest cross-entropy."""

from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    every,
    exp,
    explode,
    get,
    lit,
    log,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    sqrt,
    xxhash64,
    zip_with,
)

from quarterbook.llm.arrays import Ragged, lengths_to_offsets, slice_text_batches
from quarterbook.llm.char_models import (
    HashedModel,
    NgramCostCache,
    StoredModels,
    collect_char_models,
    distinct_ngrams,
    estimate_char_models,
    normalize_letters,
    ngram_probabilities,
    ngrams_to_strings,
)
from quarterbook.llm.corpus import (
    Batches,
    is_held_out,
    map_batches,
    read_corpus,
    valid_utf8_text,
)
from quarterbook.operators.sizing import materialize
from quarterbook.operators.skew import skew_join

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Texts are hashed into this many buckets, one of which is held out for calibration.
_CALIBRATION_PARTS = 10
_SHARPNESS_GRID = [2.0**power for power in range(-4, 4)]

# Headroom above the calibrated cross-entropy, since a high quantile of a small sample is just its maximum.
_LIMIT_MARGIN = 1.1


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, cross-entropy rejection thresholds (`limits`), and the score's inverse temperature."""

    order: int
    models: dict[str, HashedModel] | StoredModels
    limits: dict[str, float] = field(default_factory=dict)
    sharpness: float = 1.0


def _extract_ngrams(batch: pa.RecordBatch, order: int) -> tuple[np.ndarray, Ragged]:
    has_letter = pc.match_substring_regex(batch["text"], r"\pL")
    return distinct_ngrams(
        normalize_letters(pc.if_else(has_letter, batch["text"], "")), order
    )


def _with_cross_entropy(
    batch: pa.RecordBatch, ngram_ids: Ragged, costs: np.ndarray
) -> pa.RecordBatch:
    non_empty = ngram_ids.lengths > 0
    bits = [np.add.reduceat(cost[ngram_ids.values], ngram_ids.firsts) for cost in costs]
    entropies = (
        np.reshape(bits, (len(costs), non_empty.sum())) / ngram_ids.lengths[non_empty]
    )
    entropy_lists = Ragged(
        entropies.T.ravel(), lengths_to_offsets(non_empty * len(costs))
    ).lists()
    return (
        batch.drop_columns("text")
        .append_column("length", pa.array(ngram_ids.lengths))
        .append_column("bits", entropy_lists)
    )


def _score_texts(batches: Batches, order: int, models: list[HashedModel]) -> Batches:
    for batch in slice_text_batches(batches):
        ngrams, ngram_ids = _extract_ngrams(batch, order)
        yield _with_cross_entropy(
            batch, ngram_ids, -np.log2(ngram_probabilities(models, ngrams))
        )


def _score_common_ngrams(
    batches: Batches, order: int, common: NgramCostCache
) -> Batches:
    for batch in slice_text_batches(batches):
        ngrams, ngram_ids = _extract_ngrams(batch, order)
        costs, is_rare = common(ngrams)
        rare_ids = ngram_ids.keep(is_rare[ngram_ids.values])
        rare_strings = pa.chunked_array(
            ngrams_to_strings(ngrams[rare_ids.values])
        ).combine_chunks()
        rare_lists = pa.ListArray.from_arrays(
            rare_ids.offsets.astype(np.int32), rare_strings
        )
        yield _with_cross_entropy(batch, ngram_ids, costs).append_column(
            "rare", rare_lists
        )


def _add_rare_ngram_costs(scored: DataFrame, models: StoredModels) -> DataFrame:
    """Add the costs of each row's `rare` n-grams to its `bits`."""
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    rare_ngrams = scored.select("row", explode("rare").alias("gram"))
    costs = skew_join(rare_ngrams, materialize(models.costs(rare_ngrams)), ["gram"])
    cost_sums = array(*(F.sum(col("costs")[i]) for i, _ in enumerate(models)))
    joined = scored.join(
        costs.groupBy("row").agg(cost_sums.alias("rest")), "row", "left"
    )
    total_bits = zip_with(
        "bits", "rest", lambda bits, rare_cost: bits + rare_cost / col("length")
    )
    return joined.select("key", "length", coalesce(total_bits, "bits").alias("bits"))


def _compute_cross_entropies(
    documents: DataFrame, key: Column, identifier: LanguageIdentifier
) -> DataFrame:
    """Return `key`, scored `length`, and `bits` per character under each model (empty for texts without letters)."""
    texts = documents.select(key.alias("key"), valid_utf8_text())
    schema = f"key {texts.dtypes[0][1]}, length bigint, bits array<double>"
    if isinstance(identifier.models, StoredModels):
        score_fn = partial(
            _score_common_ngrams,
            order=identifier.order,
            common=identifier.models.common,
        )
        return _add_rare_ngram_costs(
            map_batches(texts, score_fn, f"{schema}, rare array<string>"),
            identifier.models,
        )
    score_fn = partial(
        _score_texts, order=identifier.order, models=list(identifier.models.values())
    )
    return map_batches(texts, score_fn, schema)


def _log_confidence(entropy: Column, sharpness: float) -> Column:
    """Return the log-probability of the language with this cross-entropy. Logits scale with sqrt(length)."""
    scale = sharpness * sqrt("length")
    min_entropy = array_min("bits")
    normalizer = aggregate(
        "bits", lit(0.0), lambda acc, x: acc + exp(scale * (min_entropy - x))
    )
    return scale * (min_entropy - entropy) - log(normalizer)


def _calibrate(
    identifier: LanguageIdentifier, examples: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    scored = _compute_cross_entropies(
        examples.filter(col("label").isin(*identifier.models)), col("label"), identifier
    )
    label_entropy = get(
        "bits", array_position(lit(list(identifier.models)), col("key")).cast("int") - 1
    )
    losses = array(
        *(
            F.sum(-_log_confidence(label_entropy, sharpness))
            for sharpness in _SHARPNESS_GRID
        )
    )
    stats = (
        scored.filter("length > 0")
        .groupBy("key")
        .agg(percentile_approx(label_entropy, 1 - false_rejection_rate), losses)
    )
    if not (rows := stats.collect()):
        return identifier
    best_idx = np.sum([loss for _, _, loss in rows], axis=0).argmin()
    limits = {language: _LIMIT_MARGIN * entropy for language, entropy, _ in rows}
    return replace(identifier, limits=limits, sharpness=_SHARPNESS_GRID[best_idx])


def fit_languages(
    documents: DataFrame,
    order: int = 5,
    max_grams: int = 2_000_000,
    false_rejection_rate: float = 0.005,
) -> LanguageIdentifier:
    """Fit language models on rows with a non-null `lang` and a `text` containing letters. No n-grams are pruned.

    Up to `max_grams` n-grams are held in memory. Larger models are materialized and joined at scoring time.
    They give the same results, but have the same lifetime as other intermediate results.

    A tenth of the texts is held out to calibrate the scores as probabilities and to set each language's
    cross-entropy threshold, which only `false_rejection_rate` of its texts exceed. Duplicate texts land in
    the same split. A language that would have no training data left is trained on all of its texts.
    """
    labelled = (
        documents.select(col("lang").alias("label"), "text")
        .dropna()
        .filter(col("text").rlike(r"\p{L}"))
    )
    is_sampled = pmod(xxhash64("text"), lit(_CALIBRATION_PARTS)) == 0
    languages = labelled.groupBy("label").agg(every(is_sampled)).take(MAX_LANGUAGES + 1)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    is_calibration = is_sampled & col("label").isin(
        [language for language, all_sampled in languages if not all_sampled]
    )
    estimates = materialize(
        estimate_char_models(labelled.filter(~is_calibration), order)
    )
    if (ngram_count := estimates.count()) > max_grams:
        models = StoredModels(estimates, order, max_grams)
    else:
        models = {
            language: HashedModel(table)
            for language, table in collect_char_models(estimates).items()
        }
    identifier = LanguageIdentifier(order, models)
    return (
        _calibrate(identifier, labelled.filter(is_calibration), false_rejection_rate)
        if ngram_count
        else identifier
    )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.6
) -> DataFrame:
    """Classify each `text`, returning `doc_id`, `lang_pred`, its probability `score`, `cross_entropy` and `rejected`.

    A text is rejected if its cross-entropy exceeds the predicted language's threshold or its score is below
    `min_score`. Ties are broken by language name. Null texts, texts without letters, and all texts when no
    models were fitted are rejected as `und` with a score of 0. Long texts are not truncated. Every input row
    produces an output row, including duplicates and rows with a null `doc_id`. Other columns are ignored.
    """
    scored = _compute_cross_entropies(documents, col("doc_id"), identifier)
    entropy = array_min("bits")
    best_idx = array_position("bits", entropy).cast("int") - 1
    languages = lit(list(identifier.models)).cast("array<string>")
    limits = lit(
        [identifier.limits.get(language, np.inf) for language in identifier.models]
    ).cast("array<double>")
    score = coalesce(exp(_log_confidence(entropy, identifier.sharpness)), lit(0.0))
    return scored.select(
        col("key").alias("doc_id"),
        coalesce(get(languages, best_idx), lit(UNDETERMINED)).alias("lang_pred"),
        score.alias("score"),
        entropy.alias("cross_entropy"),
        (
            entropy.isNull() | (entropy > get(limits, best_idx)) | (score < min_score)
        ).alias("rejected"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the documents and predict the language of every document."""
    documents = read_corpus(spark, data_dir)
    predictions = identify_languages(
        documents, fit_languages(documents.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), *predictions.columns[1:]
    )
