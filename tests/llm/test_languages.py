"""Test Kneser-Ney models against a reference implementation, and language identification on held-out texts."""

import random
from collections import Counter

import numpy as np
import pytest

from quarterbook.llm.char_models import (
    UNIFORM_PROBABILITY,
    HashedModel,
    fit_char_models,
    ngram_probabilities,
)
from quarterbook.llm.languages import (
    LanguageIdentifier,
    fit_languages,
    identify_languages,
    language_predictions,
)
from tests.llm.support import EDGE_CASE_TEXTS, SYLLABLES, documents, random_text
from tests.support import read_records, records


def reference_kneser_ney(texts: list[str], order: int):
    padded = [" " * (order - 1) + text + " " for text in texts]
    counts_by_order = {
        order: Counter(
            text[i : i + order] for text in padded for i in range(len(text) - order + 1)
        )
    }
    for n in range(order - 1, 0, -1):
        counts_by_order[n] = Counter(ngram[1:] for ngram in counts_by_order[n + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return UNIFORM_PROBABILITY
        counts = counts_by_order[len(ngram)]
        n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        successor_counts = [
            counts[other] for other in counts if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        return (
            max(counts[ngram] - discount, 0)
            + discount * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    return probability


def to_codepoint_matrix(ngrams: list[str]) -> np.ndarray:
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


def test_probabilities_match_reference_and_sum_to_one_even_when_pruned(spark):
    rng = random.Random(15)
    texts = [random_text(rng, 30, "south") for _ in range(8)]
    rows = [("south", f"  {text.upper().replace(' ', ', 1 ')}!") for text in texts]
    train_df = spark.createDataFrame(rows, "label string, text string")
    full_model, pruned_model = (
        fit_char_models(train_df, 3, max_grams)["south"] for max_grams in (10_000, 90)
    )
    ngrams = [texts[0][i : i + 3] for i in range(60)] + [
        "".join(rng.choices("béquaz x", k=3)) for _ in range(60)
    ]
    expected = list(map(reference_kneser_ney(texts, 3), ngrams))
    assert ngram_probabilities([HashedModel(full_model)], to_codepoint_matrix(ngrams))[
        0
    ] == pytest.approx(expected, rel=1e-5)
    assert 10 < len(pruned_model) <= 90 < len(full_model)
    all_continuations = to_codepoint_matrix(
        [f"ua{chr(codepoint)}" for codepoint in range(2**16)]
    )
    assert ngram_probabilities(
        [HashedModel(full_model), HashedModel(pruned_model)], all_continuations
    ).sum(axis=1) == pytest.approx([1, 1])


def test_identifies_language_of_held_out_sample_documents(spark, sample_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in read_records(sample_dir, "documents")
    }
    predictions = records(language_predictions(spark, sample_dir))
    held_out = [row for row in predictions if row["held_out"]]
    assert len(predictions) == len(languages) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert (
        np.mean([row["lang_pred"] == languages[row["doc_id"]] for row in held_out])
        >= 0.98
    )
    assert np.mean([row["rejected"] for row in held_out]) <= 0.05


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    rng = random.Random(16)
    rows = [
        {"lang": language, "text": random_text(rng, 60, language)}
        for language in SYLLABLES
        for _ in range(60)
    ]
    rows += [
        {"lang": None, "text": "unlabelled"},
        {"lang": "digits", "text": "123"},
        {"lang": "none", "text": None},
    ]
    return fit_languages(documents(spark, rows + rows[:9], "label", "gram", "count"))


def test_rejects_unknown_languages_and_handles_edge_cases(spark, identifier):
    rng = random.Random(17)
    rows = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 50, "east").upper(),
        f"{random_text(rng, 999, 'north')} {random_text(rng, 150_000, 'south')}",
    ]
    rows += [
        "the quick brown fox jumps over the lazy dog",
        *[{"doc_id": None, "text": random_text(rng, 50)}] * 2,
    ]
    predictions = records(
        identify_languages(
            documents(spark, rows, "score", "key", "bits", "length"), identifier
        )
    )
    assert list(identifier.models) == ["east", "north", "south"]
    assert [
        row["doc_id"]
        for row in predictions
        if (row["lang_pred"], row["score"]) == ("und", 0)
    ] == [0, 1, 2, 4, 7]
    accepted = [
        (row["doc_id"], row["lang_pred"]) for row in predictions if not row["rejected"]
    ]
    assert accepted == [(8, "east"), (9, "south"), (None, "north"), (None, "north")]


@pytest.mark.parametrize("max_grams", [1, 2000])
def test_out_of_core_models_match_in_memory_models(spark, at_scale, max_grams):
    rng = random.Random(18)
    rows = [
        {"lang": language, "text": random_text(rng, 60, language)}
        for language in SYLLABLES
        for _ in range(20)
    ]
    docs_df = documents(
        spark,
        [
            *rows,
            *EDGE_CASE_TEXTS,
            *[{"doc_id": None, "text": "the quick brown fox"}] * 2,
        ],
    )
    in_memory_rows, out_of_core_rows = (
        records(
            identify_languages(
                docs_df, fit_languages(docs_df, max_grams=limit)
            ).orderBy("doc_id")
        )
        for limit in (2_000_000, max_grams)
    )
    for row in in_memory_rows:
        row |= {
            name: pytest.approx(value, rel=1e-5)
            for name, value in row.items()
            if isinstance(value, float)
        }
    assert out_of_core_rows == in_memory_rows


def test_tie_predicts_first_language_and_is_rejected(spark, identifier):
    tied_identifier = LanguageIdentifier(
        identifier.order, dict.fromkeys("ab", identifier.models["north"])
    )
    (prediction,) = identify_languages(
        documents(spark, ["kalo"]), tied_identifier
    ).collect()
    assert (prediction["lang_pred"], prediction["score"], prediction["rejected"]) == (
        "a",
        pytest.approx(0.5),
        True,
    )


def test_empty_training_set_predicts_undetermined_and_empty_input_returns_no_rows(
    spark, identifier
):
    empty_identifier = fit_languages(documents(spark, []))
    assert (
        identify_languages(documents(spark, ["kalo"]), empty_identifier).first()[
            "lang_pred"
        ]
        == "und"
    )
    assert identify_languages(documents(spark, []), identifier).collect() == []
