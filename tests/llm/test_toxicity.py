"""Test text deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic test data."""

import random
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from quarterbook.llm import deobfuscation
from quarterbook.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    normalise_texts,
    score_toxicity,
    toxicity_scores,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, random_words
from tests.support import read_records, records

INSULTS = ["idiot", "stupid", "loser", "fool"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$TUP!D,": "stupid,",
    "l o s e r.": "loser.",
    "i.d.i.o.t": "idiot",
    "stuuuupiiid": "stupid",
    "iddiot": "idiot",
    "fooooool!!": "fool!!",
    "f00l": "fool",
    "l 0 5 3 r": "loser",
    "st*pid": "stupid",
}


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng, rows = random.Random(18), []
    for i in range(400):
        words = (
            random_words(rng, rng.randrange(5, 90))
            + ["good", "book"]
            + rng.sample(INSULTS, i % 4 == 0)
        )
        rows.append((" ".join(rng.sample(words, len(words))), int(i % 4 == 0)))
    rows += [*rows[:5], (None, 0), ("", 1), ("unlabelled", None), ("mislabelled", 7)]
    train_df = spark.createDataFrame(rows, "text string, toxic int")
    return fit_toxicity(
        train_df.withColumns(
            dict.fromkeys(["label", "terms", "count", "features"], lit("extra"))
        )
    )


def test_normalisation_reverses_obfuscation_and_preserves_plain_text(spark, model):
    plain_texts = ["a good book, page 10 (kalo)!", "kalo\tmiren\n\n", "é😀 中文"]
    normalised_df = normalise_texts(
        documents(
            spark,
            [*(f"Kalo {text} miren" for text in OBFUSCATIONS), *plain_texts, None],
        ),
        model,
    )
    assert [row["text"] for row in records(normalised_df)] == [
        *(f"kalo {t} miren" for t in OBFUSCATIONS.values()),
        *plain_texts,
        "",
    ]


def test_viterbi_finds_minimum_cost_path(model):
    deobfuscator = deobfuscation.Deobfuscator(model.characters)
    rng = random.Random(19)
    for word in ("".join(rng.choices("ilo01*.$t", k=6)) for _ in range(150)):
        runs = [(character, len(list(run))) for character, run in groupby(word)]
        lattice = [
            deobfuscation._candidate_arcs(*run, 1 < i < len(runs), i == len(runs))
            for i, run in enumerate(runs, 1)
        ]
        costs = []
        for outputs, model_inputs, penalties in (
            zip(*path) for path in product(*lattice)
        ):
            costs.append(
                (
                    sum(penalties)
                    + deobfuscator._step(" ", "".join(model_inputs) + " ")[1],
                    "".join(outputs),
                )
            )
        assert deobfuscator.decode(word) in {
            text for cost, text in costs if cost <= min(costs)[0] + 1e-9
        }


def test_does_not_merge_letters_across_document_boundaries(model):
    texts = ["kalo i d", "i", "o t kalo"]
    assert (
        deobfuscation.Deobfuscator(model.characters)(pa.array(texts)).to_pylist()
        == texts
    )


def test_flags_obfuscated_insults_and_scores_edge_case_rows(spark, model):
    rng = random.Random(20)
    toxic = [
        f"{random_text(rng, 20)} {text} {random_text(rng, 20)}" for text in OBFUSCATIONS
    ] + [f"{random_text(rng, 150_000)} 1diot l0ser"]
    non_toxic = (
        [random_text(rng, 40) for _ in range(10)]
        + EDGE_CASE_TEXTS
        + [{"doc_id": None, "text": "good book"}] * 2
    )
    predictions = records(
        score_toxicity(
            documents(spark, toxic + non_toxic, "score", "terms", "features", "size"),
            model,
        )
    )
    assert [row["predicted"] for row in predictions] == [1] * len(toxic) + [0] * len(
        non_toxic
    )
    assert (
        all(0 < row["score"] < 1 for row in predictions)
        and "idiot" in predictions[0]["terms"]
    )


def test_held_out_scores_meet_auc_recall_and_false_positive_targets(
    spark, large_sample_dir
):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_records(large_sample_dir, "labels")
    }
    predictions = records(toxicity_scores(spark, large_sample_dir))
    held_out = [
        row for row in predictions if row["held_out"] and row["doc_id"] in labels
    ]
    toxic_scores, non_toxic_scores = (
        np.array([row["score"] for row in held_out if labels[row["doc_id"]] == label])
        for label in (1, 0)
    )
    assert (toxic_scores[:, None] > non_toxic_scores).mean() >= 0.95
    assert (toxic_scores >= 0.5).mean() >= 0.85 and (
        non_toxic_scores >= 0.5
    ).mean() <= 0.01


def test_empty_training_set_scores_one_half_and_empty_input_returns_no_rows(
    spark, model
):
    empty_model = fit_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert score_toxicity(documents(spark, ["1d10t"]), empty_model).first()[
        "score"
    ] == pytest.approx(0.5)
    assert score_toxicity(documents(spark, []), model).collect() == []
