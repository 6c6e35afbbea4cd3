"""Test SetSketch's theoretical properties, and near-duplicate groups against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quarterbook.llm import near_duplicates, set_sketch
from quarterbook.llm.arrays import Ragged, mix64, lengths_to_offsets
from quarterbook.llm.corpus import read_corpus
from quarterbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    run_reference_sql,
    random_words,
    write_documents,
)
from tests.support import assert_same_rows, records


def sketches(*sets: range) -> np.ndarray:
    elements = mix64(np.concatenate([np.array(members, np.uint64) for members in sets]))
    return set_sketch.sketch(
        Ragged(
            elements, lengths_to_offsets(np.array([len(members) for members in sets]))
        )
    )


def test_merged_sketches_equal_sketch_of_union():
    empty, singleton, small, large, union = sketches(
        range(0), range(1), range(300), range(200, 9000), range(9000)
    )
    assert not empty.any() and singleton.all()
    assert (set_sketch.merge(small, large) == union).all() and (
        set_sketch.merge(singleton, small) == small
    ).all()
    assert (sketches(range(300))[0] == small).all()


@pytest.mark.parametrize(
    "left, right, shared", [(4, 3, 3), (70, 70, 60), (900, 300, 200)]
)
def test_joint_estimator_approximates_jaccard_without_false_negatives(
    left, right, shared
):
    starts = range(0, 600_000, 2000)
    jaccard = shared / (left + right - shared)
    left_sketches = sketches(*(range(start, start + left) for start in starts))
    right_sketches = sketches(
        *(
            range(start + left - shared, start + left - shared + right)
            for start in starts
        )
    )
    estimator = set_sketch.JointEstimator(
        left_sketches,
        right_sketches,
        np.full(len(starts), left),
        np.full(len(starts), right),
    )
    assert (left_sketches == right_sketches).mean() == pytest.approx(jaccard, abs=0.01)
    assert estimator.similarity.mean() == pytest.approx(jaccard, abs=0.01)
    assert (
        estimator.similarity.std()
        <= 1.01 * (left_sketches == right_sketches).mean(axis=1).std()
    )
    assert (estimator.may_reach(0.75) == (jaccard >= 0.75)).all()


def replace_random_words(
    rng: random.Random, words: list[str], n_replacements: int
) -> list[str]:
    positions = rng.sample(range(len(words)), n_replacements)
    return [
        f"new{rng.random()}" if i in positions else word for i, word in enumerate(words)
    ]


def make_near_duplicate_corpus() -> list[str | None]:
    """Build a shuffled corpus of hard cases for near-duplicate detection.

    Includes transitive chains, many borderline variants of a text that is itself omitted,
    texts with a shared passage, and pairs at and just below the similarity threshold.
    """
    rng = random.Random(1)
    chain_words = random_words(rng, 700)
    base_words = random_words(rng, 120)
    passage = random_words(rng, 80)
    chain = [chain_words[start : start + 100] for start in range(0, 600, 11)]
    variants = [
        replace_random_words(rng, base_words, rng.choice([2, 2, 3, 4]))
        for _ in range(150)
    ]
    shared_passage_docs = [
        passage + random_words(rng, rng.randrange(8, 70)) for _ in range(150)
    ]
    threshold_docs = [
        [f"{letter}{i}" for i in range(size)]
        for letter, size in zip("aabb", (104, 79, 104, 78))
    ]
    texts = [
        " ".join(words)
        for words in chain + variants + shared_passage_docs + threshold_docs
    ] + [random_text(rng, 30)] * 200
    texts += [
        "One two",
        "ONE\t\ttwo\n",
        "two one",
        "É a",
        "é a",
        "a a a a a",
        "a a a a a a a",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


def test_sample_groups_match_all_pairs_reference(spark, sample_dir):
    expected = run_reference_sql(sample_dir, "near_duplicate_groups")
    assert_same_rows(near_duplicates.near_duplicate_groups(spark, sample_dir), expected)


def test_tiling_oversized_buckets_preserves_all_matches(spark, tmp_path, at_scale):
    data_dir = write_documents(tmp_path, make_near_duplicate_corpus())
    expected = run_reference_sql(data_dir, "near_duplicate_groups")
    assert 100 < sum(row["kept"] for row in expected) < 300
    assert_same_rows(
        group_near_duplicates(
            read_corpus(spark, data_dir), SimilarityConfig(block_shingles=1500)
        ),
        expected,
    )


def test_compares_long_texts_in_full_and_keeps_one_row_per_group(spark):
    rng = random.Random(2)
    prefix = random_text(rng, 30_000)
    suffix = random_text(rng, 30_000)
    rows = [
        f"{prefix} {suffix}",
        f"{prefix} {random_text(rng, 30_000)}",
        f"{random_text(rng, 900)} {prefix} {suffix}",
    ]
    rows += [{"doc_id": 7, "text": "twice"}] * 2 + [
        {"doc_id": None, "text": "no id"},
        {"doc_id": -1},
    ]
    docs_df = documents(
        spark, rows, "kept", "component_id", "pivot", "bucket", "registers"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row["doc_id"], row["kept"]) for row in records(deduplicated_df)) == [
        (doc_id, "extra") for doc_id in (-1, 0, 1, 7)
    ]


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_exact_jaccard_check_matches_python_sets():
    texts = [
        text
        for text in make_near_duplicate_corpus()[:150]
        if text and len(text.split()) > 5
    ]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in map(str.split, texts)
    ]
    for (a, hashes_a), (b, hashes_b) in combinations(
        zip(shingle_sets, SimilarityConfig().sets(pa.array(texts))), 2
    ):
        assert SimilarityConfig().links(hashes_a, hashes_b) == (
            4 * len(a & b) >= 3 * len(a | b)
        )
