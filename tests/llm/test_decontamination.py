"""Test SimHash and its index against brute force, and leak detection on injected and sample benchmark items."""

import math
import random
import re

import numpy as np
import pytest

from quarterbook.llm.decontamination import (
    LeakSearchConfig,
    benchmark_leaks,
    drop_contaminated_documents,
    find_leaks,
)
from quarterbook.llm.simhash import HammingIndex, WindowSimHash
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, random_words
from tests.support import read_records, records


@pytest.mark.parametrize("window", [1, 63, 64, 500])
def test_fingerprints_match_weighted_bit_majority(window):
    rng = np.random.default_rng(window)
    hashes = rng.integers(2**64, size=900, dtype=np.uint64)
    weights = rng.integers(1, 5, 900)
    hashes[:70], weights[:70] = hashes[0], 4
    bit_signs = (
        hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)
    ).astype(int) * 2 - 1
    starts = np.arange(len(hashes) - window + 1)
    majorities = (
        weights[i : i + window] @ bit_signs[i : i + window] > 0 for i in starts
    )
    expected = [
        sum(1 << bit for bit in np.flatnonzero(majority).tolist())
        for majority in majorities
    ]
    assert (
        WindowSimHash(hashes, weights, 4 * window)
        .fingerprints(starts, starts + window)
        .tolist()
        == expected
    )


@pytest.mark.parametrize("radius", [0, 3, 8, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = random.Random(radius)
    entries = [rng.getrandbits(64) for _ in range(40)] * 2
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), count))
        for count in range(15)
        for _ in entries
    ]
    queries = [entry ^ mask for entry, mask in zip(entries * 15, flip_masks)]
    entries, queries = np.array(entries, np.uint64), np.array(queries, np.uint64)
    actual = {
        pair
        for batch in HammingIndex(entries, radius).search(queries)
        for pair in zip(*batch)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ entries) <= radius))
    )


def test_sample_leaks_match_substring_search(spark, sample_dir):
    def read_normalised_texts(table: str) -> list[tuple[int, str]]:
        rows = (list(row.values()) for row in read_records(sample_dir, table))
        return [
            (row[0], f" {' '.join(re.findall(r'[^\W_]+', row[1].casefold()))} ")
            for row in rows
        ]

    items = read_normalised_texts("benchmark")
    expected = {
        (doc_id, item_id)
        for doc_id, text in read_normalised_texts("documents")
        for item_id, item in items
        if item in text
    }
    assert len(expected) > 10
    assert {
        (row["doc_id"], row["item_id"])
        for row in records(benchmark_leaks(spark, sample_dir))
    } == expected


def benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(
        [(*item, "extra") for item in items],
        "item_id bigint, text string, shingles string",
    )


def test_detects_injected_items_with_edits_and_in_any_block(spark):
    rng = random.Random(12)
    items = [random_words(rng, size) for size in (5, 9, 14, 30, 45, 60, 90, 400)]
    template = random_words(rng, 40)
    items += [template + random_words(rng, 8) for _ in range(6)]
    item_texts = [" ".join(item) for item in items]
    texts = [
        f"{random_text(rng, 50)} {item} {random_text(rng, 50)}"
        for item in item_texts[:9]
    ]
    texts += [
        f"{random_text(rng, 90_000)} “{', '.join(items[3]).upper()}”",
        f"{random_text(rng, 7)} {' '.join(items[5][:25])} changed {' '.join(items[5][26:])}",
        " ".join(items[6][:-9]),
        f"{item_texts[2]}\n{item_texts[2]}",
    ]
    clean_texts = [
        " ".join(template),
        " ".join(rng.sample(items[4], 45)),
        " ".join(items[4][:22]),
        " ".join(items[4][22:]),
    ]
    edge_case_items = [
        (2, item_texts[2]),
        (90, None),
        (91, ""),
        (92, "word"),
        (None, item_texts[0]),
    ]
    benchmark_df = benchmark(spark, [*enumerate(item_texts), *edge_case_items])
    docs_df = documents(
        spark, [*texts, *clean_texts, *EDGE_CASE_TEXTS], "item_id", "similarity"
    )
    leaks = records(
        find_leaks(docs_df, benchmark_df, LeakSearchConfig(block_words=400))
    )
    actual = {
        (row["doc_id"], row["item_id"]): (row["first_word"], row["similarity"] == 1)
        for row in leaks
    }
    verbatim_leaks = {(item_id, item_id): (50, True) for item_id in range(9)} | {
        (0, None): (50, True)
    }
    assert actual == verbatim_leaks | {
        (9, 3): (90_000, True),
        (10, 5): (7, False),
        (11, 6): (0, False),
        (12, 2): (0, True),
    }
    assert len(leaks) == len(actual)


def test_reports_excerpt_spans_at_threshold_but_not_below(spark):
    rng = random.Random(23)
    texts = []
    expected = set()
    items = [
        [f"i{size}w{i}" for i in range(size)]
        for size in (8, 14, 18, 22, 28, 35, 44, 55, 69)
    ]
    for item_id, item in enumerate(items):
        min_length = math.ceil(0.75 * (len(item) - 4)) + 4
        for length in (min_length, min_length - 1):
            for start in range(len(item) - length + 1):
                if length == min_length:
                    expected.add((len(texts), item_id, 80, length))
                texts.append(
                    " ".join(
                        random_words(rng, 80)
                        + item[start : start + length]
                        + random_words(rng, 80)
                    )
                )
    # The insertion leaves 14 of 18 shingles intact, which meets the threshold only if the item's last word is included.
    expected.add((len(texts), 3, 30, 23))
    texts.append(
        " ".join(
            random_words(rng, 30)
            + items[3][:11]
            + ["a"]
            + items[3][11:]
            + random_words(rng, 30)
        )
    )
    leaks_df = find_leaks(
        documents(spark, texts), benchmark(spark, [*enumerate(map(" ".join, items))])
    )
    assert set(map(tuple, leaks_df.drop("similarity").collect())) == expected


def test_edited_item_leaks_match_brute_force_window_containment(spark):
    def get_shingles(words: list[str]) -> set[tuple]:
        return set(zip(*(words[shift:] for shift in range(5))))

    rng, texts, expected = random.Random(24), [], {}
    items = [[f"i{size}w{i}" for i in range(size)] for size in (20, 28, 35, 44, 69)]
    for item_id, item in [*enumerate(items)] * 80:
        edited, window_size = list(item), len(item) + 2 * math.ceil(len(item) / 4)
        for position in [len(item) // 2, rng.randrange(len(item))][: rng.randint(1, 2)]:
            edited[position : position + rng.choice([0, 0, 5])] = random_words(
                rng, rng.randint(5, 12)
            )
        words = (
            item[: rng.randrange(9)]
            + random_words(rng, rng.randrange(20))
            + edited
            + item[: rng.randrange(9)]
        )
        item_shingles = get_shingles(item)
        max_containment = max(
            len(item_shingles & get_shingles(words[i : i + window_size]))
            for i in range(len(words))
        ) / len(item_shingles)
        if max_containment >= 0.75:
            expected[len(texts), item_id] = max_containment
        texts.append(" ".join(words))
    leaks = records(
        find_leaks(
            documents(spark, texts),
            benchmark(spark, [*enumerate(map(" ".join, items))]),
        )
    )
    assert 100 < len(expected) < len(texts)
    assert {
        (row["doc_id"], row["item_id"]): row["similarity"] for row in leaks
    } == pytest.approx(expected)


def test_drops_contaminated_documents_and_preserves_other_rows(spark):
    item = random_text(random.Random(13), 20)
    rows = [
        item,
        None,
        *[{"doc_id": 5, "text": "twice"}] * 2,
        {"doc_id": None, "text": item},
    ]
    docs_df = documents(spark, rows, "item_id")
    clean_df = drop_contaminated_documents(docs_df, benchmark(spark, [(1, item)]))
    assert clean_df.columns == docs_df.columns and sorted(
        row["doc_id"] for row in records(clean_df)
    ) == [1, 5, 5]


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    item = random_text(random.Random(14), 20)
    assert find_leaks(documents(spark, [item]), benchmark(spark, [])).collect() == []
    assert (
        find_leaks(documents(spark, []), benchmark(spark, [(1, item)])).collect() == []
    )
