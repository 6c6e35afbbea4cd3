"""Tests for the flat-array helpers against pure Python reference implementations."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from quarterbook.llm import arrays
from quarterbook.llm.arrays import Ragged, WordCache
from tests.llm.support import random_texts_from_parts

TEXTS = random_texts_from_parts(
    random.Random(0),
    [" ", "\n", "a", "ab", "abcdefgh", "\x00", "é", "\u00a0", "—", "。", "あ", ","],
    400,
)


def extract_words(texts: list[str], is_word_byte) -> list[list[str]]:
    content = Ragged.of_texts(pa.array(["skipped", *texts])[1:])
    starts, lengths = arrays.find_words(content, is_word_byte(content.values))
    spans = zip(starts, Ragged(lengths, starts.offsets))
    return [
        [
            content.values[start : start + length].tobytes().decode()
            for start, length in zip(*row)
        ]
        for row in spans
    ]


def test_find_words_splits_on_separators_and_text_boundaries():
    assert extract_words(TEXTS, lambda content: ~arrays.is_whitespace(content)) == [
        re.findall("[^ \n]+", t) for t in TEXTS
    ]
    assert extract_words(TEXTS, arrays.is_alphanumeric) == [
        re.findall(r"\w+", text) for text in TEXTS
    ]


def test_hashes_match_iff_spans_are_equal():
    content = Ragged.of_texts(pa.array(TEXTS + TEXTS))
    hashes = arrays.hash_spans(
        content.values, content.offsets[:-1], content.lengths
    ).tolist()
    assert len(set(hashes)) == len(set(TEXTS)) == len(set(zip(hashes, TEXTS + TEXTS)))


def test_slice_text_batches_does_not_split_rows():
    texts = ["a" * 5000, "", "b", "c" * 300, "d" * 900, "e"]
    slices = list(
        arrays.slice_text_batches(
            [pa.record_batch({"text": texts}), pa.record_batch({"text": texts})[:0]],
            1000,
        )
    )
    assert (
        len(slices) > 2
        and [text for batch in slices for text in batch["text"].to_pylist()] == texts
    )


def test_word_cache_handles_overflow_and_slot_collisions(monkeypatch):
    monkeypatch.setattr(arrays, "_MEMO_SLOTS", 4)
    cache = WordCache(
        lambda words: Ragged.of_texts(
            pa.array([w.upper() for w in words.to_pylist()], pa.string())
        ),
        3000,
    )
    for start in range(0, len(TEXTS), 20):
        content = Ragged.of_texts(pa.array(texts := TEXTS[start : start + 20]))
        assert cache(content, content.values == 0x20).texts().to_pylist() == [
            text.upper() for text in texts
        ]


def test_sum_by_key_preserves_totals_across_flushes():
    keys = np.random.default_rng(0).integers(40, size=(30, 10))
    totals = Counter()
    for batch in arrays.sum_by_key(
        (pa.table({"key": row, "count": row * 0 + 1}) for row in keys),
        ["key"],
        limit=50,
    ):
        totals.update(dict(zip(*batch.to_pydict().values())))
    assert totals == Counter(keys.ravel().tolist())
