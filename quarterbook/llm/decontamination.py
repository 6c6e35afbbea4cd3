"""Detect benchmark items in documents to keep evaluation data out of the training set.

A sliding window of roughly the item's size moves over each document one word at a time. Windows whose SimHash
is within a Hamming radius of the item's become candidates, which are verified by weighted shingle overlap.
An edit can push every window outside the radius, so documents containing one of the item's highest-weight
shingles also contribute their best span as a candidate. Items are sent to the executors in blocks of bounded
size to avoid shuffling the documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_distinct, explode, md5, struct

from quarterbook.llm.arrays import (
    Ragged,
    chunks,
    find_words,
    hash_spans,
    hash_windows,
    is_alphanumeric,
    look_up,
    mix64,
    concat_ranges,
    shingle_sets,
    slice_text_batches,
)
from quarterbook.llm.corpus import (
    Batches,
    broadcast_if_small,
    map_batches,
    read_corpus,
    valid_utf8_text,
)
from quarterbook.llm.simhash import HammingIndex, WindowSimHash
from quarterbook.operators.sizing import materialize, union_by_name
from quarterbook.operators.skew import skew_join

# Ratio between consecutive window sizes. Each item uses the largest window that fits within it.
_WINDOW_GROWTH_FACTOR = 1.25

# Padding on each side of the compared span, as a fraction of the item's size, to allow for inserted words.
_MARGIN = 0.25

# SimHash weight by word length in bytes. Short words are common and would make all windows look similar.
_WORD_WEIGHTS = np.array([0, 1, 1, 1, 2, 3, 4])

# Small enough for the SimHash counters of all windows to fit in the CPU cache.
_SLICE_BYTES = 1 << 18

# Low bits of a shingle hash, used to discard most non-benchmark shingles without a lookup.
_PREFILTER_MASK = (1 << 21) - 1


@dataclass(frozen=True)
class LeakSearchConfig:
    """Parameters for benchmark leak detection.

    A leak is a span of the item's length, padded by a quarter on each side for inserted words, that contains
    at least `similarity` of the item's total shingle weight. Shingles are weighted by inverse item frequency,
    so boilerplate phrases contribute little. Windows within `radius` bits of an item's start, middle, end or
    core are checked, but recall does not depend on the radius. The corpus is scanned once per `block_words`
    words of benchmark text.
    """

    radius: int = 11
    shingle_words: int = 5
    similarity: float = 0.75
    block_words: int = 200_000


def _words(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Tokenize into case-insensitive alphanumeric words and return their hashes and weights."""
    content = Ragged.of_texts(pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"))
    starts, lengths = find_words(content, is_alphanumeric(content.values))
    hashes = Ragged(hash_spans(content.values, starts.values, lengths), starts.offsets)
    return hashes, _WORD_WEIGHTS.take(lengths, mode="clip")


def _shingle_items(batches: Batches, search: LeakSearchConfig) -> Batches:
    for batch in slice_text_batches(batches):
        words, _ = _words(batch["text"])
        sets = shingle_sets(words, search.shingle_words)
        shingles = Ragged(sets.values.view(np.int64), sets.offsets).lists()
        yield batch.append_column("n_words", pa.array(words.lengths)).append_column(
            "shingles", shingles
        )


def _iter_item_blocks(
    benchmark: DataFrame, search: LeakSearchConfig
) -> Iterator[pa.Table]:
    """Iterate over blocks of items with their `shingles` and `weights`. Always yields at least one block."""
    distinct_items = benchmark.select(
        col("item_id").cast("bigint"), valid_utf8_text()
    ).distinct()
    schema = "item_id bigint, text string, n_words bigint, shingles array<bigint>"
    items = map_batches(
        materialize(distinct_items), partial(_shingle_items, search=search), schema
    )
    items = materialize(
        items.filter(col("n_words") >= search.shingle_words).withColumn(
            "digest", md5("text")
        )
    )
    item_shingles = items.select("digest", explode("shingles").alias("shingle"))
    weights = item_shingles.groupBy("shingle").agg(
        (1 / count_distinct("digest")).alias("weight")
    )
    weighted = skew_join(item_shingles, weights, ["shingle"]).groupBy("digest")
    weighted = items.join(
        weighted.agg(collect_set(struct("shingle", "weight")).alias("parts")), "digest"
    )
    n_blocks = math.ceil(
        (items.agg(F.sum("n_words")).first()[0] or 1) / search.block_words
    )
    columns = "item_id", "text", "parts.shingle AS shingles", "parts.weight AS weights"
    blocks = materialize(
        weighted.selectExpr(
            *columns, f"pmod(xxhash64(item_id, text), {n_blocks}) AS block"
        )
    )
    return (blocks.filter(col("block") == block).toArrow() for block in range(n_blocks))


def _item_windows(sizes: np.ndarray, search: LeakSearchConfig) -> np.ndarray:
    """Return an array with three rows: window size, item index, and word offset within the item."""

    def floor_window_size(n_words: np.ndarray) -> np.ndarray:
        return (
            _WINDOW_GROWTH_FACTOR
            ** np.floor(np.log(n_words) / np.log(_WINDOW_GROWTH_FACTOR))
        ).astype(np.int64)

    item_idx = np.arange(len(sizes))
    window_sizes = floor_window_size(sizes)
    n_shingles = sizes - search.shingle_words + 1
    trim = np.minimum(
        ((1 - search.similarity) * n_shingles).round(9).astype(np.int64),
        (n_shingles - 1) // 2,
    )
    windows = [
        (window_sizes, item_idx, (sizes - window_sizes) * halves // 2)
        for halves in range(3)
    ]
    return np.unique(
        np.concatenate(
            [*windows, (floor_window_size(sizes - 2 * trim), item_idx, trim)], axis=1
        ),
        axis=1,
    )


class _ItemIndex:
    """Search index for a block of items: one Hamming index per window size, plus per-item shingle weights."""

    def __init__(self, items: pa.Table, search: LeakSearchConfig):
        self._search = search
        self.ids = items["item_id"].combine_chunks()
        words, weights = _words(items["text"].combine_chunks())
        self._sizes = words.lengths
        self._margins = np.ceil(_MARGIN * words.lengths).astype(np.int64)
        window_sizes, item_indices, window_offsets = _item_windows(self._sizes, search)
        self._heaviest = int(window_sizes.max(initial=0) * _WORD_WEIGHTS.max())
        simhash = WindowSimHash(words.values, weights, self._heaviest)
        self._indexes = {}
        for size in np.unique(window_sizes).tolist():
            item_idx = item_indices[window_sizes == size]
            offsets = window_offsets[window_sizes == size]
            starts = words.offsets[item_idx] + offsets
            index = HammingIndex(
                simhash.fingerprints(starts, starts + size), search.radius
            )
            self._indexes[size] = index, item_idx, offsets

        shingles, shingle_weights = (
            Ragged.of_lists(items[name].combine_chunks())
            for name in ("shingles", "weights")
        )
        item_indices = shingles.owners()
        self._keys, order = np.unique(shingles.values ^ item_indices, return_index=True)
        shingle_weights = (
            shingle_weights.values
            / np.bincount(item_indices, shingle_weights.values)[item_indices]
        )
        self._shares = shingle_weights[order]
        self._sieve = np.zeros(_PREFILTER_MASK + 1, bool)
        self._sieve[shingles.values & _PREFILTER_MASK] = True

        # Prefix filter: an item's anchors total more weight than a leak can omit, so every leak contains one.
        ranked = np.lexsort((-shingle_weights, item_indices))
        prefix_weight = (
            np.cumsum(shingle_weights[ranked]) - shingle_weights[ranked] - item_indices
        )
        anchors = ranked[prefix_weight <= 1 - search.similarity + 1e-6]
        anchors = anchors[np.argsort(shingles.values[anchors])]
        self._anchors = shingles.values[anchors]
        self._anchor_items = item_indices[anchors]

    def _candidates(self, words: Ragged, weights: np.ndarray) -> np.ndarray:
        """Return SimHash candidates as three rows: document index, item index, and the item's estimated start word."""
        simhash = WindowSimHash(words.values, weights, self._heaviest)
        candidates = [np.empty((3, 0), np.int64)]
        for size, (index, item_indices, window_offsets) in self._indexes.items():
            n_windows = max(len(words.values) - size + 1, 0)
            for start, entry in index.search(
                simhash.fingerprints(slice(n_windows), slice(size, size + n_windows))
            ):
                doc_idx = np.searchsorted(words.offsets, start, side="right") - 1
                in_bounds = start + size <= words.offsets[doc_idx + 1]
                candidates.append(
                    np.stack(
                        [doc_idx, item_indices[entry], start - window_offsets[entry]]
                    )[:, in_bounds]
                )
            short_docs = np.flatnonzero(words.lengths < size)
            for row, entry in index.search(
                simhash.fingerprints(
                    words.offsets[short_docs], words.offsets[short_docs + 1]
                )
            ):
                candidates.append(
                    np.stack(
                        [
                            short_docs[row],
                            item_indices[entry],
                            words.offsets[short_docs[row]],
                        ]
                    )
                )
        return np.unique(np.concatenate(candidates, axis=1), axis=1)

    def _slots(self, shingles: np.ndarray, item_idx: np.ndarray) -> np.ndarray:
        """Return the weight index of each (shingle, item) pair, or -1 if the item does not contain the shingle."""
        return look_up(self._keys, np.arange(len(self._keys)), shingles ^ item_idx, -1)

    def _best_starts(
        self, shingles: np.ndarray, positions: Ragged, item_idx: np.ndarray
    ) -> np.ndarray:
        """For each item, return the earliest start in `positions` that maximizes the matched shingle weight."""
        slot = self._slots(shingles[positions.values], item_idx[positions.owners()])
        positions = positions.keep(slot >= 0)
        slot = slot[slot >= 0]
        row = positions.owners()
        weight = self._shares[slot]
        max_distance = (self._sizes + 2 * self._margins - self._search.shingle_words)[
            item_idx[row]
        ]
        # A shingle counts for starts from `first` to its own position: spans that include it but no earlier duplicate.
        keys = row << 32 | positions.values
        first = np.searchsorted(keys, keys - max_distance)
        order = np.argsort(slot, kind="stable")
        duplicates = np.flatnonzero(np.diff(slot[order]) == 0)
        np.maximum.at(first, order[duplicates + 1], order[duplicates] + 1)
        span_weight = np.cumsum(np.bincount(first, weight, len(slot)) - weight) + weight
        return positions.values[
            np.lexsort((-span_weight.round(9), row))[positions.firsts]
        ]

    def _anchored(self, words: Ragged, shingles: np.ndarray) -> np.ndarray:
        """Return the best span for each (document, item) pair sharing an anchor, in the format of `_candidates`."""
        position = np.flatnonzero(self._sieve.take(shingles & _PREFILTER_MASK))
        hits = Ragged(position, np.searchsorted(position, words.offsets))
        hits = hits.keep(
            position + self._search.shingle_words <= words.offsets[hits.owners() + 1]
        )
        low, high = (
            np.searchsorted(self._anchors, shingles[hits.values], side)
            for side in ("left", "right")
        )
        pairs = (
            np.repeat(hits.owners(), high - low) << 32
            | self._anchor_items[concat_ranges(low, high - low)]
        )
        doc_idx, item_idx = np.divmod(np.unique(pairs), 1 << 32)
        item_start = self._margins[item_idx]
        for chunk in chunks(hits.lengths[doc_idx], 1 << 19):
            item_start[chunk] += self._best_starts(
                shingles, hits.take(doc_idx[chunk]), item_idx[chunk]
            )
        return np.stack([doc_idx, item_idx, item_start])

    def _compare(
        self,
        shingles: np.ndarray,
        item_idx: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> tuple:
        """Return each span's similarity to its item, and the start and end of the shared shingles."""
        width = self._search.shingle_words
        counts = np.maximum(end - start - width + 1, 0)
        candidate = np.repeat(np.arange(len(item_idx)), counts)
        position = concat_ranges(start, counts)
        slot = self._slots(shingles[position], item_idx[candidate])
        shared = np.flatnonzero(slot >= 0)
        shared = shared[
            np.unique(candidate[shared] << 32 | slot[shared], return_index=True)[1]
        ]
        first, last = end.copy(), start.copy()
        np.minimum.at(first, candidate[shared], position[shared])
        np.maximum.at(last, candidate[shared], position[shared] + width)
        return (
            np.bincount(
                candidate[shared], self._shares[slot[shared]], len(item_idx)
            ).round(9),
            first,
            last,
        )

    def leaks(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the best-matching span for each leaked item in each document."""
        words, weights = _words(batch["text"])
        shingles = mix64(hash_windows(words.values, self._search.shingle_words)).view(
            np.int64
        )
        doc_idx, item_idx, item_start = np.hstack(
            [self._candidates(words, weights), self._anchored(words, shingles)]
        )
        margin = self._margins[item_idx]
        similarity = np.zeros(len(item_idx))
        start = np.maximum(item_start - margin, words.offsets[doc_idx])
        end = np.minimum(
            item_start + self._sizes[item_idx] + margin, words.offsets[doc_idx + 1]
        )
        for chunk in chunks(end - start, 1 << 19):
            similarity[chunk], start[chunk], end[chunk] = self._compare(
                shingles, item_idx[chunk], start[chunk], end[chunk]
            )
        ranked = np.lexsort((start, -similarity))[
            : np.count_nonzero(similarity >= self._search.similarity)
        ]
        best = ranked[
            np.unique(doc_idx[ranked] << 32 | item_idx[ranked], return_index=True)[1]
        ]
        columns = {
            "doc_id": batch["doc_id"].take(doc_idx[best]),
            "item_id": self.ids.take(item_idx[best]),
        }
        span = {
            "first_word": (start - words.offsets[doc_idx])[best],
            "n_words": (end - start)[best],
        }
        return pa.record_batch(columns | {"similarity": similarity[best]} | span)


def _search_texts(
    batches: Batches, items: pa.Table, search: LeakSearchConfig
) -> Batches:
    return map(
        _ItemIndex(items, search).leaks, slice_text_batches(batches, _SLICE_BYTES)
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return one row per document-item match: `doc_id`, `item_id`, `similarity`, and the span's `first_word` and `n_words`.

    Matching ignores case, punctuation and whitespace. A span runs from the first shared shingle to the last,
    and ties go to the earliest span. Null and empty texts never match, and items shorter than one shingle
    cannot be detected. Long texts are not truncated. Null IDs are passed through, duplicate documents produce
    duplicate rows, duplicate items are reported once, and other columns are ignored.
    """
    texts = documents.select(col("doc_id").cast("bigint"), valid_utf8_text())
    schema = "doc_id bigint, item_id bigint, similarity double, first_word bigint, n_words bigint"
    search_fns = (
        partial(_search_texts, items=items, search=search)
        for items in _iter_item_blocks(benchmark, search)
    )
    return union_by_name(
        materialize(map_batches(texts, search_fn, schema)) for search_fn in search_fns
    )


def drop_contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop rows whose `doc_id` is null or has a benchmark leak. All columns are preserved."""
    contaminated_ids = broadcast_if_small(
        find_leaks(documents, benchmark, search).select("doc_id")
    )
    return (
        documents.filter(col("doc_id").isNotNull())
        .join(contaminated_ids, "doc_id", "left_anti")
        .select(documents["*"])
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document that contains a benchmark item, with the item and its position."""
    return find_leaks(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
