"""Vectorized text utilities on flat NumPy arrays, for operators that process Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed at a time. Intermediate arrays are tens of times larger.
SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, so that slices of very short texts also stay small.
_ROW_BYTES = 256

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_MEMO_SLOTS = 1 << 22
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def chunks(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total weight, excluding the last element, is at most `limit`."""
    chunk_ids = lengths_to_offsets(weights)[:-1] // limit
    boundaries = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*boundaries, len(weights)]))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `limit` bytes of `text`. A single text is never split."""
    for batch in batches:
        for rows in chunks(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, limit
        ):
            yield batch[rows]


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length rows, where row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Ragged":
        """Build rows of bytes from an Arrow string array, which must not contain nulls."""
        _, offsets, content = (binary := texts.cast(pa.large_binary())).buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build rows from a numeric Arrow list array. Null lists become empty rows."""
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def __add__(self, other: "Ragged") -> "Ragged":
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def firsts(self) -> np.ndarray:
        """The start offset of each non-empty row."""
        return self.offsets[:-1][self.lengths > 0]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[rows]
        lengths = self.offsets[1:][rows] - starts
        return Ragged(
            self.values.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths),
        )

    def keep(self, wanted: np.ndarray) -> "Ragged":
        """Filter values by the boolean mask `wanted`, preserving the number of rows."""
        positions = np.flatnonzero(wanted)
        return Ragged(self.values[positions], np.searchsorted(positions, self.offsets))

    def padded(self, before: int, after: int, fill_value: int) -> "Ragged":
        """Pad each row with `before` leading and `after` trailing copies of `fill_value`."""
        positions = np.concatenate(
            [np.repeat(self.offsets[:-1], before), np.repeat(self.offsets[1:], after)]
        )
        return Ragged(
            np.insert(self.values, positions, fill_value),
            lengths_to_offsets(self.lengths + before + after),
        )

    def texts(self) -> pa.Array:
        """Convert rows of UTF-8 bytes to an Arrow string array."""
        buffers = pa.py_buffer(self.offsets.astype(np.int32)), pa.py_buffer(self.values)
        return pa.StringArray.from_buffers(len(self), *buffers)

    def lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def look_up(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float
) -> np.ndarray:
    """Return the value for each key in `wanted`, or `default` if missing. `keys` must be sorted ascending."""
    if not len(keys):
        return np.full(len(wanted), default, values.dtype)
    positions = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[positions] == wanted, values[positions], default)


def code_points(texts: pa.Array) -> Ragged:
    """Convert Arrow strings to rows of Unicode code points."""
    utf32 = Ragged.of_texts(texts).values.tobytes().decode().encode("utf-32-le")
    return Ragged(
        np.frombuffer(utf32, "<u4"),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def sum_by_key(
    tables: Iterable[pa.Table], keys: list[str], limit: int = 400_000
) -> Iterator[pa.RecordBatch]:
    """Sum the non-key columns by key, buffering at most about `limit` rows.

    This partial aggregation greatly reduces the rows returned to Spark. A key may still be emitted more than once.
    """

    def aggregate(parts: list[pa.Table]) -> pa.Table:
        value_cols = [name for name in parts[0].column_names if name not in keys]
        sums = (
            pa.concat_tables(parts)
            .group_by(keys, use_threads=False)
            .aggregate([(name, "sum") for name in value_cols])
        )
        return sums.rename_columns({f"{name}_sum": name for name in value_cols}).select(
            parts[0].column_names
        )

    buffer: list[pa.Table] = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) > limit:
            buffer = [aggregate(buffer)]
            if len(buffer[0]) > limit // 2:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from aggregate(buffer).to_batches()


def is_whitespace(content: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (content == 0x20) | (content - np.uint8(0x09) < 5)


def is_alphanumeric(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in lowercase UTF-8 text that belong to word characters.

    All non-ASCII characters count as word characters except U+0080 to U+00BF, U+2000 to U+2FFF and
    U+3000 to U+303F, which contain spaces, punctuation and symbols.
    """
    word_mask = (
        (content - np.uint8(ord("a")) < 26)
        | (content - np.uint8(ord("0")) < 10)
        | (content >= 0x80)
    )
    lead_positions = np.flatnonzero((content == 0xC2) | (content - np.uint8(0xE2) < 2))
    lead_positions = lead_positions[
        (content[lead_positions] != 0xE3) | (content[lead_positions + 1] == 0x80)
    ]
    word_mask[
        concat_ranges(lead_positions, np.where(content[lead_positions] == 0xC2, 2, 3))
    ] = False
    return word_mask


def find_words(texts: Ragged, word_mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return the start offsets (grouped by text) and lengths of the byte runs marked in `word_mask`."""
    continues = np.zeros(len(word_mask) + 1, bool)
    continues[1:-1] = word_mask[1:] & word_mask[:-1]
    continues[texts.offsets] = False
    starts = np.flatnonzero(word_mask & ~continues[:-1])
    inclusive_ends = np.flatnonzero(word_mask & ~continues[1:])
    return (
        Ragged(starts, np.searchsorted(starts, texts.offsets)),
        inclusive_ends - starts + 1,
    )


def hash_spans(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte blocks."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(content) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * GOLDEN
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_blocks)
    block_offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
    np.add.at(
        hashes,
        span_ids,
        mix64(
            hash_blocks(
                starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets
            )
        ),
    )
    return hashes


def hash_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive values."""
    num_windows = max(len(symbols) - width + 1, 0)
    hashes = np.ones(num_windows, np.uint64)
    for shift in range(width):
        hashes *= GOLDEN
        hashes += symbols[shift : shift + num_windows]
    return hashes


def shingle_sets(words: Ragged, width: int) -> Ragged:
    """Return each row's sorted, distinct `width`-word shingle hashes. A shorter non-empty row yields one shingle."""
    padded = words.padded(0, width - 1, 0)
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    shingles = Ragged(
        mix64(
            hash_windows(padded.values, width)[
                concat_ranges(padded.offsets[:-1], counts)
            ]
        ),
        lengths_to_offsets(counts),
    )
    for row in shingles:
        row.sort()
    distinct_mask = np.ones(len(shingles.values), bool)
    distinct_mask[1:] = shingles.values[1:] != shingles.values[:-1]
    distinct_mask[shingles.firsts] = True
    return shingles.keep(distinct_mask)


class WordCache:
    """Encodes texts word by word, caching the result for each word.

    `encode_fn` maps each Arrow string to a row of numbers. Each hash bucket points to the word most recently
    stored in it, which is compared in full on lookup. A collision, or clearing the cache once it exceeds
    `max_bytes`, only causes a word to be encoded again and never changes the result.
    """

    def __init__(
        self, encode_fn: Callable[[pa.Array], Ragged], max_bytes: int = 32 << 20
    ):
        self._translate = encode_fn
        self._capacity = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._slots = np.zeros(_MEMO_SLOTS, np.int32)
        self._words = pa.array([""])
        self._results = self._translate(self._words)

    def __call__(self, texts: Ragged, is_word_start: np.ndarray) -> Ragged:
        """Return each text's concatenated word encodings. A word ends before the next byte marked in `is_word_start`."""
        if (
            self._words.nbytes
            + self._results.values.nbytes
            + self._results.offsets.nbytes
            > self._capacity
        ):
            self._forget()
        boundaries = np.append(is_word_start, True)
        boundaries[texts.offsets] = True
        boundaries = np.flatnonzero(boundaries)
        words = Ragged(texts.values, boundaries).texts().dictionary_encode()
        encoded = self._recall(words.dictionary).take(
            words.indices.to_numpy().astype(np.int64)
        )
        return Ragged(
            encoded.values, encoded.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def _recall(self, words: pa.Array) -> Ragged:
        word_bytes = Ragged.of_texts(words)
        buckets = (
            hash_spans(
                word_bytes.values, word_bytes.offsets[:-1], word_bytes.lengths
            ).view(np.int64)
            & _MEMO_SLOTS - 1
        )
        entry_ids = self._slots[buckets]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entry_ids), words))
        entry_ids[misses] = self._slots[buckets[misses]] = len(self._words) + np.arange(
            len(misses)
        )
        new_words = words.take(misses)
        self._words, self._results = pa.concat_arrays(
            [self._words, new_words]
        ), self._results + self._translate(new_words)
        return self._results.take(entry_ids)
