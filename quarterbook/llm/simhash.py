"""SimHash fingerprints of sliding windows, and an index that finds all fingerprints within a Hamming radius."""

from collections.abc import Iterator

import numpy as np

from quarterbook.llm.arrays import lengths_to_offsets

_BLOCKS, _BLOCK_VALUES = 4, 2**16

Positions = np.ndarray | slice


class WindowSimHash:
    """Compute the 64-bit SimHash of any window from prefix sums.

    Each feature adds its weight to a counter for every set bit of its hash. Several counters are packed into
    one machine word, in lanes just wide enough for `max_window_weight`. A lane may overflow in the prefix
    sum, since the difference between two sums is still exact.
    """

    def __init__(self, hashes: np.ndarray, weights: np.ndarray, max_window_weight: int):
        self._lane = next(
            bits for bits in (8, 16, 32, 64) if max_window_weight < 2**bits
        )
        self._ones = np.uint64(sum(1 << shift for shift in range(0, 64, self._lane)))
        weights = weights.astype(np.uint64)
        self._weight = lengths_to_offsets(weights.view(np.int64)).view(np.uint64)
        self._votes = np.zeros((self._lane, len(hashes) + 1), np.uint64)
        for bit, prefix_sums in enumerate(self._votes):
            np.cumsum(
                (hashes >> np.uint64(bit) & self._ones) * weights, out=prefix_sums[1:]
            )

    def fingerprints(self, starts: Positions, ends: Positions) -> np.ndarray:
        """Return each window's fingerprint. A bit is set if its counter exceeds half the window's total weight."""
        top_bit = self._lane - 1
        bias = (
            np.uint64(2**top_bit - 1)
            - ((self._weight[ends] - self._weight[starts]) >> np.uint64(1))
        ) * self._ones
        fingerprints = np.zeros_like(bias)
        majority = np.empty_like(bias)
        for bit, prefix_sums in enumerate(self._votes):
            np.subtract(prefix_sums[ends], prefix_sums[starts], out=majority)
            majority += bias
            majority &= self._ones << np.uint64(top_bit)
            majority >>= np.uint64(top_bit - bit)
            fingerprints |= majority
        return fingerprints


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over four blocks of 16 bits.

    Two fingerprints within the radius differ by at most a quarter of it in some block. Each entry is indexed
    under every block value within that distance, so one lookup per block finds all matches.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            bucket_sizes = np.bincount(keys, minlength=_BLOCK_VALUES)
            order = np.argsort(keys, kind="stable")
            entries = (order // len(flip_masks)).astype(np.int32)
            has_next = np.append(np.diff(keys[order]) == 0, False)
            self._tables.append(
                (
                    bucket_sizes > 0,
                    lengths_to_offsets(bucket_sizes).astype(np.int32),
                    entries,
                    has_next,
                )
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and entry indices of all pairs within the radius. A pair may appear once per block.

        All queries scan their buckets in lockstep, so no array grows beyond the number of queries.
        """
        for block, (is_occupied, offsets, entries, has_next) in zip(
            _split_into_blocks(queries), self._tables
        ):
            query_idx = np.flatnonzero(is_occupied.take(block))
            slots = offsets.take(block[query_idx]).astype(np.intp)
            while len(query_idx):
                entry_idx = entries.take(slots)
                is_match = (
                    np.bitwise_count(
                        queries.take(query_idx) ^ self._fingerprints.take(entry_idx)
                    )
                    <= self._radius
                )
                if is_match.any():
                    yield query_idx[is_match], entry_idx[is_match]
                active_idx = np.flatnonzero(has_next.take(slots))
                query_idx = query_idx.take(active_idx)
                slots = slots.take(active_idx) + 1
