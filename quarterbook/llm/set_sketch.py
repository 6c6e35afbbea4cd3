"""SetSketch (Ertl, 2021): a compact sketch for estimating set cardinality and similarity.

Each element generates an increasing sequence of exponentially spaced points and assigns each to a random
register. A register stores the quantised logarithm of its minimum point. The probability that two sets
match in a register approximates their Jaccard similarity, so bands of registers can serve as keys for
locality-sensitive hashing (LSH). The element-wise maximum of two sketches is the sketch of their union.
"""

import numpy as np
import pyarrow as pa

from quarterbook.llm.arrays import GOLDEN, Ragged, mix64

NUM_REGISTERS = 128

# With this base and rate, 16 bits cover cardinalities from 1 to 10^19, and unrelated registers rarely collide.
BASE = 1.001
RATE = 20.0
_MAX_REGISTER_VALUE = 2**16 - 1

# Reject a pair when twice the log-likelihood ratio reaches this value: five standard deviations, or 3 in 10 million.
_REJECTION_THRESHOLD = 25.0


def sketch(sets: Ragged) -> np.ndarray:
    """Compute one row of registers for each set of 64-bit hashes. An empty set yields all zeros.

    Sampling stops for an element once its points exceed every register's minimum, so a large set costs
    about one point per element rather than one per element and register.
    """
    minima = np.full((len(sets), NUM_REGISTERS), np.inf)
    elements = sets.values
    set_idx = sets.owners()
    last_point = np.zeros(len(sets.values))
    n_drawn = 0
    while len(elements):
        random_bits = mix64(
            elements
            + GOLDEN * np.arange(n_drawn + 1, 2 * n_drawn + 2, dtype=np.uint64)[:, None]
        )
        points = -np.log(
            ((random_bits >> np.uint64(11)).view(np.int64) + 0.5) * 2.0**-53
        )
        for point in points:
            point += last_point
            last_point = point
        register_idx = set_idx * NUM_REGISTERS + (
            random_bits % np.uint64(NUM_REGISTERS)
        ).view(np.int64)
        np.minimum.at(minima.ravel(), register_idx.ravel(), points.ravel())
        active = last_point < minima.max(axis=1)[set_idx]
        elements = elements[active]
        set_idx = set_idx[active]
        last_point = last_point[active]
        n_drawn = 2 * n_drawn + 1
    levels = np.floor(1 - np.log(minima / (RATE * NUM_REGISTERS)) / np.log(BASE))
    return np.clip(levels, 0, _MAX_REGISTER_VALUE).astype("<u2")


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two arrays of sketches row by row, returning the sketch of each union."""
    return np.maximum(left, right)


def pack_registers(registers: np.ndarray) -> pa.Array:
    """Serialise rows of registers to a binary column."""
    return pa.array([row.tobytes() for row in registers], pa.binary())


def unpack_registers(column: pa.Array) -> np.ndarray:
    """Deserialise a binary column into rows of registers."""
    return Ragged.of_texts(column).values.view("<u2").reshape(-1, NUM_REGISTERS)


class JointEstimator:
    """Maximum-likelihood estimator of Jaccard `similarity` for pairs of sets, given their registers and exact sizes.

    Unlike counting matching registers alone, it also uses which side is larger where the registers differ.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._above = (left > right).sum(axis=1)
        self._below = (left < right).sum(axis=1)
        self._left_share = left_sizes / (left_sizes + right_sizes)
        self._ceiling = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )
        low, high = np.zeros(len(left)), self._ceiling
        for _ in range(12):
            mid = (low + high) / 2
            is_increasing = self._log_likelihood(
                mid * (1 + 1e-6)
            ) > self._log_likelihood(mid)
            low = np.where(is_increasing, mid, low)
            high = np.where(is_increasing, high, mid)
        self.similarity = (low + high) / 2

    def _log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        def exceedance_probability(size_fraction: np.ndarray) -> np.ndarray:
            exclusive_fraction = np.maximum(
                size_fraction - (1 - size_fraction) * similarity, 1e-12
            )
            return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)

        p_above = exceedance_probability(self._left_share)
        p_below = exceedance_probability(1 - self._left_share)
        equal_term = (NUM_REGISTERS - self._above - self._below) * np.log(
            np.maximum(1 - p_above - p_below, 1e-12)
        )
        return (
            self._above * np.log(p_above) + self._below * np.log(p_below) + equal_term
        )

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return False for pairs whose set sizes or likelihood-ratio test rule out a similarity of `threshold`."""
        lr_statistic = 2 * (
            self._log_likelihood(self.similarity) - self._log_likelihood(threshold)
        )
        return (self._ceiling >= threshold) & (
            (self.similarity >= threshold) | (lr_statistic < _REJECTION_THRESHOLD)
        )
