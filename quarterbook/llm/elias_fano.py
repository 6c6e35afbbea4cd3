"""Elias-Fano encoding: store n sorted integers below u in about 2 + log2(u / n) bits each, with random access."""

import struct

import numpy as np

_HEADER = "<IIB"
_HEADER_BYTES = struct.calcsize(_HEADER)
_BLOCK_BYTES = 32
_BLOCK_BITS = 8 * _BLOCK_BYTES


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of fewer than 2^30 unsigned 64-bit integers.

    The low bits are stored verbatim. The high bits are unary-coded: value i sets the bit at its high part
    plus i. To support `select`, a directory stores a 32-bit count of the set bits before each 256-bit block.
    """
    values, count = values.astype("<u8"), len(values)
    low_width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
    low_bits = np.unpackbits(
        values.view(np.uint8).reshape(count, 8),
        axis=1,
        count=low_width,
        bitorder="little",
    )
    set_positions = (values >> np.uint64(low_width)).astype(np.int64) + np.arange(count)
    n_blocks = int(set_positions[-1]) // _BLOCK_BITS + 1 if count else 0
    high_bits = np.zeros(n_blocks * _BLOCK_BITS, bool)
    high_bits[set_positions] = True
    directory = np.searchsorted(
        set_positions, np.arange(n_blocks) * _BLOCK_BITS
    ).astype("<u4")
    packed = (
        np.packbits(bits, bitorder="little").tobytes() for bits in (high_bits, low_bits)
    )
    return b"".join(
        [struct.pack(_HEADER, count, n_blocks, low_width), directory.tobytes(), *packed]
    )


class EliasFano:
    """Random-access reader for an encoded sequence that avoids decoding it in full."""

    def __init__(self, content: bytes):
        self._count, n_blocks, self._width = struct.unpack_from(_HEADER, content)
        self._directory = np.frombuffer(content, "<u4", n_blocks, _HEADER_BYTES)
        bits = np.frombuffer(content, np.uint8)[
            _HEADER_BYTES + self._directory.nbytes :
        ]
        self._high = bits[: n_blocks * _BLOCK_BYTES].reshape(-1, _BLOCK_BYTES)
        self._low = bits[n_blocks * _BLOCK_BYTES :]

    def __len__(self) -> int:
        return self._count

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the set bits with the given ranks."""
        block = np.searchsorted(self._directory, ranks.astype("<u4"), side="right") - 1
        prefix_counts = np.unpackbits(
            self._high[block], axis=1, bitorder="little"
        ).cumsum(axis=1, dtype=np.int16)
        return block * _BLOCK_BITS + (
            prefix_counts > (ranks - self._directory[block])[:, None]
        ).argmax(axis=1)

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        if len(indices) and not 0 <= indices.min() <= indices.max() < self._count:
            raise IndexError(f"The sequence has {self._count} numbers")
        bit_offsets = np.arange(self._width)
        positions = indices[:, None] * self._width + bit_offsets
        low_bits = (
            (self._low[positions >> 3] >> (positions & 7) & 1) << bit_offsets
        ).sum(axis=1)
        return (self._select(indices) - indices).astype(np.uint64) << np.uint64(
            self._width
        ) | low_bits.astype(np.uint64)
