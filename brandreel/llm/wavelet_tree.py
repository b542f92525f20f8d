"""A wavelet tree for batched range-successor queries.

The tree uses a pointerless, level-wise layout (Claude, Navarro and Ordóñez, "The wavelet
matrix", 2015), so each step of the traversal is vectorized over all queries.
"""

from __future__ import annotations

import numpy as np

NO_SUCCESSOR = np.iinfo(np.int64).max

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """An index over non-negative integers that uses two bits of storage per input bit."""

    def __init__(self, values: np.ndarray):
        self._levels: list[tuple[int, _BitVector]] = []
        self._limit = int(values.max(initial=0)) + 1
        for shift in reversed(range(self._limit.bit_length())):
            is_set = (values & (1 << shift)).astype(bool)
            self._levels.append((1 << shift, _BitVector(is_set)))
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def successor(
        self, starts: np.ndarray, stops: np.ndarray, lower_bounds: np.ndarray
    ) -> np.ndarray:
        """Return each query's smallest value >= its bound in values[start:stop], or `NO_SUCCESSOR`."""
        ranges = np.array([starts, stops], np.int64)
        ranks = self._count_below(ranges, np.clip(lower_bounds, 0, self._limit))
        successors = np.full(len(starts), NO_SUCCESSOR)
        exists = ranks < stops - starts
        successors[exists] = self._select(
            ranges.compress(exists, axis=1), ranks[exists]
        )
        return successors

    def _count_below(self, ranges: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(bounds), np.int64)
        for bit, level in self._levels:
            left, right = level.children(ranges)
            goes_right = (bounds & bit).astype(bool)
            counts += goes_right * (left[1] - left[0])
            ranges = left + goes_right * (right - left)
        return counts

    def _select(self, ranges: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the k-th smallest value in each range, where `ranks` gives the zero-based k."""
        values = np.zeros(len(ranks), np.int64)
        for bit, level in self._levels:
            left, right = level.children(ranges)
            left_sizes = left[1] - left[0]
            goes_right = ranks >= left_sizes
            ranks = ranks - goes_right * left_sizes
            values += goes_right * bit
            ranges = left + goes_right * (right - left)
        return values


class _BitVector:
    """One tree level, holding one bit per value. The next level orders 0-bit values first."""

    def __init__(self, is_set: np.ndarray):
        packed = np.packbits(is_set, bitorder="little")
        self._words = np.zeros(len(is_set) // 64 + 1, "<u8")
        self._words.view(np.uint8)[: len(packed)] = packed
        popcounts = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self._zeros = len(is_set) - np.count_nonzero(is_set)

    def children(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map `positions` to the next level, in the left (0-bit) and right (1-bit) child."""
        word_indices = positions >> 6
        ones = self._ones_before.take(word_indices)
        ones += np.bitwise_count(
            self._words.take(word_indices) & _LOW_BIT_MASKS.take(positions & 63)
        )
        return positions - ones, ones + self._zeros
