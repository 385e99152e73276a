"""Internal pattern matching queries on a sequence (based on Kociumaka, Radoszewski, Rytter and Waleń 2015).

A *block* of level ``k`` is a substring of ``2 ** k`` symbols. All methods are vectorized over arrays of queries.
"""

from __future__ import annotations

import numpy as np

from wayweave.llm.arrays import run_start_mask


class BlockIndex:
    """A wavelet tree over the suffix array of ``symbols``. The last symbol must be unique.

    ``names[k][i]`` is the first suffix array row prefixed by the level ``k`` block at position ``i``, so equal
    blocks have equal names. All blocks are distinct at the last level and above. Occurrence queries are supported
    at ``lowest_level`` and above; rows whose block is unique at ``lowest_level`` are excluded from the tree.
    """

    def __init__(self, symbols: np.ndarray, lowest_level: int = 0):
        size = len(symbols)
        self.names: list[np.ndarray] = []
        order = np.arange(size)
        tied_rows = np.arange(size)
        ranks = np.zeros(size, dtype=np.int32)
        keys = symbols
        repeated_rows = tied_rows[:0]
        while len(tied_rows):
            sort_indices = np.argsort(keys)
            order[tied_rows] = suffixes = order[tied_rows][sort_indices]
            is_run_start = run_start_mask(keys[sort_indices])
            ranks = ranks.copy()
            ranks[suffixes] = np.maximum.accumulate(tied_rows * is_run_start)
            tied_rows = tied_rows[~(is_run_start & np.append(is_run_start[1:], True))]
            keys = (
                ranks[order[tied_rows]] * np.int64(size)
                + ranks[order[tied_rows] + (1 << len(self.names))]
            )
            repeated_rows = (
                tied_rows if len(self.names) == lowest_level else repeated_rows
            )
            self.names.append(ranks)
        self._rows_before = np.append(
            0, np.cumsum(np.bincount(repeated_rows, minlength=size))
        )
        self._positions = _WaveletTree(order[repeated_rows], size.bit_length())

    def rows_of(self, level: int, starts: np.ndarray) -> np.ndarray:
        """Return the row range of each block's occurrences. A unique block's range has fewer than two rows."""
        first_rows = self.names[level][starts]
        return self._rows_before[
            np.stack(
                [first_rows, first_rows + np.bincount(self.names[level])[first_rows]]
            )
        ]

    def next_occurrence(
        self, row_ranges: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return the first position >= ``min_positions`` in each row range, or a value past the sequence if none."""
        return self._positions.successor(
            row_ranges, np.minimum(min_positions, len(self.names[0]))
        )

    def agree_forwards(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of the suffixes at distinct positions ``x`` and ``y``."""
        length = np.zeros(len(x), dtype=np.int64)
        for level, ranks in reversed([*enumerate(self.names[:-1])]):
            length += (ranks[x + length] == ranks[y + length]) * (1 << level)
        return length

    def agree_backwards(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the longest common suffix length of the prefixes before ``x`` and ``y``. Requires ``x < y``."""
        length = np.zeros(len(x), dtype=np.int64)
        for level, ranks in reversed([*enumerate(self.names[:-1])]):
            next_length = length + (1 << level)
            is_equal = ranks.take(x - next_length, mode="clip") == ranks.take(
                y - next_length, mode="clip"
            )
            length = np.where(is_equal & (next_length <= x), next_length, length)
        return length


class _WaveletTree:
    """A wavelet tree of integers below ``2 ** n_bits``: one level per bit, MSB first, with zeros before ones."""

    def __init__(self, values: np.ndarray, n_bits: int):
        self._ones_before = []
        values = values.astype(np.int32)
        for bit in reversed(range(n_bits)):
            is_set = (values & (1 << bit)) != 0
            self._ones_before.append(
                np.cumsum(np.append(False, is_set), dtype=np.int32)
            )
            values = np.concatenate([values[~is_set], values[is_set]])

    def successor(self, row_ranges: np.ndarray, min_values: np.ndarray) -> np.ndarray:
        """Return the smallest value >= ``min_values`` in each row range, or ``2 ** 62`` if there is none."""
        bounds = row_ranges
        n_smaller = np.zeros(len(min_values), dtype=np.int64)
        for depth, ones_before in enumerate(self._ones_before, 1):
            is_set = (min_values >> (len(self._ones_before) - depth)) & 1
            n_ones = ones_before[bounds]
            n_smaller += is_set * np.diff(bounds - n_ones, axis=0)[0]
            bounds = self._descend(ones_before, bounds, n_ones, is_set)

        # Range quantile query: the successor is the value at zero-based rank ``n_smaller``.
        has_successor = n_smaller < row_ranges[1] - row_ranges[0]
        bounds = row_ranges
        value = np.zeros(len(min_values), dtype=np.int64)
        for ones_before in self._ones_before:
            n_ones = ones_before[bounds]
            n_zeros = np.diff(bounds - n_ones, axis=0)[0]
            is_set = n_smaller >= n_zeros
            value = 2 * value + is_set
            n_smaller = n_smaller - is_set * n_zeros
            bounds = self._descend(ones_before, bounds, n_ones, is_set)
        return np.where(has_successor, value, 1 << 62)

    @staticmethod
    def _descend(
        ones_before: np.ndarray,
        bounds: np.ndarray,
        n_ones: np.ndarray,
        is_set: np.ndarray,
    ) -> np.ndarray:
        return np.where(
            is_set, len(ones_before) - 1 - ones_before[-1] + n_ones, bounds - n_ones
        )
