"""An FM-index (Ferragina and Manzini 2000) over a sequence of integer symbols, with batched pattern search."""

from __future__ import annotations

import numpy as np

from wayweave.llm.arrays import lengths_to_offsets, run_start_mask


class FmIndex:
    """Pattern search index over ``symbols``, which must end with a unique 0 sentinel. The input is not stored.

    *Rows* are the suffixes in sorted order. Their preceding symbols (the Burrows-Wheeler transform)
    are stored in a wavelet tree with one bit vector per level (the layout of Claude and Navarro 2012).
    The suffix array is sampled at every ``sample_rate``-th position of the sequence.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_rate == 0
        self._sampled = _BitVector(is_sampled)
        self._samples = suffixes[is_sampled]
        self._n_rows = len(symbols)

        self._levels = []
        values = symbols[suffixes - 1].astype(np.uint32)
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (values & (1 << bit)) != 0
            self._levels.append(_BitVector(is_set))
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def search(
        self, patterns: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of rows prefixed by each ``patterns[end - length:end]``. Negative symbols never match."""
        bounds = np.zeros((2, len(ends)), dtype=np.int64)
        bounds[1] = self._n_rows
        active, n_matched = np.flatnonzero(lengths), 0
        while len(active):
            n_matched += 1
            symbols = patterns[ends[active] - n_matched]
            rows = bounds[:, active]
            for bit, level in enumerate(self._levels):
                rows = level.descend(rows, symbols >> bit & 1)
            bounds[:, active] = rows = np.where(symbols < 0, 0, rows)
            active = active[(rows[0] < rows[1]) & (lengths[active] > n_matched)]
        return bounds[0], bounds[1]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by following the LF mapping to a sampled position."""
        positions = np.empty(len(rows), dtype=np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            steps = steps + 1
            for level in self._levels:
                rows = level.descend(rows, level.get(rows))
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique."""
    size = len(symbols)
    rank = symbols.astype(np.int64)
    radix = max(size, int(symbols.max()) + 1)
    order = np.arange(size)
    tied_rows = np.arange(size)
    prefix_length = 1
    while len(tied_rows):
        suffixes = order[tied_rows]
        keys = (
            rank[suffixes] * radix
            + rank[np.minimum(suffixes + prefix_length, size - 1)]
        )
        sort_indices = np.argsort(keys)
        order[tied_rows] = suffixes = suffixes[sort_indices]
        is_run_start = run_start_mask(keys[sort_indices])
        rank[suffixes] = np.maximum.accumulate(tied_rows * is_run_start)
        tied_rows = tied_rows[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_length = 2 * prefix_length
    return order


class _BitVector:
    """A bit vector that supports rank queries using cumulative popcounts of its 64-bit words."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little"
        ).view("<u8")
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._words).astype(np.int64)
        )
        self._n_zeros = len(bits) - self._ones_before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next level, which is stably partitioned with zeros before ones.

        Levels run from the least to the most significant bit, so the last one leaves the symbols sorted. A full
        descent therefore gives the count of smaller symbols plus the symbol's rank, which is one LF mapping step.
        """
        n_ones = self.rank(positions)
        return np.where(bits, self._n_zeros + n_ones, positions - n_ones)
