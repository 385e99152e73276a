"""Detect and collapse consecutive repetition within a text, as produced by broken scrapers and generators.

A *run* is a maximal span of words that repeats at least twice with a minimal ``period``. When shifted by its
period, a run overlaps itself by enough words to cover an aligned block whose length is a power of two and more
than a quarter of the period. Each such block is therefore queried for its occurrences in the window that
follows it (:mod:`~wayweave.llm.internal_matching`). The occurrences form a few arithmetic progressions,
which give the candidate periods, and each candidate is extended in both directions.

All runs are found, regardless of period. Words are compared by value rather than by hash. Each task indexes one
batch of whole texts at a time, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wayweave.llm.arrays import (
    lengths_to_offsets,
    lengths_to_group_ids,
    ranges,
    run_start_mask,
)
from wayweave.llm.batches import Columns, to_list_array, with_text_columns
from wayweave.llm.internal_matching import BlockIndex
from wayweave.llm.texts import WHITE_SPACE, TextBatch, WordBatch, isin_bytes, strings

_RUNS_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>"
# Small enough for a batch's index to fit in the CPU cache.
_BATCH_BYTES = 1 << 20


class _Progressions(NamedTuple):
    """Arithmetic progressions: the block at ``start`` occurs ``count`` times, every ``step`` words from ``first``."""

    start: np.ndarray
    first: np.ndarray
    step: np.ndarray
    count: np.ndarray


def mark_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Add a ``runs`` column with the ``start``, ``length`` and ``period``, in words, of each run of at least ``min_words``.

    Runs are sorted by start, then period, and may overlap. Words are whitespace-delimited, indexed
    from 0 and compared exactly (case-sensitive). A null or blank text has no runs.
    """
    return with_text_columns(
        docs,
        partial(_analyse_runs, min_words=min_words, collapse=False),
        _RUNS_SCHEMA,
        _BATCH_BYTES,
    )


def collapse_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Add ``runs`` as in :func:`mark_runs`, and a ``collapsed`` column with the repetitions removed.

    Words that lie in any run past its first period are dropped, and the rest are joined with spaces.
    A null or blank text collapses to an empty string.
    """
    analyse_batch = partial(_analyse_runs, min_words=min_words, collapse=True)
    return with_text_columns(
        docs, analyse_batch, f"{_RUNS_SCHEMA}, collapsed string", _BATCH_BYTES
    )


def _analyse_runs(
    texts: TextBatch, min_words: int, collapse: bool
) -> Iterator[Columns]:
    words = WordBatch(texts)
    word_strings = strings(
        texts.data[~isin_bytes(texts.data, WHITE_SPACE)],
        lengths_to_offsets(words.ends - words.starts),
    )
    # Give each text a disjoint symbol range to prevent matches across texts.
    text_idx = lengths_to_group_ids(words.counts)
    symbols = (
        text_idx * len(word_strings)
        + word_strings.dictionary_encode().indices.to_numpy()
    )
    start, length, period = find_runs(symbols, min_words)

    fields = {
        "start": start - words.offsets[text_idx[start]],
        "length": length,
        "period": period,
    }
    columns = {
        "runs": to_list_array(
            np.searchsorted(start, words.offsets),
            pa.record_batch(fields).to_struct_array(),
        )
    }
    if collapse:
        start_counts, end_counts = (
            np.bincount(start + offset, minlength=len(text_idx) + 1)
            for offset in (period, length)
        )
        keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
        retained_words = to_list_array(
            lengths_to_offsets(keep_mask)[words.offsets], word_strings.filter(keep_mask)
        )
        columns["collapsed"] = pc.binary_join(
            retained_words, pa.scalar(" ", word_strings.type)
        )
    yield columns


def find_runs(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return the start, length and period of each run in an array of non-negative integers, sorted by start and period."""
    # A run overlaps itself by at least half its length, and any span of 2 * size - 1 positions contains an aligned block.
    min_level = max((min_length + 3) // 4, 1).bit_length() - 1
    index = BlockIndex(np.append(symbols, -1), min_level)
    candidate_runs = [np.zeros((3, 0), dtype=np.int64)]
    for progressions in _find_nearby_occurrences(index, min_level):
        pos, period = _find_candidate_periods(index, progressions)
        start, end = _find_periodic_extent(index, pos, period)
        candidate_runs.append(
            np.stack([start, end - start, period])[
                :, end - start >= np.maximum(min_length, 2 * period)
            ]
        )

    # Multiples of a run's period produce the same span, so deduplicate by span and keep the smallest period.
    runs = np.concatenate(candidate_runs, axis=1)
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, run_start_mask(runs[0], runs[1])]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _find_nearby_occurrences(
    index: BlockIndex, min_level: int
) -> Iterator[_Progressions]:
    """Yield the occurrences of each aligned block at distances that longer blocks are not guaranteed to cover.

    Progressions are more than half a block apart, so each window takes only a few iterations.
    """
    level_queries = [np.zeros((5, 0), dtype=np.int64)]
    for level in range(min_level, len(index.names) - 1):
        size = 1 << level
        start = np.arange(0, len(index.names[0]) - size, size)
        rows = index.rows_of(level, start)
        min_distance = 1 if level == min_level else 2 * size - 1
        level_queries.append(
            np.vstack([start, np.full_like(start, size), start + min_distance, rows])[
                :, rows[1] > rows[0] + 1
            ]
        )

    queries = np.concatenate(level_queries, axis=1)
    queries[2] = index.next_occurrence(queries[3:], queries[2])
    while (queries := queries[:, queries[2] <= queries[0] + 4 * queries[1] - 2]).size:
        start, size, first = queries[:3].copy()
        queries[2] = index.next_occurrence(queries[3:], first + 1)
        step = queries[2] - first
        count = np.ones_like(first)
        # Occurrences that overlap by at least half a block continue for as long as the text stays periodic.
        dense_idx = np.flatnonzero(step <= size // 2)
        max_offset = (
            step[dense_idx]
            + index.agree_forwards(first[dense_idx], queries[2, dense_idx])
            - size[dense_idx]
        )
        count[dense_idx] += (
            np.minimum(max_offset, (start + 4 * size - 2 - first)[dense_idx])
            // step[dense_idx]
        )
        last = first[dense_idx] + (count[dense_idx] - 1) * step[dense_idx]
        queries[2, dense_idx] = index.next_occurrence(queries[3:, dense_idx], last + 1)
        yield _Progressions(start, first, step, count)


def _find_candidate_periods(
    index: BlockIndex, progressions: _Progressions
) -> tuple[np.ndarray, np.ndarray]:
    """Return block positions and the occurrence distances that may be the minimal period of a run.

    For a dense progression, the block and its occurrences each lie in a span with period ``step``.
    If the spans are the same, only the first occurrence is a candidate. If they overlap or are adjacent, each
    occurrence may produce a separate run. Otherwise a run must align their starts or their ends.
    """
    start, first, step, count = (
        values[progressions.count > 1] for values in progressions
    )
    (left_start, left_end), (right_start, right_end) = _find_periodic_extent(
        index, start, step
    ), _find_periodic_extent(index, first, step)
    has_gap = left_end < right_start
    n_extra = np.where(has_gap | (left_end == right_end), 0, count - 1)
    group_ids = lengths_to_group_ids(n_extra)
    candidates = (
        (progressions.start, progressions.first - progressions.start),
        (
            start[group_ids],
            (first - start)[group_ids] + step[group_ids] * ranges(1, n_extra),
        ),
        (start[has_gap], (right_start - left_start)[has_gap]),
        (start[has_gap], (right_end - left_end)[has_gap]),
    )
    pos, period = map(np.concatenate, zip(*candidates))
    in_bounds = pos + period < len(index.names[0])
    return pos[in_bounds], period[in_bounds]


def _find_periodic_extent(
    index: BlockIndex, pos: np.ndarray, period: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the maximal span with the given period that contains ``[pos, pos + period)``."""
    return pos - index.agree_backwards(
        pos, pos + period
    ), pos + period + index.agree_forwards(pos, pos + period)
