"""Seeds for duplicate passage detection: sampled word k-mers, each joined to its first occurrence in the corpus.

Pairing each occurrence only with the first yields one *anchor* per occurrence, regardless of how many documents
share the seed. Occurrences are ordered by document key and then by position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from wayweave.llm.arrays import (
    RollingHash,
    mix64,
    lengths_to_offsets,
    lengths_to_group_ids,
    ranges,
    run_start_mask,
    runs,
)
from wayweave.llm.batches import Columns
from wayweave.llm.buckets import (
    PACKED_SCHEMA,
    pack_records,
    map_packed_buckets,
    to_structured_array,
)
from wayweave.llm.documents import KEY_DTYPE

_LOCATION_FIELDS = [
    ("doc", KEY_DTYPE),
    ("start", "<i4"),
    ("length", "<u2"),
    ("role", "u1"),
]
# ``seed`` is the hash of the ``length`` words at position ``start`` in ``doc``.
OCCURRENCE_DTYPE = np.dtype([("seed", "<u8"), *_LOCATION_FIELDS])
# The same words also occur at position ``source_start`` in ``source``.
_ANCHOR_DTYPE = np.dtype(
    [*_LOCATION_FIELDS, ("source", KEY_DTYPE), ("source_start", "<i4")]
)

# Only a seed's first occurrence in a batch (the delegate) is sent to its bucket. It represents the rest (the followers).
ALONE, _DELEGATE, _FOLLOWER = 0, 1, 2

# Word count and sampling rate of *brief* seeds, which are short enough to match when every fifth word is edited.
_BRIEF_WORDS, _BRIEF_SHARE = 4, 0.4
# A *linked* seed combines the minimum-hash brief k-mers of two windows a fixed distance apart.
_NEAR_WINDOW = 5
_LINK_DISTANCE = 20
_FAR_WINDOW = 16
# Linked seeds record less than their actual length, which distinguishes them from brief seeds.
LINKED_WORDS = _BRIEF_WORDS - 1


def find_minimizers(
    hasher: RollingHash,
    text_starts: np.ndarray,
    n_words: np.ndarray,
    k: int,
    window: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and hash of each k-mer with the minimum hash among ``window`` consecutive k-mers.

    Two texts that share ``k + window - 1`` consecutive words select a common k-mer from them (Schleimer et al. 2003).
    Text ``i`` starts at ``text_starts[i]`` and has ``n_words[i]`` words, which must be at least ``k + window - 1``.
    In periodic text the minimizer repeats too, so only the first, the last two and one per window
    are kept. Every distinct window in the run still contains a kept minimizer other than the first.
    """
    n_kmers = n_words - k + 1
    offsets = lengths_to_offsets(n_kmers)
    hashes = hasher.of(ranges(text_starts, n_kmers), k) | 1
    window_min = np.zeros(len(hashes) + window - 1, dtype=np.uint64)
    window_min[window - 1 : len(hashes)] = _sliding_extreme(np.minimum, hashes, window)
    # Mask out windows that extend into the next text.
    window_min[ranges(offsets[1:], np.full(len(n_kmers), window - 1))] = 0
    selected = np.flatnonzero(
        hashes == _sliding_extreme(np.maximum, window_min, window)
    )
    text_idx = np.searchsorted(offsets, selected, side="right") - 1
    start = selected - offsets[text_idx]
    seed = hashes[selected]
    periods = np.pad(np.diff(start) * ~run_start_mask(text_idx, seed)[1:], (1, 2))
    period, period_lead1, period_lead2 = (
        periods[shift : shift + len(start)] for shift in range(3)
    )
    in_periodic_run = (period > 0) & (period == period_lead1) & (period == period_lead2)
    period = np.maximum(period, 1)
    keep_mask = ~in_periodic_run | (
        start // period % np.maximum(window // period, 1) == 0
    )
    return text_idx[keep_mask], start[keep_mask], seed[keep_mask]


def find_edit_tolerant_seeds(
    codes: np.ndarray, n_words: np.ndarray, is_eligible: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the text index, start, hash and length of seeds that cover an eligible word, as a fallback for minimizers.

    Brief seeds are sampled by their own hash, so nearby edits do not affect them. Linked seeds match the first
    document that contains two common lines together, rather than the first to contain either. K-mers are
    deduplicated within each text, so a text with few distinct words has few seeds.
    """
    n_kmers = np.maximum(n_words - _BRIEF_WORDS + 1, 0)
    text_idx = lengths_to_group_ids(n_kmers)
    start = ranges(0, n_kmers)
    offsets = lengths_to_offsets(n_words)
    hashes = RollingHash(codes).of(offsets[text_idx] + start, _BRIEF_WORDS)
    is_candidate = is_eligible[offsets[text_idx] + start]

    def deduplicate_per_text(kmers: np.ndarray) -> np.ndarray:
        return kmers[
            ~pd.Index(hashes[kmers] + text_idx[kmers].astype(np.uint64)).duplicated()
        ]

    sampled = deduplicate_per_text(
        np.flatnonzero(is_candidate & (hashes < np.uint64(_BRIEF_SHARE * 2**64)))
    )
    yield text_idx[sampled], start[sampled], hashes[sampled], _BRIEF_WORDS

    padded = np.pad(hashes, (_NEAR_WINDOW - 1, _LINK_DISTANCE + _FAR_WINDOW))
    # Mask out windows that start in the previous text.
    window_min = _sliding_extreme(np.minimum, padded, _NEAR_WINDOW)
    window_min[: len(hashes)] *= start >= _NEAR_WINDOW - 1
    max_window_min = _sliding_extreme(np.maximum, window_min, _NEAR_WINDOW)[
        : len(hashes)
    ]
    in_bounds = start + _LINK_DISTANCE + _FAR_WINDOW <= n_kmers[text_idx]
    near_idx = np.flatnonzero((hashes == max_window_min) & in_bounds)
    near_idx = deduplicate_per_text(
        near_idx[
            is_candidate[near_idx]
            | is_candidate[near_idx + _LINK_DISTANCE + _FAR_WINDOW - 1]
        ]
    )
    far_hashes = _sliding_extreme(np.minimum, padded, _FAR_WINDOW)[
        near_idx + _NEAR_WINDOW - 1 + _LINK_DISTANCE
    ]
    yield text_idx[near_idx], start[near_idx], mix64(
        hashes[near_idx]
    ) ^ far_hashes, LINKED_WORDS


def pack_with_delegates(occurrences: np.ndarray, n_buckets: int) -> Columns:
    """Pack a batch's occurrences, sending only one per seed to that seed's bucket to avoid skew from hot seeds.

    Followers are re-keyed by their delegate's location hash and bucketed together with a copy of the delegate.
    """
    rows, is_first, is_distinct = _find_repeated_seeds(occurrences)
    repeated = occurrences.take(rows[is_distinct])
    delegates = repeated.compress(is_first[is_distinct])
    repeated["seed"] = _hash_locations(delegates)[np.cumsum(is_first[is_distinct]) - 1]
    repeated["role"] = np.where(is_first[is_distinct], ALONE, _FOLLOWER)
    delegates["role"] = _DELEGATE
    records = np.concatenate([np.delete(occurrences, rows), delegates, repeated])
    return pack_records(records, records["seed"], n_buckets)


def map_anchors(
    occurrences: DataFrame,
    n_buckets: int,
    func: Callable[[np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Anchor each seed's later occurrences to its first, then apply ``func`` to the anchors, bucketed by document."""
    anchors = map_packed_buckets(
        occurrences,
        OCCURRENCE_DTYPE,
        partial(_pair_with_first, n_buckets=n_buckets),
        PACKED_SCHEMA,
    )
    anchors = map_packed_buckets(
        anchors,
        _ANCHOR_DTYPE,
        partial(_resolve_delegates, n_buckets=n_buckets),
        PACKED_SCHEMA,
    )
    return map_packed_buckets(anchors, _ANCHOR_DTYPE, func, schema)


def _pair_with_first(occurrences: np.ndarray, n_buckets: int) -> Iterator[Columns]:
    """Pair later occurrences with their seed's first. Followers pair with their delegate and share its anchor's bucket."""
    rows, is_first, is_distinct = _find_repeated_seeds(occurrences)
    is_later = is_distinct & ~is_first
    later = occurrences.take(rows[is_later])
    first = occurrences.take(rows[is_first][np.cumsum(is_first)[is_later] - 1])
    location = {name: later[name] for name, _ in _LOCATION_FIELDS}
    anchors = to_structured_array(
        _ANCHOR_DTYPE, **location, source=first["doc"], source_start=first["start"]
    )
    yield pack_records(
        anchors,
        np.where(
            later["role"] == _FOLLOWER, _hash_locations(first), _hash_locations(later)
        ),
        n_buckets,
    )


def _resolve_delegates(anchors: np.ndarray, n_buckets: int) -> Iterator[Columns]:
    """Point each follower at its delegate's source, unless the delegate is the first occurrence in the corpus."""
    anchors, delegates = anchors.copy(), anchors.compress(anchors["role"] == _DELEGATE)
    followers = np.flatnonzero(anchors["role"] == _FOLLOWER)
    lookup_keys = _hash_locations(anchors.take(followers), "source", "source_start")
    delegate_idx = pd.Index(_hash_locations(delegates)).get_indexer(lookup_keys)
    for name in ("source", "source_start"):
        anchors[name][followers[delegate_idx >= 0]] = delegates[name][
            delegate_idx[delegate_idx >= 0]
        ]
    yield pack_records(
        anchors, anchors["doc"]["id"] ^ anchors["doc"]["variant"], n_buckets
    )


def _hash_locations(
    records: np.ndarray, doc_field: str = "doc", start_field: str = "start"
) -> np.ndarray:
    keys = records[doc_field]["id"], records[doc_field]["variant"], records[start_field]
    return reduce(
        lambda acc, key: mix64(acc ^ key.astype(np.uint64)),
        keys,
        mix64(records["length"]),
    )


def _find_repeated_seeds(
    occurrences: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted row indices of repeated seeds, with masks for the first row per seed and per (seed, location)."""
    rows = np.argsort(occurrences["seed"])
    run_lengths = runs(occurrences["seed"][rows])[1]
    rows = rows[np.repeat(run_lengths > 1, run_lengths)]
    repeated = occurrences.take(rows)
    sort_keys = (
        repeated["seed"],
        repeated["doc"]["id"],
        repeated["doc"]["variant"],
        repeated["start"],
    )
    # If a row is duplicated across batches, the delegate must sort first to survive deduplication.
    order = np.lexsort((repeated["role"] != _DELEGATE, *reversed(sort_keys)))
    return (
        rows[order],
        run_start_mask(sort_keys[0][order]),
        run_start_mask(*(key[order] for key in sort_keys)),
    )


def _sliding_extreme(ufunc: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    """Compute the sliding-window minimum or maximum, doubling the covered width on each pass."""
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        values = ufunc(values[:-step], values[step:])
        covered = covered + step
    return values
