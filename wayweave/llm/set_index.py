"""Inverted index for the Jaccard similarity join, used to find candidate pairs of set *families*.

Given a global token order, two sets with Jaccard similarity t must share a token within their
*prefixes*, the first 1 - t of each set (prefix filter). From that token on, each set must also have
enough tokens left to reach the required overlap (positional filter). Any order produces the same
matches, but putting rare tokens first minimizes the number of candidates. To avoid counting every
token, tokens are ordered first by *level*, a hash range a few prefixes wide, and then by the number
of sets that contain them. The most frequent (hot) tokens get dedicated levels at the end.

Sets that are likely to be highly similar are grouped into a family and indexed together, so a large
group of near-duplicates adds only a few entries to each posting list instead of one per duplicate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.llm.arrays import (
    bounded_slices,
    distinct,
    lengths_to_offsets,
    lengths_to_group_ids,
    ranges,
    run_start_mask,
    runs,
)
from wayweave.llm.batches import Columns, map_batches
from wayweave.llm.buckets import (
    PACKED_SCHEMA,
    bucket_count,
    pack_records,
    map_packed_buckets,
    map_hash_buckets,
    to_structured_array,
)
from wayweave.llm.shingles import ShingleSets, sort_groups
from wayweave.llm.texts import iter_text_batches
from wayweave.operators.skew import salted_join
from wayweave.scratch import materialize
from wayweave.session import Setting

# Number of posting list entries probed together. Longer lists are split into parts that are probed pairwise.
LIST_ENTRIES = Setting("spark.wayweave.listEntries", 2048)

_PREFIXES_PER_LEVEL = 2.5
# A token's level replaces its six highest bits.
_LEVEL_SHIFT, _FIRST_HOT_LEVEL = 58, 24

# One token of one set. ``size`` is the set size, ``beyond`` is the number of its tokens on later levels,
# and ``spread`` is log2 of the number of sets that contain the token.
_POSTING_DTYPE = np.dtype(
    [
        ("token", "<u8"),
        ("set", "<i8"),
        ("size", "<i4"),
        ("beyond", "<i4"),
        ("spread", "u1"),
    ]
)


@dataclass(frozen=True)
class TokenOrder:
    """Assigns tokens to levels for a similarity threshold. ``hot`` maps each hot token to its count."""

    threshold: Fraction
    hot: pd.Series

    @property
    def n_levels(self) -> int:
        return math.floor(
            1
            / min(
                1, max(_PREFIXES_PER_LEVEL * (1 - self.threshold), 1 / _FIRST_HOT_LEVEL)
            )
        )

    def with_levels(self, tokens: np.ndarray) -> np.ndarray:
        level = (tokens >> 32) * self.n_levels >> 32
        hot_idx = self.hot.index.get_indexer(tokens.view(np.int64))
        is_hot = hot_idx >= 0
        level[is_hot] = np.minimum(_FIRST_HOT_LEVEL + np.log2(self.hot.to_numpy()), 63)[
            hot_idx[is_hot]
        ]
        return level << _LEVEL_SHIFT | tokens & (1 << _LEVEL_SHIFT) - 1


def build_prefix_index(
    texts: DataFrame,
    width: int,
    order: TokenOrder,
    n_tokens: int,
    clashing: Sequence[int],
) -> DataFrame:
    """Return ``set, family, size, token, rest`` for each prefix token that may also occur in another set.

    ``rest`` is the token's position from the end of the set: the number of tokens remaining, including itself.
    """
    n_buckets = bucket_count(texts.sparkSession, n_tokens / order.n_levels)
    emit_postings = partial(
        _emit_prefix_level_tokens,
        width=width,
        order=order,
        n_buckets=n_buckets,
        clashing=clashing,
    )
    postings = map_batches(texts, emit_postings, PACKED_SCHEMA)
    shared_postings = map_packed_buckets(
        postings,
        _POSTING_DTYPE,
        partial(_find_shared_tokens, n_buckets=n_buckets),
        PACKED_SCHEMA,
    )
    schema = "set bigint, family bigint, size bigint, token bigint, rest bigint"
    return map_packed_buckets(
        shared_postings,
        _POSTING_DTYPE,
        partial(_select_prefix_tokens, threshold=order.threshold),
        schema,
    )


def find_candidate_family_pairs(
    entries: DataFrame, n_entries: int, threshold: Fraction
) -> DataFrame:
    """Return distinct family pairs (``left < right``) where some pair of sets passes the length and positional filters."""
    spark = entries.sparkSession
    blocks = materialize(
        entries.groupBy("token", "family", "size").agg(F.max("rest").alias("rest"))
    )
    n_parts = F.ceil(F.count("*") / LIST_ENTRIES.read(spark)).alias("n_parts")
    long_lists = materialize(blocks.groupBy("token").agg(n_parts).where("n_parts > 1"))
    partitioned = salted_join(blocks, long_lists, "token", "family", "left").selectExpr(
        "*",
        "pmod(xxhash64(family, size), coalesce(n_parts, 1)) AS part",
        "explode(sequence(0, coalesce(n_parts, 1) - 1)) AS other",
    )
    posting_lists = partitioned.selectExpr(
        "xxhash64(token, least(part, other), greatest(part, other)) AS list",
        *blocks.columns[1:],
    )
    probe = partial(_probe_posting_lists, threshold=threshold)
    return map_hash_buckets(
        posting_lists, "list", n_entries, probe, "left bigint, right bigint"
    ).distinct()


def required_overlap(total_size: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum intersection size for two sets of combined size ``total_size`` to reach the threshold."""
    return _ceil_fraction(total_size, threshold / (1 + threshold))


def _ceil_fraction(sizes: np.ndarray, share: Fraction) -> np.ndarray:
    return -(-sizes.astype(np.int64) * share.numerator // share.denominator)


def _emit_prefix_level_tokens(
    batch: pa.RecordBatch,
    width: int,
    order: TokenOrder,
    n_buckets: int,
    clashing: Sequence[int] = (),
) -> Iterator[Columns]:
    """Emit postings for frequency counting: each distinct set's tokens on every level its prefix overlaps."""
    for _, texts in iter_text_batches(batch["text"]):
        sets = ShingleSets(texts, width, clashing)
        distinct_idx = np.flatnonzero(
            ~pd.Index(sets.ids).duplicated() & (sets.sizes > 0)
        )
        sizes = sets.sizes[distinct_idx]
        tokens = order.with_levels(
            sets.tokens[ranges(sets.offsets[distinct_idx], sizes)]
        )
        offsets = lengths_to_offsets(sizes)
        sort_groups(tokens, offsets)

        level_keys = lengths_to_group_ids(sizes) << 6 | (tokens >> _LEVEL_SHIFT).view(
            np.int64
        )
        last_prefix_idx = offsets[1:] - _ceil_fraction(sizes, order.threshold)
        n_emitted = (
            np.searchsorted(level_keys, level_keys[last_prefix_idx], side="right")
            - offsets[:-1]
        )
        token_idx = ranges(offsets[:-1], n_emitted)
        set_idx = lengths_to_group_ids(n_emitted)
        run_starts, run_lengths = runs(level_keys[token_idx])
        n_later_tokens = offsets[1:][set_idx] - np.repeat(
            token_idx[run_starts] + run_lengths, run_lengths
        )
        token = tokens[token_idx]
        set_id = sets.ids[distinct_idx][set_idx]
        postings = to_structured_array(
            _POSTING_DTYPE,
            token=token,
            set=set_id,
            size=sizes[set_idx],
            beyond=n_later_tokens,
            spread=0,
        )
        # Hot tokens need no counting, so they need not share a bucket and can be salted with the set id.
        yield pack_records(
            postings,
            np.where(_is_hot(token), token ^ set_id.view(np.uint64), token),
            n_buckets,
        )


def _find_shared_tokens(holdings: np.ndarray, n_buckets: int) -> Iterator[Columns]:
    """Yield deduplicated postings for tokens that are hot or occur in multiple sets, bucketed by set."""
    sort_idx = np.argsort(holdings["token"])
    token = holdings["token"][sort_idx]
    run_lengths = runs(token)[1]
    holdings = holdings.take(
        sort_idx[np.repeat(run_lengths > 1, run_lengths) | _is_hot(token)]
    )
    holdings = holdings.take(np.lexsort((holdings["set"], holdings["token"])))
    holdings = holdings.compress(run_start_mask(holdings["token"], holdings["set"]))
    run_lengths = runs(holdings["token"])[1]
    holdings["spread"] = np.where(
        _is_hot(holdings["token"]), 1, np.repeat(np.log2(run_lengths), run_lengths)
    )
    shared_postings = holdings.compress(holdings["spread"] > 0)
    yield pack_records(shared_postings, shared_postings["set"], n_buckets)


def _select_prefix_tokens(
    holdings: np.ndarray, threshold: Fraction
) -> Iterator[Columns]:
    """Assign each set to a family and yield the shared tokens in its prefix.

    Unique tokens sort first within a level, so the positions of shared tokens can be counted back from its end.
    """
    level = holdings["token"] >> _LEVEL_SHIFT
    sort_idx = np.lexsort(
        (
            holdings["token"],
            (level << 8 | holdings["spread"]).astype(np.uint16),
            holdings["set"],
        )
    )
    holdings = holdings.take(sort_idx)
    level = level[sort_idx]
    token = holdings["token"].astype(np.int64)
    set_id = holdings["set"]
    size = holdings["size"]
    run_starts, run_lengths = runs(set_id, level)
    n_remaining = (
        holdings["beyond"]
        + np.repeat(run_starts + run_lengths, run_lengths)
        - np.arange(len(holdings))
    )

    # The pivot is the last token that could match a set of equal size. The family id is the minimum hash
    # among the set's tokens with the same level and log frequency as the pivot.
    run_starts, run_lengths = runs(set_id, level, holdings["spread"])
    is_pivot = n_remaining == required_overlap(2 * size, threshold)
    is_set_start = run_start_mask(set_id)
    set_idx = np.cumsum(is_set_start) - 1
    family = set_id[is_set_start]
    family[set_idx[is_pivot]] = np.repeat(token[run_starts], run_lengths)[is_pivot]

    columns = {
        "set": set_id,
        "family": family[set_idx],
        "size": size,
        "token": token,
        "rest": n_remaining,
    }
    in_prefix = n_remaining >= _ceil_fraction(size, threshold)
    yield {name: values[in_prefix] for name, values in columns.items()}


def _probe_posting_lists(entries: pa.Table, threshold: Fraction) -> Iterator[Columns]:
    """Self-join each posting list to find candidate family pairs.

    Each list is split into *blocks* by set size, and each block is sorted by position. A probe scans only the
    blocks that pass the length filter, and stops in each at the first entry that fails the positional filter.
    """
    entries = entries.sort_by(
        [("list", "ascending"), ("size", "ascending"), ("rest", "descending")]
    )
    size = entries["size"].to_numpy()
    n_remaining = entries["rest"].to_numpy()
    family_codes, families = pd.factorize(entries["family"].to_numpy(), sort=True)
    list_keys = np.cumsum(run_start_mask(entries["list"].to_numpy())) << 32
    block_start, block_length = runs(list_keys + size)
    block_keys = (list_keys + size)[block_start]
    block_ids = lengths_to_group_ids(block_length)
    entry_keys = (block_ids + 1 << 32) - n_remaining

    max_match_size = (
        n_remaining * (1 + threshold).numerator // threshold.numerator - size
    )
    first_block = np.searchsorted(
        block_keys, list_keys + _ceil_fraction(size, threshold)
    )
    n_blocks = (
        np.searchsorted(
            block_keys, list_keys + np.minimum(size, max_match_size), side="right"
        )
        - first_block
    )
    probes = np.flatnonzero(n_blocks > 0)
    for probe_slice in bounded_slices(
        probes - block_start[first_block[probes]] + 1, 1 << 21
    ):
        blocks_per_probe = n_blocks[probes[probe_slice]]
        probe = np.repeat(probes[probe_slice], blocks_per_probe)
        block = ranges(first_block[probes[probe_slice]], blocks_per_probe)
        min_overlap = required_overlap(
            size[probe] + size[block_start[block]], threshold
        )
        scan_end = np.searchsorted(
            entry_keys, (block + 1 << 32) - min_overlap, side="right"
        )
        n_hits = np.minimum(scan_end, probe) - block_start[block]
        a = np.repeat(family_codes[probe], n_hits)
        b = family_codes[ranges(block_start[block], n_hits)]
        left, right = np.divmod(
            distinct((np.minimum(a, b) * len(families) + np.maximum(a, b))[a != b]),
            len(families),
        )
        yield {"left": families[left], "right": families[right]}


def _is_hot(tokens: np.ndarray) -> np.ndarray:
    return tokens >> _LEVEL_SHIFT >= _FIRST_HOT_LEVEL
