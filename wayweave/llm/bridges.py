"""Candidate generation: find every pair of documents that may share a near-duplicate passage.

Such a passage is a chain of two or more maximal matches of at least ``MIN_MATCH_WORDS`` words. If the chain
satisfies the edit rate, some pair of adjacent matches must also satisfy it. The last k-mer of the left match and
the first k-mer of the right match form a *bridge*, which both documents contain with different words in the gap.

K-mers are not sampled, and each bridge is checked against all earlier documents that contain it. Documents that
only share an identical line are not paired, because the bridges within it have the same gap hash (``filling``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.llm.arrays import (
    RollingHash,
    bounded_slices,
    mix64,
    lengths_to_offsets,
    lengths_to_group_ids,
    ranges,
    runs,
)
from wayweave.llm.batches import Columns, to_binary_array
from wayweave.llm.buckets import (
    PACKED_SCHEMA,
    bucket_count,
    pack_records,
    map_packed_buckets,
    map_numbered_buckets,
    to_structured_array,
)
from wayweave.llm.chaining import MIN_MATCH_WORDS, max_gap_words
from wayweave.llm.documents import KEY_TYPE, keys_to_numpy
from wayweave.operators.skew import salted_join
from wayweave.scratch import materialize, release

# A k-mer in a block of documents, with the words before and after one of its occurrences.
_KMER_DTYPE = np.dtype(
    [
        ("seed", "<u8"),
        ("before", "<u4"),
        ("after", "<u4"),
        ("block", "<i4"),
        ("traits", "u1"),
    ]
)
_KMER_FLAGS_DTYPE = np.dtype([("seed", "<u8"), ("traits", "u1")])
# A maximal match can only start at a k-mer whose preceding word varies, and end at one whose following word varies.
_REPEATS, _OPENS, _CLOSES = 1, 2, 4
_BRIDGES_SCHEMA = f"bridge bigint, doc {KEY_TYPE}, filling bigint, first int, last int, low int, high int, is_open boolean"
_SLICE_WORDS = 20_000
_ROUNDING_TOLERANCE = 1e-3


def find_candidate_pairs(
    encoded_df: DataFrame,
    n_words: float,
    min_words: int,
    rate: float,
    max_gap_edits: int,
) -> DataFrame:
    """Return the candidate word ranges to compare, as ``doc, source, start, end, source_start, source_end``.

    ``encoded_df`` holds each ``doc`` with its word ``codes`` and the ``spans`` that need no further source match.
    """
    n_blocks = bucket_count(encoded_df.sparkSession, n_words)
    blocks_df = encoded_df.withColumn(
        "bucket", F.pmod(F.xxhash64("doc"), F.lit(n_blocks)).cast("int")
    )
    kmers_df = map_numbered_buckets(
        blocks_df, partial(_extract_kmers, n_buckets=n_blocks), PACKED_SCHEMA
    )
    docs_and_flags_df = blocks_df.unionByName(
        map_packed_buckets(
            kmers_df, _KMER_DTYPE, _emit_repeated_kmer_flags, PACKED_SCHEMA
        ),
        allowMissingColumns=True,
    )
    find_block_bridges = partial(
        _find_bridges, min_words=min_words, rate=rate, max_gap_edits=max_gap_edits
    )
    bridges_df = materialize(
        map_numbered_buckets(docs_and_flags_df, find_block_bridges, _BRIDGES_SCHEMA)
    )

    varying_bridges_df = (
        bridges_df.groupBy("bridge")
        .agg(F.expr("min(filling) != max(filling) AS varies"))
        .where("varies")
    )
    occurrences_df = materialize(
        salted_join(bridges_df, varying_bridges_df.select("bridge"), "bridge", "doc")
    )
    gap_hashes_df = occurrences_df.selectExpr("bridge", "filling AS other").distinct()
    queries_df = salted_join(
        occurrences_df.where("is_open"), gap_hashes_df, "bridge", "doc"
    ).where("filling != other")
    sources_df = occurrences_df.selectExpr(
        "bridge", "filling AS other", "doc AS source", "first", "last"
    )
    matches_df = salted_join(
        sources_df,
        queries_df.select("bridge", "other", "doc", "low", "high"),
        ["bridge", "other"],
        "source",
    )
    margin_sql = f"int(ceil((high - low) * {1 + rate}))"
    bound_exprs = (
        "min(low) start",
        "max(high) end",
        f"greatest(min(first - {margin_sql}), 0) source_start",
    )
    bound_exprs += (f"max(last + {margin_sql}) source_end",)
    pairs_df = materialize(
        matches_df.where("source < doc")
        .groupBy("doc", "source")
        .agg(*map(F.expr, bound_exprs))
    )
    release(bridges_df, occurrences_df)
    return pairs_df


class _KmerBlock:
    """The concatenated word codes of a block of documents, with each k-mer's position (``starts``) and hash (``seeds``)."""

    def __init__(self, rows: pa.Table):
        self.docs = rows.filter(pc.is_valid(rows["codes"]))
        self.codes = np.frombuffer(
            b"".join(self.docs["codes"].to_pylist()), dtype="<u4"
        )
        self.counts = (
            pc.binary_length(self.docs["codes"]).to_numpy().astype(np.int64) // 4
        )
        self.offsets, self.hashes = lengths_to_offsets(self.counts), RollingHash(
            self.codes
        )
        self.starts = ranges(
            self.offsets[:-1], np.maximum(self.counts - MIN_MATCH_WORDS + 1, 0)
        )
        self.seeds = self.hashes.of(self.starts, MIN_MATCH_WORDS)


def _extract_kmers(rows: pa.Table, n_buckets: int) -> Iterator[Columns]:
    block = _KmerBlock(rows)
    prev_words = np.pad(block.codes, (1, 0))
    next_words = np.pad(block.codes, (0, 1))
    prev_words[block.offsets] = next_words[block.offsets] = 0
    context = {
        "before": prev_words[block.starts],
        "after": next_words[block.starts + MIN_MATCH_WORDS],
    }
    kmers = to_structured_array(
        _KMER_DTYPE,
        seed=block.seeds,
        **context,
        block=rows["bucket"][0].as_py(),
        traits=0,
    )
    kmers, run_starts = _aggregate_kmer_flags(kmers)
    yield pack_records(kmers.take(run_starts), kmers["seed"][run_starts], n_buckets)


def _emit_repeated_kmer_flags(kmers: np.ndarray) -> Iterator[Columns]:
    """Emit the corpus-wide flags of repeated k-mers, grouped by the block that contains them."""
    kmers = _aggregate_kmer_flags(kmers)[0]
    kmers = kmers.compress(kmers["traits"] > 0)
    kmers = kmers.take(np.argsort(kmers["block"]))
    run_starts, run_lengths = runs(kmers["block"])
    flag_records = to_structured_array(
        _KMER_FLAGS_DTYPE, seed=kmers["seed"], traits=kmers["traits"]
    )
    yield {
        "bucket": kmers["block"][run_starts],
        "records": to_binary_array(lengths_to_offsets(run_lengths), flag_records),
    }


def _aggregate_kmer_flags(kmers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the records sorted by seed, with flags aggregated per seed, and the index of each seed's first row."""
    kmers = kmers.take(np.argsort(kmers["seed"]))
    run_starts, run_lengths = runs(kmers["seed"])
    flags = kmers["traits"] | np.repeat(run_lengths > 1, run_lengths) * np.uint8(
        _REPEATS
    )
    for side, flag in ("before", _OPENS), ("after", _CLOSES):
        flags |= (
            kmers[side] != np.repeat(kmers[side][run_starts], run_lengths)
        ) * np.uint8(flag)
    kmers["traits"] = np.repeat(np.bitwise_or.reduceat(flags, run_starts), run_lengths)
    return kmers, run_starts


def _find_bridges(
    rows: pa.Table, min_words: int, rate: float, max_gap_edits: int
) -> Iterator[Columns]:
    """Emit one row per document and bridge.

    A bridge links a tail (the last k-mer of one match) to a head (the first k-mer of the next).
    ``is_open`` is true if a passage through the bridge may contain a word not covered by ``spans``.
    """
    block = _KmerBlock(rows)
    flag_records = np.frombuffer(
        b"".join(rows["records"].drop_null().to_pylist()), dtype=_KMER_FLAGS_DTYPE
    )
    flags = np.zeros(len(block.codes), dtype=np.uint8)
    flags[block.starts] = np.append(flag_records["traits"], 0)[
        pd.Index(flag_records["seed"].copy()).get_indexer(block.seeds)
    ]
    doc_keys = keys_to_numpy(block.docs["doc"].combine_chunks())
    word_to_doc = lengths_to_group_ids(block.counts)
    heads, tails, unique_starts = (
        np.flatnonzero(mask) for mask in (flags & _OPENS, flags & _CLOSES, flags == 0)
    )
    # The source passage may be shorter by up to one word per edit.
    low, high, _ = _compute_passage_bounds(
        block,
        flags > 0,
        tails,
        min_words * (1 - rate),
        rate / max(1 - rate, _ROUNDING_TOLERANCE),
    )
    tails = tails[high > low]
    # A match cannot extend through a k-mer that occurs only once.
    max_right_len = (
        unique_starts[np.searchsorted(unique_starts, heads)]
        - heads
        + MIN_MATCH_WORDS
        - 1
    )
    max_left_len = (
        tails
        - np.append(-1, unique_starts)[np.searchsorted(unique_starts, tails)]
        + MIN_MATCH_WORDS
        - 1
    )
    low, high, is_open = _compute_passage_bounds(
        block, flags > 0, tails, min_words, rate
    )
    # Matches overlap when inserted words repeat adjacent ones. Longer overlaps are periodic, so their bridges recur.
    first_head = np.searchsorted(
        heads,
        tails
        + MIN_MATCH_WORDS
        - np.minimum(max_left_len - 1, 2 * max_gap_edits + MIN_MATCH_WORDS),
    )
    search_end = np.minimum(
        tails + MIN_MATCH_WORDS + max_gap_words(max_gap_edits) + 1,
        block.offsets[word_to_doc[tails] + 1],
    )
    n_heads = np.searchsorted(heads, search_end) - first_head
    first_tail = np.searchsorted(tails, block.offsets)

    for doc_slice in bounded_slices(block.counts, _SLICE_WORDS):
        slice_tail_idx = np.arange(
            first_tail[doc_slice.start], first_tail[doc_slice.stop]
        )
        tail_idx = np.repeat(slice_tail_idx, n_heads[slice_tail_idx])
        head_idx = ranges(first_head[slice_tail_idx], n_heads[slice_tail_idx])
        gap = heads[head_idx] - tails[tail_idx] - MIN_MATCH_WORDS
        n_edits = np.maximum((gap + 2 * MIN_MATCH_WORDS - 2) // MIN_MATCH_WORDS, 1)
        is_feasible = (
            n_edits
            <= rate
            * (
                max_left_len[tail_idx]
                + max_gap_words(n_edits)
                + max_right_len[head_idx]
            )
            + _ROUNDING_TOLERANCE
        ) & (max_right_len[head_idx] > -gap)
        tail_idx = tail_idx[is_feasible]
        head_pos = heads[head_idx[is_feasible]]
        gap = gap[is_feasible]
        bridge_hash = mix64(
            block.hashes.of(tails[tail_idx], MIN_MATCH_WORDS)
        ) ^ block.hashes.of(head_pos, MIN_MATCH_WORDS)
        gap_hash = block.hashes.of(
            np.minimum(head_pos, head_pos - gap), np.abs(gap)
        ) ^ mix64(gap)
        order = np.argsort(bridge_hash, kind="stable")
        tail_idx = tail_idx[order]
        bridge_hash = bridge_hash[order].view(np.int64)
        gap_hash = gap_hash[order].view(np.int64)
        run_starts, run_lengths = runs(bridge_hash, word_to_doc[tails[tail_idx]])
        earliest = tail_idx[run_starts]
        latest = tail_idx[run_starts + run_lengths - 1]
        doc_key = doc_keys.take(word_to_doc[tails[earliest]])
        doc_offset = block.offsets[word_to_doc[tails[earliest]]]
        # A document with several gap hashes for one bridge differs from every other document in at least one of them.
        is_uniform = np.minimum.reduceat(gap_hash, run_starts) == np.maximum.reduceat(
            gap_hash, run_starts
        )
        yield {
            "bridge": bridge_hash[run_starts],
            "doc": doc_key,
            "filling": np.where(
                is_uniform, gap_hash[run_starts], doc_key["id"] ^ doc_key["variant"]
            ),
            "first": tails[earliest] - doc_offset,
            "last": tails[latest] - doc_offset,
            "low": np.minimum.reduceat(
                np.where(is_open[tail_idx], low[tail_idx], len(flags)), run_starts
            ),
            "high": np.maximum.reduceat(high[tail_idx] * is_open[tail_idx], run_starts),
            "is_open": np.logical_or.reduceat(is_open[tail_idx], run_starts),
        }


def _compute_passage_bounds(
    block: _KmerBlock,
    is_repeated: np.ndarray,
    positions: np.ndarray,
    min_length: float,
    rate: float,
) -> tuple[np.ndarray, ...]:
    """Return the word range that a passage through each k-mer in ``positions`` may cover.

    Also return whether each range contains a word not covered by ``spans``. Each word adds ``rate`` to the edit
    budget. A unique k-mer must contain an edit, and one edit accounts for at most ``MIN_MATCH_WORDS`` k-mers.
    """
    low = np.zeros_like(positions)
    high = np.zeros_like(positions)
    repeated_starts = np.flatnonzero(is_repeated)
    edit_budget = (
        rate * repeated_starts
        - (repeated_starts - np.arange(len(repeated_starts))) / MIN_MATCH_WORDS
    )
    is_uncovered = np.ones(len(is_repeated), dtype=bool)
    slack = rate * MIN_MATCH_WORDS + _ROUNDING_TOLERANCE
    repeated_offsets = np.searchsorted(repeated_starts, block.offsets)
    query_offsets = np.searchsorted(positions, block.offsets)
    for doc_idx, spans in enumerate(block.docs["spans"].to_pylist()):
        for span in spans or ():
            is_uncovered[
                block.offsets[doc_idx]
                + span["start"] : block.offsets[doc_idx]
                + span["end"]
            ] = False
        repeated_slice = slice(*repeated_offsets[doc_idx : doc_idx + 2])
        query_slice = slice(*query_offsets[doc_idx : doc_idx + 2])
        if query_slice.stop > query_slice.start:
            starts = repeated_starts[repeated_slice]
            suffix_max = np.maximum.accumulate(edit_budget[repeated_slice][::-1])[::-1]
            ends = (
                starts[
                    np.searchsorted(
                        -suffix_max, slack - edit_budget[repeated_slice], side="right"
                    )
                    - 1
                ]
                + MIN_MATCH_WORDS
            )
            ends = np.maximum.accumulate(
                ends * (ends - starts >= min_length - _ROUNDING_TOLERANCE)
            )
            kmer_idx = np.searchsorted(starts, positions[query_slice])
            low[query_slice] = starts[
                np.minimum(
                    np.searchsorted(ends, positions[query_slice] + MIN_MATCH_WORDS),
                    kmer_idx,
                )
            ]
            high[query_slice] = np.where(
                ends[kmer_idx] >= positions[query_slice] + MIN_MATCH_WORDS,
                ends[kmer_idx],
                low[query_slice],
            )
    uncovered_cumsum = lengths_to_offsets(is_uncovered)
    doc_offset = np.repeat(block.offsets[:-1], np.diff(query_offsets))
    return (
        low - doc_offset,
        high - doc_offset,
        uncovered_cumsum[high] > uncovered_cumsum[low],
    )
