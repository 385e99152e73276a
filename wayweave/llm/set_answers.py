"""Candidate verification for the Jaccard join, one *tile* (a pair of blocks of similar sets) at a time.

Only one set per tile, the pivot, is compared in full with all the others. The remaining intersection sizes
are derived from the pivot's and from the few tokens in which each set differs from the pivot.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.llm.arrays import lengths_to_group_ids
from wayweave.llm.batches import (
    Columns,
    rows_to_columns,
    map_partitions,
    iter_row_tuples,
)
from wayweave.llm.set_index import required_overlap
from wayweave.operators.graph.tasks import LocalGraph
from wayweave.operators.skew import salted_join
from wayweave.scratch import materialize, materialize_and_count
from wayweave.session import Setting, spread

# Target number of sets on each side of a tile.
TILE_SETS = Setting("spark.wayweave.tileSets", 1024)

_MAX_TILE_TOKENS = 1 << 20
_MAX_MATRIX_CELLS = 1 << 22
_LINKS_PER_BATCH = 1 << 16
_LEFT, _RIGHT = 1, 2


def compare_groups(
    members: DataFrame,
    pairs: DataFrame,
    threshold: Fraction,
    spanning: bool,
    neighbours_only: bool = False,
) -> tuple[DataFrame, DataFrame, int]:
    """Find similarity links between the members (``group, set, size, tokens``) of group pairs (``left, right``).

    The larger group in a pair is the *host* and the smaller the *guest*. All guests of a host are compared with it
    together, to avoid replicating the host per guest. Both sides are partitioned into *slices*, with the host's
    numbered first, and a tile is a pair of slices. With ``neighbours_only``, a host slice is compared only with
    itself and the next, and each guest slice with one host slice. With ``spanning``, a tile emits at most as many
    links as it has sets, preserving its connected components.

    Returns the links (``source, target, jaccard``), the pairs with skipped tiles, and the number of hosts in those pairs.
    """
    group_stats = materialize(
        members.groupBy("group").agg(
            F.expr("(count(*) AS n_sets, sum(size) AS n_tokens, group) a")
        )
    )
    oriented_pairs = materialize(
        pairs.join(group_stats.toDF("left", "a"), "left")
        .join(group_stats.toDF("right", "b"), "right")
        .selectExpr(
            "greatest(a, b) AS host", "IF(left = right, NULL, least(a, b)) AS guest"
        )
    )

    def slice_count_sql(n_sets: str, n_tokens: str) -> str:
        sets_per_slice = TILE_SETS.read(members.sparkSession)
        return f"coalesce(least({n_sets}, ceil(greatest({n_sets} / {sets_per_slice}, {n_tokens} / {_MAX_TILE_TOKENS}))), 0)"

    hosts = oriented_pairs.groupBy(
        F.expr("host.group AS host"),
        F.expr(f"{slice_count_sql('host.n_sets', 'host.n_tokens')} AS n_own"),
    )
    n_guest_slices = F.expr(
        f"{slice_count_sql('sum(guest.n_sets)', 'sum(guest.n_tokens)')} AS n_guest"
    )
    is_partial = f"{neighbours_only} AND n_own > 1"
    hosts = hosts.agg(n_guest_slices, F.expr("any(guest IS NULL) AS meets_itself"))
    hosts, n_partial = materialize_and_count(hosts, where=is_partial)

    last_slice = "n_own + n_guest - 1"
    paired_slices = f"IF(is_guest, sequence(0, n_own - 1), sequence(IF(meets_itself, 0, n_own), {last_slice}))"
    if neighbours_only:
        host_slices = "filter(sequence(slice - 1, slice + 1), other -> meets_itself AND other BETWEEN 0 AND n_own - 1)"
        guest_slices = f"array_remove(sequence(slice, {last_slice}, n_own), slice)"
        paired_slices = (
            f"IF(is_guest, array(slice % n_own), concat({host_slices}, {guest_slices}))"
        )
    guests = oriented_pairs.where("guest IS NOT NULL").selectExpr(
        "host.group AS host", "guest.group", "true AS is_guest"
    )
    group_roles = hosts.selectExpr(
        "*", "host AS group", "false AS is_guest"
    ).unionByName(guests.join(hosts, "host"))
    tile_assignments = (
        salted_join(members, group_roles, "group", "set")
        .withColumn(
            "slice",
            F.expr("IF(is_guest, n_own + pmod(set, n_guest), pmod(set, n_own))"),
        )
        .selectExpr(
            "host", "slice", f"explode({paired_slices}) AS other", "set", "tokens"
        )
        .selectExpr(
            "concat_ws(' ', host, least(slice, other), greatest(slice, other)) AS tile",
            f"IF(slice <= other, {_LEFT}, 0) + IF(slice >= other, {_RIGHT}, 0) AS sides",
            "set",
            "tokens",
        )
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        links = []
        for _, rows in groupby(iter_row_tuples(batches), itemgetter(0)):
            links += _compute_tile_links(*[*zip(*rows)][1:], threshold, spanning)
            if len(links) >= _LINKS_PER_BATCH:
                yield rows_to_columns(links, "source", "target", "jaccard")
                links = []
        yield rows_to_columns(links, "source", "target", "jaccard")

    tiles = spread(tile_assignments, "tile").sortWithinPartitions("tile", "set")
    links = map_partitions(
        tiles, compare_tiles, "source bigint, target bigint, jaccard double"
    )
    oriented_pairs = oriented_pairs.selectExpr(
        "host.group AS left", "coalesce(guest.group, host.group) AS right"
    )
    return (
        links,
        oriented_pairs.join(hosts.where(is_partial).selectExpr("host AS left"), "left"),
        n_partial,
    )


def compute_intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes between the sorted sets indexed by ``left`` and by ``right``.

    With P the pivot and D(X) the symmetric difference of X and P,
    ``|X & Y| = |P & X| + |P & Y| - |P| + |D(X) & D(Y)|``.
    """
    sizes = np.array([len(tokens) for tokens in sets])
    pivot = sets[left[np.argsort(sizes[left])[(len(left) - 1) // 2]]]
    tokens = np.concatenate(sets)
    set_idx = lengths_to_group_ids(sizes)
    pivot_idx = np.minimum(np.searchsorted(pivot, tokens), len(pivot) - 1)
    in_pivot = pivot[pivot_idx] == tokens
    is_missing = np.ones((len(sets), len(pivot)), dtype=bool)
    is_missing[set_idx[in_pivot], pivot_idx[in_pivot]] = False
    pivot_overlaps = len(pivot) - is_missing.sum(axis=1)
    overlaps = pivot_overlaps[left, None] + pivot_overlaps[right] - len(pivot)

    missing_rows, missing_cols = np.nonzero(is_missing)
    diff_rows = np.append(missing_rows, set_idx[~in_pivot])
    diff_cols = pd.factorize(np.append(pivot[missing_cols], tokens[~in_pivot]))[0]
    is_repeated = np.bincount(diff_cols) > 1
    diff_rows = diff_rows[is_repeated[diff_cols]]
    diff_cols = (np.cumsum(is_repeated) - 1)[diff_cols[is_repeated[diff_cols]]]
    n_cols = int(is_repeated.sum())
    block_size = _MAX_MATRIX_CELLS // len(sets) + 1
    for block_start in range(0, n_cols, block_size):
        in_block = (diff_cols >= block_start) & (diff_cols < block_start + block_size)
        diff_matrix = np.zeros(
            (len(sets), min(block_size, n_cols - block_start)), dtype=np.float32
        )
        diff_matrix[diff_rows[in_block], diff_cols[in_block] - block_start] = 1
        overlaps += (diff_matrix[left] @ diff_matrix[right].T).astype(np.int64)
    return np.where(left[:, None] == right, sizes[right], overlaps)


def _compute_tile_links(
    sides: Sequence[int],
    ids: Sequence[int],
    tokens: Sequence[bytes],
    threshold: Fraction,
    spanning: bool,
) -> Iterator[tuple]:
    sets = [np.frombuffer(raw, dtype="<u8") for raw in tokens]
    ids = np.array(ids)
    sizes = np.array([len(token_set) for token_set in sets])
    left, right = (np.flatnonzero(np.array(sides) & side) for side in (_LEFT, _RIGHT))
    overlaps = compute_intersection_sizes(sets, left, right)
    size_sums = sizes[left, None] + sizes[right]
    is_link = overlaps >= required_overlap(size_sums, threshold)
    i, j = np.nonzero(np.triu(is_link, 1) if sides[0] == _LEFT | _RIGHT else is_link)
    source, target = ids[left[i]], ids[right[j]]
    if spanning and len(i) > len(sets):
        graph = LocalGraph(pa.table({"source": source, "target": target}))
        return zip(
            graph.ids[graph.part_start].tolist(),
            graph.ids.tolist(),
            [None] * graph.size,
        )
    return zip(
        source.tolist(),
        target.tolist(),
        (overlaps[i, j] / (size_sums - overlaps)[i, j]).tolist(),
    )
