"""Balanced graph partitioning: split a network into regions with a small edge cut.

Regions are built by recursive bisection. For each candidate direction, Spark ranks a region's
vertices exactly and uses a running total to count the edges that a straight cut after each vertex
would cross. Only the best cut per region, one row, is collected to the driver. Boundary refinement
then moves individual vertices to the neighbouring region that holds more of their edges.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wayweave.operators.numbering import with_running_totals
from wayweave.scratch import materialize, materialize_and_count, release, scratch_scope
from wayweave.session import run_concurrently

_log = logging.getLogger(__name__)

# Percent by which a region may exceed an equal share of the vertices.
_IMBALANCE_PERCENT = 10
# Projection directions as (east, north) vectors. Candidate cuts are perpendicular to them.
_DIRECTIONS = ((1, 0), (0, 1), (1, 1), (1, -1))
_REFINEMENT_ROUNDS = 2


def assign_regions(vertices: DataFrame, edges: DataFrame, n_regions: int) -> DataFrame:
    """Assign each vertex of a stored network to a region and return ``id, region_id``.

    Bisection is greedy, so north-south strips are evaluated as a second initial partitioning, and the one
    with the smaller edge cut is refined. Both cut sizes are logged. The result is never worse than the strips.
    """
    points = vertices.selectExpr(
        "id", "(id, bigint(geom.lon) AS lon, bigint(geom.lat) AS lat) AS point"
    )
    for endpoint in ("source", "target"):
        edges = edges.join(points.toDF(endpoint, f"{endpoint}_point"), endpoint)
    symmetric_edges = edges.filter("source != target").selectExpr(
        "stack(2, source_point, target_point, target_point, source_point) AS (here, there)"
    )
    adjacency, n_vertices = materialize_and_count(
        symmetric_edges.union(points.select("point", "point")), "here.id = there.id"
    )
    capacity = -(-n_vertices * (100 + _IMBALANCE_PERCENT) // (100 * n_regions))
    neighbours = adjacency.filter("here.id != there.id").selectExpr(
        "here.id", "there.id AS neighbour"
    )

    def evaluate_partitioning(regions: DataFrame) -> tuple[int, DataFrame]:
        regions = materialize(regions)
        return (
            _with_regions(neighbours, regions).filter("region_id < other").count(),
            regions,
        )

    candidates = run_concurrently(
        vertices.sparkSession,
        lambda: evaluate_partitioning(
            _partition_by_bisection(adjacency, n_vertices, n_regions, capacity)
        ),
        lambda: evaluate_partitioning(
            _partition_by_strips(points, n_vertices, n_regions)
        ),
    )
    _log.info(
        "halving cuts %d edges and strips cut %d",
        *(cut_size for cut_size, _ in candidates),
    )
    return _refine_boundaries(
        min(candidates, key=lambda candidate: candidate[0])[1], neighbours, capacity
    )


def _partition_by_bisection(
    adjacency: DataFrame, n_vertices: int, n_regions: int, capacity: int
) -> DataFrame:
    """Partition by recursive bisection, keying each intermediate partition by its range of final region ids."""
    cuts: dict[range, Row] = {}

    def split_range(region_ids: range) -> tuple[range, range]:
        return region_ids[: len(region_ids) // 2], region_ids[len(region_ids) // 2 :]

    def region_id_expr(point: str, region_ids: range = range(n_regions)) -> str:
        if not (cut := cuts.get(region_ids)):
            return str(region_ids[0])
        cut_key = f"named_struct('along', {cut.along}L, 'across', {cut.across}L, 'id', {cut.id}L)"
        is_before_cut = (
            f"{_projection_key_expr(point, cut.east, cut.north)} <= {cut_key}"
        )
        return f"IF({is_before_cut}, {', '.join(region_id_expr(point, half) for half in split_range(region_ids))})"

    sizes = {range(n_regions): n_vertices}
    while sizes := {
        region_ids: size
        for region_ids, size in sizes.items()
        if size and len(region_ids) > 1
    }:
        internal_edges = adjacency.selectExpr(
            "*", f"{region_id_expr('here')} AS region_id"
        ).filter(f"region_id = {region_id_expr('there')}")
        best_cuts = _find_best_cuts(
            internal_edges,
            {
                region_ids[0]: _split_size_bounds(size, len(region_ids), capacity)
                for region_ids, size in sizes.items()
            },
        )
        cuts |= {region_ids: best_cuts[region_ids[0]] for region_ids in sizes}
        sizes = {
            half: half_size
            for region_ids, size in sizes.items()
            for half, half_size in zip(
                split_range(region_ids),
                (cuts[region_ids].rank, size - cuts[region_ids].rank),
            )
        }
    return adjacency.filter("here.id = there.id").selectExpr(
        "here.id", f"{region_id_expr('here')} AS region_id"
    )


def _split_size_bounds(
    size: int, n_regions: int, capacity: int
) -> tuple[int, float, int]:
    """Return the minimum, balanced and maximum vertex counts before a cut, reserving slack for later levels."""
    n_left_regions = n_regions // 2
    n_levels = math.ceil(math.log2(n_regions))
    balanced_size = size * n_left_regions / n_regions
    min_size = size - (n_regions - n_left_regions) * capacity
    max_size = n_left_regions * capacity
    low, high = (
        balanced_size + (bound - balanced_size) / n_levels
        for bound in (min_size, max_size)
    )
    return max(math.floor(low), min_size), balanced_size, min(math.ceil(high), max_size)


def _find_best_cuts(
    adjacency: DataFrame, size_bounds: Mapping[int, tuple[int, float, int]]
) -> dict[int, Row]:
    """Return each region's smallest cut: its direction and the ``rank`` and sort key of the last vertex before it."""
    directions = ", ".join(
        f"({east} AS east, {north} AS north)" for east, north in _DIRECTIONS
    )
    vertex_key, neighbour_key = (
        _projection_key_expr(point, "east", "north") for point in ("here", "there")
    )
    group_cols = ["region_id", "east", "north"]
    order = ["along", "across", "id"]
    cut_deltas = (
        adjacency.selectExpr("*", f"inline(array({directions}))")
        .selectExpr(
            *group_cols,
            f"{vertex_key} AS place",
            f"int({neighbour_key} > {vertex_key}) - int({neighbour_key} < {vertex_key}) AS change",
        )
        .groupBy(*group_cols, *(F.col("place")[name].alias(name) for name in order))
        .agg(F.sum("change").alias("change"))
    )
    imbalance_cases = " ".join(
        f"WHEN region_id = {region_id} AND rank BETWEEN {low} AND {high} THEN abs(rank - {balanced_size}D)"
        for region_id, (low, balanced_size, high) in size_bounds.items()
    )
    with scratch_scope():
        best_cuts = (
            _range_partitioned_running_totals(
                cut_deltas, {"rank": "1L", "n_cut": "change"}, group_cols, order
            )
            .selectExpr("*", f"CASE {imbalance_cases} END AS imbalance")
            .filter("imbalance IS NOT NULL")
            .groupBy("region_id")
            .agg(F.min(F.struct("n_cut", "imbalance", "east", "north", "rank", *order)))
        )
        return dict(best_cuts.collect())


def _projection_key_expr(point: str, east: int | str, north: int | str) -> str:
    along, across = (
        f"({x}) * {point}.lon + ({y}) * {point}.lat"
        for x, y in ((east, north), (f"-({north})", east))
    )
    return f"named_struct('along', {along}, 'across', {across}, 'id', {point}.id)"


def _partition_by_strips(
    points: DataFrame, n_vertices: int, n_regions: int
) -> DataFrame:
    ranked = _range_partitioned_running_totals(
        points.select("point.*"), {"rank": "1L"}, [], ["lon", "id"]
    )
    return ranked.selectExpr(
        "id", f"int((rank - 1) * {n_regions} div {n_vertices}) AS region_id"
    )


def _range_partitioned_running_totals(
    df: DataFrame,
    totals: Mapping[str, str],
    group_cols: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    return with_running_totals(partitioned, totals, "_range", order, group_cols)


def _with_regions(neighbours: DataFrame, regions: DataFrame) -> DataFrame:
    return neighbours.join(regions.toDF("neighbour", "other"), "neighbour").join(
        regions, "id"
    )


def _refine_boundaries(
    regions: DataFrame, neighbours: DataFrame, capacity: int
) -> DataFrame:
    """Greedily move boundary vertices to reduce the edge cut.

    Adjacent vertices never move in the same round, so each move's computed gain is exact.
    """
    for _ in range(_REFINEMENT_ROUNDS):
        candidate_moves, n_candidates = materialize_and_count(
            _with_regions(neighbours, regions)
            .groupBy("id", "region_id", "other")
            .count()
            .groupBy("id")
            .agg(
                F.expr("max((count, other)) AS best"),
                F.expr("sum(IF(other = region_id, count, 0)) AS n_own"),
            )
            .selectExpr(
                "id", "best.other AS goal", "(best.count - n_own AS gain, id) AS claim"
            )
            .filter("claim.gain > 0")
        )
        if not n_candidates:
            break
        conflicts = neighbours.join(candidate_moves, "id").join(
            candidate_moves.toDF("neighbour", "rival_goal", "rival"), "neighbour"
        )
        remaining_capacity = regions.groupBy(F.col("region_id").alias("goal")).agg(
            F.expr(f"{capacity} - count(*) AS room")
        )
        accepted_moves = (
            candidate_moves.join(conflicts.filter("rival > claim"), "id", "left_anti")
            .selectExpr(
                "*", "row_number() OVER (PARTITION BY goal ORDER BY claim DESC) AS turn"
            )
            .join(F.broadcast(remaining_capacity), "goal")
            .filter("turn <= room")
        )
        updated_regions = regions.join(accepted_moves, "id", "left").selectExpr(
            "id", "coalesce(goal, region_id) AS region_id"
        )
        previous_regions = regions
        regions = materialize(updated_regions)
        release(previous_regions, candidate_moves)
    return regions
