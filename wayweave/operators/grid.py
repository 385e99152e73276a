"""Spatial joins implemented as equi-joins on grid cells.

A segment is indexed only by the cells it passes through, so its row count in the join grows with its
length rather than with the area of its bounding box. Dense cells are subdivided into much finer
ones, which spreads skewed keys over many tasks and limits the number of candidate pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayweave.functions.geometry import (
    Point,
    Segment,
    distance_sort_key,
    segments_cross,
    segments_meet,
    within_distance,
)
from wayweave.operators.lines import SEGMENT
from wayweave.scratch import materialize
from wayweave.session import CROWDED_ROWS

# The columns that hold the point in :func:`points_near_segments`.
POINT = Point("lon", "lat")

_ENDPOINT_COLUMNS = [*SEGMENT.a, *SEGMENT.b]
_OTHER_SEGMENT = Segment(Point("other_ax", "other_ay"), Point("other_bx", "other_by"))

# A grid cell is 2 ** bits coordinate units wide: about 90 m, or 1.4 m in dense areas.
_COARSE_BITS = 13
_FINE_BITS = 7
_GRID_CELL_KEY = ["_bits", "_column", "_row"]


def points_near_segments(
    points: DataFrame,
    segments: DataFrame,
    max_distance: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return one row per pair of a point (``lon, lat``) and a segment at most ``max_distance`` apart.

    The ``within`` columns are additional join keys.
    """
    coarse_bits, fine_bits = (
        max(bits, max_distance.bit_length()) for bits in (_COARSE_BITS, _FINE_BITS)
    )
    points = _assign_grid_cells(points.withColumn("_bits", F.lit(coarse_bits)))
    segments = _cover_with_cells(
        segments.withColumn("_bits", F.lit(coarse_bits)), max_distance
    )
    dense_cells = _find_dense_cells(points, within) if fine_bits < coarse_bits else None
    if dense_cells is not None:
        points = _assign_grid_cells(
            _refine_dense_cells(points, dense_cells, fine_bits)
        ).drop("_parent")
        segments = _cover_with_cells(
            _refine_dense_cells(segments, dense_cells, fine_bits), max_distance
        )
    candidate_pairs = segments.join(points, [*within, *_GRID_CELL_KEY])
    return candidate_pairs.filter(within_distance(POINT, SEGMENT, max_distance)).drop(
        *_GRID_CELL_KEY
    )


def find_nearest_ways(points: DataFrame, segments: DataFrame, limit: int) -> DataFrame:
    """Return ``id, osm_id, distance`` for each point's nearest way, omitting points with none within ``limit``.

    Ties are broken by the lowest ``osm_id``. If any grid cell is dense, the search radius grows in steps
    to avoid comparing a point in a dense area with every segment there.
    """
    has_dense_cells = (
        _find_dense_cells(_cover_with_coarse_cells(segments), ()) is not None
    )
    sort_key = F.struct(distance_sort_key(POINT, SEGMENT).alias("rank"), "osm_id")
    matches = []
    for radius in (
        (limit // 64, limit // 16, limit // 4, limit) if has_dense_cells else (limit,)
    ):
        nearest = (
            points_near_segments(points, segments, radius)
            .groupBy("id")
            .agg(F.min(sort_key).alias("best"))
        )
        matches.append(materialize(nearest))
        points = points.join(matches[-1], "id", "left_anti")
    distance_expr = "sqrt(best.rank.whole + best.rank.fraction) AS distance"
    return reduce(DataFrame.union, matches).selectExpr(
        "id", "best.osm_id", distance_expr
    )


def find_intersecting_pairs(segments: DataFrame, others: DataFrame) -> DataFrame:
    """Return one row per pair from ``segments`` and ``others`` that cross, touch or overlap.

    Columns of ``others`` are prefixed with ``other_``; neither side may have map columns.
    """
    dense_cells = _find_dense_cells(_cover_with_coarse_cells(others), ())
    if dense_cells is None:
        return _join_and_filter_pairs(
            _cover_with_coarse_cells(segments),
            _cover_with_coarse_cells(others),
            segments_meet,
        )
    geoms, other_geoms = (
        _cover_with_fine_cells(_distinct_geometries(df), dense_cells)
        for df in (segments, others)
    )
    return _join_segment_attributes(
        _join_and_filter_pairs(geoms, other_geoms, segments_meet), segments, others
    )


def find_crossing_pairs(segments: DataFrame) -> DataFrame:
    """Like :func:`find_intersecting_pairs`, but a self-join for segments that cross away from their endpoints.

    Each pair is returned in both orders.
    """
    indexed = _cover_with_coarse_cells(segments)
    dense_cells = _find_dense_cells(indexed, ())
    if dense_cells is None:
        return _join_and_filter_pairs(indexed, indexed, segments_cross)

    # Segments that share a hub endpoint cannot cross, so compare each only with the other groups in its cell.
    geoms = materialize(
        _cover_with_fine_cells(
            _with_hub_endpoints(_distinct_geometries(segments)), dense_cells
        )
    )
    candidates = (
        geoms.withColumnRenamed("_fan", "_own_fan")
        .join(geoms.select(*_GRID_CELL_KEY, "_fan").distinct(), _GRID_CELL_KEY)
        .filter("_fan != _own_fan OR _fan.size = 0")
        .drop("_own_fan")
    )
    return _join_segment_attributes(
        _join_and_filter_pairs(candidates, geoms, segments_cross, ["_fan"]),
        segments,
        segments,
    )


def _join_and_filter_pairs(
    segments: DataFrame,
    others: DataFrame,
    predicate: Callable[[Segment, Segment], Column],
    within: Sequence[str] = (),
) -> DataFrame:
    join_keys = [*_GRID_CELL_KEY, *within]
    others = others.withColumnsRenamed(
        {name: f"other_{name}" for name in others.columns if name not in join_keys}
    )
    return (
        segments.join(others, join_keys)
        .filter(predicate(SEGMENT, _OTHER_SEGMENT))
        .drop(*join_keys)
        .distinct()
    )


def _distinct_geometries(segments: DataFrame) -> DataFrame:
    """Deduplicate segments by their endpoints, since no grid resolution can separate identical geometries."""
    return segments.select(*_ENDPOINT_COLUMNS).distinct()


def _join_segment_attributes(
    geom_pairs: DataFrame, segments: DataFrame, others: DataFrame
) -> DataFrame:
    others = others.toDF(*(f"other_{name}" for name in others.columns))
    return geom_pairs.join(segments, _ENDPOINT_COLUMNS).join(
        others, [f"other_{name}" for name in _ENDPOINT_COLUMNS]
    )


def _with_hub_endpoints(geoms: DataFrame) -> DataFrame:
    """Add ``_fan``: the segment's hub (high-degree endpoint), with a ``size`` of 0 if it has none."""
    hubs = materialize(
        geoms.selectExpr("stack(2, ax, ay, bx, by) AS (x, y)")
        .groupBy("x", "y")
        .agg(F.expr("struct(count(*) AS size, x, y) AS fan"))
        .filter(f"fan.size >= {CROWDED_ROWS.read(geoms.sparkSession)}")
    )
    return (
        geoms.join(hubs.toDF(*SEGMENT.a, "at_a"), list(SEGMENT.a), "left")
        .join(hubs.toDF(*SEGMENT.b, "at_b"), list(SEGMENT.b), "left")
        .selectExpr(
            *_ENDPOINT_COLUMNS,
            "greatest(at_a, at_b, struct(0L AS size, 0L AS x, 0L AS y)) AS _fan",
        )
    )


def _cover_with_coarse_cells(segments: DataFrame) -> DataFrame:
    return _cover_with_cells(segments.withColumn("_bits", F.lit(_COARSE_BITS)), 0)


def _cover_with_fine_cells(segments: DataFrame, dense_cells: DataFrame) -> DataFrame:
    return _cover_with_cells(
        _refine_dense_cells(
            _cover_with_coarse_cells(segments), dense_cells, _FINE_BITS
        ),
        0,
    )


def _assign_grid_cells(points: DataFrame) -> DataFrame:
    return points.withColumns(
        {
            "_column": F.expr("shiftright(bigint(lon), _bits)"),
            "_row": F.expr("shiftright(bigint(lat), _bits)"),
        }
    )


def _cover_with_cells(segments: DataFrame, margin: int) -> DataFrame:
    """Explode each segment into one row per grid cell within ``margin``, clipped to its ``_parent`` cell if any."""
    columns = [name for name in segments.columns if name != "_parent"]

    def explode_cell_range(low: str, high: str, axis: str) -> str:
        if "_parent" in segments.columns:
            low = f"greatest({low}, _parent.{axis})"
            high = f"least({high}, _parent.{axis} + _parent.width - 1)"
        return f"explode(IF({low} <= {high}, sequence(shiftright({low}, _bits), shiftright({high}, _bits)), NULL))"

    def interpolate_y(x: str, y_if_vertical: str) -> str:
        return f"IF(ax = bx, {y_if_vertical}, ay + bigint(({x} - ax) * ((by - ay) / (bx - ax))))"

    west = f"greatest(least(ax, bx), shiftleft(_column, _bits) - {margin})"
    east = f"least(greatest(ax, bx), shiftleft(_column + 1, _bits) + {margin})"
    grid_columns = explode_cell_range(
        f"least(ax, bx) - {margin}", f"greatest(ax, bx) + {margin}", "x"
    )
    # Interpolated y values are truncated to integers, so widen the margin by two units.
    grid_rows = explode_cell_range(
        f"least(_y1, _y2) - {margin + 2}", f"greatest(_y1, _y2) + {margin + 2}", "y"
    )
    return (
        segments.selectExpr("*", f"{grid_columns} AS _column")
        .selectExpr(
            "*",
            f"{interpolate_y(west, 'ay')} AS _y1",
            f"{interpolate_y(east, 'by')} AS _y2",
        )
        .selectExpr(*columns, "_column", f"{grid_rows} AS _row")
    )


def _find_dense_cells(indexed: DataFrame, within: Sequence[str]) -> DataFrame | None:
    dense_cells = (
        indexed.groupBy(*within, *_GRID_CELL_KEY)
        .agg(F.expr("count(*) AS _crowd"))
        .filter(f"_crowd >= {CROWDED_ROWS.read(indexed.sparkSession)}")
    )
    return None if dense_cells.isEmpty() else materialize(dense_cells)


def _refine_dense_cells(
    indexed: DataFrame, dense_cells: DataFrame, fine_bits: int
) -> DataFrame:
    """Store each row's grid cell as ``_parent``, and switch to the finer resolution if that cell is dense."""
    parent_expr = """named_struct(
        'x', shiftleft(_column, _bits), 'y', shiftleft(_row, _bits), 'width', shiftleft(1L, _bits))"""
    return (
        indexed.join(dense_cells, dense_cells.drop("_crowd").columns, "left")
        .withColumn("_parent", F.expr(parent_expr))
        .withColumn("_bits", F.expr(f"IF(_crowd IS NULL, _bits, {fine_bits})"))
        .drop("_crowd", "_column", "_row")
    )
