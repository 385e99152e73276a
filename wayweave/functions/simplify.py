"""Polyline simplification."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wayweave.functions.ragged import spans


def simplify_line(line: str, tolerance: int) -> Column:
    """Simplify a line to a subsequence of its points that keeps both endpoints and deviates by at most ``tolerance``.

    Every dropped point is within the tolerance of the segment between its retained neighbours, and no
    further point can be dropped without violating that constraint.
    """

    def simplify(lines: pa.Array) -> pa.Array:
        points = lines.flatten()
        line_ids, _ = spans(0, lines.value_lengths().fill_null(0).to_numpy())
        retained = _simplify_points(
            np.array([axis.to_numpy() for axis in points.flatten()], dtype=np.int64),
            line_ids,
            tolerance,
        )
        offsets = pa.array(
            np.searchsorted(line_ids[retained], np.arange(len(lines) + 1)), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, points.take(retained), mask=lines.is_null()
        )

    return F.arrow_udf(simplify, "array<struct<lon: int, lat: int>>")(line)


def _simplify_points(
    points: np.ndarray, line_ids: np.ndarray, tolerance: int
) -> np.ndarray:
    """Drop points from all lines until none is removable, and return the indices of the retained points.

    Adjacent points are never dropped in the same pass, so each pass halves a long run of removable points.
    """
    retained = np.arange(len(line_ids))
    needs_check = np.ones(len(line_ids), dtype=bool)
    while True:
        candidates = 1 + np.flatnonzero(
            (line_ids[retained[:-2]] == line_ids[retained[2:]])
            & needs_check[retained[1:-1]]
        )
        if not len(candidates):
            return retained
        prev_idx = retained[candidates - 1]
        next_idx = retained[candidates + 1]
        candidate_ids, interior_idx = spans(prev_idx + 1, next_idx - prev_idx - 1)
        exceeds_tolerance = ~_is_within_tolerance(
            points[:, interior_idx],
            points[:, prev_idx[candidate_ids]],
            points[:, next_idx[candidate_ids]],
            tolerance,
        )
        removable = candidates[np.bincount(candidate_ids, exceeds_tolerance) == 0]
        run_start = np.maximum.accumulate(
            np.where(np.diff(removable, prepend=-1) > 1, removable, 0)
        )
        dropped = removable[(removable - run_start) % 2 == 0]
        # Recheck a point only when one of its neighbours changes.
        needs_check[retained[candidates]] = False
        needs_check[retained[dropped - 1]] = needs_check[retained[dropped + 1]] = True
        retained = np.delete(retained, dropped)


def _is_within_tolerance(
    point: np.ndarray, a: np.ndarray, b: np.ndarray, tolerance: int
) -> np.ndarray:
    from_a, from_b, direction = (
        (p - q).astype(float) for p, q in ((point, a), (point, b), (b, a))
    )
    cross = (point - a)[0] * (b - a)[1] - (point - a)[1] * (b - a)[0]
    cross_sq = cross.astype(float) ** 2
    threshold = tolerance**2 * (direction**2).sum(axis=0)
    # Resolve borderline cases with arbitrary-precision integers.
    is_near_line = cross_sq <= threshold
    is_borderline = (threshold > 0) & np.isclose(cross_sq, threshold, rtol=1e-12)
    exact_threshold = tolerance**2 * (
        (b - a)[:, is_borderline].astype(object) ** 2
    ).sum(axis=0)
    is_near_line[is_borderline] = (
        cross[is_borderline].astype(object) ** 2 <= exact_threshold
    )
    projects_onto_segment = ((from_a * direction).sum(axis=0) > 0) & (
        (from_b * direction).sum(axis=0) < 0
    )
    return (
        np.minimum((from_a**2).sum(axis=0), (from_b**2).sum(axis=0)) <= tolerance**2
    ) | projects_onto_segment & is_near_line
