"""Exact planar geometry on integer points, and geodesic lengths by numerical integration."""

import math
from fractions import Fraction
from itertools import pairwise

A, FLATTENING = 6378137.0, 1 / 298.257223563
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)


def squared_distance(p, q):
    return (p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2


def turn(a, b, p):
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def squared_distance_to_segment(p, a, b):
    dot_product = (p[0] - a[0]) * (b[0] - a[0]) + (p[1] - a[1]) * (b[1] - a[1])
    if 0 < dot_product < squared_distance(a, b):
        return Fraction(turn(a, b, p) ** 2, squared_distance(a, b))
    return min(squared_distance(p, a), squared_distance(p, b))


def cross(s, t):
    return turn(*s, t[0]) * turn(*s, t[1]) < 0 and turn(*t, s[0]) * turn(*t, s[1]) < 0


def meet(s, t):
    return cross(s, t) or any(
        squared_distance_to_segment(p, *other) == 0
        for segment, other in ((s, t), (t, s))
        for p in segment
    )


def planar_length(line):
    return sum(math.dist(a, b) for a, b in pairwise(line)) / 1e7


def metres(line, units=1e7):
    return sum(
        geodesic_distance(*(math.radians(value / units) for value in (*a, *b)))
        for a, b in pairwise(line)
    )


def geodesic_distance(lon1, lat1, lon2, lat2):
    """Return the distance in metres by Bessel's method, integrating along the auxiliary sphere's great circle."""
    if (lon1, lat1) == (lon2, lat2):
        return 0.0
    u1, u2 = (math.atan((1 - FLATTENING) * math.tan(lat)) for lat in (lat1, lat2))
    delta_lon = omega = math.remainder(lon2 - lon1, math.tau)
    n_intervals = 2 if abs(delta_lon) + abs(u2 - u1) < 1e-3 else 64
    for _ in range(8):
        east = math.cos(u2) * math.sin(omega)
        north = (
            math.sin(u2 - u1)
            + 2 * math.sin(u1) * math.cos(u2) * math.sin(omega / 2) ** 2
        )
        cos_arc = math.sin(u1) * math.sin(u2) + math.cos(u1) * math.cos(u2) * math.cos(
            omega
        )
        arc = math.atan2(math.hypot(east, north), cos_arc)
        azimuth = math.atan2(east, north)
        length = lon_correction = 0.0
        for step in range(n_intervals + 1):
            sigma = arc * step / n_intervals
            sin_u = math.sin(u1) * math.cos(sigma) + math.cos(u1) * math.cos(
                azimuth
            ) * math.sin(sigma)
            w = math.sqrt(1 - ECCENTRICITY_SQUARED * (1 - sin_u**2))
            weight = (
                (1 if step in (0, n_intervals) else 2 + 2 * (step % 2))
                * arc
                / n_intervals
                / 3
            )
            length = length + weight * A * w
            lon_correction = lon_correction + weight * ECCENTRICITY_SQUARED / (1 + w)
        omega = delta_lon + math.cos(u1) * math.sin(azimuth) * lon_correction
    return length


def covering_grid_cells(a, b, margin=0):
    """Return the coarse grid cells covering a segment's bounding box. Used only to prune impossible matches."""
    columns, rows = (
        range((min(p, q) - margin) >> 15, ((max(p, q) + margin) >> 15) + 1)
        for p, q in zip(a, b)
    )
    return [(column, row) for column in columns for row in rows]


class PointIndex:
    def __init__(self, points):
        self.by_square = {}
        for key, point in points.items():
            self.by_square.setdefault(covering_grid_cells(point, point)[0], []).append(
                (key, point)
            )

    def near(self, line, limit):
        """Return the squared distance to the line for each point within ``limit`` of it."""
        matches = {}
        for a, b in pairwise(line):
            for cell in covering_grid_cells(a, b, limit):
                for key, point in self.by_square.get(cell, ()):
                    if (
                        distance := squared_distance_to_segment(point, a, b)
                    ) <= limit**2:
                        matches[key] = min(distance, matches.get(key, distance))
        return matches


def find_segment_pairs(lines, other_lines, predicate):
    """Return ``(key, index, other_key, other_index)`` for segment pairs from two line sets matching ``predicate``."""
    segments_by_cell = {}
    for key, line in other_lines.items():
        for index, segment in enumerate(pairwise(line)):
            for cell in covering_grid_cells(*segment):
                segments_by_cell.setdefault(cell, []).append((key, index, segment))
    return {
        (key, index, other_key, other_index)
        for key, line in lines.items()
        for index, segment in enumerate(pairwise(line))
        for cell in covering_grid_cells(*segment)
        for other_key, other_index, other in segments_by_cell.get(cell, ())
        if key != other_key and predicate(segment, other)
    }


def is_minimal_simplification(line, simplified, tolerance):
    """Return whether ``simplified`` is a subsequence of ``line`` within ``tolerance``, with no redundant points."""

    def is_within_tolerance(start, end):
        return all(
            squared_distance_to_segment(point, line[start], line[end]) <= tolerance**2
            for point in line[start:end]
        )

    alignments = {(None, 0)} if simplified[0] == line[0] else set()
    for point in simplified[1:]:
        alignments = {
            (last, index)
            for previous, last in alignments
            for index in range(last + 1, len(line))
            if line[index] == point
            and is_within_tolerance(last, index)
            and (previous is None or not is_within_tolerance(previous, index))
        }
    return any(last == len(line) - 1 for _, last in alignments)
