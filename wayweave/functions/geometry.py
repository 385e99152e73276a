"""Planar geometry as built-in Spark expressions.

Coordinates are integers in units of 1e-7 degrees, so intersection and distance tests are exact. A point is
``struct<lon, lat>`` and a line is an array of points. Functions take column names or SQL expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS_PER_DEGREE = 10_000_000


class Point(NamedTuple):
    """SQL expressions for a point's coordinates."""

    x: str
    y: str


class Segment(NamedTuple):
    """The endpoints of a straight segment of non-zero length, with bigint coordinates."""

    a: Point
    b: Point


def planar_length(line: str = "geom") -> Column:
    """Return the length of a line in degrees, or null if it has fewer than two points."""
    length_sq = squared_distance_sql(
        Point(f"{line}[i].lon", f"{line}[i].lat"),
        Point(f"{line}[i - 1].lon", f"{line}[i - 1].lat"),
    )
    total = f"aggregate(sequence(1, size({line}) - 1), 0D, (total, i) -> total + sqrt({length_sq}))"
    return F.expr(f"CASE WHEN size({line}) > 1 THEN {total} / {UNITS_PER_DEGREE} END")


def to_degrees(coordinate: str) -> Column:
    """Convert coordinate units to degrees, rounded to the nearest double."""
    return F.expr(f"{coordinate} / {UNITS_PER_DEGREE}D")


def format_line(line: str = "geom") -> Column:
    """Format a line as comma-separated ``lon lat`` pairs in coordinate units."""
    return F.expr(f"array_join(transform({line}, p -> concat(p.lon, ' ', p.lat)), ',')")


def line_bounds(line: str = "geom") -> dict[str, Column]:
    """Return a line's bounding box as the columns ``min_lon, min_lat, max_lon, max_lat``."""
    return {
        f"{bound}_{axis}": F.expr(f"array_{bound}({line}.{axis})")
        for bound in ("min", "max")
        for axis in ("lon", "lat")
    }


def z_order(lon: str, lat: str) -> Column:
    """Return the Z-order (Morton) code on a grid of roughly 90 m cells, so nearby points sort together."""
    # Reading a number's binary digits in base 4 moves them to the even bit positions.
    spread_bits = (
        "bigint(conv(bin(shiftright(bigint({}) + 2147483648, 13)), 4, 10))".format
    )
    return F.expr(f"{spread_bits(lon)} + 2 * {spread_bits(lat)}")


def decode_z_order(z_code: str) -> Point:
    """Build SQL that decodes a :func:`z_order` code into its grid column and row."""
    x, y = (
        " | ".join(f"(({z_code} >> {bit + axis}) & {1 << bit})" for bit in range(19))
        for axis in (0, 1)
    )
    return Point(f"({x})", f"({y})")


def squared_distance_sql(p: Point, q: Point) -> str:
    """Build SQL for the squared distance between two points, as a double that is exact up to nine degrees."""
    return f"(pow(double({p.x}) - {q.x}, 2) + pow(double({p.y}) - {q.y}, 2))"


def distance_to_segment(p: Point, s: Segment) -> Column:
    """Return the point-to-segment distance in coordinate units; exactly 0 for a point on the segment."""
    perpendicular_sq = (
        f"pow({_cross_product_sql(s, p)}, 2) / {squared_distance_sql(*s)}"
    )
    return F.expr(
        f"sqrt({_closest_point_case_sql(p, s, squared_distance_sql(p, s.a), squared_distance_sql(p, s.b), perpendicular_sq)})"
    )


def distance_sort_key(p: Point, s: Segment) -> Column:
    """Return a sort key for short point-to-segment distances that preserves exact ties.

    The key is the squared distance split into integer and fractional parts, both computed from exact integers.
    """
    at_a, at_b = (
        f"struct(bigint({squared_distance_sql(p, endpoint)}) AS whole, 0D AS fraction)"
        for endpoint in s
    )
    cross_sq, length_sq = _exact_squared_distance_sql(p, s)
    at_interior = f"struct({cross_sq} div {length_sq} AS whole, double({cross_sq} % {length_sq}) / double({length_sq}) AS fraction)"
    return F.expr(_closest_point_case_sql(p, s, at_a, at_b, at_interior))


def within_distance(p: Point, s: Segment, limit: int) -> Column:
    """Return whether the point is at most ``limit`` from the segment. Borderline cases use exact arithmetic."""
    at_a, at_b = (
        f"{squared_distance_sql(p, endpoint)} <= {limit**2}" for endpoint in s
    )
    cross_sq, length_sq = _exact_squared_distance_sql(p, s)
    abs_cross = f"abs({_cross_product_sql(s, p)})"
    dx = f"abs(double({s.b.x}) - {s.a.x})"
    dy = f"abs(double({s.b.y}) - {s.a.y})"
    # The segment length is bounded below by max(dx, dy) and above by dx + dy.
    at_interior = (
        f"{abs_cross} <= {limit} * ({dx} + {dy}) "
        f"AND ({abs_cross} <= {limit} * greatest({dx}, {dy}) OR {cross_sq} <= {limit**2} * {length_sq})"
    )
    return F.expr(_closest_point_case_sql(p, s, at_a, at_b, at_interior))


def is_on_segment(p: Point, s: Segment) -> Column:
    """Return whether the point lies exactly on the segment, endpoints included."""
    return F.expr(
        f"{_cross_product_sql(s, p)} = 0 AND {_bounds_overlap_sql(s, Segment(p, p))}"
    )


def segments_cross(s: Segment, t: Segment) -> Column:
    """Return whether two segments intersect at exactly one point, interior to both."""
    return F.expr(f"{_straddle_test_sql(s, t)} < 0 AND {_straddle_test_sql(t, s)} < 0")


def segments_meet(s: Segment, t: Segment) -> Column:
    """Return whether two segments intersect (cross, touch or overlap)."""
    return F.expr(
        f"{_bounds_overlap_sql(s, t)} AND {_straddle_test_sql(s, t)} <= 0 AND {_straddle_test_sql(t, s)} <= 0"
    )


def line_intersects_box(line: str, min_corner: Point, max_corner: Point) -> Column:
    """Return whether a line intersects the box with the given corners, boundary included."""
    s = Segment(
        *(
            Point(f"bigint({line}[{i}].lon)", f"bigint({line}[{i}].lat)")
            for i in ("i - 1", "i")
        )
    )
    cross_products = ", ".join(
        _cross_product_sql(s, Point(x, y))
        for x in (min_corner.x, max_corner.x)
        for y in (min_corner.y, max_corner.y)
    )
    intersects = f"{_bounds_overlap_sql(s, Segment(min_corner, max_corner))} AND least({cross_products}) <= 0 AND greatest({cross_products}) >= 0"
    return F.expr(f"exists(sequence(1, size({line}) - 1), i -> {intersects})")


def _cross_product_sql(s: Segment, p: Point) -> str:
    """Build SQL for twice the signed area of the triangle. For points on the globe it fits in a bigint."""
    a, b = s
    return f"(({b.x} - {a.x}) * ({p.y} - {a.y}) - ({b.y} - {a.y}) * ({p.x} - {a.x}))"


def _straddle_test_sql(s: Segment, t: Segment) -> str:
    """Build SQL that is negative if the endpoints of ``t`` lie on opposite sides of ``s``, zero if one is collinear."""
    return (
        f"signum({_cross_product_sql(s, t.a)}) * signum({_cross_product_sql(s, t.b)})"
    )


def _bounds_overlap_sql(s: Segment, t: Segment) -> str:
    return " AND ".join(
        f"least({first.a[axis]}, {first.b[axis]}) <= greatest({second.a[axis]}, {second.b[axis]})"
        for axis in (0, 1)
        for first, second in ((s, t), (t, s))
    )


def _closest_point_case_sql(
    p: Point, s: Segment, at_a: str, at_b: str, at_interior: str
) -> str:
    def dot_product_sql(endpoint: Point) -> str:
        return f"({p.x} - {endpoint.x}) * double({s.b.x} - {s.a.x}) + ({p.y} - {endpoint.y}) * double({s.b.y} - {s.a.y})"

    return f"CASE WHEN {dot_product_sql(s.a)} <= 0 THEN {at_a} WHEN {dot_product_sql(s.b)} >= 0 THEN {at_b} ELSE {at_interior} END"


def _exact_squared_distance_sql(p: Point, s: Segment) -> tuple[str, str]:
    """Build SQL for the decimal numerator and denominator of the squared distance to the infinite line through ``s``."""

    def square(value: str, precision: int) -> str:
        return f"(CAST({value} AS decimal({precision})) * CAST({value} AS decimal({precision})))"

    return (
        square(_cross_product_sql(s, p), 19),
        f"({square(f'{s.b.x} - {s.a.x}', 10)} + {square(f'{s.b.y} - {s.a.y}', 10)})",
    )
