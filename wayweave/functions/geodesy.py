"""Geodesic lengths in metres on the WGS84 ellipsoid, as built-in Spark expressions.

Short segments, by far the most common case, use the radii of curvature at their midpoint latitude.
Longer ones use the inverse method of T. Vincenty (1975). The two agree to about one part in a billion.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayweave.functions.geometry import UNITS_PER_DEGREE

# WGS84 ellipsoid parameters.
EQUATORIAL_RADIUS_M = 6378137.0
FLATTENING = 1 / 298.257223563

_POLAR_RADIUS_M = EQUATORIAL_RADIUS_M * (1 - FLATTENING)
_ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
_SHORT_SEGMENT_RADIANS = math.radians(0.01)
_ITERATIONS = 6


def geodesic_length(
    line: str = "geom", units_per_degree: int = UNITS_PER_DEGREE
) -> Column:
    """Return the length of a line in metres, or null if it has fewer than two points."""
    radians_per_unit = f"{math.radians(1) / units_per_degree!r}D"
    segments = f"""transform(sequence(1, size({line}) - 1), i -> named_struct(
        'lat', {line}[i - 1].lat * {radians_per_unit},
        'north', (double({line}[i].lat) - {line}[i - 1].lat) * {radians_per_unit},
        'east', (double({line}[i].lon) - {line}[i - 1].lon) * {radians_per_unit}))"""
    is_short = (
        f"greatest(abs(span.north), abs(span.east)) <= {_SHORT_SEGMENT_RADIANS!r}D"
    )
    length_m = f"IF({is_short}, {_short_distance_sql()}, {_long_distance_sql()})"
    return F.expr(
        f"CASE WHEN size({line}) > 1 THEN aggregate({segments}, 0D, (total, span) -> total + {length_m}) END"
    )


def _short_distance_sql() -> str:
    mid_lat = "(span.lat + span.north / 2)"
    w = f"(1 - {_ECCENTRICITY_SQUARED!r}D * pow(sin({mid_lat}), 2))"
    north = f"span.north * {1 - _ECCENTRICITY_SQUARED!r}D / {w}"
    return f"{EQUATORIAL_RADIUS_M}D * sqrt((pow({north}, 2) + pow(span.east * cos({mid_lat}), 2)) / {w})"


def _long_distance_sql() -> str:
    f = f"{FLATTENING!r}D"
    u1, u2 = (
        f"atan((1 - {f}) * tan({lat}))" for lat in ("span.lat", "span.lat + span.north")
    )
    reduced_lat_terms = f"named_struct('s1', sin({u1}), 'c1', cos({u1}), 's2', sin({u2}), 'c2', cos({u2}))"
    arc = """named_struct(
        's', hypot(u.c2 * sin(guess.lon), u.c1 * u.s2 - u.s1 * u.c2 * cos(guess.lon)),
        'c', u.s1 * u.s2 + u.c1 * u.c2 * cos(guess.lon))"""
    sin_azimuth = "IF(arc.s = 0, 0D, u.c1 * u.c2 * sin(guess.lon) / arc.s)"
    cos2_azimuth = "(1 - sin_az * sin_az)"
    cos_2sigma_m = (
        f"IF({cos2_azimuth} < 1e-15, 0D, arc.c - 2 * u.s1 * u.s2 / {cos2_azimuth})"
    )
    c = f"({f} / 16 * {cos2_azimuth} * (4 + {f} * (4 - 3 * {cos2_azimuth})))"
    next_estimate = f"""named_struct(
        'lon', span.east + (1 - {c}) * {f} * sin_az
            * (atan2(arc.s, arc.c) + {c} * arc.s * (mid + {c} * arc.c * (2 * mid * mid - 1))),
        'arc', atan2(arc.s, arc.c),
        'mid', mid,
        'k', {cos2_azimuth} * {(EQUATORIAL_RADIUS_M / _POLAR_RADIUS_M) ** 2 - 1!r}D)"""
    step = _let(
        "arc",
        arc,
        _let("sin_az", sin_azimuth, _let("mid", cos_2sigma_m, next_estimate)),
    )
    a = "(1 + g.k / 16384 * (4096 + g.k * (-768 + g.k * (320 - 175 * g.k))))"
    b = "(g.k / 1024 * (256 + g.k * (-128 + g.k * (74 - 47 * g.k))))"
    delta_sigma = f"""{b} * sin(g.arc) * (g.mid + {b} / 4 * (cos(g.arc) * (2 * g.mid * g.mid - 1)
        - {b} / 6 * g.mid * (4 * pow(sin(g.arc), 2) - 3) * (4 * g.mid * g.mid - 3)))"""
    distance = f"""aggregate(
        sequence(1, {_ITERATIONS}),
        named_struct('lon', span.east, 'arc', 0D, 'mid', 0D, 'k', 0D),
        (guess, iteration) -> {step},
        g -> {_POLAR_RADIUS_M!r}D * {a} * (g.arc - {delta_sigma}))"""
    return _let("u", reduced_lat_terms, distance)


def _let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name``; Spark does no subexpression elimination inside lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"
