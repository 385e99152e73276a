import math
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import close, rows_of
from tests.model import plane
from wayweave.functions import geometry as G
from wayweave.functions import tags as T
from wayweave.functions.geodesy import geodesic_length
from wayweave.functions.simplify import simplify_line

LINE = "geom array<struct<lon: int, lat: int>>"


def evaluate_column(spark, schema, inputs, column):
    return [
        row[0]
        for row in spark.createDataFrame([(value,) for value in inputs], schema)
        .select(column)
        .collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_speed(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    valid_cases = {
        "30": 30,
        "30.5": 31,
        "-2.5": -2,
        " 40\n": 40,
        "+7e1": 70,
        "5.": 5,
        ".5": 1,
        "2147483647": 2**31 - 1,
    }
    invalid_inputs = [
        "50 mph",
        "50d",
        "NaN",
        "inf",
        "0x10",
        "",
        ".",
        "1 2",
        "٥٠",
        "2147483647.5",
        "1e999",
        "-1e30",
        None,
    ]
    cases = valid_cases | dict.fromkeys(invalid_inputs, -9999)
    assert evaluate_column(
        session, "value string", cases, T.parse_speed(F.col("value"))
    ) == list(cases.values())


def test_tag_filters_and_road_class(spark):
    cases = [
        ({"highway": "footway"}, (True, True, 119)),
        ({"highway": "Footway"}, (False, False, None)),
        ({"highway": "road,motorway"}, (False, False, None)),
        ({"highway": "sidewalk"}, (True, False, None)),
        ({"highway": "pedestrian", "area": "yes"}, (False, True, 114)),
        ({"highway": "primary", "cycleway": "lane"}, (False, True, 106)),
        ({"highway": "", "cycleway": "lane"}, (False, True, 201)),
        ({"tracktype": "grade1"}, (False, False, 301)),
        ({"tracktype": "lane"}, (False, True, None)),
        ({"junction": "roundabout"}, (False, False, None)),
        (None, (False, False, None)),
    ]
    tags = F.col("tags")
    classification = F.struct(
        T.is_walkable(tags), T.is_routable(tags), T.road_class(tags)
    )
    inputs, expected = zip(*cases)
    assert evaluate_column(
        spark, "tags map<string, string>", inputs, classification
    ) == list(expected)


def test_geodesic_length_matches_published_values(spark):
    degree = G.UNITS_PER_DEGREE
    cases = [
        ([(0, 0), (degree, 0)], 111_319.4908),
        ([(0, 0), (0, degree)], 110_574.3886),
        ([(0, 0), (0, 90 * degree)], 10_001_965.7293),
        ([(1_795_000_000, 0), (-1_795_000_000, 0)], 111_319.4908),
        ([(15_000_000, 425_000_000), (15_010_000, 425_000_000)], 82.1990),
        ([(5, 5), (5, 5)], 0.0),
    ]
    lines, expected = zip(*cases)
    assert evaluate_column(spark, LINE, lines, geodesic_length()) == pytest.approx(
        expected, abs=2e-4
    )


def test_geodesic_length_matches_reference_across_scales(spark):
    rng, lines = random.Random(0), []
    for max_offset in [10**power for power in range(1, 9)] * 40:
        lon = rng.randint(-(10**9), 10**9)
        lat = rng.randint(-79 * 10**7, 79 * 10**7)
        lines.append(
            [
                (lon, lat),
                (
                    lon + rng.randint(-max_offset, max_offset),
                    lat + rng.randint(1, max_offset),
                ),
            ]
        )
    assert all(
        map(
            close,
            evaluate_column(spark, LINE, lines, geodesic_length()),
            map(plane.metres, lines),
        )
    )


def test_distance_predicates_are_exact_for_any_segment_length(spark):
    rng, rows = random.Random(1), []
    for scale in (1, 7, 1000, 10**6, 2 * 10**8):
        for dx, dy in ((4, 3), (-3, 4), (4, 0), (0, -4), (4, 1)):
            for position in (-1, 0, 1):
                offsets = [
                    (60, -80),
                    (-80, -60),
                    (100, 0),
                    (0, 101),
                    (0, 0),
                    *([rng.randint(-101, 101) for _ in "xy"] for _ in range(9)),
                ]
                endpoints = (
                    -dx * scale,
                    -dy * scale,
                    dx * scale,
                    dy * scale + rng.choice([0, 0, 1]),
                )
                rows += [
                    (position * dx * scale + x, position * dy * scale + y, *endpoints)
                    for x, y in offsets
                ]
    point = G.Point("x", "y")
    segment = G.Segment(G.Point("ax", "ay"), G.Point("bx", "by"))
    distance_columns = {
        "near": G.within_distance(point, segment, 100),
        "gap": G.distance_to_segment(point, segment),
        "on": G.is_on_segment(point, segment),
    }
    for row in rows_of(
        spark.createDataFrame(
            rows, "x int, y int, ax long, ay long, bx long, by long"
        ).withColumns(distance_columns)
    ):
        dist_sq = plane.squared_distance_to_segment(row[:2], row[2:4], row[4:6])
        assert (row.near, row.on) == (dist_sq <= 100**2, dist_sq == 0) and close(
            row.gap, math.sqrt(dist_sq)
        )


def test_simplify_line_on_random_walks_and_rings(spark):
    rng = random.Random(2)
    lines = [[(0, 0), (90, 0), (0, 90), (0, 0)], [(step, 0) for step in range(2000)]]
    for _ in range(60):
        lines.append([(0, 0)])
        for _ in range(rng.randint(1, 30)):
            lines[-1].append(
                (
                    lines[-1][-1][0] + rng.randint(-300, 900),
                    lines[-1][-1][1] + rng.randint(-500, 500),
                )
            )
    simplified = evaluate_column(spark, LINE, lines, simplify_line("geom", 500))
    assert simplified[:2] == [[(0, 0), (0, 0)], [(0, 0), (1999, 0)]]
    assert all(
        plane.is_minimal_simplification(line, result, 500)
        for line, result in zip(lines, simplified)
    )
