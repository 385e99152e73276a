import math
import random
import re

import pytest

from tests.helpers import (
    assert_consecutive_from_one,
    assert_rows_equal,
    create_map_tables,
    rows_of,
)
from tests.model import plane
from wayweave.functions.tags import has_tag
from wayweave.operators import grid, repair
from wayweave.operators.keys import KeyConstraintError, validate_keys
from wayweave.operators.network import (
    build_network,
    read_network,
    build_road_edge_table,
    write_profile_networks,
)
from wayweave.operators.noding import find_vertices
from wayweave.operators.numbering import number_rows
from wayweave.operators.profiles import (
    PEDESTRIAN,
    ROUTING,
    WATERWAY,
    Profile,
    stage_ways,
)
from wayweave.session import CROWDED_ROWS
from wayweave.sources.store import Store

POSITIONS = {
    1: (0, 0),
    2: (10_000, 0),
    3: (20_000, 0),
    4: (10_000, 10_000),
    5: (10_000, -10_000),
    6: (10_000, 50),
    7: (5000, 50),
    8: (5000, 0),
    9: (20_000, 50),
    10: (30_000, 0),
}
# Each case is (input ways, expected general network edges, expected road network edges or None if the same).
CASES = {
    "T-junction": ([[1, 2, 3], [4, 2]], "1>2 2>3 4>2", None),
    "crossing": ([[1, 2, 3], [4, 2, 5]], "1>3 4>5", "1>2 2>3 4>2 2>5"),
    "bridge": ([[1, 2, 3], [4, 5]], "1>3 4>5", None),
    "near a listed point": ([[1, 2, 3], [4, 6]], "1>6 6>3 4>6", None),
    "near a segment": ([[1, 2, 3], [4, 7]], "1>3 4>7", None),
    "on a segment": ([[1, 2, 3], [4, 8]], "1>8 8>3 4>8", None),
    "twin vertices": ([[1, 2, 3], [9, 10]], "1>3 1>9 3>10 9>10", None),
    "ring": ([[1, 2, 4, 1]], "1>1", None),
    "loop at the end": ([[1, 2, 3, 4, 2]], "1>2 2>2", None),
    "revisited node": ([[1, 2, 3, 4, 2, 5]], "1>5", "1>2 2>2 2>5"),
    "unknown interior node": ([[1, 99, 3]], "1>3", None),
    "unknown end node": ([[1, 2, 99]], "", None),
    "no line": ([[1], [1, 1], []], "", None),
}


@pytest.fixture(scope="module")
def case_edges(spark):
    """Build the edges for all cases, spaced far apart in one map. `id // 100` gives the case index."""
    positions, ways = {}, {}
    for case_index, (node_lists, _, _) in enumerate(CASES.values()):
        positions |= {
            100 * case_index + node: (lon, lat + 10**6 * case_index)
            for node, (lon, lat) in POSITIONS.items()
        }
        for way, nodes in enumerate(node_lists):
            ways[100 * case_index + way] = (
                [100 * case_index + node for node in nodes],
                {"highway": "path"},
            )
    return rows_of(
        build_network(
            *create_map_tables(spark, positions, ways), [PEDESTRIAN, ROUTING]
        ).edges
    )


@pytest.mark.parametrize("name", CASES)
def test_junctions_produce_expected_edges(case_edges, name):
    _, expected_general, expected_road = CASES[name]
    edges = [
        edge for edge in case_edges if edge.osm_id // 100 == list(CASES).index(name)
    ]
    for network, expected in (
        ("pedestrian", expected_general),
        ("routing", expected_road or expected_general),
    ):
        actual = [
            f"{edge.source % 100}>{edge.target % 100}"
            for edge in edges
            if edge.network == network
        ]
        assert sorted(actual) == sorted(expected.split())


def test_custom_profile_is_stored_with_attributes_and_overwritten_on_rerun(
    spark, tmp_path
):
    rail = Profile(
        "rail",
        lambda tags: has_tag(tags, "railway"),
        lambda tags: {"gauge": tags["gauge"]},
        True,
    )
    store = Store(spark, str(tmp_path))
    for node_lists in ([[1, 10]], [[1, 2, 3], [4, 2, 5]]):
        ways = {
            way_id: (nodes, {"railway": "rail", "gauge": "1435", "highway": "path"})
            for way_id, nodes in enumerate(node_lists)
        }
        nodes, ways = create_map_tables(spark, POSITIONS, ways)
        write_profile_networks(store, nodes, ways, [rail, PEDESTRIAN])
    stored = read_network(store, "rail")
    assert_rows_equal(
        rows_of(stored.vertices.select("id")), [(node,) for node in range(1, 6)]
    )
    expected = [(*endpoints, "1435") for endpoints in ((1, 2), (2, 3), (4, 2), (2, 5))]
    assert_rows_equal(
        rows_of(stored.edges.select("source_node_id", "target_node_id", "gauge")),
        expected,
    )


def test_build_plan_uses_equi_joins_and_partitioned_windows_without_python_udfs(
    spark, capsys
):
    staged = stage_ways(
        *create_map_tables(spark, POSITIONS, {1: ([1, 2], {"highway": "path"})}),
        [ROUTING],
    )
    build_road_edge_table(staged, find_vertices(staged)).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and not re.search(
        "Cartesian|NestedLoop|SinglePartition|EvalPython|InArrow|InPandas", plan
    )


@pytest.mark.parametrize("crowded_rows", [3, 10_000])
def test_grid_joins_find_every_pair_once(configure, crowded_rows):
    spark = configure({CROWDED_ROWS: crowded_rows})
    rng = random.Random(5)
    points = dict(
        enumerate(
            (rng.randint(-extent, extent) * 64, rng.randint(-extent, extent) * 64)
            for extent in [12, 400] * 150
        )
    )
    lines = {key: rng.sample(sorted(set(points.values())), 2) for key in range(60)}
    lines |= dict.fromkeys(range(60, 70), lines[0])
    lines |= {key: [(77, -33), points[key]][:: (-1) ** key] for key in range(70, 90)}
    segments_df = spark.createDataFrame(
        [(key, *a, *b) for key, (a, b) in lines.items()],
        "key int, ax long, ay long, bx long, by long",
    )
    points_df = spark.createDataFrame(
        [(key, *point) for key, point in points.items()], "id int, lon int, lat int"
    )

    expected_nearby = [
        (key, point)
        for key, line in lines.items()
        for point in plane.PointIndex(points).near(line, 100)
    ]
    assert_rows_equal(
        rows_of(
            grid.points_near_segments(points_df, segments_df, 100).select("key", "id")
        ),
        expected_nearby,
    )
    squared_distances = {
        (key, way): plane.squared_distance_to_segment(points[key], *lines[way])
        for key in points
        for way in lines
    }
    nearest = [
        (key, *min((squared_distances[key, way], way) for way in lines))
        for key in points
    ]
    expected_nearest = [
        (key, way, math.sqrt(squared))
        for key, squared, way in nearest
        if squared <= 2000**2
    ]
    assert_rows_equal(
        rows_of(
            grid.find_nearest_ways(
                points_df, segments_df.withColumnRenamed("key", "osm_id"), 2000
            )
        ),
        expected_nearest,
    )
    joins = {
        plane.meet: grid.find_intersecting_pairs(segments_df, segments_df),
        plane.cross: grid.find_crossing_pairs(segments_df),
    }
    for predicate, pairs in joins.items():
        expected = [
            (a, b) for a in lines for b in lines if predicate(lines[a], lines[b])
        ]
        assert_rows_equal(rows_of(pairs.select("key", "other_key")), expected)


def test_row_numbers_do_not_depend_on_partitioning(spark):
    df = spark.range(40_000).selectExpr("id", "id % 3 = 0 AS side")
    first, second = (
        sorted(rows_of(number_rows(df.repartition(n), "n", ["id"], ["side"])))
        for n in (2, 7)
    )
    assert first == second
    assert_consecutive_from_one(row.n for row in first if row.side)


def test_null_and_duplicate_keys_are_rejected(spark):
    with pytest.raises(
        KeyConstraintError, match='vertices: null {}; vertices: repeated {"id":1}'
    ):
        validate_keys(
            {
                "vertices": (
                    spark.createDataFrame([(1,), (1,), (2,), (None,)], "id int"),
                    ["id"],
                )
            }
        )


def test_repair_roads_adds_junctions_closes_gaps_and_merges_nearby_vertices(spark):
    positions = {
        1: (0, 0),
        2: (90_000, 0),
        3: (10_000, 7000),
        4: (11_000, -7000),
        5: (20_000, 7000),
        6: (20_000, -7000),
    }
    positions |= {
        7: (30_000, 7000),
        8: (30_000, 600),
        9: (90_000, 60),
        10: (99_000, 9000),
        11: (40_000, 7000),
        12: (40_000, 1001),
    }
    ways = {way: ([2 * way - 1, 2 * way], {"highway": "path"}) for way in range(1, 7)}
    ways[3][1]["bridge"] = "yes"
    network = build_network(
        *create_map_tables(spark, positions, ways), [ROUTING], with_tags=True
    )
    edges = rows_of(repair.repair_roads(network, first_free_id=100))
    junction_coords = {
        edge.target: tuple(edge.geom[-1].values())
        for edge in edges
        if edge.target >= 100
    }
    crossing, gap = (10_500, 0), (30_000, 0)
    assert_rows_equal(
        [
            (
                edge.osm_id,
                junction_coords.get(edge.source, edge.source),
                junction_coords.get(edge.target, edge.target),
                edge.repair,
            )
            for edge in edges
        ],
        [
            *(
                (1, *endpoints, "junction_added")
                for endpoints in ((1, crossing), (crossing, gap), (gap, 2))
            ),
            *(
                (2, *endpoints, "junction_added")
                for endpoints in ((3, crossing), (crossing, 4))
            ),
            (3, 5, 6, None),
            (4, 7, 8, None),
            (4, 8, gap, "gap_closed"),
            (5, 2, 10, "twins_merged"),
            (6, 11, 12, None),
        ],
    )


def test_adding_junction_preserves_existing_junction(spark):
    positions = {
        1: (0, 0),
        2: (30_000, 10_000),
        3: (1000, 7000),
        4: (1000, -7000),
        5: (15_000, 5000),
        6: (15_000, 0),
    }
    ways = {way: ([2 * way - 1, 2 * way], {"highway": "path"}) for way in range(1, 4)}
    network = build_network(
        *create_map_tables(spark, positions, ways), [ROUTING], with_tags=True
    )
    main_road = (
        repair.repair_roads(network, first_free_id=100)
        .where("osm_id = 1")
        .select("source", "target")
    )
    assert_rows_equal(rows_of(main_road), [(1, 100), (100, 5), (5, 2)])


def test_repair_waterways_reverses_edges_with_wrong_flow_direction(spark):
    positions = {node: (9000 * node, 700 * node * node) for node in range(1, 20)}
    blocked = {1: [1, 2], 2: [3, 2], 3: [3, 4]}
    cyclic = {4: [11, 12], 5: [12, 13], 6: [13, 14, 12], 7: [13, 15]}
    ways = {
        way_id: (nodes, {"waterway": "stream"})
        for way_id, nodes in (blocked | cyclic).items()
    }
    edges = rows_of(
        repair.repair_waterways(
            build_network(*create_map_tables(spark, positions, ways), [WATERWAY]).edges
        )
    )
    assert_rows_equal(
        [(edge.osm_id, edge.source, edge.target) for edge in edges if edge.repair],
        [(2, 2, 3), (6, 12, 13)],
    )
    assert all(tuple(edge.geom[0].values()) == positions[edge.source] for edge in edges)
