import json
import math
import struct
from collections import defaultdict
from decimal import Decimal
from itertools import pairwise

from tests.helpers import assert_rows_equal, job
from tests.model import networks, plane
from wayweave.plans import areas


def get_valid_bboxes(world):
    boxes = {
        row.box_id: (row.min_lon, row.min_lat, row.max_lon, row.max_lat)
        for row in world.table("search_boxes")
    }
    return {
        box_id: box
        for box_id, box in boxes.items()
        if None not in box and box[0] <= box[2] and box[1] <= box[3]
    }


def holds(box, point):
    return box[0] <= point[0] <= box[2] and box[1] <= point[1] <= box[3]


@job(areas.edges_in_boxes)
def test_edges_in_boxes(report, world):
    boxes, expected = get_valid_bboxes(world), []
    for edge, line in world.map.network("routing").edges.items():
        left, bottom, right, top = (
            agg(axis) for agg in (min, max) for axis in zip(*line)
        )
        for box_id, (west, south, east, north) in boxes.items():
            if west <= right and left <= east and south <= top and bottom <= north:
                inside = [holds(boxes[box_id], point) for point in line]
                boundary = [
                    (west, south),
                    (east, south),
                    (east, north),
                    (west, north),
                    (west, south),
                ]
                if any(inside) or any(
                    plane.meet(s, t) for s in pairwise(line) for t in pairwise(boundary)
                ):
                    expected.append((box_id, *edge, all(inside)))
    assert_rows_equal(report, expected)


@job(areas.vertices_in_boxes)
def test_vertices_in_boxes(report, world):
    expected = [
        (box_id, name, vertex, *point)
        for box_id, box in get_valid_bboxes(world).items()
        for name in networks.ALL_PROFILE_NAMES
        for vertex, point in world.map.network(name).vertices.items()
        if holds(box, point)
    ]
    assert_rows_equal(report, expected)


@job(areas.snap_places_to_paths)
def test_places_snap_to_nearest_path(report, world):
    places = {
        node_id: node.tags["amenity"]
        for node_id, node in world.map.nodes.items()
        if "amenity" in node.tags
    }
    index = plane.PointIndex(
        {node_id: world.map.positions[node_id] for node_id in places}
    )
    candidates = defaultdict(list)
    for way_id, line in world.map.network("pedestrian").lines.items():
        for place, dist_sq in index.near(line, 10_000).items():
            candidates[place].append((dist_sq, way_id))
    nearest = {
        place: (min(matches)[1], math.sqrt(min(matches)[0]))
        for place, matches in candidates.items()
    }
    assert_rows_equal(
        report,
        [
            (place, amenity, *nearest.get(place, (None, None)))
            for place, amenity in places.items()
        ],
    )


@job(areas.road_water_crossings)
def test_road_water_crossings(report, world):
    roads = world.map.network("routing")
    waterways = world.map.network("waterway")
    expected = []
    for road_id, water_id in {
        pair[::2]
        for pair in plane.find_segment_pairs(roads.lines, waterways.lines, plane.meet)
    }:
        road, water = roads.ways[road_id], waterways.ways[water_id]
        shares_node = any(
            node in world.map.nodes for node in {*road.nodes} & {*water.nodes}
        )
        expected.append(
            (
                road_id,
                water_id,
                shares_node,
                road.tags.get("bridge", "no") != "no",
                water.tags["waterway"],
            )
        )
    assert_rows_equal(report, expected)


@job(areas.simplify_edge_lines)
def test_simplified_lines_are_minimal_and_within_tolerance(report, world):
    pieces = world.map.network("routing").pieces_near_vertices()
    assert_rows_equal(
        [row[:3] for row in report], [(*key, len(line)) for key, line in pieces.items()]
    )
    for row in report:
        simplified = [tuple(map(int, point.split())) for point in row.points.split(",")]
        assert len(simplified) == row.n_after and plane.is_minimal_simplification(
            pieces[row[:2]], simplified, 500
        )


@job(areas.export_edge_geometry)
def test_export_preserves_geometry_and_tags(report, world):
    paths = world.map.network("pedestrian")
    expected = []
    for edge, line in paths.edges.items():
        wkt_coords = ",".join(
            " ".join(f"{Decimal(value) / 10**7:.7f}" for value in point)
            for point in line
        )
        wkb = struct.pack(
            f"<BII{2 * len(line)}d",
            1,
            2,
            len(line),
            *(value / 1e7 for point in line for value in point),
        )
        expected.append((*edge, f"LINESTRING({wkt_coords})", wkb.hex().upper()))
    assert_rows_equal([row[:-1] for row in report], expected)
    assert all(
        json.loads(row.tags_json) == paths.ways[row.osm_id].tags for row in report
    )
