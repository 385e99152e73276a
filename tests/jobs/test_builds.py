from copy import copy

import pytest

from tests.helpers import (
    assert_consecutive_from_one,
    assert_rows_equal,
    assert_stored_network,
    job,
)
from tests.model import networks, plane
from wayweave.plans import builds, staging


def assert_numbered_rows(report, expected):
    assert_consecutive_from_one(row[0] for row in report)
    assert_rows_equal([row[1:] for row in report], expected)


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(name, marks=job(getattr(builds, f"build_{name}_network")))
        for name in networks.GENERAL_PROFILE_NAMES
    ],
)
def test_general_network(name, report, world, stored):
    assert_numbered_rows(report, world.map.network(name).general_rows())
    assert_stored_network(stored, name, world.map.network(name), world.map.nodes)


@job(builds.build_routing_network)
def test_standard_road_network(report, world, stored):
    assert_numbered_rows(report, world.map.network("routing").road_rows())
    assert_stored_network(
        stored, "routing", world.map.network("routing"), world.map.nodes
    )


@job(builds.build_corrected_routing_network)
def test_corrected_road_network(report, world, stored):
    roads = copy(world.map.network("corrected_routing"))
    assert_numbered_rows(report, roads.corrected_rows())
    output_edges = {(row.osm_id, row.piece, row.source, row.target) for row in report}
    roads.edges = {
        edge: line for edge, line in roads.edges.items() if edge in output_edges
    }
    assert_stored_network(stored, "corrected_routing", roads, world.map.nodes)


@job(builds.build_network_by_node_id)
def test_network_by_node_id(report, world, stored):
    roads = copy(world.map.network("routing"))
    positions = world.map.positions
    expected = []
    roads.edges = {}
    for way_id, way in roads.ways.items():
        path = networks.build_line(
            way.nodes, {node: node for node in way.nodes if node in positions}
        )
        split_indices = [i for i, node in enumerate(path) if node in roads.vertices]
        for piece, (start, end) in enumerate(zip(split_indices, split_indices[1:]), 1):
            line = [positions[node] for node in path[start : end + 1]]
            expected.append(
                (
                    way_id,
                    piece,
                    path[start],
                    path[end],
                    len(line),
                    plane.planar_length(line),
                )
            )
            roads.edges[networks.Edge(*expected[-1][:4])] = line
    assert_numbered_rows(report, expected)
    assert_stored_network(stored, "routing", roads, world.map.nodes)


@job(builds.build_custom_networks)
def test_custom_networks_are_independent(report, world, stored):
    expected = []
    for profile, network in world.custom_networks(world.map).items():
        assert_stored_network(stored, profile, network, world.map.nodes)
        expected += [(profile, *row) for row in network.general_rows()]
        assert_consecutive_from_one(row.id for row in report if row.profile == profile)
    assert_rows_equal([(row.profile, *row[2:]) for row in report], expected)


@job(builds.resume_network_build)
def test_resumed_build_matches_uninterrupted_build(report, world):
    expected = []
    for name in networks.ALL_PROFILE_NAMES:
        network = world.map.network(name)
        expected += [
            (
                name,
                "ways",
                len(network.lines),
                sum(map(plane.planar_length, network.lines.values()), 0.0),
            ),
            (name, "vertices", len(network.vertices), 0.0),
            (name, "edges", len(network.edges), sum(network.length.values(), 0.0)),
        ]
    assert_rows_equal(report, expected)


@job(staging.assemble_way_lines)
def test_assemble_way_lines(report, world):
    lines = {
        way_id: networks.build_line(way.nodes, world.map.positions)
        for way_id, way in world.map.ways.items()
    }
    expected = [
        (
            way_id,
            len(line),
            networks.format_line(line),
            line[0] == line[-1],
            plane.planar_length(line),
            plane.metres(line),
        )
        for way_id, line in lines.items()
        if len(line) > 1
    ]
    assert_rows_equal(report, expected)


@job(staging.stage_routing_ways)
def test_stage_routing_ways(report, world):
    expected = [
        (
            way_id,
            way.tags.get("name"),
            way.nodes[0],
            way.nodes[-1],
            ",".join(map(str, way.nodes[1:-1])),
        )
        + (*networks.oneway(way.tags), *networks.parse_directional_speeds(way.tags))
        for way_id, way in world.map.network("routing").ways.items()
    ]
    assert_rows_equal(report, expected)


@job(staging.snap_vertices_to_ways)
def test_snap_vertices_to_ways(report, world):
    roads = world.map.network("routing")
    expected = [
        (way_id, vertex, distance, vertex in way.nodes, snapped, *position)
        for way_id, way in roads.ways.items()
        for vertex, (distance, snapped, position) in roads.snaps(way_id).items()
    ]
    assert_rows_equal(report, expected)


@job(staging.split_routing_ways)
def test_split_routing_ways(report, world):
    pieces = world.map.network("routing").pieces_near_vertices()
    assert_rows_equal(
        report,
        [
            (*key, len(line), networks.format_line(line), plane.planar_length(line))
            for key, line in pieces.items()
        ],
    )
