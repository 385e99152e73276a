import math
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests.helpers import assert_rows_equal, close, job, rows_of
from tests.model import graphs, networks, plane
from wayweave.plans import quality, structure


@pytest.fixture
def roads(world):
    return world.map.network("routing")


def group_edges_by_vertex(network):
    edges_by_vertex = defaultdict(list)
    for edge in network.edges:
        edges_by_vertex[edge.source].append(edge)
        edges_by_vertex[edge.target].append(edge)
    return edges_by_vertex


def is_grade_separated(tags_a, tags_b):
    has_bridge_or_tunnel = any(
        tags.get(key, "no") != "no"
        for tags in (tags_a, tags_b)
        for key in ("bridge", "tunnel")
    )
    return has_bridge_or_tunnel or tags_a.get("layer", "0") != tags_b.get("layer", "0")


def find_expected_crossings(roads):
    counts = Counter(
        (a, b)
        for a, _, b, _ in plane.find_segment_pairs(
            roads.lines, roads.lines, plane.cross
        )
        if a < b
    )
    return [
        (a, b, count, is_grade_separated(roads.ways[a].tags, roads.ways[b].tags))
        for (a, b), count in counts.items()
    ]


@job(structure.vertex_degrees)
def test_vertex_degrees(report, roads):
    in_degree = Counter(edge.target for edge in roads.edges)
    out_degree = Counter(edge.source for edge in roads.edges)
    kinds = ["isolated", "dead_end", "through", "junction"]
    assert_rows_equal(
        report,
        [
            (
                v,
                in_degree[v],
                out_degree[v],
                in_degree[v] + out_degree[v],
                kinds[min(in_degree[v] + out_degree[v], 3)],
            )
            for v in roads.vertices
        ],
    )


@job(structure.network_islands)
def test_connected_components(report, world):
    expected = []
    for name in ("pedestrian", "routing"):
        edges = world.map.network(name).edges
        components = graphs.islands(edge[2:] for edge in edges)
        n_vertices, n_edges = Counter(components.values()), Counter(
            components[edge.source] for edge in edges
        )
        expected += [
            (name, vertex, label, n_vertices[label], n_edges[label])
            for vertex, label in components.items()
        ]
    assert_rows_equal(report, expected)


@job(structure.merge_edge_chains)
def test_merge_edge_chains(report, roads):
    edges_by_vertex = group_edges_by_vertex(roads)
    chains = defaultdict(list)
    expected = []
    chain_by_edge = graphs.islands(
        edges for edges in edges_by_vertex.values() if len(edges) == 2
    )
    for edge in roads.edges:
        chains[chain_by_edge.get(edge, edge)].append(edge)
    for chain_id, edges in chains.items():
        endpoints = sorted(
            vertex
            for edge in edges
            for vertex in edge[2:]
            if len(edges_by_vertex[vertex]) != 2
        )
        expected.append(
            (
                *chain_id,
                *(endpoints or (None, None)),
                len(edges),
                sum(map(roads.metres.get, edges)),
            )
        )
    assert_rows_equal(report, expected)


@job(structure.partition_road_network)
def test_partitions_are_balanced_and_cut_no_more_edges_than_longitude_strips(
    report, roads, stored
):
    regions = {row.id: row.region_id for row in report}
    n_vertices = len(roads.vertices)
    by_longitude = sorted(
        roads.vertices, key=lambda vertex: (roads.vertices[vertex][0], vertex)
    )
    strips = {
        vertex: 16 * rank // n_vertices for rank, vertex in enumerate(by_longitude)
    }
    cut_edges, baseline_cut_edges = (
        [
            edge
            for edge in roads.edges
            if partitions[edge.source] != partitions[edge.target]
        ]
        for partitions in (regions, strips)
    )
    border_vertices = {vertex for edge in cut_edges for vertex in edge[2:]}
    assert_rows_equal(
        [(row.id, row.border) for row in report],
        [(vertex, vertex in border_vertices) for vertex in roads.vertices],
    )
    assert all(
        0 <= region_id < 16 and size <= math.ceil(1.1 * n_vertices / 16)
        for region_id, size in Counter(regions.values()).items()
    )
    assert len(cut_edges) * (2 if n_vertices >= 20_000 else 1) <= len(
        baseline_cut_edges
    )
    for table, edges in (
        ("cut_edges", cut_edges),
        ("edges", roads.edges.keys() - cut_edges),
    ):
        rows = rows_of(
            stored.read(table).select(
                "osm_id", "piece", "source", "target", "region_id"
            )
        )
        assert_rows_equal(rows, [(*edge, regions[edge.source]) for edge in edges])


@job(structure.network_length_by_tile)
def test_length_by_tile(report, world):
    tiles = defaultdict(list)
    for name in networks.ALL_PROFILE_NAMES:
        for way_id, line in world.map.network(name).lines.items():
            for a, b in pairwise(line):
                tiles[name, a[0] // 10**6, a[1] // 10**6].append(
                    (way_id, plane.metres([a, b]))
                )
    assert_rows_equal(
        report,
        [
            (*tile, len(dict(segments)), len(segments), sum(m for _, m in segments))
            for tile, segments in tiles.items()
        ],
    )


@job(structure.editor_network_share)
def test_editor_share(report, world, roads):
    way_nodes = {node for way in roads.ways.values() for node in way.nodes}
    dead_ends = {
        vertex
        for vertex, edges in group_edges_by_vertex(roads).items()
        if len(edges) == 1
    }
    nodes_by_editor = defaultdict(list)
    for node in world.map.nodes.values():
        nodes_by_editor[node.user_id].append(node)
    expected = [
        (
            editor,
            len(nodes),
            *(
                sum(node.id in group for node in nodes)
                for group in (way_nodes, roads.vertices, dead_ends)
            ),
        )
        + (max((node.edited_at for node in nodes if node.edited_at), default=None),)
        for editor, nodes in nodes_by_editor.items()
    ]
    assert_rows_equal(report, expected)


@job(quality.validate_network_coverage)
def test_network_coverage(report, world):
    edge_counts = defaultdict(list)
    for name in networks.ALL_PROFILE_NAMES:
        network = world.map.network(name)
        for (way_id, _), line in network.pieces.items():
            edge_counts[name, way_id].append(
                len(network.near(line[0])) * len(network.near(line[-1]))
            )
    expected = [
        (
            *way_key,
            len(counts),
            counts.count(0),
            sum(count > 1 for count in counts),
            sum(counts),
        )
        for way_key, counts in edge_counts.items()
        if set(counts) != {1}
    ]
    assert_rows_equal(report, expected)


@job(quality.dead_end_gaps)
def test_dead_end_gaps(report, roads):
    way_by_dead_end = {
        vertex: edges[0].osm_id
        for vertex, edges in group_edges_by_vertex(roads).items()
        if len(edges) == 1
    }
    dead_end_index = plane.PointIndex(
        {vertex: roads.vertices[vertex] for vertex in way_by_dead_end}
    )
    expected = [
        (vertex, way_id, way_by_dead_end[vertex], math.sqrt(dist_sq))
        for way_id, line in roads.lines.items()
        for vertex, dist_sq in dead_end_index.near(line, 1000).items()
        if way_id != way_by_dead_end[vertex]
    ]
    assert_rows_equal(report, expected)


@job(quality.twin_vertex_clusters)
def test_near_duplicate_vertex_clusters(report, roads):
    duplicate_pairs = [
        (vertex, other)
        for vertex, point in roads.vertices.items()
        for other in roads.near(point)
        if other != vertex
    ]
    clusters = graphs.islands(duplicate_pairs)
    sizes = Counter(clusters.values())
    n_duplicates = Counter(vertex for vertex, _ in duplicate_pairs)
    assert_rows_equal(
        report,
        [
            (vertex, label, sizes[label], n_duplicates[vertex])
            for vertex, label in clusters.items()
        ],
    )


@job(quality.unjoined_crossings)
def test_unjoined_crossings(report, roads):
    assert_rows_equal(report, find_expected_crossings(roads))


@job(quality.unread_road_tags)
def test_reports_unparsed_road_tags(report, roads):
    unparsed_tags = defaultdict(list)
    for way_id, way in roads.ways.items():
        for key, value in way.tags.items():
            is_speed = key in ("maxspeed", "maxspeed:forward", "maxspeed:backward")
            if (is_speed and networks.parse_speed(value) <= 0) or (
                key == "oneway" and not networks.oneway(way.tags)[0]
            ):
                unparsed_tags[key, value].append(way_id)
    assert_rows_equal(
        report,
        [(*tag, len(way_ids), min(way_ids)) for tag, way_ids in unparsed_tags.items()],
    )


@job(quality.repair_network_topology)
def test_topology_repair_preserves_connectivity(report, world, roads):
    repaired_edges = [row for row in report if row.network == "routing"]
    assert len({row[:5] for row in report}) == len(report)
    canonical_ids = graphs.islands(
        (vertex, other)
        for vertex, point in roads.vertices.items()
        for other in roads.near(point)
    )
    assert all(
        canonical_ids.get(vertex, vertex) == vertex
        for row in repaired_edges
        for vertex in (row.source, row.target)
    )

    components_before = graphs.islands(edge[2:] for edge in roads.edges)
    components_after = graphs.islands(row[3:5] for row in repaired_edges)
    component_by_way = {
        row.osm_id: components_after[row.source] for row in repaired_edges
    }
    component_pairs = {
        (components_before[edge.source], component_by_way[edge.osm_id])
        for edge in roads.edges
    }
    assert len(component_pairs) == len(set(components_before.values()))

    waterways = world.map.network("waterway")
    waterway_rows = [row for row in report if row.network == "waterway"]
    original_edges = [
        (row.osm_id, row.piece, *row[3:5][:: -1 if row.repair else 1])
        for row in waterway_rows
    ]
    assert_rows_equal(original_edges, waterways.edges)
    assert close(
        math.fsum(row.length_m for row in waterway_rows), sum(waterways.metres.values())
    )
