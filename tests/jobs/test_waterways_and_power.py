import math
from collections import Counter, defaultdict
from graphlib import TopologicalSorter
from itertools import pairwise

import pytest

from tests.helpers import (
    assert_depth_first,
    assert_consecutive_from_one,
    assert_rows_equal,
    close,
    job,
    rows_of,
)
from tests.model import graphs
from tests.model.networks import Edge
from tests.model.world import (
    build_undirected_graph,
    build_downstream_graph,
    build_upstream_graph,
)
from wayweave.plans import power, waterways


@pytest.fixture
def rivers(world):
    return world.map.network("waterway")


def sort_components_topologically(rivers):
    """Return each vertex's strongly connected component and the edges ending in each component, upstream first."""
    component_of = graphs.label_components(build_downstream_graph(rivers.length))
    in_edges = defaultdict(list)
    for edge in rivers.edges:
        in_edges[component_of[edge.target]].append(edge)
    predecessors = {
        component: {component_of[edge.source] for edge in edges} - {component}
        for component, edges in in_edges.items()
    }
    return component_of, {
        component: in_edges[component]
        for component in TopologicalSorter(predecessors).static_order()
    }


@job(waterways.outlet_watersheds, cut="waterway")
def test_watersheds_are_shortest_path_trees(report, world, rivers, stored):
    graph = build_upstream_graph(rivers.length)
    costs = {
        root: graphs.shortest_distances(graph, root) for root in world.roots("outlet")
    }
    expected = [
        (root, vertex, cost)
        for root in costs
        for vertex, cost in costs[root].items()
        if vertex != root
    ]
    assert_rows_equal(
        [(row.root, row.source_node_id, row.agg_cost) for row in report], expected
    )
    for row in report:
        first_edge = Edge(row.osm_id, row.piece, row.source_node_id, row.target_node_id)
        assert close(
            row.agg_cost,
            rivers.length[first_edge] + costs[row.root][row.target_node_id],
        )
    stored_rows = rows_of(stored.read("watersheds"))
    assert_rows_equal(
        [(row.root, row.source_node_id, row.agg_cost) for row in stored_rows], expected
    )
    for row in stored_rows:
        line = rivers.edges[
            row.osm_id, row.piece, row.source_node_id, row.target_node_id
        ]
        assert [tuple(point.values()) for point in row.geom] == line and dict(
            row.tags
        ) == rivers.ways[row.osm_id].tags


@job(waterways.build_catchment_index, cut="waterway")
def test_index_ranges_match_upstream_labels(report, rivers):
    graph = build_upstream_graph(rivers.length)
    labels = {row.id: row.label for row in report}
    forks = {
        tail
        for tail, arcs in build_downstream_graph(rivers.length).items()
        if len({arc[0] for arc in arcs} - {tail}) > 1
    }
    assert labels.keys() == graph.keys()
    assert_consecutive_from_one(row.label for row in report)
    for row in report:
        upstream = graphs.shortest_distances(graph, row.id).keys()
        ranges = [tuple(map(int, pair.split("-"))) for pair in row.ranges.split(",")]
        assert [
            label for low, high in ranges for label in range(low, high + 1)
        ] == sorted(map(labels.get, upstream))
        assert all(
            previous[1] + 1 < current[0] for previous, current in pairwise(ranges)
        )
        assert upstream & forks or len(ranges) == 1
        lengths = [length for vertex in upstream for _, length, _ in graph[vertex]]
        assert_rows_equal(
            [row[3:]], [(len(upstream), len(lengths), math.fsum(lengths))]
        )


@pytest.mark.parametrize(
    "method",
    [
        pytest.param("search", marks=job(waterways.full_catchments, cut="waterway")),
        pytest.param("index", marks=job(waterways.indexed_catchments)),
    ],
)
def test_full_catchments(method, report, world, rivers):
    graph = build_upstream_graph(rivers.length)
    expected = [
        (root, *edge, length)
        for root in world.roots("outlet")
        for vertex in graphs.shortest_distances(graph, root)
        for _, length, edge in graph.get(vertex, ())
    ]
    assert_rows_equal(report, expected)


@job(waterways.waterway_spanning_trees, cut="waterway")
def test_spanning_trees(report, world, rivers):
    graph, expected = build_undirected_graph(rivers.length), {}
    for root in sorted(world.roots("outlet") & graph.keys()):
        if root not in expected:
            expected |= dict.fromkeys(
                graphs.shortest_distances(graph, root),
                (root, graphs.spanning_tree_cost(graph, root)),
            )
            assert_depth_first(graph, [row for row in report if row.root == root])
    assert_rows_equal(
        [row[:3] for row in report],
        [(vertex, *tree) for vertex, tree in expected.items()],
    )


@job(waterways.downstream_mouths, cut="waterway")
def test_downstream_mouths(report, rivers):
    graph = build_downstream_graph(rivers.metres)
    mouths = {
        vertex
        for vertex, arcs in graph.items()
        if all(head == vertex for head, _, _ in arcs)
    }
    expected = [
        (v, mouth, metres)
        for v in graph
        for mouth, metres in graphs.shortest_distances(graph, v).items()
        if mouth in mouths
    ]
    assert_rows_equal(report, expected)


@job(waterways.river_systems)
def test_river_systems(report, rivers):
    system_of = graphs.islands(edge[2:] for edge in rivers.edges)
    expected = []
    for system in set(system_of.values()):
        edges = [edge for edge in rivers.edges if system_of[edge.source] == system]
        vertices = {vertex for edge in edges for vertex in edge[2:]}
        non_loop_edges = [edge for edge in edges if edge.source != edge.target]
        length_by_name = Counter()
        for edge in edges:
            length_by_name[rivers.ways[edge.osm_id].tags.get("name")] += rivers.metres[
                edge
            ]
        main_name = min(
            length_by_name.keys() - {None},
            key=lambda name: (-round(length_by_name[name], 6), name),
            default=None,
        )
        sources = vertices - {edge.target for edge in non_loop_edges}
        mouths = vertices - {edge.source for edge in non_loop_edges}
        expected.append(
            (
                system,
                len(vertices),
                len(edges),
                length_by_name.total(),
                len(sources),
                len(mouths),
                main_name,
            )
        )
    assert_rows_equal(report, expected)


@job(waterways.waterway_loops, cut="waterway")
def test_waterway_loops(report, rivers):
    component_of = graphs.label_components(build_downstream_graph(rivers.length))
    cycle_edges = {
        edge: component_of[edge.source]
        for edge in rivers.edges
        if component_of[edge.source] == component_of[edge.target]
    }
    edge_counts = Counter(cycle_edges.values())
    assert_rows_equal(
        report,
        [
            (*edge, component, edge_counts[component])
            for edge, component in cycle_edges.items()
        ],
    )


@job(waterways.stream_order, cut="waterway")
def test_strahler_stream_order(report, rivers):
    (component_of, in_edges), order = sort_components_topologically(rivers), {}
    for component, edges in in_edges.items():
        upstream_orders = [
            order[predecessor]
            for predecessor in {component_of[edge.source] for edge in edges}
            - {component}
        ]
        order[component] = (
            max(upstream_orders) + (upstream_orders.count(max(upstream_orders)) > 1)
            if upstream_orders
            else 1
        )
    assert_rows_equal(
        report,
        [
            (vertex, component, order[component])
            for vertex, component in component_of.items()
        ],
    )


@job(waterways.flow_accumulation, cut="waterway")
def test_flow_accumulation(report, rivers):
    (component_of, in_edges), flow = sort_components_topologically(rivers), {}
    out_degree = Counter(
        component_of[edge.source]
        for edge in rivers.edges
        if component_of[edge.source] != component_of[edge.target]
    )
    for component, edges in in_edges.items():
        inflows = [
            flow[component_of[edge.source]] / out_degree[component_of[edge.source]]
            for edge in edges
            if component_of[edge.source] != component
        ]
        flow[component] = math.fsum([*inflows, *map(rivers.metres.get, edges)])
    assert_rows_equal(
        report,
        [
            (vertex, component, flow[component])
            for vertex, component in component_of.items()
        ],
    )


@job(waterways.approx_upstream_size, cut="waterway")
def test_small_upstream_sizes_are_exact(report, rivers):
    graph = build_upstream_graph(rivers.length)
    assert_rows_equal(
        report,
        [(vertex, len(graphs.shortest_distances(graph, vertex))) for vertex in graph],
    )


@job(power.power_supply_reach, cut="power")
def test_power_supply_reach(report, world):
    graph = build_undirected_graph(world.map.network("power").metres)
    distances_by_plant = {
        plant: graphs.shortest_distances(graph, plant)
        for plant in world.roots("plant") & graph.keys()
    }
    distances_by_vertex = {
        vertex: [
            metres[vertex] for metres in distances_by_plant.values() if vertex in metres
        ]
        for vertex in graph
    }
    assert_rows_equal(
        [row[:3] for row in report],
        [
            (v, len(metres), min(metres, default=None))
            for v, metres in distances_by_vertex.items()
        ],
    )
    assert all(
        (
            close(row.distance_m, distances_by_plant[row.plant][row.id])
            if row.n_plants
            else row.plant is None
        )
        for row in report
    )


@job(power.critical_power_lines, cut="power")
def test_critical_power_lines(report, world):
    lines = world.map.network("power").length
    graph = build_undirected_graph(lines)
    expected = []
    for edge in lines:
        source_side = graphs.reachable_without_edge(graph, edge, edge.source)
        if edge.target not in source_side:
            expected.append(
                (
                    *edge,
                    len(source_side),
                    len(graphs.reachable_without_edge(graph, edge, edge.target)),
                )
            )
    assert_rows_equal(report, expected)
