"""Test graph algorithms with cells small enough to split connected components, as on a large map."""

import random
from collections import Counter
from functools import partial
from itertools import pairwise

import pytest

from tests.helpers import (
    assert_depth_first,
    assert_path_trees,
    assert_routed,
    assert_rows_equal,
    close,
    rows_of,
)
from tests.model import graphs
from tests.model.grids import SCHEMA, make_grid_edges
from wayweave.operators import rivers
from wayweave.operators.graph import search, trees
from wayweave.operators.graph.cells import partition_graph
from wayweave.operators.graph.components import connected_components
from wayweave.operators.graph.overlay import Overlay, customize
from wayweave.operators.graph.strong import get_vertex_zones, with_zones
from wayweave.session import CELL_EDGES, HOT_KEY_ROWS, run_concurrently

CELL_SIZE = 40


def town(seed, costs, reverse_costs):
    """Generate a grid with gaps, a hub, parallel edges, a self-loop, a dangling chain and a disconnected component."""
    rng = random.Random(seed)
    ids = rng.sample(range(-50, 500), 90)
    links = [
        (node, node + step)
        for node in range(72)
        for step in (1, 8)
        if rng.random() < 0.7
    ]
    links += [(30, other) for other in rng.sample(range(80), 8)] + rng.sample(links, 4)
    links += [(9, 9), (79, 80), (80, 81), (81, 82), (86, 87), (87, 88), (89, 89)]
    return [
        (
            edge,
            ids[a],
            ids[b],
            rng.choice(costs),
            rng.choice(reverse_costs),
            None if edge % 50 == 7 else b,
        )
        for edge, (a, b) in enumerate(links)
    ]


class GraphCase:
    def __init__(self, spark, edges, cell=CELL_SIZE):
        self.spark = spark.newSession()
        for setting in (CELL_EDGES, HOT_KEY_ROWS):
            self.spark.conf.set(setting.key, cell)
        self.edges = edges
        self.model = graphs.build_graph(edge[:5] for edge in edges)
        self.graph = partition_graph(self.spark.createDataFrame(edges, SCHEMA))
        self.roots = [*random.Random(0).sample(sorted(self.model), 5), 9999]

    def root_table(self):
        return self.spark.createDataFrame(
            [(root,) for root in self.roots], "root bigint"
        )


@pytest.fixture(scope="module")
def streets(spark):
    costs = [None, -1.0, 0.0, 0.0, 0.1, 0.2, 0.3, 1.0, 1.0, 2.0]
    return GraphCase(spark, town(1, costs, costs))


@pytest.fixture(scope="module")
def undirected(spark):
    return GraphCase(
        spark,
        [
            (*edge[:4], edge[3], edge[5])
            for edge in town(2, [0.5, 1.0, 1.0, 2.0, 7.0], [None])
        ],
    )


def test_cell_sizes_are_bounded_and_shared_vertices_are_portals(streets):
    edges = rows_of(streets.graph.edges)
    cells_by_node = {
        node: sorted({e.cell for e in edges if node in (e.source, e.target)})
        for node in streets.model
    }
    assert streets.graph.is_cut and len(edges) == len(streets.edges)
    assert max(Counter(edge.cell for edge in edges).values()) <= CELL_SIZE
    assert_rows_equal(
        rows_of(streets.graph.vertices),
        [(node, cells, len(cells) > 1) for node, cells in cells_by_node.items()],
    )


def test_single_component_is_partitioned_by_default_parallelism(spark):
    graph = partition_graph(spark.createDataFrame(make_grid_edges(50), SCHEMA))
    sizes = Counter(edge.cell for edge in rows_of(graph.edges))
    assert (
        graph.is_cut
        and len(sizes) == spark.sparkContext.defaultParallelism
        and max(sizes.values()) < 2200
    )


def test_high_degree_vertex_is_split_across_cells(spark):
    star = GraphCase(spark, [(leaf, 0, leaf % 150, 1.0, 1.0, 5) for leaf in range(300)])
    assert (
        max(Counter(edge.cell for edge in rows_of(star.graph.edges)).values())
        <= CELL_SIZE * 1.25
    )


def test_connected_components_of_long_chain_across_cells(configure):
    spark = configure({CELL_EDGES: 60})
    rng = random.Random(3)
    links = [
        *pairwise(rng.sample(range(1000), 200)),
        *pairwise(range(2000, 2100)),
        (5000, 5000),
    ]
    edges = spark.createDataFrame(
        [(*link, rng.randrange(99)) for link in links],
        "source bigint, target bigint, place bigint",
    )
    assert_rows_equal(
        rows_of(connected_components(edges)), graphs.islands(links).items()
    )


def test_driving_distance_respects_cost_limit(streets):
    actual = rows_of(search.driving_distance(streets.graph, streets.root_table(), 2.0))
    expected = [
        (root, *item)
        for root in streets.roots
        for item in graphs.shortest_distances(streets.model, root, limit=2).items()
    ]
    assert_rows_equal([(row.root, row.node, row.agg_cost) for row in actual], expected)
    assert_path_trees(streets.model, actual, {root: root for root in streets.roots})


def test_nearest_root(streets):
    actual = rows_of(search.find_nearest_root(streets.graph, streets.root_table()))
    assert_rows_equal(
        [(row.node, row.agg_cost) for row in actual],
        graphs.shortest_distances(streets.model, *streets.roots).items(),
    )
    assert all(
        close(
            row.agg_cost, graphs.shortest_distances(streets.model, row.root)[row.node]
        )
        for row in actual
    )


def test_all_pairs_shortest_paths(spark, streets):
    pairs = [(a, b) for a in [*streets.model, None, 9999] for b in streets.model]
    check_routes = partial(assert_routed, edges=streets.edges, pairs=pairs)
    run_concurrently(
        spark,
        lambda: check_routes(Overlay([streets.graph])),
        lambda: check_routes(Overlay([streets.graph]).with_landmarks(2)),
        # These cells are full, so their shortcuts are not merged into regions. The last case merges them on two levels.
        lambda: check_routes(customize(streets.graph)),
        lambda: check_routes(
            customize(
                partition_graph(spark.createDataFrame(streets.edges, SCHEMA), 6)
            ).with_landmarks(2)
        ),
    )


def test_zones_of_mostly_two_way_streets(streets):
    assert_rows_equal(
        rows_of(get_vertex_zones(with_zones(streets.graph))),
        graphs.label_components(streets.model).items(),
    )


def test_zones_of_directed_cycles_spanning_multiple_cells(spark):
    links = [*pairwise(range(90)), (40, 5), (85, 45)]
    cycles = GraphCase(
        spark,
        [(edge, a, b, 1.0, None, a) for edge, (a, b) in enumerate(links)],
        cell=32,
    )
    assert_rows_equal(
        rows_of(get_vertex_zones(with_zones(cycles.graph))),
        graphs.label_components(cycles.model).items(),
    )


def test_spanning_tree(undirected):
    actual = rows_of(trees.spanning_trees(undirected.graph, undirected.root_table()))
    components = graphs.islands(edge[1:3] for edge in undirected.edges)
    root_by_component = {
        components[root]: root
        for root in sorted(undirected.roots, reverse=True)
        if root in components
    }
    assert_rows_equal(
        [row[:2] for row in actual],
        [
            (vertex, root_by_component[component])
            for vertex, component in components.items()
            if component in root_by_component
        ],
    )
    for root in root_by_component.values():
        tree = [row for row in actual if row.root == root]
        assert close(
            tree[0].tree_cost, graphs.spanning_tree_cost(undirected.model, root)
        )
        assert_depth_first(undirected.model, tree)


def test_bridges(undirected):
    sides = {
        edge[0]: [
            graphs.reachable_without_edge(undirected.model, edge[0], node)
            for node in edge[1:3]
        ]
        for edge in undirected.edges
    }
    expected = [(edge, len(a), len(b)) for edge, (a, b) in sides.items() if a != b]
    assert_rows_equal(
        rows_of(
            trees.find_bridges(undirected.graph).select(
                "edge", "source_side", "target_side"
            )
        ),
        expected,
    )


def test_river_metrics_do_not_depend_on_partitioning(spark):
    edges = town(4, [1.0, 2.5, 4.0], [None])
    edges += [(500 + edge, b, a, *rest) for edge, a, b, *rest in edges[10:100:9]]
    partitioned = GraphCase(spark, edges, cell=60)
    unpartitioned = GraphCase(spark, edges, cell=1000)
    assert partitioned.graph.is_cut and not unpartitioned.graph.is_cut

    def make_check(metric):
        return lambda: assert_rows_equal(
            rows_of(metric(partitioned.graph)), rows_of(metric(unpartitioned.graph))
        )

    run_concurrently(
        spark,
        *map(
            make_check,
            (
                rivers.strahler_order,
                rivers.accumulated_cost,
                rivers.estimate_upstream_size,
            ),
        ),
    )


def test_large_upstream_size_estimates_are_within_tolerance(spark):
    edges = spark.range(60_000).selectExpr(
        "id AS edge",
        "id div 2 AS source",
        "id div 2 + 1 + id % 2 AS target",
        "1D AS cost",
        "double(NULL) AS reverse_cost",
        "id AS place",
    )
    sizes = rows_of(rivers.estimate_upstream_size(partition_graph(edges)))
    assert len(sizes) == 30_002 and all(
        abs(row.n_upstream - row.id - 1) <= 0.1 * (row.id + 1) for row in sizes
    )


def test_graph_algorithms_on_many_random_components_across_cells(spark):
    rng = random.Random(7)
    costs = [None, -1.0, 0.0, 0.0, 0.1, 0.2, 0.3, 1.0, 100.0]
    links = [
        (10 * component + rng.randrange(8), 10 * component + rng.randrange(8))
        for component in [*range(200)] * 14
    ]
    edges = [
        (edge, *link, *rng.choices(costs, k=2), rng.randrange(999))
        for edge, link in enumerate(links)
    ]
    edges_df = spark.createDataFrame(edges, SCHEMA)
    model = graphs.build_graph(edge[:5] for edge in edges)
    graph = partition_graph(edges_df)
    pairs = [(a, a // 10 * 10 + b) for a in model for b in range(0, 8, 2)]

    def check_trees():
        actual = rows_of(
            search.driving_distance(graph, graph.vertices.selectExpr("node AS root"))
        )
        expected = [
            (root, *item)
            for root in model
            for item in graphs.shortest_distances(model, root).items()
        ]
        assert_rows_equal(
            [(row.root, row.node, row.agg_cost) for row in actual], expected
        )
        assert_path_trees(model, actual, {root: root for root in model})

    run_concurrently(
        spark,
        check_trees,
        lambda: assert_routed(Overlay([graph]).with_landmarks(2), edges, pairs),
        lambda: assert_routed(customize(partition_graph(edges_df, 150)), edges, pairs),
        lambda: assert_rows_equal(
            rows_of(get_vertex_zones(with_zones(graph))),
            graphs.label_components(model).items(),
        ),
    )
