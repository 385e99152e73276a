import math

import pytest

from tests.helpers import assert_routed, rows_of
from tests.model import graphs
from tests.model.grids import SCHEMA, make_grid_edges, place, random_pairs
from wayweave.operators.graph.cells import partition_graph
from wayweave.operators.graph.landmarks import choose_landmarks
from wayweave.operators.graph.overlay import Overlay
from wayweave.session import run_concurrently

# A large grid, a small disconnected grid, a sink vertex (8000), and a vertex (8001) that leads only to the sink.
EDGES = [
    *make_grid_edges(42),
    *make_grid_edges(4, first_id=9000),
    *((-node, node, 8000, 1.0, None, place(16, 2)) for node in (100, 8001)),
]


@pytest.fixture(scope="module")
def directed(spark):
    return Overlay(
        [partition_graph(spark.createDataFrame(EDGES, SCHEMA))]
    ).with_landmarks(8)


def test_each_component_has_landmarks_on_its_periphery(directed):
    landmarks = rows_of(choose_landmarks(directed.levels[0], 8))
    assert sorted(row[:2] for row in landmarks) == [
        (component, index) for component in (0, 9000) for index in range(8)
    ]
    for index, node in (row[1:] for row in landmarks if row.island == 0):
        y, x = (value - 20.5 for value in divmod(node, 42))
        assert (
            x * math.cos(index * math.pi / 4) + y * math.sin(index * math.pi / 4) > 19
        )


def test_potentials_satisfy_triangle_inequality(directed):
    potentials = {row.node: row.potentials for row in rows_of(directed.landmarks)}
    model = graphs.build_graph(edge[:5] for edge in EDGES)
    assert potentials.keys() == model.keys() and potentials[8000][8:] == [-math.inf] * 8
    for tail, arcs in model.items():
        for head, cost, _ in arcs:
            assert all(
                after <= before + cost + 1e-9
                for before, after in zip(potentials[tail], potentials[head])
            )


def test_landmarks_preserve_route_costs_with_at_most_half_the_labels(spark, directed):
    pairs = sorted(
        {*random_pairs(EDGES, 1000), (8000, 0), (0, 8000), (8001, 8000), (9000, 9015)}
    )
    assert directed.levels[0].is_cut
    n_landmark_labels, n_baseline_labels = run_concurrently(
        spark,
        lambda: assert_routed(directed, EDGES, pairs),
        lambda: assert_routed(Overlay(directed.levels), EDGES, pairs),
    )
    model = graphs.build_graph(edge[:5] for edge in EDGES)
    settled = [
        graphs.shortest_distances(model, origin, goal=goal) for origin, goal in pairs
    ]
    n_dijkstra_labels = sum(
        len(labels) for labels, (_, goal) in zip(settled, pairs) if goal in labels
    )
    assert n_landmark_labels <= min(n_baseline_labels, n_dijkstra_labels) / 2
