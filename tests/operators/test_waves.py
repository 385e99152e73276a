"""Test the iteration count and memory usage of searches within a single cell."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.model import graphs
from tests.model.grids import make_grid_edges
from wayweave.operators.graph.frontier import fill_in
from wayweave.operators.graph.routes import climb_out
from wayweave.operators.graph.trails import GOAL, LABEL
from wayweave.operators.graph.waves import Cell, SearchBatch, WaveLabels


def build_cell(edges, portals):
    edge_table = pa.table(
        [*map(list, zip(*edges))], "edge source target cost reverse_cost place".split()
    )
    portal_table = pa.table({"portal": list(portals), "neighbour": [1] * len(portals)})
    return Cell.of(
        pa.concat_tables([edge_table, portal_table], promote_options="default")
    )


def starts(nodes, **common_fields):
    common_fields |= {"cost": 0.0, "bound": np.inf, "cell": 0}
    return pa.Table.from_pylist(
        [
            {"search": i, "node": node, "root": node, **common_fields}
            for i, node in enumerate(nodes)
        ]
    )


def test_goal_directed_search_converges_quickly_when_target_is_outside_cell(
    monkeypatch,
):
    edges = make_grid_edges(40)
    relax_calls = []
    original_relax = WaveLabels._relax
    monkeypatch.setattr(
        WaveLabels,
        "_relax",
        lambda *args: relax_calls.append(1) or original_relax(*args),
    )
    cell, model = build_cell(edges, [0]), graphs.build_graph(edge[:5] for edge in edges)
    costs_to_corner = graphs.shortest_distances(
        graphs.build_graph((e[0], e[2], e[1], *e[3:5]) for e in edges), 1599
    )
    cell = replace(
        cell,
        potentials=np.array(
            [[-costs_to_corner.get(node, np.inf)] for node in cell.ids]
        ),
    )
    labels = next(
        SearchBatch(cell, starts([0], aim=[0.0])).spread(cell, np.arange(1))
    ).labels()
    expected = {
        node: cost
        for node, cost in graphs.shortest_distances(model, 0).items()
        if node in costs_to_corner
    }
    costs = dict(zip(cell.ids[labels.node], labels.cost))
    assert {node: costs[node] for node in expected} == pytest.approx(expected)
    assert len(relax_calls) <= 100


def measure_rows_and_peak_mb(batches):
    tracemalloc.start()
    try:
        return (
            sum(len(columns["node"]) for columns in batches),
            tracemalloc.get_traced_memory()[1] / 1e6,
        )
    finally:
        tracemalloc.stop()


def make_two_way_grid(side):
    return [(*edge[:4], edge[3], edge[5]) for edge in make_grid_edges(side)]


@pytest.mark.parametrize("role", [LABEL, GOAL])
def test_upward_search_memory_is_bounded_for_many_routes(role):
    cell = build_cell(make_two_way_grid(40), range(0, 1600, 4))
    trail = [{"level": 0, "cell": 0, "from_node": 0, "to_node": 0}]
    requests = starts(
        [i % 1600 for i in range(2500)], role=role, n_labels=0, trail=trail
    )
    n_rows, peak_mb = measure_rows_and_peak_mb(climb_out(cell, requests, level=0))
    assert n_rows == 2500 * (400 + (role == LABEL)) and peak_mb < 120


def test_label_output_memory_is_bounded_for_large_cell():
    cell = build_cell(make_two_way_grid(250), [0])
    roots = starts(range(0, 48_000, 1000), sender=-1, turn=0, depth=0, role=LABEL)
    n_rows, peak_mb = measure_rows_and_peak_mb(fill_in(cell, roots, as_trees=False))
    assert n_rows == 48 * 250 * 250 and peak_mb < 160
