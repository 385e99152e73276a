"""Test that top-level searches use the cell's potentials as their heuristic and still share work in large batches."""

from dataclasses import replace

import numpy as np
import pytest

from tests.model import graphs
from tests.operators.test_shared_searches import make_label_bundle, run_upward_search
from tests.operators.test_sweeps import get_best_costs, bundles_to_table
from tests.operators.test_waves import build_cell, make_two_way_grid
from wayweave.operators.graph.routes import climb_in_bundles
from wayweave.operators.graph.trails import GOAL, LABEL


@pytest.mark.parametrize("n_searches", [1, 500])
def test_cell_potentials_prune_labels_without_per_bundle_heuristic(n_searches):
    edges = make_two_way_grid(30)
    baseline_cell = build_cell(edges, [0])
    reference_graph = graphs.build_graph(edge[:5] for edge in edges)
    landmark_distances = np.array(
        [
            [
                *map(
                    graphs.shortest_distances(reference_graph, corner).get,
                    baseline_cell.ids,
                )
            ]
            for corner in (0, 29, 870, 899)
        ]
    ).T
    cell_with_potentials = replace(
        baseline_cell, potentials=np.hstack([landmark_distances, -landmark_distances])
    )
    costs_by_kind = {LABEL: {305: 0.0, 335: 1.0}, GOAL: {325: 2.0, 385: 0.0}}
    rows = bundles_to_table(
        [
            make_label_bundle(search_id, *entry)
            for search_id in range(n_searches)
            for entry in costs_by_kind.items()
        ]
    )
    expected_cost = min(
        seed_cost + graphs.shortest_distances(reference_graph, seed)[goal] + goal_cost
        for seed, seed_cost in costs_by_kind[LABEL].items()
        for goal, goal_cost in costs_by_kind[GOAL].items()
    )
    result = run_upward_search(climb_in_bundles, cell_with_potentials, rows)
    baseline_result = run_upward_search(climb_in_bundles, baseline_cell, rows[:2])
    assert get_best_costs(result) == pytest.approx(
        dict.fromkeys(range(n_searches), expected_cost)
    )
    assert (
        result["n_labels"].to_numpy().sum()
        < 0.6 * n_searches * baseline_result["n_labels"].to_numpy().sum()
    )
