"""Test that many routes through the same cell share searches and still have optimal costs."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_valid_path, assert_routed
from tests.model import graphs
from tests.model.grids import SCHEMA, make_grid_edges
from tests.operators.test_waves import build_cell, make_two_way_grid
from wayweave.operators.graph import matrices
from wayweave.operators.graph.bundles import unbundled
from wayweave.operators.graph.cells import partition_graph
from wayweave.operators.graph.overlay import customize
from wayweave.operators.graph.routes import (
    _concat_legs,
    climb_in_bundles,
    climb_out,
    follow_legs,
    least_costs,
)
from wayweave.operators.graph.tasks import columns_to_table
from wayweave.operators.graph.trails import ANSWER, GOAL, LABEL
from wayweave.operators.graph.waves import WaveLabels


@pytest.fixture
def waves_run(monkeypatch):
    counts, original_run = [], WaveLabels.run
    monkeypatch.setattr(
        WaveLabels,
        "run",
        lambda waves, reach: counts.append(len(waves.leaders))
        or original_run(waves, reach),
    )
    return counts


def make_label_bundle(search, role, labels, bound=np.inf):
    (node, cost), *_ = labels.items()
    trail = [{"level": 0, "cell": 0, "from_node": node, "to_node": node}]
    first_label = {
        "search": search,
        "role": role,
        "cell": 0,
        "node": node,
        "cost": cost,
        "bound": bound,
        "trail": trail,
    }
    return first_label | {
        "n_labels": 0,
        "nodes": [*labels],
        "costs": [*labels.values()],
    }


def run_upward_search(kernel, cell, rows):
    tables = (
        columns_to_table(columns, rows.schema)
        for columns in kernel(cell, rows, level=0)
    )
    return pa.concat_tables([rows.schema.empty_table(), *tables])


def filter_portal_rows(rows):
    return rows.filter(rows["role"].to_numpy() != ANSWER)


@pytest.mark.parametrize("role", [LABEL, GOAL])
def test_bundled_routes_use_one_search_per_portal_and_one_row_per_route(
    role, waves_run
):
    edges, portals = make_two_way_grid(40), range(40)
    rows = pa.Table.from_pylist(
        [make_label_bundle(i, role, {i % 1600: 0.0}) for i in range(3000)]
    )
    actual = filter_portal_rows(
        run_upward_search(climb_in_bundles, build_cell(edges, portals), rows)
    )
    assert sum(waves_run) == 40 and len(actual) == 3000
    model = graphs.build_graph(edge[:5] for edge in edges)
    for row in actual.to_pylist()[::100]:
        expected = graphs.shortest_distances(model, row["search"] % 1600)
        assert dict(zip(row["nodes"], row["costs"])) == pytest.approx(
            {portal: expected[portal] for portal in portals}
        )


def test_falls_back_to_per_route_search_when_matrix_exceeds_size_limit(
    monkeypatch, waves_run
):
    monkeypatch.setattr(matrices, "_MAX_ENTRIES", 100)
    rows = pa.Table.from_pylist(
        [make_label_bundle(i, LABEL, {i: 0.0}) for i in range(300)]
    )
    actual = filter_portal_rows(
        run_upward_search(
            climb_in_bundles, build_cell(make_two_way_grid(40), range(40)), rows
        )
    )
    assert sum(waves_run) == 300 and len(unbundled(actual)) == 300 * 40


VERTEX = st.integers(0, 9)
COST = st.sampled_from([-1.0, 0.0, 1.0, 2.0, 5.0])
ENDPOINT_LABELS = st.dictionaries(VERTEX, st.sampled_from([0.0, 1.0, 4.0]), max_size=3)


@settings(deadline=None, database=None, max_examples=100)
@given(
    st.lists(st.tuples(VERTEX, VERTEX, COST, COST), max_size=20),
    st.sets(VERTEX, min_size=1, max_size=4),
    st.lists(
        st.tuples(
            ENDPOINT_LABELS, ENDPOINT_LABELS, st.sampled_from([3.0, np.inf])
        ).filter(lambda s: s[0] or s[1]),
        min_size=1,
    ),
)
def test_shared_matrices_match_separate_searches_regardless_of_row_order(
    links, portals, searches
):
    self_loops = [(node, node, -1.0, -1.0) for node in range(10)]
    cell = build_cell(
        [(edge, *link, 0) for edge, link in enumerate(links + self_loops)], portals
    )
    rows = pa.Table.from_pylist(
        [
            make_label_bundle(search, role, labels, bound)
            for search, (*endpoint_labels, bound) in enumerate(searches * 40)
            for role, labels in zip((LABEL, GOAL), endpoint_labels)
            if labels
        ]
    )

    def normalize_result(result, labels):
        answers = (
            result.filter(result["role"].to_numpy() == ANSWER)
            .group_by("search")
            .aggregate([("cost", "min")])
        )
        min_costs = {
            row["search"]: row["cost_min"]
            for row in answers.to_pylist()
            if row["cost_min"] < np.inf
        }
        portal_labels = set()
        for row in labels.to_pylist():
            frontier_node = (
                row["trail"][0]["from_node"]
                if row["role"] == GOAL
                else row["trail"][-1]["to_node"]
            )
            portal_labels.add(
                (
                    *(
                        row[name]
                        for name in ("search", "role", "node", "cost", "bound")
                    ),
                    frontier_node,
                )
            )
        return min_costs, {
            (*label[:4], min(label[4], 1e300), label[5]) for label in portal_labels
        }

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(matrices, "_LEAST_SAVING", 1)
        assert matrices.build_matrices_if_cheaper(cell, rows)[1].any()
        shared, retried = (
            run_upward_search(climb_in_bundles, cell, ordered)
            for ordered in (rows, rows[::-1])
        )
    separate = run_upward_search(climb_out, cell, unbundled(rows))
    assert shared.equals(retried)
    assert normalize_result(
        shared, unbundled(filter_portal_rows(shared))
    ) == normalize_result(separate, filter_portal_rows(separate))


@pytest.mark.parametrize("outwards", [True, False])
def test_legs_to_or_from_same_portal_share_one_search(outwards, waves_run):
    edges = make_two_way_grid(40)
    portals = (0, 20, 39)
    model = graphs.build_graph(edge[:5] for edge in edges)
    costs = {portal: graphs.shortest_distances(model, portal) for portal in portals}
    pairs = [
        (portal, node)[:: 1 if outwards else -1]
        for portal in portals
        for node in range(1000, 1600)
    ]
    legs = pa.table([*map(list, zip(*pairs))], ["from_node", "to_node"])
    actual = pa.concat_tables(
        map(pa.table, follow_legs(build_cell(edges, portals), legs, level=0))
    ).to_pylist()
    assert sum(waves_run) == 3 and sorted(
        (row["from_node"], row["to_node"]) for row in actual
    ) == sorted(pairs)
    for row in actual:
        endpoints, steps = (row["from_node"], row["to_node"]), row["steps"]
        nodes, edge_ids = (
            [step[field] for step in steps] for field in ("node", "edge")
        )
        assert_valid_path(
            model,
            [*nodes, endpoints[1]],
            edge_ids,
            endpoints,
            costs[min(endpoints)][max(endpoints)],
        )
        assert all(
            step["forward"] == (edges[step["edge"]][1] == step["node"])
            for step in steps
        )


def test_concat_legs_removes_cycle_from_long_route(spark):
    nodes = "IF(id = 0, sequence(0L, 20001L), sequence(20000L, 39999L))"
    legs = spark.range(2).selectExpr(
        "struct(0L AS from_node, 40000L AS to_node) AS route",
        "array(id) AS position",
        f"transform({nodes}, node -> struct(node, id AS edge, true AS forward, 0D AS cost)) AS steps",
    )
    nodes, edge_ids = _concat_legs(legs).select("steps.node", "steps.edge").first()
    assert nodes == list(range(40_000)) and edge_ids == [0] * 20_000 + [1] * 20_000


def test_pairs_within_small_component_share_one_search_per_origin(spark):
    small_grid = make_two_way_grid(14)
    large_grid = [
        (*edge[:5], edge[5] + 1000) for edge in make_grid_edges(36, first_id=1000)
    ]
    overlay = customize(
        partition_graph(spark.createDataFrame(small_grid + large_grid, SCHEMA))
    )
    pairs = spark.range(196 * 196).selectExpr(
        "id div 196 AS from_node", "id % 196 AS to_node"
    )
    n_routes, n_labels = (
        least_costs(overlay, pairs).selectExpr("count(*)", "sum(n_labels)").first()
    )
    assert n_routes == 196 * 195 and n_labels <= 2 * n_routes


def test_large_route_batch_is_exact_across_all_overlay_levels(spark):
    edges = make_grid_edges(60)
    overlay = customize(
        partition_graph(spark.createDataFrame(edges, SCHEMA), cell_edges=300)
    )
    assert len(overlay.levels) == 3
    assert_routed(
        overlay,
        edges,
        [(origin, goal) for origin in (0, 1830) for goal in range(0, 3600, 2)],
    )
