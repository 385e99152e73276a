"""Test the correctness and memory usage of sweeps, which compute many routes through a cell in one batch."""

from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_valid_path
from tests.model import graphs
from tests.model.grids import make_grid_edges
from tests.operators.test_shared_searches import (
    COST,
    ENDPOINT_LABELS,
    VERTEX,
    filter_portal_rows,
    make_label_bundle,
    run_upward_search,
)
from tests.operators.test_waves import (
    build_cell,
    measure_rows_and_peak_mb,
    make_two_way_grid,
)
from wayweave.operators.graph import elimination
from wayweave.operators.graph.bundles import unbundled
from wayweave.operators.graph.routes import (
    OD_PAIR_COLUMNS,
    climb_in_bundles,
    climb_out,
    follow_legs,
)
from wayweave.operators.graph.trails import ANSWER, GOAL, LABEL
from wayweave.operators.graph.waves import WaveLabels

LINKS = st.lists(st.tuples(VERTEX, VERTEX, COST, COST), max_size=20)


@pytest.fixture
def no_waves(monkeypatch):
    monkeypatch.setattr(
        WaveLabels, "run", lambda *_: pytest.fail("routes were searched one by one")
    )


def with_all_vertices(links):
    return [
        (edge, *link, 0)
        for edge, link in enumerate(
            links + [(node, node, -1.0, -1.0) for node in range(10)]
        )
    ]


def bundles_to_table(bundles):
    leg_type = pa.struct(
        {
            "level": pa.int32(),
            "cell": pa.int32(),
            "from_node": pa.int64(),
            "to_node": pa.int64(),
        }
    )
    trail = pa.array([row["trail"] for row in bundles], pa.list_(leg_type))
    return (
        pa.Table.from_pylist(bundles)
        .drop_columns("trail")
        .append_column("trail", trail)
    )


def make_request_table(pairs):
    bundles = (
        make_label_bundle(search_id, role, {node: 0.0})
        for search_id, pair in enumerate(pairs)
        for role, node in zip((LABEL, GOAL), pair)
    )
    return bundles_to_table([*bundles])


def get_best_costs(results):
    answers = (
        results.filter(results["role"].to_numpy() == ANSWER)
        .group_by("search")
        .aggregate([("cost", "min")])
    )
    return {
        row["search"]: row["cost_min"]
        for row in answers.to_pylist()
        if row["cost_min"] < np.inf
    }


def assert_shortest_path_costs(results, edges, pairs):
    model = graphs.build_graph(edge[:5] for edge in edges)
    best_costs = get_best_costs(results)
    for i in range(0, len(pairs), 50):
        assert best_costs.get(i) == pytest.approx(
            graphs.shortest_distances(model, pairs[i][0]).get(pairs[i][1]), rel=1e-12
        )


def test_many_od_pairs_are_routed_without_individual_searches(no_waves):
    edges = make_grid_edges(60)
    pairs = [(node, (node * 7 + 1800) % 3600) for node in range(1, 3600, 3)]
    assert_shortest_path_costs(
        run_upward_search(
            climb_in_bundles, build_cell(edges, range(60)), make_request_table(pairs)
        ),
        edges,
        pairs,
    )


@pytest.mark.parametrize("limit", ["_MAX_ARCS", "_MAX_OPEN_ARCS"])
def test_cell_over_arc_limit_falls_back_to_exact_search(limit, monkeypatch):
    monkeypatch.setattr(elimination, limit, 6000)
    edges = make_grid_edges(40)
    pairs = [(node, 1599 - node) for node in range(1600)]
    assert (
        elimination.build_elimination_if_cheaper(build_cell(edges, [0]), np.inf) is None
    )
    assert_shortest_path_costs(
        run_upward_search(
            climb_in_bundles, build_cell(edges, [0]), make_request_table(pairs)
        ),
        edges,
        pairs,
    )


@settings(deadline=None, database=None, max_examples=100)
@given(
    LINKS,
    st.sets(VERTEX, min_size=1, max_size=4),
    st.lists(
        st.tuples(
            ENDPOINT_LABELS, ENDPOINT_LABELS, st.sampled_from([3.0, np.inf])
        ).filter(lambda s: s[0] or s[1]),
        min_size=1,
    ),
    st.integers(0, 10),
)
def test_sweeps_match_individual_searches_regardless_of_row_order(
    links, portals, searches, n_core_vertices
):
    edges = with_all_vertices(links)
    cell = build_cell(edges, portals)
    model = graphs.build_graph(edge[:5] for edge in edges)
    bundle_args = [
        (search_id, role, labels, bound)
        for search_id, (*endpoints, bound) in enumerate(searches)
        for role, labels in enumerate(endpoints)
    ]
    requests = bundles_to_table(
        [make_label_bundle(*args) for args in bundle_args if args[2]]
    )
    with pytest.MonkeyPatch.context() as patch:
        for name, value in {
            "_LEAST_SPARED_LABELS": 0,
            "_CORE_VERTICES": n_core_vertices,
            "_SWEPT_SEARCHES": 3,
        }.items():
            patch.setattr(elimination, name, value)
        actual, actual_reversed = (
            run_upward_search(climb_in_bundles, cell, ordered)
            for ordered in (requests, requests[::-1])
        )
    expected = run_upward_search(climb_out, cell, unbundled(requests))
    portal_rows = unbundled(filter_portal_rows(actual)).to_pylist()

    def to_label_set(rows):
        return {
            (
                row["search"],
                row["role"],
                row["node"],
                row["cost"],
                min(row["bound"], 1e300),
            )
            for row in rows
        }

    def get_leg_cost(leg):
        return graphs.shortest_distances(model, leg["from_node"])[leg["to_node"]]

    assert actual.equals(actual_reversed)
    assert get_best_costs(actual) == get_best_costs(expected) and to_label_set(
        portal_rows
    ) == to_label_set(filter_portal_rows(expected).to_pylist())
    for row in portal_rows + [
        row for row in actual.to_pylist() if row["role"] == ANSWER and row["trail"]
    ]:
        (source_costs, target_costs, _), leg = (
            searches[row["search"]],
            row["trail"][row["role"] != GOAL],
        )
        initial_cost = 0 if row["role"] == GOAL else source_costs[leg["from_node"]]
        assert row["cost"] == initial_cost + get_leg_cost(leg) + (
            0 if row["role"] == LABEL else target_costs[leg["to_node"]]
        )


def test_lane_memory_is_bounded_for_many_od_pairs():
    cell = build_cell(make_two_way_grid(60), range(60))
    pairs = [(i % 1000, i * 7 % 3600) for i in range(3600)]
    n_rows, peak_mb = measure_rows_and_peak_mb(
        climb_in_bundles(cell, make_request_table(pairs), level=0)
    )
    assert n_rows >= 2 * 3600 and peak_mb < 45


def assert_reconstructed_paths(edges, portals, pairs, stride=1):
    model = graphs.build_graph(edge[:5] for edge in edges)
    legs = pa.table([*map(list, zip(*pairs))], OD_PAIR_COLUMNS)
    costs = {
        start: graphs.shortest_distances(model, start)
        for start in {start for start, _ in pairs[::stride]}
    }
    paths = [
        row
        for batch in follow_legs(build_cell(edges, portals), legs, level=0)
        for row in pa.table(batch).to_pylist()
    ]
    paths = [row for row in paths if row["from_node"] in costs]
    endpoints = [(row["from_node"], row["to_node"]) for row in paths]
    assert sorted(endpoints) == sorted(
        (start, end) for start, end in pairs if end in costs.get(start, ())
    )
    for (start, end), row in zip(endpoints, paths):
        node_ids, edge_ids = (
            [step[field] for step in row["steps"]] for field in ("node", "edge")
        )
        assert_valid_path(
            model, [*node_ids, end], edge_ids, (start, end), costs[start][end]
        )


def test_legs_of_many_portals_are_reconstructed_without_individual_searches(no_waves):
    pairs = [(portal, 3599 - portal) for portal in range(600)] + [
        (node, 0) for node in range(2000, 2100)
    ]
    assert_reconstructed_paths(make_two_way_grid(60), range(600), pairs, stride=20)


@settings(deadline=None, database=None, max_examples=100)
@given(LINKS, st.integers(0, 10))
def test_sweeps_return_acyclic_shortest_paths_with_zero_cost_edges(
    links, n_core_vertices
):
    with pytest.MonkeyPatch.context() as patch:
        for name, value in {
            "_LEAST_SPARED_LABELS": 0,
            "_CORE_VERTICES": n_core_vertices,
            "_SWEPT_SEARCHES": 3,
        }.items():
            patch.setattr(elimination, name, value)
        assert_reconstructed_paths(
            with_all_vertices(links), [0], [*permutations(range(10), 2)]
        )


def test_cost_only_routes_emit_one_portal_row_per_direction(monkeypatch):
    monkeypatch.setattr(elimination, "_LEAST_SPARED_LABELS", 0)
    cell = build_cell(make_two_way_grid(20), range(20))
    nodes_by_role = {LABEL: range(40, 60), GOAL: range(380, 400)}
    endpoints = [(0, LABEL), (1, GOAL), (2, LABEL), (2, GOAL)]
    requests = bundles_to_table(
        [
            make_label_bundle(search_id, role, dict.fromkeys(nodes_by_role[role], 1.0))
            for search_id, role in endpoints
        ]
    )
    traced, cost_only = (
        run_upward_search(partial(climb_in_bundles, traced=flag), cell, requests)
        for flag in (True, False)
    )

    def get_portal_labels(results):
        names = ["search", "role", "node", "cost"]
        return (
            unbundled(filter_portal_rows(results))
            .select(names)
            .sort_by([(name, "ascending") for name in names])
        )

    assert (
        get_portal_labels(cost_only).equals(get_portal_labels(traced))
        and get_best_costs(cost_only) == get_best_costs(traced) != {}
    )
    assert (
        len(filter_portal_rows(cost_only)) == 2 and len(filter_portal_rows(traced)) > 10
    )
