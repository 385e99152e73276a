import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import rows_of
from tests.model import graphs
from tests.model.grids import make_grid_edges
from wayweave.operators.graph.shortcuts import shorten_cell

VERTEX = st.integers(0, 14)
COST = st.sampled_from([-1.0, 0.0, 1.0, 1.0, 2.0, 5.0])


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(VERTEX, VERTEX, COST, COST), min_size=1, max_size=40),
    st.sets(VERTEX, max_size=5),
)
def test_shortcuts_preserve_shortest_distances_between_portals(links, portals):
    edges = [
        (edge, *link, 0, 3, link[0] in portals, link[1] in portals)
        for edge, link in enumerate(links)
    ]
    names = "edge source target cost reverse_cost place cell source_portal target_portal".split()
    (columns,) = shorten_cell(pa.table([*map(list, zip(*edges))], names))
    shortcuts = [tuple(row.values()) for row in pa.table(columns).to_pylist()]
    model, overlay = (
        graphs.build_graph(edge[:5] for edge in rows) for rows in (edges, shortcuts)
    )
    assert sum(map(len, overlay.values())) <= sum(map(len, model.values()))
    assert portals & model.keys() <= overlay.keys() and all(
        edge[0] >> 32 == 3 for edge in shortcuts
    )
    for start in portals:
        actual, expected = (
            graphs.shortest_distances(network, start) for network in (overlay, model)
        )
        assert [actual.get(end) for end in portals] == [
            expected.get(end) for end in portals
        ]
    for start, arcs in overlay.items():
        assert all(
            graphs.shortest_path_cost(model, start, end) <= cost
            for end, cost, _ in arcs
        )


def compute_shortcuts(edges, portals):
    names = "edge source target cost reverse_cost place cell source_portal target_portal".split()
    flagged_edges = [
        (*edge, 0, edge[1] in portals, edge[2] in portals) for edge in edges
    ]
    (columns,) = shorten_cell(pa.table([*map(list, zip(*flagged_edges))], names))
    shortcuts = [tuple(row.values()) for row in pa.table(columns).to_pylist()]
    for start in portals:
        actual, expected = (
            graphs.shortest_distances(graphs.build_graph(e[:5] for e in rows), start)
            for rows in (shortcuts, edges)
        )
        assert [actual.get(end) for end in portals] == pytest.approx(
            [expected.get(end) for end in portals]
        )
    return shortcuts


@pytest.mark.parametrize("side", [20, 60])
def test_shortcut_count_is_bounded_regardless_of_grid_size(side):
    assert (
        len(
            compute_shortcuts(
                make_grid_edges(side), (0, side - 1, side * (side - 1), side * side - 1)
            )
        )
        <= 12
    )


def test_component_over_pruning_limit_preserves_shortest_distances(monkeypatch):
    monkeypatch.setattr("wayweave.operators.graph.shortcuts._MAX_THROUGH_LABELS", 400)
    shortcuts = compute_shortcuts(
        [*make_grid_edges(30), *make_grid_edges(10, first_id=5000)],
        (0, 29, 870, 899, 5000, 5099),
    )
    assert (
        sum(edge[1] < 5000 for edge in shortcuts) > 100
        and sum(edge[1] >= 5000 for edge in shortcuts) == 1
    )
