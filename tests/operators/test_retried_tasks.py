"""Test that tie-breaking is deterministic, since a retried task receives its rows in a different order."""

import math
import random
from functools import partial

import pyarrow as pa
import pytest

from wayweave.operators.graph import frontier, routes, shortcuts, strong, trees
from wayweave.operators.graph.trails import GOAL, LABEL
from wayweave.operators.graph.waves import Cell

LINKS = [(node, node + step) for node in range(30) for step in (1, 6)]
TREE_LINKS = [((node - 1) // 3, node) for node in range(1, 30)]
PORTALS = (7, 20, 33)
START_LABEL = {"role": LABEL, "cost": 0.0, "bound": math.inf}
SEEDS = [
    {
        "search": 0,
        "node": node,
        "root": node,
        **START_LABEL,
        "n_lanes": 1,
        "depth": 0,
        "sender": -1,
        "turn": 0,
        "key": 0.0,
    }
    for node in (0, 2, 12, 14, 28)
]
PAIRS = [(origin, goal) for origin in (0, 9) for goal in range(20, 30)]
LEGS = [
    {"search": search, "from_node": a, "to_node": b}
    for search, (a, b) in enumerate(PAIRS)
]
ENDPOINT_ROWS = [
    {"search": search, "node": node, **START_LABEL, "role": role, "n_labels": 0}
    | {"trail": [{"level": 0, "cell": 0, "from_node": node, "to_node": node}]}
    for search, pair in enumerate(PAIRS)
    for role, node in zip((LABEL, GOAL), pair)
]


def make_edge_rows(links):
    defaults = {"cost": 1.0, "reverse_cost": 1.0, "place": 0, "root": 0}
    return [
        {
            "edge": edge,
            "source": a,
            "target": b,
            "source_portal": a in PORTALS,
            "target_portal": b in PORTALS,
            **defaults,
        }
        for edge, (a, b) in enumerate(links)
    ]


def shuffle_rows(seed, *row_lists):
    tables = [
        pa.Table.from_pylist([{"cell": 0, **row} for row in rows]) for rows in row_lists
    ]
    table = pa.concat_tables(tables, promote_options="default")
    return table.take(random.Random(seed).sample(range(len(table)), len(table)))


def collect_sorted_rows(batches):
    return sorted(
        repr(row) for columns in batches for row in pa.table(columns).to_pylist()
    )


@pytest.mark.parametrize(
    ("kernel", "links"),
    [
        (strong._assign_local_zones, LINKS),
        (trees._compute_cell_spanning_forest, LINKS),
        (trees._number_cell_tour_steps, TREE_LINKS),
        (shortcuts.shorten_cell, LINKS),
    ],
)
def test_output_does_not_depend_on_edge_order(kernel, links):
    first, *others = (
        collect_sorted_rows(kernel(shuffle_rows(seed, make_edge_rows(links))))
        for seed in range(3)
    )
    assert first and others == [first] * 2


@pytest.mark.parametrize(
    ("kernel", "requests"),
    [
        (
            partial(frontier.advance, turn=1, limit=math.inf, level=0, as_trees=True),
            SEEDS,
        ),
        (partial(frontier.fill_in, as_trees=True), SEEDS),
        (partial(frontier.fill_in, as_trees=False), SEEDS),
        (partial(routes.climb_out, level=0), ENDPOINT_ROWS),
        (partial(routes.follow_legs, level=0), LEGS),
    ],
)
def test_output_does_not_depend_on_search_order(kernel, requests):
    portal_neighbours = [
        {"portal": portal, "neighbour": cell} for portal in PORTALS for cell in (0, 1)
    ]
    first, *others = (
        collect_sorted_rows(
            kernel(
                Cell.of(shuffle_rows(seed, make_edge_rows(LINKS), portal_neighbours)),
                shuffle_rows(seed, requests),
            )
        )
        for seed in range(3)
    )
    assert first and others == [first] * 2
