import random

import pytest

from tests.helpers import assert_rows_equal, rows_of
from tests.model.grids import make_grid_edges
from wayweave.operators.disruptions import compute_way_disruptions
from wayweave.operators.graph.cells import GRAPH_COLUMNS

CHANGES_SCHEMA = "edge bigint, cost double, reverse_cost double"
DEAD_END_EDGE = (9000, 0, 9000, 1.0, -1.0, 0)
EDGES = [*make_grid_edges(22), DEAD_END_EDGE]


def apply_cost_changes(edges, changes):
    costs_by_edge = {edge: new_costs for edge, *new_costs in changes}
    return [
        (*edge[:3], *costs_by_edge.get(edge[0], edge[3:5]), edge[5]) for edge in edges
    ]


def generate_cost_changes(edges, n_changes, seed):
    """Generate random cost changes: closures, congestion, faster roads and one-way streets opened in reverse."""
    rng = random.Random(seed)
    sampled_edges = rng.sample(edges, n_changes)
    return [
        (edge[0], rng.choice([None, 0.0, 0.1, 9.0]), rng.choice([0.1, 9.0]))
        for edge in sampled_edges
    ]


def collect_overlay_levels(overlay):
    return [
        (level.n_edges, set(rows_of(level.edges.select(*GRAPH_COLUMNS, "cell"))))
        for level in overlay.levels
    ]


def test_edits_close_roads_and_scale_travel_times_by_speed_limit(spark):
    road_tags = {"highway": "primary"}
    edits = {
        1: (2, "delete", None),
        2: (2, "modify", {"highway": "construction"}),
        3: (2, "modify", road_tags | {"maxspeed": "25"}),
        4: (2, "modify", road_tags | {"maxspeed:backward": "100"}),
        5: (2, "modify", road_tags | {"maxspeed": "0"}),
        6: (2, "modify", road_tags | {"name": "High Street"}),
        7: (1, "delete", None),
        8: (2, "delete", None),
        9: (1, "create", road_tags),
    }
    state_schema = "nodes array<bigint>, tags map<string, string>"
    ways = [
        (way_id, 1, [1, 2], road_tags if way_id < 8 else None) for way_id in range(1, 9)
    ] * 2
    change_feed = [
        (way_id, way_id, version, op, [1, 2], tags)
        for way_id, (version, op, tags) in edits.items()
    ] * 2
    actual = compute_way_disruptions(
        spark.createDataFrame(ways, f"id bigint, version int, {state_schema}"),
        spark.createDataFrame(
            change_feed,
            f"change_id bigint, id bigint, version int, op string, {state_schema}",
        ),
    )
    assert_rows_equal(
        rows_of(actual),
        [(1, None, None), (2, None, None), (3, 2.0, 2.0), (4, 1.0, 0.5)],
    )
