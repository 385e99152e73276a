"""Test that a routing task's memory usage, excluding its cell, stays low for large regions and long routes."""

import mmap
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.operators.test_sweeps import assert_reconstructed_paths
from tests.operators.test_waves import (
    build_cell,
    measure_rows_and_peak_mb,
    starts,
    make_two_way_grid,
)
from wayweave.operators.graph import elimination, lanes, shortcuts
from wayweave.operators.graph.routes import climb_out, follow_legs
from wayweave.operators.graph.tasks import apply_per_group, extend_schema
from wayweave.operators.graph.trails import GOAL


def make_grid_cell(width, height, portals):
    """Build the edge table of one cell: a synthetic grid of two-way streets with integer-valued costs."""
    node_ids = np.arange(width * height)
    eastbound_sources = node_ids[node_ids % width < width - 1]
    northbound_sources = node_ids[:-width]
    endpoints = {
        "source": np.append(eastbound_sources, northbound_sources),
        "target": np.append(eastbound_sources + 1, northbound_sources + width),
    }
    edge_ids = np.arange(len(endpoints["source"]))
    cost = np.random.default_rng(0).integers(10, 30, len(edge_ids)).astype(float)
    portal_flags = {
        f"{endpoint}_portal": np.isin(nodes, portals)
        for endpoint, nodes in endpoints.items()
    }
    return pa.table(
        endpoints
        | portal_flags
        | {
            "edge": edge_ids,
            "cost": cost,
            "reverse_cost": cost,
            "place": edge_ids,
            "cell": edge_ids * 0,
        }
    )


def measure_peak_memory_mb(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def compute_cell_shortcuts(edges):
    return pa.table(next(shortcuts.shorten_cell(edges)))


def test_shortcut_memory_is_bounded_for_large_region():
    edges = make_grid_cell(300, 300, portals=[0, 89_999])
    shortcut_edges, peak_mb = measure_peak_memory_mb(
        lambda: compute_cell_shortcuts(edges)
    )
    assert (
        shortcut_edges.select(["source", "target"]).to_pylist()
        == [{"source": 0, "target": 89_999}]
        and peak_mb < 60
    )


def test_shortcuts_are_independent_of_arc_block_size(monkeypatch):
    edges = make_grid_cell(20, 20, portals=range(0, 400, 23))
    expected = compute_cell_shortcuts(edges)
    monkeypatch.setattr(shortcuts, "_BLOCK_ARCS", 7)
    assert compute_cell_shortcuts(edges).equals(expected)


def test_path_reconstruction_memory_is_bounded_for_many_long_routes():
    cell = build_cell([(i, i, i + 1, 1.0, 1.0, 0) for i in range(4000)], [0])
    legs = pa.table({"from_node": [0] * 1000, "to_node": range(3000, 4000)})

    def compute_path_lengths():
        return [
            n
            for batch in follow_legs(cell, legs, level=0)
            for n in batch["steps"].value_lengths().to_pylist()
        ]

    n_steps, peak_mb = measure_peak_memory_mb(compute_path_lengths)
    assert n_steps == [*range(3000, 4000)] and peak_mb < 50


@pytest.mark.parametrize("least_spared", [0, np.inf], ids=["swept", "searched"])
def test_routes_longer_than_step_batch_are_not_truncated(least_spared, monkeypatch):
    monkeypatch.setattr("wayweave.operators.graph.walks._WALKED_STEPS", 9)
    monkeypatch.setattr(elimination, "_LEAST_SPARED_LABELS", least_spared)
    assert_reconstructed_paths(
        make_two_way_grid(10),
        [0],
        [(start, end) for start in (0, 99) for end in range(1, 99)],
    )


def test_worker_releases_memory_between_groups(spark):
    groups_df = spark.range(2).coalesce(1)
    retained_arrays = []

    def kernel(rows):
        n_pages = int(Path("/proc/self/statm").read_text().split()[1])
        # Retain a few arrays to fragment the heap so that it cannot shrink on its own.
        retained_arrays.extend([np.ones(10_000) for _ in range(2500)][99::100])
        yield {"id": rows["id"], "mb_at_start": [n_pages * mmap.PAGESIZE / 1e6]}

    mb_at_start = dict(
        apply_per_group(
            groups_df, ["id"], kernel, extend_schema(groups_df, "mb_at_start double")
        ).collect()
    )
    assert mb_at_start[1] - mb_at_start[0] < 50


def test_cell_serialization_makes_few_copies():
    edges = make_grid_cell(300, 300, portals=[])
    rows = pa.concat_tables(
        [pa.table({"portal": [7], "neighbour": [1]}), edges], promote_options="default"
    )
    serialized, peak_mb = measure_peak_memory_mb(
        lambda: pa.table(
            next(lanes._serialize_cell(rows.append_column("n_lanes", rows["cell"])))
        )
    )
    cell = lanes._deserialize_cell(serialized["arrays"][0])
    assert len(cell.tail) == 2 * len(edges) and cell.ids[cell.portal].tolist() == [7]
    assert peak_mb < 2.7 * serialized.nbytes / 1e6


def test_upward_search_memory_grows_sublinearly_with_region_size():
    trail = [{"level": 0, "cell": 0, "from_node": 0, "to_node": 0}]
    requests = starts(range(1, 49), role=GOAL, n_labels=0, trail=trail)
    small, large = (
        measure_rows_and_peak_mb(
            climb_out(build_cell(make_two_way_grid(side), [0]), requests, 0)
        )
        for side in (140, 280)
    )
    assert small[0] == large[0] == 48 and large[1] < 2 * small[1]
