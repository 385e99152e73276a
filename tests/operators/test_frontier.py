"""Test what each search pass shuffles on a partitioned graph, and the order in which labels are processed."""

import json
import logging
import math
import subprocess
import sys
from collections import Counter
from pathlib import Path

from tests.helpers import assert_path_trees, assert_rows_equal, rows_of
from tests.model import graphs
from tests.model.grids import SCHEMA, make_grid_edges
from wayweave.operators.graph import lanes
from wayweave.operators.graph.cells import partition_graph
from wayweave.operators.graph.search import driving_distance, find_reachable
from wayweave.session import build_session

GRID_SIZE = 100


def log_a_search(log_dir):
    """Run a search with event logging. Needs its own process, as logging can only be enabled at session startup."""
    log_conf = {
        "enabled": "true",
        "dir": log_dir,
        "compress": "false",
        "rolling.enabled": "false",
    }
    conf = {f"spark.eventLog.{key}": value for key, value in log_conf.items()} | {
        "spark.sql.shuffle.partitions": "4"
    }
    spark = build_session(
        "local[4]", conf | {"spark.checkpoint.dir": f"{log_dir}/shared"}
    )
    graph = partition_graph(spark.createDataFrame(make_grid_edges(GRID_SIZE), SCHEMA))
    spark.sparkContext.setLocalProperty("phase", "search")
    find_reachable(graph, spark.range(1).toDF("root"))
    spark.stop()


def test_passes_after_the_first_shuffle_only_labels(tmp_path):
    command = [
        sys.executable,
        "-c",
        f"import {__name__} as test; test.log_a_search({str(tmp_path)!r})",
    ]
    subprocess.run(command, cwd=Path(__file__).parents[2], check=True, timeout=600)
    execution_by_stage = {}
    shuffle_bytes = Counter()
    pass_execution_ids = []
    for event in map(
        json.loads, next(tmp_path.glob("local-*")).read_text().splitlines()
    ):
        if (
            event["Event"] == "SparkListenerStageSubmitted"
            and "phase" in event["Properties"]
        ):
            execution_by_stage[event["Stage Info"]["Stage ID"]] = int(
                event["Properties"]["spark.sql.execution.id"]
            )
        elif event["Event"] == "SparkListenerTaskEnd":
            bytes_written = event["Task Metrics"]["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            shuffle_bytes[execution_by_stage.get(event["Stage ID"])] += bytes_written
        elif (
            event["Event"].endswith("SQLExecutionStart")
            and "InArrow" in event["physicalPlanDescription"]
        ):
            pass_execution_ids.append(event["executionId"])
    first, *later = (shuffle_bytes[execution_id] for execution_id in pass_execution_ids)
    assert (
        len(later) >= 3
        and first > 20 * len(make_grid_edges(GRID_SIZE))
        and max(later) < first / 20
    )


def test_high_cost_label_is_deferred_until_cheaper_label_replaces_it(spark, caplog):
    # The last cell is reachable by a low-cost path through twelve cells and by a high-cost edge from the second cell.
    edges = [
        *((node, node, node + 1, 1.0, None, node) for node in range(119)),
        (999, 15, 110, 500.0, None, 15),
    ]
    graph = partition_graph(spark.createDataFrame(edges, SCHEMA), cell_edges=10)
    with caplog.at_level(logging.INFO, "wayweave.operators.graph.frontier"):
        actual = rows_of(find_reachable(graph, spark.range(1).toDF("root")))
    assert_rows_equal(actual, [(0, node, float(node)) for node in range(120)])
    rounds = [
        record.args for record in caplog.records if record.name.endswith("frontier")
    ][1:]
    assert sum(max_cost == 515 for _, _, max_cost in rounds) >= 2 and all(
        max(limits) < 515 for limits, *_ in rounds
    )


def test_remote_cell_gets_more_lanes_when_many_searches_reach_it(spark, monkeypatch):
    monkeypatch.setattr(lanes, "_LANE_ROWS", 20)
    edges = make_grid_edges(8)
    captured_rows = []
    original_expand = lanes.Lanes.expand
    monkeypatch.setattr(
        lanes.Lanes,
        "expand",
        lambda *args: captured_rows.extend(rows_of(args[1])) or original_expand(*args),
    )
    graph = partition_graph(spark.createDataFrame(edges, SCHEMA), cell_edges=56)
    model = graphs.build_graph(e[:5] for e in edges)
    actual = rows_of(find_reachable(graph, spark.range(8).toDF("root")))
    assert_rows_equal(
        actual,
        [
            (root, *item)
            for root in range(8)
            for item in graphs.shortest_distances(model, root).items()
        ],
    )
    assert min(row.n_lanes for row in captured_rows if row.cell == 1) > 2


def test_vertex_counts_are_preaggregated_by_cost_band_within_each_cell(spark):
    edges, roots = make_grid_edges(12), (0, 77, 9999)
    graph = partition_graph(spark.createDataFrame(edges, SCHEMA), cell_edges=140)
    model = graphs.build_graph(e[:5] for e in edges)
    actual = rows_of(
        find_reachable(
            graph,
            spark.createDataFrame([(root,) for root in roots], "root bigint"),
            band=10,
        )
    )

    def aggregate_by_band(rows):
        totals = {}
        for root, cost, n_vertices in rows:
            count, max_cost = totals.get(key := (root, math.ceil(cost / 10)), (0, 0.0))
            totals[key] = count + n_vertices, max(max_cost, cost)
        return [(*key, *total) for key, total in totals.items()]

    reachable = [
        (root, cost, 1)
        for root in roots[:2]
        for cost in graphs.shortest_distances(model, root).values()
    ]
    assert_rows_equal(
        aggregate_by_band(actual), aggregate_by_band([*reachable, (9999, 0.0, 1)])
    )
    assert graph.is_cut and len(actual) <= graph.n_cells * len(
        aggregate_by_band(actual)
    )


def test_depths_follow_cheaper_path_despite_floating_point_rounding(spark):
    # The path with more hops saves 2 ** -54 at vertex 9, a difference lost to rounding after the high-cost edge.
    edges = [(0, 0, 9, 0.1 + 0.2, None, 0), (1, 0, 1, 0.3, None, 1)]
    edges += [(1 + node, node, node + 1, 0.0, 0.0, 1 + node) for node in range(1, 9)]
    edges += [
        (20, 9, 10, 1000.0, None, -1),
        *((11 + node, node, node + 1, 0.0, 0.0, -node) for node in range(10, 17)),
    ]
    graph = partition_graph(spark.createDataFrame(edges, SCHEMA), cell_edges=3)
    model = graphs.build_graph(e[:5] for e in edges)
    actual = rows_of(driving_distance(graph, spark.range(1).toDF("root")))
    assert_rows_equal(
        [(row.node, row.depth) for row in actual], [(node, node) for node in range(18)]
    )
    assert_path_trees(model, actual, {0: 0})
