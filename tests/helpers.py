"""Shared test helpers and assertions."""

import math
from collections import defaultdict, namedtuple
from itertools import pairwise

import pytest

from tests.model import graphs
from wayweave.operators.graph.routes import shortest_paths
from wayweave.operators.network import read_network


def job(run, cut=None):
    """Mark a test with the job that supplies its ``report``. ``cut`` names a network to partition in an extra run."""
    return pytest.mark.job(run=run, cut=cut)


def create_map_tables(spark, positions, ways):
    """Create node and way DataFrames from ``{id: (lon, lat)}`` and ``{id: (nodes, tags)}``."""
    nodes = [(node_id, *position, None, 1) for node_id, position in positions.items()]
    return (
        spark.createDataFrame(
            nodes, "id bigint, lon int, lat int, tags map<string, string>, version int"
        ),
        spark.createDataFrame(
            [(way_id, *way, 1) for way_id, way in ways.items()],
            "id bigint, nodes array<bigint>, tags map<string, string>, version int",
        ),
    )


def rows_of(df):
    table = df.toArrow()
    row_type = namedtuple("row", table.column_names)
    return [row_type(*values) for values in zip(*table.to_pydict().values())]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_files(df, table):
    """Count the files scanned from a stored table after partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [
        leaves.apply(i)
        for i in range(leaves.size())
        if leaves.apply(i).nodeName().startswith("Scan parquet")
    ]
    table_scans = [
        scan
        for scan in scans
        if f"/{table}/" in scan.relation().location().rootPaths().head().toString()
    ]
    return sum(scan.selectedPartitions().totalNumberOfFiles() for scan in table_scans)


def close(a, b):
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=2e-8, abs_tol=1e-14) or (
            b > 1e-3 and abs(a - b) < 1e-8
        )
    return a == b


def assert_rows_equal(actual, expected):
    """Assert that the rows match, ignoring row order and floating-point rounding."""

    def sort_key(row):
        return [repr(value) for value in row if not isinstance(value, float)], [
            v for v in row if isinstance(v, float)
        ]

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_consecutive_from_one(numbers):
    numbers = sorted(numbers)
    assert numbers == list(range(1, len(numbers) + 1))


def assert_stored_network(store, name, model, nodes):
    """Assert that the model's ways, vertices and edges are each stored once, with matching geometry and tags."""
    network = read_network(store, name)
    edges = network.edges.withColumnsRenamed(
        {"source_node_id": "source", "target_node_id": "target"}
    )

    def normalize_rows(df, *key_columns):
        for *key_values, geom, tags in rows_of(df.select(*key_columns, "geom", "tags")):
            points = [
                tuple(point.values())
                for point in (geom if isinstance(geom, list) else [geom])
            ]
            yield *key_values, points, sorted(tags or ())

    def get_sorted_tags(element):
        return sorted(element.tags.items())

    expected_ways = [
        (way_id, line, get_sorted_tags(model.ways[way_id]))
        for way_id, line in model.lines.items()
    ]
    assert_rows_equal(normalize_rows(network.ways, "osm_id"), expected_ways)
    expected_vertices = [
        (vertex, [point], get_sorted_tags(nodes[vertex]))
        for vertex, point in model.vertices.items()
    ]
    assert_rows_equal(normalize_rows(network.vertices, "id"), expected_vertices)
    expected_edges = [
        (*edge, line, get_sorted_tags(model.ways[edge.osm_id]))
        for edge, line in model.edges.items()
    ]
    assert_rows_equal(
        normalize_rows(edges, "osm_id", "piece", "source", "target"), expected_edges
    )


def assert_stored_routes(store, graph, requests, costs):
    """Assert that each routed trial has a valid stored path with the expected cost. Return edge counts by trial."""
    steps_by_trial = defaultdict(list)
    for step in sorted(
        rows_of(store.read("route_result")), key=lambda step: step.path_seq
    ):
        steps_by_trial[step.trial].append(step)
    assert steps_by_trial.keys() == costs.keys()
    for trial, route in steps_by_trial.items():
        nodes = [requests[trial][0]]
        for step in route:
            nodes.append(step.source + step.target - nodes[-1])
        edges = [
            (s.osm_id, s.piece, s.source, s.target) if hasattr(s, "piece") else s.gid
            for s in route
        ]
        assert_valid_path(graph, nodes, edges, requests[trial], costs[trial])
    return {trial: len(route) for trial, route in steps_by_trial.items()}


def parse_ids(text):
    return [int(part) for part in text.split(",")]


def assert_valid_path(graph, nodes, edges, endpoints, total_cost):
    """Assert that a path joins the endpoints, repeats no vertex, respects edge directions and costs ``total_cost``."""
    assert (nodes[0], nodes[-1]) == tuple(endpoints) and len(set(nodes)) == len(nodes)
    costs = [
        next(
            cost
            for neighbour, cost, edge_id in graph[tail]
            if (neighbour, edge_id) == (head, edge)
        )
        for (tail, head), edge in zip(pairwise(nodes), edges, strict=True)
    ]
    assert close(total_cost, sum(costs))


def get_max_tasks_per_stage(spark, job_group):
    """Return the largest task count of any stage among the jobs run in a job group."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stages = [
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    ]
    return max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)


def assert_routed(overlay, edges, pairs):
    """Assert that each connected pair gets a shortest path over ``edges``. Return the total search label count."""
    graph = graphs.build_graph(edge[:5] for edge in edges)
    spark = overlay.levels[0].edges.sparkSession
    routes = rows_of(
        shortest_paths(
            overlay, spark.createDataFrame(pairs, "from_node bigint, to_node bigint")
        )
    )
    costs = {
        origin: graphs.shortest_distances(graph, origin)
        for origin in {pair[0] for pair in pairs} & graph.keys()
    }
    assert_rows_equal(
        [row[:3] for row in routes],
        [(a, b, costs[a][b]) for a, b in pairs if a != b and b in costs.get(a, ())],
    )
    for row in routes:
        nodes, path_edges = (
            [step[field] for step in row.steps] for field in ("node", "edge")
        )
        assert_valid_path(
            graph, [*nodes, row.to_node], path_edges, row[:2], row.total_cost
        )
    return sum(row.n_labels for row in routes)


def assert_path_trees(graph, rows, start_by_root):
    """Assert that the ``root, node, pred, edge, depth, agg_cost`` rows form one tree per root."""
    rows_by_key = {(row.root, row.node): row for row in rows}
    for row in rows:
        if row.node == start_by_root[row.root]:
            assert (row.pred, row.edge, row.depth, row.agg_cost) == (row.node, -1, 0, 0)
            continue
        parent = rows_by_key[row.root, row.pred]
        edge_cost = next(
            cost
            for head, cost, edge in graph[row.pred]
            if (head, edge) == (row.node, row.edge)
        )
        assert row.depth == parent.depth + 1 and close(
            row.agg_cost, parent.agg_cost + edge_cost
        )


def assert_depth_first(graph, rows):
    """Assert that the rows list one spanning tree in depth-first preorder, using only edges of the graph."""
    rows = sorted(rows, key=lambda row: row.seq)
    assert_consecutive_from_one(row.seq for row in rows)
    assert rows[0][3:8] == (1, 0, rows[0].root, 0, 0) and rows[0].node == rows[0].root
    assert close(rows[0].tree_cost, sum(row.cost for row in rows))
    ancestors = rows[:1]
    for row in rows[1:]:
        ancestors[row.depth :] = [row]
        parent = ancestors[row.depth - 1]
        assert row.pred == parent.node and close(
            row.agg_cost, parent.agg_cost + row.cost
        )
        assert any(
            head == row.node and close(row.cost, cost)
            for head, cost, _ in graph[row.pred]
        )
