"""Approximations for undirected graphs, at a compute cost that does not grow with the number of pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.operators.graph.cells import CellGraph
from wayweave.operators.graph.overlay import customize
from wayweave.operators.graph.routes import OD_PAIR_COLUMNS, least_costs, shortest_paths
from wayweave.operators.numbering import number_rows
from wayweave.operators.skew import salted_join, with_group_aggregates
from wayweave.scratch import materialize

# Endpoints share a hub if their ``place`` differs only in this many low bits: a square of about 700 m.
_HUB_PLACE_BITS = 6


def estimate_route_costs(
    graph: CellGraph, requests: DataFrame, stretch: float = 1.2
) -> DataFrame:
    """Return the routable requests with an ``estimate`` between the shortest-path cost and ``stretch`` times that.

    Nearby endpoints are routed through one of them, their hub, so all trips between two neighbourhoods share one
    hub-to-hub route. The triangle inequality bounds the error of that detour. Where the bound is too loose, the trip
    is short and is routed exactly. Both directions of a pair get the same estimate.
    """
    overlay = customize(graph)
    trip_keys = ["origin", "destination"]
    requests = requests.filter("from_node != to_node").selectExpr(
        "*",
        "least(from_node, to_node) AS origin",
        "greatest(from_node, to_node) AS destination",
    )
    trips = trips_with_hubs = materialize(requests.select(*trip_keys).distinct())
    endpoints = materialize(
        graph.edges.selectExpr("explode(array(source, target)) AS node", "place")
        .join(
            trips.selectExpr("explode(array(origin, destination)) AS node"),
            "node",
            "left_semi",
        )
        .groupBy("node")
        .agg(
            F.expr(f"coalesce(shiftright(min(place), {_HUB_PLACE_BITS}), -1) AS square")
        )
    )
    hubs = materialize(
        with_group_aggregates(endpoints, "square", "node", "min(node) AS hub").select(
            "node", "hub"
        )
    )
    for join_key, salt_key in (trip_keys, trip_keys[::-1]):
        trips_with_hubs = salted_join(
            trips_with_hubs,
            hubs.toDF(join_key, f"{join_key}_hub"),
            join_key,
            spread_by=salt_key,
        )
    legs = materialize(trips_with_hubs).selectExpr(
        *trip_keys,
        """stack(3, false, origin_hub, origin, true, origin_hub, destination_hub, false, destination_hub, destination)
            AS (is_long, from_node, to_node)""",
    )
    estimated = materialize(
        least_costs(overlay, legs)
        .select(*trip_keys, "is_long", "total_cost")
        .union(
            legs.filter("from_node = to_node").selectExpr(*trip_keys, "is_long", "0D")
        )
        .groupBy(*trip_keys)
        .agg(
            F.expr("count(*) AS n_legs"),
            F.expr("sum(total_cost) AS estimate"),
            F.expr("sum(IF(is_long, total_cost, -total_cost)) AS lower_bound"),
        )
        .filter(f"n_legs = 3 AND estimate <= {stretch} * lower_bound")
        .select(*trip_keys, "estimate")
    )
    exact = least_costs(
        overlay, trips.join(estimated, trip_keys, "left_anti").toDF(*OD_PAIR_COLUMNS)
    ).select(*OD_PAIR_COLUMNS, "total_cost")
    return requests.join(estimated.union(exact), trip_keys).drop(*trip_keys)


def estimate_betweenness(
    graph: CellGraph, n_pairs: int = 2500, seed: int = 0
) -> DataFrame:
    """Return the edges with ``share``, the estimated fraction of their component's shortest paths that use them.

    ``n_pairs`` random pairs are sampled per connected component, so the standard error of ``share`` is at most
    ``0.5 / sqrt(n_pairs)``. Results are exact for components with at most ``n_pairs`` pairs.
    """
    vertices = materialize(
        number_rows(graph.with_islands().islands, "rank", ["node"], within=["island"])
    )
    pair_count_sql = f"IF(n > {n_pairs}, {n_pairs + 1}, n * (n - 1) div 2)"
    is_sampled_sql = f"{pair_count_sql} > {n_pairs}"
    start_sql = (
        f"pmod(IF({is_sampled_sql}, xxhash64({seed}, island, draw, 'first'), draw), n)"
    )
    stride_sql = f"1 + IF({is_sampled_sql}, pmod(xxhash64({seed}, island, draw, 'stride'), n - 1), draw div n)"
    samples = (
        vertices.groupBy("island")
        .agg(F.expr("count(*) AS n"))
        .filter("n > 1")
        .selectExpr("*", f"least({pair_count_sql}, {n_pairs}) AS n_draws")
        .selectExpr("*", "explode(sequence(0, n_draws - 1)) AS draw")
        .selectExpr(
            "island",
            "n_draws",
            f"1 + {start_sql} AS from_rank",
            f"1 + ({start_sql} + {stride_sql}) % n AS to_rank",
        )
    )
    for endpoint in ("from", "to"):
        node_lookup = vertices.selectExpr(
            "island", f"rank AS {endpoint}_rank", f"node AS {endpoint}_node"
        )
        samples = samples.join(node_lookup, ["island", f"{endpoint}_rank"])
    betweenness = (
        shortest_paths(
            customize(graph), materialize(samples.select(*OD_PAIR_COLUMNS, "n_draws"))
        )
        .selectExpr("n_draws", "explode(steps.edge) AS edge")
        .groupBy("edge")
        .agg(F.expr("count(*) / max(n_draws) AS share"))
    )
    return graph.edges.join(betweenness, "edge", "left").fillna(0.0, ["share"])
