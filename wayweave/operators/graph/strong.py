"""Strongly connected components ("zones"), each identified by its minimum vertex id.

Vertices are ranked at random. Two vertices can share a zone only if they have the same minimum-rank ancestor and
the same minimum-rank descendant. If those are one vertex, the *pivot*, both belong to its zone. Each round of
pivoting resolves some zones and splits the rest of the graph.

Every cell first contracts its local cycles. The paths between portals form a graph of these partial zones, which
is solved recursively as long as it keeps shrinking. Otherwise a pivot round runs across all cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.operators.graph.cells import CellGraph, partition_graph
from wayweave.operators.graph.components import shared_vertex_links
from wayweave.operators.graph.search import find_nearest_root
from wayweave.operators.graph.tasks import (
    Arcs,
    LocalGraph,
    table_to_columns,
    propagate_min,
    label_components,
    extend_schema,
)
from wayweave.operators.numbering import number_rows
from wayweave.operators.skew import with_group_aggregates
from wayweave.scratch import materialize

_ENDPOINT_COLUMNS = ("source", "target")
_FLAG_COLUMNS = ("source_portal", "target_portal", "leads_through")


def with_zones(graph: CellGraph) -> DataFrame:
    """Return the graph's edges with ``source_zone`` and ``target_zone`` columns added."""
    extra_ddl = ", ".join(
        [
            "source_zone bigint, target_zone bigint",
            *(f"{flag} boolean" for flag in _FLAG_COLUMNS),
        ]
    )
    zoned_edges = graph.per_cell(
        _assign_local_zones, extend_schema(graph.edges, extra_ddl)
    )
    if not graph.is_cut:
        return zoned_edges.drop(*_FLAG_COLUMNS)
    zoned_edges = materialize(zoned_edges)
    zone_graph = partition_graph(_build_partial_zone_graph(zoned_edges))
    if not zone_graph.is_cut or 2 * zone_graph.n_edges <= graph.n_edges:
        zone_mapping = get_vertex_zones(with_zones(zone_graph))
    else:
        zone_mapping = _find_zones_by_pivots(zone_graph)
    zone_mapping = materialize(zone_mapping)
    for endpoint in _ENDPOINT_COLUMNS:
        zoned_edges = zoned_edges.join(
            zone_mapping.withColumnRenamed("node", f"{endpoint}_zone"),
            f"{endpoint}_zone",
            "left",
        )
        zoned_edges = zoned_edges.withColumn(
            f"{endpoint}_zone", F.coalesce("zone", f"{endpoint}_zone")
        ).drop("zone")
    return zoned_edges.drop(*_FLAG_COLUMNS)


def get_vertex_zones(zoned_edges: DataFrame) -> DataFrame:
    """Return distinct ``node, zone`` rows for the endpoints of the edges from :func:`with_zones`."""
    return _explode_zone_endpoints(zoned_edges).distinct()


def _explode_zone_endpoints(zoned_edges: DataFrame) -> DataFrame:
    structs = ", ".join(
        f"struct({endpoint} AS node, {endpoint}_zone AS zone)"
        for endpoint in _ENDPOINT_COLUMNS
    )
    return zoned_edges.selectExpr(f"inline(array({structs}))")


def _build_partial_zone_graph(zoned_edges: DataFrame) -> DataFrame:
    """Build the graph of partial zones between portals, linking zones that share a portal in both directions."""
    portal_edges = zoned_edges.filter("source_portal OR target_portal")
    places = zoned_edges.groupBy(F.col("source_zone").alias("target")).agg(
        F.expr("min(place) AS place")
    )
    overlaps = shared_vertex_links(
        _explode_zone_endpoints(portal_edges).withColumnRenamed("zone", "label")
    )
    return (
        zoned_edges.filter("source_zone != target_zone AND leads_through")
        .selectExpr(
            "source_zone AS source",
            "target_zone AS target",
            "place",
            "cost",
            "reverse_cost",
        )
        .union(
            overlaps.join(places, "target", "left").selectExpr(
                "source", "target", "place", "0D", "0D"
            )
        )
        .groupBy(*_ENDPOINT_COLUMNS)
        .agg(*(F.max(name).alias(name) for name in ("place", "cost", "reverse_cost")))
        .withColumn("edge", F.monotonically_increasing_id())
    )


def _find_zones_by_pivots(graph: CellGraph) -> DataFrame:
    """Return ``node, zone`` rows. Some single-vertex zones are omitted."""
    ranked = materialize(
        number_rows(graph.vertices.selectExpr("node AS root"), "rank", ["root"])
    )
    upstream = find_nearest_root(graph.with_free_travel(), ranked, head_start="rank")
    downstream = find_nearest_root(
        graph.with_free_travel().backwards(), ranked, head_start="rank"
    )
    pivots = materialize(
        upstream.selectExpr("node", "root AS up").join(
            downstream.selectExpr("node", "root AS down"), "node"
        )
    )
    zones = with_group_aggregates(
        pivots.filter("up = down"), "up", "node", "min(node) AS zone"
    ).select("node", "zone")
    unresolved_edges = (
        graph.edges.join(
            pivots.filter("up != down").withColumnRenamed("node", "source"), "source"
        )
        .join(
            pivots.withColumnRenamed("node", "target"),
            ["target", "up", "down"],
            "left_semi",
        )
        .select("edge", *_ENDPOINT_COLUMNS, "place", "cost", "reverse_cost")
    )
    return zones.union(get_vertex_zones(with_zones(partition_graph(unresolved_edges))))


def _assign_local_zones(edges: pa.Table) -> Iterator[dict]:
    """Assign zones within one cell. Two-way edges are contracted in bulk, leaving little for the pivot rounds."""
    graph = LocalGraph(edges)
    arcs = Arcs(graph)
    is_two_way = np.bincount(arcs.row, minlength=edges.num_rows) == 2
    zone = label_components(
        graph.size, graph.source[is_two_way], graph.target[is_two_way]
    )
    tail, head = zone[arcs.tail], zone[arcs.head]
    is_unresolved = tail != head
    rank = np.random.default_rng(0).permutation(graph.size)
    while is_unresolved.any():
        tail = tail[is_unresolved]
        head = head[is_unresolved]
        up = propagate_min(rank, tail, head)
        down = propagate_min(rank, head, tail)
        ranks_match = (up[tail] == up[head]) & (down[tail] == down[head])
        has_pivot = up[tail] == down[tail]
        zone = label_components(
            graph.size, tail[ranks_match & has_pivot], head[ranks_match & has_pivot]
        )[zone]
        is_unresolved = ranks_match & ~has_pivot

    portal_seeds = np.where(graph.portals(), 0, np.inf)
    from_portal = propagate_min(portal_seeds, arcs.tail, arcs.head)
    to_portal = propagate_min(portal_seeds, arcs.head, arcs.tail)
    is_on_portal_path = from_portal[arcs.tail] + to_portal[arcs.head] == 0
    yield table_to_columns(edges) | {
        "source_zone": graph.ids[zone[graph.source]],
        "target_zone": graph.ids[zone[graph.target]],
        "leads_through": np.bincount(
            arcs.row[is_on_portal_path], minlength=edges.num_rows
        )
        > 0,
    }
