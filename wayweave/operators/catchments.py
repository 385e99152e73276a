"""Upstream reachability index for waterway vertices, based on interval labelling (Agrawal et al. 1989).

A *pool* is a strongly connected component. Each pool takes one of its downstream pools as its parent, and river
mouths attach to a virtual sea node, forming a spanning tree. With preorder labels, each subtree is one contiguous
range. Non-tree edges propagate their ranges downstream, where overlapping and adjacent ranges are merged.

A catchment is therefore a small set of ranges, and edges are stored sorted by the label of their target vertex.
A catchment with no upstream forks is a single range, and the ranges of braided channels merge again where the
channels rejoin. Only branches that never rejoin the river, such as canals, add ranges that persist downstream.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.functions.geometry import planar_length
from wayweave.operators.graph.cells import CellGraph, partition_graph
from wayweave.operators.graph.strong import get_vertex_zones, with_zones
from wayweave.operators.graph.sweep import Bags, FlowSpec, sweep
from wayweave.operators.graph.trees import compute_preorder_intervals
from wayweave.operators.network import network_table, read_network
from wayweave.operators.numbering import with_running_totals
from wayweave.operators.profiles import WATERWAY
from wayweave.operators.skew import salted_join
from wayweave.operators.weights import as_graph
from wayweave.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_aggregate,
    scratch_scope,
)
from wayweave.session import run_concurrently, compute_task_count
from wayweave.sources.shards import (
    Ids,
    fetch_by_ids,
    shard_column_name,
    repartition_by_shard,
)
from wayweave.sources.store import Store

_RANGES, _EDGES = (
    network_table(WATERWAY.name, table) for table in ("catchments", "edges_by_label")
)
_SEA_NODE_SQL = f"{-(2**63)}L"
# Maximum number of labels per partition of the stored edges, and bin size of the range join.
_PARTITION_LABELS, _BIN_LABELS = 1_000_000, 64


def index_catchments(store: Store) -> DataFrame:
    """Build the catchment index for the stored waterway network, overwrite any existing one, and return its rows.

    The index has one ``id, label, ranges, n_upstream, n_edges, length`` row per vertex with an incident edge.
    ``ranges`` holds sorted, disjoint ``low, high`` label ranges covering the vertex and everything upstream of it.
    ``n_edges`` and ``length`` are the count and total planar length of the edges that end at those vertices.
    """
    edges = read_network(store, WATERWAY.name).edges
    with scratch_scope(), store.transaction() as transaction:
        graph_edges = edges.selectExpr(
            "id", "source_node_id AS source", "target_node_id AS target", "geom"
        )
        graph = partition_graph(as_graph(graph_edges, planar_length(), edge="id"))
        zoned_edges = materialize(with_zones(graph))
        pool_edges = zoned_edges.filter("source_zone != target_zone").groupBy(
            "source_zone", "target_zone"
        )
        pool_edges = materialize(
            pool_edges.agg(F.expr("min(cell) AS cell")).toDF("source", "target", "cell")
        )
        vertices, n_vertices = materialize_and_count(
            _label_vertices(graph, zoned_edges, pool_edges)
        )

        partition_size = transaction.marks[_EDGES] = (
            n_vertices // compute_task_count(store.spark, n_vertices, _PARTITION_LABELS)
            + 1
        )
        sorted_edges = (
            edges.join(
                vertices.selectExpr("node AS target_node_id", "label"), "target_node_id"
            )
            .withColumn("part", F.expr(f"label div {partition_size}"))
            .hint("rebalance", "part")
            .sortWithinPartitions("part", "label")
        )
        ranges, totals, _ = run_concurrently(
            store.spark,
            lambda: materialize(_compute_upstream_ranges(graph, vertices, pool_edges)),
            lambda: materialize(_compute_cumulative_totals(vertices, graph.edges)),
            lambda: transaction.replace(_EDGES, sorted_edges, "part"),
        )
        index = salted_join(
            vertices, _add_range_totals(ranges, totals), "pool", spread_by="node"
        )
        index = index.selectExpr(
            "node AS id", "label", "ranges", "n_upstream", "n_edges", "length"
        )
        shard_column = shard_column_name(store.spark, n_vertices)
        return transaction.replace(
            _RANGES, repartition_by_shard(index, "id", shard_column), shard_column
        ).drop(shard_column)


def has_catchment_index(store: Store) -> bool:
    """Return whether the waterway network has been indexed since it was last built."""
    return _RANGES in store.snapshot().tables


def look_up_catchments(store: Store, outlets: Ids) -> DataFrame:
    """Return each outlet (``root``) with the full row of every upstream edge, using the index instead of a traversal.

    Edge partitions outside the outlets' ranges are pruned. Nodes that are not vertices produce no rows.
    """
    snapshot = store.snapshot()
    partition_size = snapshot.marks[_EDGES]
    ranges = fetch_by_ids(snapshot.read(_RANGES), "id", outlets).selectExpr(
        "id AS root", "inline(ranges)"
    )
    ranges, partition_ids = materialize_and_aggregate(
        _split_ranges(ranges, partition_size, "part"), "collect_set(part)"
    )
    edges = snapshot.read(_EDGES).filter(F.col("part").isin(partition_ids)).drop("part")
    return (
        _split_ranges(ranges.drop("part"), _BIN_LABELS, "bin")
        .join(edges.withColumn("bin", F.expr(f"label div {_BIN_LABELS}")), "bin")
        .filter("label BETWEEN low AND high")
        .drop("bin", "low", "high", "label")
    )


def _label_vertices(
    graph: CellGraph, zoned_edges: DataFrame, pool_edges: DataFrame
) -> DataFrame:
    """Assign preorder labels and return ``node, pool, cell, label, last``.

    A pool's representative vertex is the parent of its other vertices.
    """
    vertices = materialize(
        graph.at_home(get_vertex_zones(zoned_edges).toDF("node", "pool"))
    )
    outflows = pool_edges.groupBy(F.expr("source AS node")).agg(
        F.expr("min(target) AS outflow")
    )
    tree = vertices.join(outflows, "node", "left").selectExpr(
        "cell",
        "node AS edge",
        "node AS source",
        f"coalesce(nullif(pool, node), outflow, {_SEA_NODE_SQL}) AS target",
        "0D AS cost",
        f"{_SEA_NODE_SQL} AS root",
    )
    return vertices.join(
        compute_preorder_intervals(graph.with_edges(tree)).withColumnRenamed(
            "first", "label"
        ),
        "node",
    )


def _compute_upstream_ranges(
    graph: CellGraph, vertices: DataFrame, pool_edges: DataFrame
) -> DataFrame:
    """Propagate label ranges downstream and return ``pool, ranges``.

    Each range is encoded as two slightly padded bounds, so that adjacent ranges overlap and merge.
    """
    subtree_ranges = vertices.filter("node = pool").selectExpr(
        "pool", "pool", "cell", "array(label - 0.5D, last + 0.75D)"
    )
    flow_edges = pool_edges.selectExpr(
        "*", "CAST(array() AS array<double>) AS load"
    ).union(subtree_ranges)
    flow = FlowSpec(
        _merge_range_bounds,
        lambda *_: 0,
        send=lambda bounds, *_: bounds,
        reports_values=True,
    )
    decode_range_sql = (
        "i -> struct(ceil(result[i]) AS low, floor(result[i + 1]) AS high)"
    )
    ranges_sql = (
        f"transform(sequence(0, size(result) - 2, 2), {decode_range_sql}) AS ranges"
    )
    return sweep(graph.with_edges(flow_edges), flow).selectExpr(
        "node AS pool", ranges_sql
    )


def _merge_range_bounds(vertex: np.ndarray, bound: np.ndarray) -> Bags:
    """Merge overlapping ranges, given as sorted bounds, by keeping only the bounds of their union."""
    is_start = bound % 1 == 0.5
    is_outer = np.cumsum(np.where(is_start, 1, -1)) == is_start
    return vertex[is_outer], bound[is_outer]


def _compute_cumulative_totals(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``label, n_edges, length``: running totals over the edges, ordered by the label of their target.

    Lengths are decimals so that the totals can be subtracted exactly.
    """
    incoming = edges.groupBy(F.expr("target AS node")).agg(
        F.expr("count(*) AS n_in"), F.expr("sum(cost) AS cost")
    )
    total_exprs = {
        "n_edges": "coalesce(n_in, 0)",
        "length": "CAST(coalesce(cost, 0) AS decimal(28, 20))",
    }
    block_sql = f"label div {_PARTITION_LABELS}"
    return with_running_totals(
        vertices.join(incoming, "node", "left"), total_exprs, block_sql, ["label"]
    ).select("label", *total_exprs)


def _add_range_totals(ranges: DataFrame, totals: DataFrame) -> DataFrame:
    """Add per-pool totals. Each range contributes the running total at ``high`` minus the one at ``low - 1``."""
    bounds = ranges.selectExpr("pool", "inline(ranges)")
    pool_totals = (
        bounds.selectExpr(
            "pool", "stack(2, high, true, low - 1, false) AS (label, is_end)"
        )
        .join(totals, "label")
        .groupBy("pool")
        .agg(
            *(
                F.expr(f"sum(IF(is_end, {column}, -{column})) AS {column}")
                for column in totals.columns
            )
        )
    )
    return ranges.join(
        pool_totals.selectExpr(
            "pool", "label AS n_upstream", "n_edges", "double(length) AS length"
        ),
        "pool",
    )


def _split_ranges(ranges: DataFrame, bin_size: int, bin_column: str) -> DataFrame:
    """Split ranges at multiples of ``bin_size`` and store each subrange's bin number in ``bin_column``."""
    binned = ranges.withColumn(
        bin_column,
        F.expr(f"explode(sequence(low div {bin_size}, high div {bin_size}))"),
    )
    low = F.expr(f"greatest(low, {bin_column} * {bin_size})")
    high = F.expr(f"least(high, ({bin_column} + 1) * {bin_size} - 1)")
    return binned.withColumns({"low": low, "high": high})
