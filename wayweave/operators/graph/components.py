"""Connected components (the ``island`` column), each identified by its lowest vertex id.

Each task computes the local components (``patch``) of one partition (``tile``). Local components that share a
vertex form a much smaller graph, which is contracted recursively until it fits in a single cell.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayweave.operators.graph.tasks import (
    LocalGraph,
    table_to_columns,
    apply_per_partition,
    extend_schema,
)
from wayweave.scratch import materialize, materialize_and_count
from wayweave.session import CELL_EDGES, compute_task_count


def with_islands(edges: DataFrame) -> DataFrame:
    """Add the component id as ``island`` to edges with ``source``, ``target`` and ``place`` columns."""
    edges, n_edges = materialize_and_count(edges)
    return tile_and_label(edges, n_edges, _tile_count(edges, n_edges)).drop("tile")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, island`` for each vertex, given edges with ``source``, ``target`` and ``place`` columns."""
    labelled = with_islands(edges.select("source", "target", "place"))
    return labelled.selectExpr(
        "explode(array(source, target)) AS node", "island"
    ).distinct()


def tile_and_label(
    edges: DataFrame,
    n_edges: int,
    n_tiles: int,
    order: Sequence[str] = ("place", "source", "target"),
) -> DataFrame:
    """Range-partition materialized edges by ``order`` into ``n_tiles`` tiles, adding ``tile`` and ``island``."""
    # Including the hash lets even a hot vertex's parallel edges be split across tiles.
    tiled = edges.repartitionByRange(n_tiles, *order, F.xxhash64(*edges.columns))
    tiled = tiled.withColumn("tile", F.spark_partition_id())
    labelled = materialize(
        apply_per_partition(tiled, _label_edges, extend_schema(tiled, "patch bigint"))
    )
    vertex_labels = labelled.selectExpr(
        "explode(array(source, target)) AS node", "patch AS label"
    )
    components = _merge_local_components(
        shared_vertex_links(vertex_labels), 2 * n_edges
    )
    return (
        labelled.join(components, "patch", "left")
        .withColumn("island", F.coalesce("island", "patch"))
        .drop("patch")
    )


def shared_vertex_links(labels: DataFrame) -> DataFrame:
    """Return ``source, target`` links connecting all labels that different tasks assigned to the same ``node``."""
    return (
        labels.groupBy("node")
        .agg(F.expr("collect_set(label) AS labels"))
        .filter("size(labels) > 1")
        .selectExpr("array_min(labels) AS source", "explode(labels) AS target")
        .filter("source != target")
    )


def _merge_local_components(links: DataFrame, max_links: int) -> DataFrame:
    """Return ``patch, island`` for each link endpoint. ``max_links`` is an upper bound on the number of links."""
    cell_edges = CELL_EDGES.read(links.sparkSession)
    if max_links > cell_edges:
        links, max_links = materialize_and_count(links.distinct())
    if max_links <= cell_edges:
        return apply_per_partition(
            links.repartition(1),
            _label_vertices,
            StructType.fromDDL("patch bigint, island bigint"),
        )
    # List each link in both directions so that a task sees whole neighbourhoods and always contracts them.
    symmetric_links = links.union(links.selectExpr("target", "source"))
    labelled = tile_and_label(
        symmetric_links,
        2 * max_links,
        _tile_count(links, 2 * max_links),
        order=("source", "target"),
    )
    return materialize(labelled.selectExpr("source AS patch", "island").distinct())


def _tile_count(edges: DataFrame, n_edges: int) -> int:
    return compute_task_count(
        edges.sparkSession, n_edges, CELL_EDGES.read(edges.sparkSession)
    )


def _label_edges(edges: pa.Table) -> Iterator[dict]:
    graph = LocalGraph(edges)
    yield table_to_columns(edges) | {"patch": graph.ids[graph.part_start[graph.source]]}


def _label_vertices(edges: pa.Table) -> Iterator[dict]:
    graph = LocalGraph(edges)
    yield {"patch": graph.ids, "island": graph.ids[graph.part_start]}
