"""Partition a graph into cells: equally sized ranges of edges ordered by ``place``.

There is one cell per core, or more if needed to keep each within ``CELL_EDGES``. Cells are numbered along the
space-filling curve, so cells whose ids differ only in their low bits form a compact region. The partitioning
therefore defines a full hierarchy of regions, and it is independent of edge costs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayweave.operators.graph.components import tile_and_label
from wayweave.operators.graph.tasks import Kernel, apply_per_group
from wayweave.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_aggregate,
    release,
)
from wayweave.session import CELL_EDGES, compute_task_count

GRAPH_COLUMNS = ("edge", "source", "target", "cost", "reverse_cost", "place")

# Persists a DataFrame under the given table name and returns the stored table.
PersistFn = Callable[[str, DataFrame], DataFrame]

# Fewer edges than this do not justify the overhead of a separate task.
_MIN_EDGES_PER_TASK = 1024
_MAX_BROADCAST_CELLS = 1_000_000


@dataclass(frozen=True)
class CellGraph:
    """A graph partitioned into cells.

    ``edges`` has a ``cell`` column. ``vertices`` has each ``node``, its sorted ``cells``, and ``is_portal``, which
    flags boundary vertices shared by several cells. ``cut_bits`` is the number of low bits in which the ids of cells
    that share a vertex may differ.
    """

    edges: DataFrame
    vertices: DataFrame
    n_edges: int
    n_cells: int
    cut_bits: int

    @property
    def is_cut(self) -> bool:
        """Whether the graph has any portals."""
        return self.cut_bits > 0

    @property
    def n_tasks(self) -> int:
        spark = self.edges.sparkSession
        return compute_task_count(spark, self.n_edges, CELL_EDGES.read(spark))

    @property
    def portals(self) -> DataFrame:
        """One ``node, cells, cell`` row per portal and cell that contains it."""
        return self.vertices.filter("is_portal" if self.is_cut else "false").selectExpr(
            "node", "cells", "explode(cells) AS cell"
        )

    @property
    def islands(self) -> DataFrame:
        """One ``node, island`` row per vertex. Requires a graph returned by :meth:`with_islands`."""
        return self.edges.selectExpr(
            "explode(array(source, target)) AS node", "island"
        ).distinct()

    def locate(self, rows: DataFrame) -> DataFrame:
        """Explode each row into one row per ``cell`` that contains its ``node``."""
        return rows.join(self.vertices, "node").selectExpr(
            *rows.columns, "explode(cells) AS cell"
        )

    def at_home(self, rows: DataFrame) -> DataFrame:
        """Add the first ``cell`` that contains each row's ``node``, or null if the node is not in the graph."""
        return rows.join(
            self.vertices.selectExpr("node", "cells[0] AS cell"), "node", "left"
        )

    def by_cell(self, rows: DataFrame, rows_per_cell: int = 1) -> DataFrame:
        """Add a broadcast hint unless there are too many cells. Expects up to ``rows_per_cell`` small rows per cell."""
        return (
            F.broadcast(rows)
            if self.n_cells * rows_per_cell <= _MAX_BROADCAST_CELLS
            else rows
        )

    def within(self, rows: DataFrame, cells: DataFrame) -> DataFrame:
        """Filter to the rows whose ``cell`` is in ``cells``, which must be distinct."""
        return rows.join(
            self.by_cell(cells.select("cell")), "cell", "left_semi"
        ).select(rows.columns)

    def with_islands(self) -> CellGraph:
        """Return a copy with each edge's connected component id added as ``island``."""
        return replace(
            self,
            edges=materialize(
                tile_and_label(self.edges, self.n_edges, self.n_tasks).drop("tile")
            ),
        )

    def with_costs(self, cost: str, reverse_cost: str = "NULL") -> CellGraph:
        """Return a copy with the costs replaced by SQL expressions over the edge columns."""
        cost_columns = {
            "cost": F.expr(f"double({cost})"),
            "reverse_cost": F.expr(f"double({reverse_cost})"),
        }
        return replace(self, edges=self.edges.withColumns(cost_columns))

    def with_free_travel(self) -> CellGraph:
        """Return a copy with zero cost in every traversable direction, for reachability queries."""
        return self.with_costs(
            "IF(cost >= 0, 0, NULL)", "IF(reverse_cost >= 0, 0, NULL)"
        )

    def backwards(self) -> CellGraph:
        """Return the reversed graph, in which a search finds the paths leading to its root."""
        return self.with_costs("reverse_cost", "cost")

    def with_edges(self, edges: DataFrame) -> CellGraph:
        """Return a graph with the same cells and new edges, which must not outnumber the current ones."""
        return _build_cell_graph(
            materialize(edges), self.n_edges, self.n_cells, in_scratch
        )

    def merged(self, edges: DataFrame, n_edges: int, bits: int) -> CellGraph:
        """Merge the cells into regions of ``2 ** bits`` cells, with ``edges`` replacing those of their ``cell``.

        The ``vertices`` of the result contain only the portals of this graph.
        """
        regions_sql = (
            f"array_distinct(transform(cells, cell -> cell >> {bits})) AS cells"
        )
        vertices = self.vertices.filter("is_portal").selectExpr("node", regions_sql)
        return CellGraph(
            edges.withColumn("cell", F.shiftright("cell", bits)),
            vertices.selectExpr("*", "size(cells) > 1 AS is_portal"),
            n_edges,
            n_cells=((self.n_cells - 1) >> bits) + 1,
            cut_bits=max(self.cut_bits - bits, 0),
        )

    def per_cell(
        self,
        kernel: Kernel,
        schema: StructType,
        extra: DataFrame | None = None,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``kernel`` to each cell's edges and ``extra`` rows, with ``source_portal, target_portal`` flags added.

        If given, ``only`` restricts processing to the cells in its ``cell`` column.
        """
        rows = self.edges.unionByName(
            self.portals.selectExpr("cell", "node AS portal"), allowMissingColumns=True
        )
        rows = (
            rows if extra is None else rows.unionByName(extra, allowMissingColumns=True)
        )
        rows = rows if only is None else self.within(rows, only)
        return apply_per_group(
            rows.repartitionById(self.n_tasks, "cell"),
            ["cell"],
            partial(_run_kernel_if_has_edges, kernel),
            schema,
        )


def in_scratch(name: str, rows: DataFrame) -> DataFrame:
    """Persist to scratch storage. This is the ``PersistFn`` for tables that need not outlive the application."""
    return materialize(rows)


def partition_graph(edges: DataFrame, cell_edges: int | None = None) -> CellGraph:
    """Partition a graph into cells. ``cell_edges`` splits each task's partition further into cells of that size."""
    edges, n_edges = materialize_and_count(edges)
    graph = partition_counted_graph(edges, n_edges, cell_edges)
    release(edges)
    return graph


def partition_counted_graph(
    edges: DataFrame,
    n_edges: int,
    cell_edges: int | None = None,
    persist: PersistFn = in_scratch,
) -> CellGraph:
    """Like :func:`partition_graph`, for edges that are already materialized and counted.

    ``persist`` is called to store the ``edges`` and ``vertices`` tables.
    """
    spark = edges.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_edges // _MIN_EDGES_PER_TASK
    )
    n_partitions = max(parallelism, -(-n_edges // CELL_EDGES.read(spark)), 1)
    cells_per_partition = (
        max(-(-n_edges // (n_partitions * cell_edges)), 1) if cell_edges else 1
    )
    # Including the edge id lets even a hot vertex's parallel edges be split across cells.
    sort_columns = ("place", "source", "target", "edge")
    partitioned = edges.repartitionByRange(n_partitions, *sort_columns).withColumn(
        "cell", F.spark_partition_id()
    )
    if cells_per_partition > 1:
        bucket_sql = f"ntile({cells_per_partition}) OVER (PARTITION BY cell ORDER BY {', '.join(sort_columns)})"
        partitioned = partitioned.withColumn(
            "cell", F.expr(f"cell * {cells_per_partition} + {bucket_sql} - 1")
        )
    return _build_cell_graph(
        persist("edges", partitioned),
        n_edges,
        n_partitions * cells_per_partition,
        persist,
    )


def _build_cell_graph(
    edges: DataFrame, n_edges: int, n_cells: int, persist: PersistFn
) -> CellGraph:
    vertices, differing_bits = materialize_and_aggregate(
        edges.selectExpr("explode(array(source, target)) AS node", "cell")
        .groupBy("node")
        .agg(F.expr("sort_array(collect_set(cell)) AS cells"))
        .selectExpr("*", "size(cells) > 1 AS is_portal")
        # Portals are rare, so sorting lets a scan for them skip nearly all pages.
        .sortWithinPartitions("is_portal"),
        "coalesce(max(cells[0] ^ element_at(cells, -1)), 0)",
        partial(persist, "vertices"),
    )
    return CellGraph(edges, vertices, n_edges, n_cells, differing_bits.bit_length())


def _run_kernel_if_has_edges(kernel: Kernel, rows: pa.Table) -> Iterator[dict]:
    portals = rows["portal"].drop_null().combine_chunks()
    rows = rows.filter(rows["portal"].is_null())
    for endpoint in ("source", "target"):
        rows = rows.append_column(
            f"{endpoint}_portal", pc.is_in(rows[endpoint], portals)
        )
    if rows["source"].null_count < len(rows):
        yield from kernel(rows)
