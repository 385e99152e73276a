"""Run NumPy kernels on bounded groups of rows inside Spark tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayweave.functions.ragged import spans

# Receives all rows of one group and yields batches of result columns. The result must not depend
# on row order: after an executor is lost, output from two task attempts may be combined.
Kernel = Callable[[pa.Table], Iterator[Mapping[str, Any]]]


def apply_per_group(
    df: DataFrame, keys: Sequence[str], kernel: Kernel, schema: StructType
) -> DataFrame:
    return df.groupBy(*keys).applyInArrow(_wrap_kernel(kernel, schema), schema)


def apply_per_partition(df: DataFrame, kernel: Kernel, schema: StructType) -> DataFrame:
    return df.mapInArrow(_wrap_kernel(kernel, schema), schema)


def extend_schema(df: DataFrame, extra_ddl: str) -> StructType:
    """Return the schema of ``df`` followed by the columns declared in ``extra_ddl``, all nullable."""
    return StructType([*df.schema, *StructType.fromDDL(extra_ddl)]).toNullable()


def table_to_columns(table: pa.Table) -> dict[str, Any]:
    return dict(zip(table.column_names, table.columns))


def columns_to_table(columns: Mapping[str, Any], schema: pa.Schema) -> pa.Table:
    return pa.table({name: columns[name] for name in schema.names}).cast(schema)


class LocalGraph:
    """The edges of one task, with vertex ids mapped to zero-based local indices.

    Each connected component occupies a contiguous index range, ordered by vertex id. ``part_start``
    maps every vertex to the first index of its component.
    """

    def __init__(self, edges: pa.Table):
        self.edges = edges
        self._sorted_ids = _vertex_ids(edges)
        self.size = len(self._sorted_ids)
        endpoints = [
            self._sorted_ids.searchsorted(edges[endpoint].to_numpy()).astype(np.int32)
            for endpoint in ("source", "target")
        ]
        component = label_components(self.size, *endpoints)
        order = np.argsort(component, kind="stable")
        self._number = np.argsort(order)
        self.ids = self._sorted_ids[order]
        self.part_start = self._number[component[order]]
        self.source, self.target = (self._number[endpoint] for endpoint in endpoints)

    def find(self, ids: np.ndarray) -> np.ndarray:
        """Return the local index of each vertex id, or -1 if it is not in the graph."""
        position = np.minimum(np.searchsorted(self._sorted_ids, ids), self.size - 1)
        return np.where(self._sorted_ids[position] == ids, self._number[position], -1)

    def portals(self) -> np.ndarray:
        """Return a boolean mask of the vertices that also belong to another cell."""
        is_portal = np.zeros(self.size, dtype=bool)
        is_portal[self.source] = self.edges["source_portal"].to_numpy()
        is_portal[self.target] = self.edges["target_portal"].to_numpy()
        return is_portal


class Arcs:
    """One arc per traversable direction of a local graph's edges, sorted by tail vertex."""

    def __init__(self, graph: LocalGraph):
        n_edges = graph.edges.num_rows
        cost = np.concatenate(
            [
                graph.edges[name].fill_null(-1.0).to_numpy()
                for name in ("cost", "reverse_cost")
            ]
        )
        tail = np.concatenate([graph.source, graph.target])
        order = np.flatnonzero(cost >= 0)
        order = order[np.argsort(tail[order], kind="stable")]
        self.tail, self.cost = tail[order], cost[order]
        del tail, cost
        self.head = np.concatenate([graph.target, graph.source])[order]
        self.row = order % n_edges
        self.edge = graph.edges["edge"].to_numpy()[self.row]
        self.forward = order < n_edges


def propagate_min(
    values: np.ndarray, tail: np.ndarray, head: np.ndarray, step: int = 0
) -> np.ndarray:
    """Return the minimum value over each vertex and its ancestors, adding ``step`` per arc traversed."""
    out_degree = np.bincount(tail, minlength=len(values))
    head = head[np.argsort(tail, kind="stable")]
    offsets = np.cumsum(out_degree) - out_degree
    min_values = values.copy()
    frontier = np.flatnonzero(values < np.inf)
    while len(frontier):
        frontier_index, arc = spans(offsets[frontier], out_degree[frontier])
        candidates = min_values[frontier][frontier_index] + step
        successors = head[arc]
        is_better = candidates < min_values[successors]
        np.minimum.at(min_values, successors[is_better], candidates[is_better])
        frontier = np.sort(successors[is_better])
        frontier = frontier[np.diff(frontier, prepend=-1) > 0]
    return min_values


def topological_layers(
    size: int, tail: np.ndarray, head: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield vertex layers: first those with in-degree 0, then those whose predecessors are all in earlier layers."""
    in_degree = np.bincount(head, minlength=size)
    out_degree = np.bincount(tail, minlength=size)
    head = head[np.argsort(tail)]
    offsets = np.cumsum(out_degree) - out_degree
    layer = np.flatnonzero(in_degree == 0)
    while len(layer):
        yield layer
        successors = head[spans(offsets[layer], out_degree[layer])[1]]
        np.subtract.at(in_degree, successors, 1)
        layer = np.unique(successors[in_degree[successors] == 0])


def climb(parent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the root and depth of each node in a forest by pointer jumping. Roots are their own parent."""
    depth = (parent != np.arange(len(parent))).astype(np.int64)
    while not np.array_equal(grandparent := parent[parent], parent):
        depth, parent = depth + depth[parent], grandparent
    return parent, depth


def label_components(size: int, source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Label each vertex with the minimum vertex index in its connected component, ignoring edge direction."""
    label = np.arange(size)
    while (needs_merge := source != target).any():
        source = source[needs_merge]
        target = target[needs_merge]
        np.minimum.at(label, np.maximum(source, target), np.minimum(source, target))
        label, _ = climb(label)
        source, target = label[source], label[target]
    return label


def _vertex_ids(edges: pa.Table) -> np.ndarray:
    endpoints = np.concatenate([edges["source"].to_numpy(), edges["target"].to_numpy()])
    endpoints.sort()
    return np.append(endpoints[:1], endpoints[1:][endpoints[1:] != endpoints[:-1]])


def _wrap_kernel(kernel: Kernel, schema: StructType) -> Callable:
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches:
            for columns in kernel(pa.Table.from_batches(batches)):
                yield from columns_to_table(columns, arrow_schema).to_batches(
                    max_chunksize=65_536
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from apply_kernel([batch for batch in batches if batch.num_rows])
        _release_memory()

    return run


def _release_memory() -> None:
    """Return unused memory to the OS. Workers outlive tasks, so Arrow and the C heap would each stay at peak size."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))
