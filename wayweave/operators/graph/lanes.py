"""Distribute searches across the cells of a graph.

Each cell is serialized into one row of prebuilt arrays. Its searches are salted into *lanes*, each with its own
replica of that row, so a skewed cell is still spread over many tasks. Search rows carry ``cell``, ``search`` and
the cell's ``n_lanes``, and are cogrouped with the replica for their lane.

Searches that can share work have the same group key, ``kin``. Single-pass lanes colocate these searches.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayweave.operators.graph.cells import CellGraph
from wayweave.operators.graph.tasks import columns_to_table, apply_per_group
from wayweave.operators.graph.waves import Cell
from wayweave.session import get_shuffle_partitions

# Receives a cell and the rows of one of its lanes, and yields batches of result columns.
LaneKernel = Callable[[Cell, pa.Table], Iterator[Mapping[str, Any]]]

# Target maximum sizes per lane.
_LANE_SEARCHES = 4096
_LANE_ROWS = 500_000
_LANE_BUNDLED_LABELS = 3_000_000
# Exclusive upper bound on ``kin``, and the fraction of a lane above which a group gets dedicated lanes.
N_KINS, _OWN_LANE_LOAD = 64, 0.125
_LANE_KEY = ["lane", "cell"]
_LANE_SQL = "cell + pmod(hash(search), n_lanes) AS lane"
_N_SEARCHES_SQL = "approx_count_distinct(search, 0.2)"
_PACKED_CELL_SCHEMA = (
    StructType()
    .add("cell", "integer")
    .add("n_lanes", "integer")
    .add("arrays", "binary")
)


class Lanes:
    """Graph cells replicated into lanes for the materialized ``requests``, which are exposed with ``n_lanes`` added.

    Cells without requests are skipped unless ``everywhere`` allows searches to enter any cell. ``shared_vertices``
    lists vertices (``cell, node``) relevant to all searches, optionally with their ``potentials``.
    """

    def __init__(
        self,
        graph: CellGraph,
        requests: DataFrame,
        shared_vertices: DataFrame | None = None,
        everywhere: bool = False,
    ):
        self._graph = graph
        self._named = shared_vertices
        self._everywhere = everywhere
        self._n_tasks = max(
            graph.n_tasks, get_shuffle_partitions(requests.sparkSession)
        )
        # Small cells are cheap to replicate, so their lanes hold fewer rows.
        self._lane_rows = min(
            max(2 * graph.n_edges // graph.n_cells, _LANE_ROWS // 4), _LANE_ROWS
        )
        self.requests = self._lay_out(requests)

    @contextmanager
    def resident(self) -> Iterator[None]:
        """Cache the serialized cells in their partitions so that only search rows are shuffled.

        Partitions lost with an executor are recomputed from the graph's materialized tables.
        """
        self._copies.persist()
        try:
            yield
        finally:
            self._copies.unpersist()

    def relieved(self, rows: DataFrame, max_lane_rows: int) -> DataFrame:
        """Return the materialized rows of cached lanes, rebalancing all lanes if any has become overloaded."""
        if max_lane_rows > 2 * self._lane_rows:
            self._copies.unpersist()
            rows = self._lay_out(rows.drop("n_lanes"))
            self._copies.persist()
        return rows

    def cogroup(
        self, rows: DataFrame, kernel: LaneKernel, schema: StructType
    ) -> DataFrame:
        """Run ``kernel`` on each lane of ``rows``. The full output of one lane must fit in memory."""
        arrow_schema = to_arrow_schema(schema)

        def apply_kernel(replica, lane):
            results = (
                kernel(_deserialize_cell(replica["arrays"][0]), lane)
                if lane.num_rows
                else ()
            )
            return pa.concat_tables(
                [
                    arrow_schema.empty_table(),
                    *(columns_to_table(columns, arrow_schema) for columns in results),
                ]
            )

        return (
            self._copies.groupBy(_LANE_KEY)
            .cogroup(self._dealt(rows).groupBy(_LANE_KEY))
            .applyInArrow(apply_kernel, schema)
        )

    def expand(
        self, rows: DataFrame, kernel: LaneKernel, schema: StructType
    ) -> DataFrame:
        """Like :meth:`cogroup`, but stream the output, for kernels that expand a few rows into arbitrarily many."""
        arrow_schema = to_arrow_schema(schema)

        def apply_kernel(batches):
            for batch in batches:
                for arrays, lane in zip(batch["arrays"], batch["rows"]):
                    for columns in kernel(
                        _deserialize_cell(arrays),
                        pa.Table.from_struct_array(lane.values),
                    ):
                        yield from columns_to_table(columns, arrow_schema).to_batches(
                            max_chunksize=65_536
                        )

        rows_by_lane = (
            self._dealt(rows)
            .groupBy(_LANE_KEY)
            .agg(F.collect_list(F.struct(*rows.columns)).alias("rows"))
        )
        return self._copies.join(
            rows_by_lane.hint("shuffle_hash"), _LANE_KEY
        ).mapInArrow(apply_kernel, schema)

    def stream(self, kernel: LaneKernel, schema: StructType) -> DataFrame:
        """Run ``kernel`` once per lane and stream its output. The requests must have a ``kin`` column."""

        def apply_kernel(rows):
            # Slices are zero-copy, unlike a filter.
            cell_idx = rows["arrays"].is_valid().index(True).as_py()
            if len(
                lane := pa.concat_tables(
                    [rows[:cell_idx], rows[cell_idx + 1 :]]
                ).drop_columns("arrays")
            ):
                yield from kernel(_deserialize_cell(rows["arrays"][cell_idx]), lane)

        requests = self.requests.selectExpr("*", f"first_lane + {_LANE_SQL}")
        rows = self._packed.unionByName(
            requests, allowMissingColumns=True
        ).repartitionById(self._n_tasks, "lane")
        return apply_per_group(
            rows.sortWithinPartitions(*_LANE_KEY, "search"),
            _LANE_KEY,
            apply_kernel,
            schema,
        )

    def _lay_out(self, requests: DataFrame) -> DataFrame:
        """Plan one cell replica per lane and return the requests with ``n_lanes`` added."""
        graph = self._graph
        n_cores = requests.sparkSession.sparkContext.defaultParallelism
        if "kin" in requests.columns:
            group_lanes = self._lanes_of_kins(requests)
            self._plan_copies(
                graph.by_cell(
                    group_lanes.groupBy("cell").agg(
                        F.expr("max(first_lane + n_lanes) n_lanes")
                    )
                )
            )
            return requests.join(graph.by_cell(group_lanes, N_KINS), ["cell", "kin"])
        # The square root balances the cost of replicating a cell against the cost of the searches.
        preferred_sql = f"least(sqrt({_N_SEARCHES_SQL}) / 4, {n_cores})"
        required_sql = (
            f"{_N_SEARCHES_SQL} / {_LANE_SEARCHES}, count(*) / {self._lane_rows}"
        )
        lane_counts = requests.groupBy("cell").agg(
            F.expr(f"int(ceil(greatest({preferred_sql}, {required_sql}))) AS n_lanes")
        )
        lane_counts = graph.by_cell(lane_counts)
        self._plan_copies(lane_counts)
        return requests.join(lane_counts, "cell")

    def _lanes_of_kins(self, requests: DataFrame) -> DataFrame:
        """Return ``cell, kin, first_lane, n_lanes``, splitting large groups and packing small ones together."""
        load_exprs = [
            f"{_N_SEARCHES_SQL} / {_LANE_SEARCHES}",
            f"count(*) / {self._lane_rows}",
        ]
        if "nodes" in requests.columns:
            load_exprs.append(f"sum(size(nodes)) / {_LANE_BUNDLED_LABELS}")
        window_sql = "PARTITION BY cell ORDER BY load DESC, kin ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        first_lane_sql = (
            f"int(coalesce(sum(load) OVER ({window_sql}), 0)) AS first_lane"
        )
        return (
            requests.groupBy("cell", "kin")
            .agg(F.expr(f"greatest({', '.join(load_exprs)}) AS load"))
            .withColumn(
                "load", F.expr(f"IF(load > {_OWN_LANE_LOAD}, ceil(load), load)")
            )
            .selectExpr("cell", "kin", first_lane_sql, "int(ceil(load)) AS n_lanes")
        )

    def _plan_copies(self, lane_counts: DataFrame) -> None:
        graph = self._graph
        portal_neighbours = graph.portals.selectExpr(
            "cell", "node AS portal", "explode(cells) AS neighbour"
        )
        if self._everywhere:
            portal_neighbours = portal_neighbours.join(
                lane_counts.toDF("neighbour", "neighbour_lanes"), "neighbour", "left"
            )
        rows = graph.edges.select(
            "cell", "edge", "source", "target", "cost", "reverse_cost"
        )
        for extra_rows in (portal_neighbours, self._named):
            rows = (
                rows
                if extra_rows is None
                else rows.unionByName(extra_rows, allowMissingColumns=True)
            )
        rows = rows.join(
            lane_counts, "cell", "left" if self._everywhere else "inner"
        ).repartitionById(graph.n_tasks, "cell")
        # A cell's lanes have consecutive IDs, which puts them in different tasks.
        lane_sql = "explode(sequence(cell, cell + coalesce(n_lanes, 1) - 1)) AS lane"
        self._packed = apply_per_group(
            rows, ["cell"], _serialize_cell, _PACKED_CELL_SCHEMA
        ).selectExpr(lane_sql, "cell", "arrays")
        self._copies = self._packed.repartitionById(self._n_tasks, "lane")

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr("*", _LANE_SQL).repartitionById(self._n_tasks, "lane")


def _serialize_cell(rows: pa.Table) -> Iterator[dict]:
    # Pickle protocols before 5 make an extra copy of every array.
    serialized = pickle.dumps(vars(Cell.of(rows)), protocol=5)
    yield {
        "cell": rows["cell"][:1],
        "n_lanes": rows["n_lanes"][:1],
        "arrays": [serialized],
    }


def _deserialize_cell(arrays: pa.BinaryScalar) -> Cell:
    return Cell(**pickle.loads(arrays.as_buffer()))
