"""Read and adapt a road network written by another importer, which assigns its own vertex ids."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wayweave.functions.geometry import UNITS_PER_DEGREE, z_order
from wayweave.functions.well_known import start_of_wkb
from wayweave.operators.skew import salted_join
from wayweave.sources.tables import validate_schema, read_table

LEGACY_TABLES = ("legacy_vertices", "legacy_edges")
# Forward and reverse cost columns for each metric.
METRICS = {"distance": ("cost", "reverse_cost"), "time": ("cost_s", "reverse_cost_s")}


@dataclass(frozen=True)
class LegacyNetwork:
    """A network whose ``vertices`` map an ``id`` to an OSM node (``osm_id``); ``edges`` have a ``gid`` and costs."""

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> LegacyNetwork:
        """Read both legacy tables from ``data_dir``, selecting only the declared columns."""
        return cls(*(read_table(spark, data_dir, name) for name in LEGACY_TABLES))

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> LegacyNetwork:
        """Read all columns of both legacy tables, validating that the declared columns are present."""
        return cls(*(validate_schema(spark, data_dir, name) for name in LEGACY_TABLES))

    def graph(self, metric: str) -> DataFrame:
        """Build a graph weighted by ``distance`` or ``time``, dropping edges with a null endpoint."""
        edges = _drop_null_endpoints(self.edges)
        locations = self.vertices.dropna(subset=["lon", "lat"])
        for end in ("source", "target"):
            edges = edges.join(
                locations.selectExpr(f"id AS {end}", f"struct(lon, lat) AS at_{end}"),
                end,
                "left",
            )
        # An edge with no location would be partitioned away from its neighbours, slowing every search that uses it.
        return _as_graph(
            edges.selectExpr("*", "coalesce(at_source, at_target) AS start"), metric
        )

    def with_map_nodes(self, df: DataFrame, **vertex_id_columns: str) -> DataFrame:
        """Add an OSM node id column for each ``output_column=vertex_id_column`` keyword; null where unmatched."""
        for name, column in vertex_id_columns.items():
            df = df.join(
                self.vertices.selectExpr(f"id AS {column}", f"osm_id AS {name}"),
                column,
                "left",
            )
        return df

    def roots(self, osm_nodes: DataFrame) -> DataFrame:
        """Return ``root`` (a vertex id) and ``osm_id`` for vertices matching the OSM ids in the input's ``root``."""
        root_osm_ids = osm_nodes.selectExpr("root AS osm_id")
        return self.vertices.join(root_osm_ids, "osm_id", "left_semi").selectExpr(
            "id AS root", "osm_id"
        )

    def translate_requests(self, requests: DataFrame) -> DataFrame:
        """Return ``trial, from_node, to_node, status`` with the endpoints mapped to vertex ids.

        ``status`` is ``invalid``, ``unknown``, ``same`` or ``ready``, in that order of precedence.
        """
        status_expr = """CASE
            WHEN from_node IS NULL OR to_node IS NULL THEN 'invalid'
            WHEN from_vertex IS NULL OR to_vertex IS NULL THEN 'unknown'
            WHEN from_vertex = to_vertex THEN 'same'
            ELSE 'ready' END AS status"""
        origins, destinations = (
            self.vertices.selectExpr(f"osm_id AS {end}_node", f"id AS {end}_vertex")
            for end in ("from", "to")
        )
        # Salt the join to handle skew: one depot may be the origin of a large share of all requests.
        return (
            salted_join(requests, origins, "from_node", spread_by="trial", how="left")
            .join(destinations, "to_node", "left")
            .selectExpr(
                "trial", "from_vertex AS from_node", "to_vertex AS to_node", status_expr
            )
        )


def legacy_edges_to_graph(edges: DataFrame, metric: str) -> DataFrame:
    """Build a graph like :meth:`LegacyNetwork.graph`, locating edges by their geometry instead of a vertex table."""
    return _as_graph(
        _drop_null_endpoints(edges).withColumn("start", start_of_wkb("the_geom")),
        metric,
    )


def _drop_null_endpoints(edges: DataFrame) -> DataFrame:
    return edges.filter("source IS NOT NULL AND target IS NOT NULL")


def _as_graph(edges: DataFrame, metric: str) -> DataFrame:
    cost, reverse_cost = METRICS[metric]
    z_order_key = z_order(
        *(
            f"try_cast(start.{axis} * {UNITS_PER_DEGREE} AS int)"
            for axis in ("lon", "lat")
        )
    )
    return edges.withColumn("place", z_order_key).selectExpr(
        "gid AS edge",
        "source",
        "target",
        f"{cost} AS cost",
        f"{reverse_cost} AS reverse_cost",
        "place",
    )
