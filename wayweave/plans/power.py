"""Jobs that analyze the power line network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayweave.functions.geodesy import geodesic_length
from wayweave.operators.graph.cells import partition_graph
from wayweave.operators.graph.search import find_nearest_root
from wayweave.operators.graph.trees import find_bridges
from wayweave.operators.network import NODE_ID_NAMES, build_network
from wayweave.operators.noding import EDGE_KEY
from wayweave.operators.profiles import POWER
from wayweave.operators.skew import salted_join
from wayweave.operators.weights import as_graph
from wayweave.sources.tables import read_map, read_roots


def power_supply_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of connected power plants and the nearest one for each grid vertex."""
    edges = build_network(*read_map(spark, data_dir), [POWER]).edges
    graph = partition_graph(as_graph(edges, geodesic_length(), "cost")).with_islands()
    plants = read_roots(spark, data_dir, "plant")
    plants_per_component = (
        graph.islands.join(plants.toDF("node"), "node").groupBy("island").count()
    )
    return (
        salted_join(
            graph.islands, plants_per_component, "island", spread_by="node", how="left"
        )
        .join(find_nearest_root(graph, plants), "node", "left")
        .selectExpr(
            "node AS id",
            "coalesce(count, 0) AS n_plants",
            "agg_cost AS distance_m",
            "root AS plant",
        )
    )


def critical_power_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridges (edges whose removal disconnects the grid) with the vertex count on each side."""
    edges = build_network(*read_map(spark, data_dir), [POWER]).edges
    bridges = find_bridges(
        partition_graph(as_graph(edges, "1", keep=["osm_id", "piece"]))
    )
    return bridges.select(*EDGE_KEY, "source_side", "target_side").withColumnsRenamed(
        NODE_ID_NAMES
    )
