"""Jobs that serve stored networks as SQL catalog tables, ID lookups and georeferenced layers."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayweave.functions.geometry import (
    UNITS_PER_DEGREE,
    to_degrees,
    line_bounds,
    planar_length,
)
from wayweave.functions.well_known import from_wkb
from wayweave.operators.legacy import LegacyNetwork
from wayweave.operators.lookups import NetworkLookup, index_network_ids
from wayweave.operators.network import (
    ROAD_NETWORKS,
    get_edge_column_names,
    read_network,
    write_profile_networks,
    write_road_network,
)
from wayweave.operators.profiles import GENERAL_PROFILES, ROUTING
from wayweave.operators.refresh import EditedMap, refresh_road_network
from wayweave.session import run_concurrently
from wayweave.sources.geoparquet import Layer, export_georeferenced, read_georeferenced
from wayweave.sources.named_tables import publish_tables
from wayweave.sources.store import Store
from wayweave.sources.tables import read_map, read_table

# Edge and vertex table names within the namespace of a general network and of a road network.
GENERAL_TABLES = ("osm_edges", "osm_nodes")
ROAD_TABLES = ("ways", "ways_vertices_pgr")

_GENERAL_PROFILE_NAMES = tuple(profile.name for profile in GENERAL_PROFILES)


def catalog_network_tables(
    spark: SparkSession, data_dir: str, output: str | None = None, prefix: str = ""
) -> DataFrame:
    """Register all five networks in the catalog, apply the change feeds to the roads, and query the edges with SQL.

    Each network's namespace is ``prefix`` followed by its name. Each edge includes its source and target coordinates.
    """
    store = Store(spark, output)

    def publish_general() -> None:
        general_store = _store_general_networks(store, data_dir)
        run_concurrently(
            spark,
            *(
                partial(publish_network, general_store, name, prefix + name)
                for name in _GENERAL_PROFILE_NAMES
            ),
        )

    def publish_and_refresh_roads() -> None:
        road_store = _store_road_network(store, data_dir)
        publish_network(road_store, ROUTING.name, prefix + ROUTING.name)
        refresh_road_network(road_store, EditedMap.read(spark, data_dir))
        publish_network(road_store, ROUTING.name, prefix + ROUTING.name)

    def build_edge_query(network: str) -> str:
        tables = GENERAL_TABLES if network in _GENERAL_PROFILE_NAMES else ROAD_TABLES
        edge_table, vertex_table = (f"{prefix}{network}.{name}" for name in tables)
        _, source, target = get_edge_column_names(spark.table(edge_table))
        legacy_gid, piece = (
            ("e.gid", "int(NULL)")
            if network == "legacy"
            else ("bigint(NULL)", "e.piece")
        )
        return f"""
            SELECT '{network}' AS network, {legacy_gid} AS legacy_gid, e.osm_id, {piece} AS piece,
                e.{source} AS source, e.{target} AS target,
                s.lon AS source_lon, s.lat AS source_lat, t.lon AS target_lon, t.lat AS target_lat
            FROM {edge_table} e
            LEFT JOIN {vertex_table} s ON s.id = e.{source}
            LEFT JOIN {vertex_table} t ON t.id = e.{target}
        """

    publish_legacy = partial(
        publish_legacy_network,
        store,
        LegacyNetwork.open(spark, data_dir),
        f"{prefix}legacy",
    )
    run_concurrently(spark, publish_general, publish_and_refresh_roads, publish_legacy)
    return spark.sql(
        "UNION ALL".join(
            map(build_edge_query, (*_GENERAL_PROFILE_NAMES, ROUTING.name, "legacy"))
        )
    )


def lookup_network_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and index all four networks, then look up edges for the search roots and the IDs in the change feeds.

    A way ID matches its edges. A node ID matches its incident edges and the edges of ways that reference it, and
    includes coordinates if the node is a vertex. The changes themselves are not applied.
    """
    store = Store(spark, output)
    roots, node_changes, way_changes = (
        read_table(spark, data_dir, name)
        for name in ("search_roots", "node_changes", "way_changes")
    )
    node_ids = roots.select("root").union(node_changes.select("id"))
    way_ids = way_changes.select("id")

    def format_matches(
        edges: DataFrame, element: str, id_column: str, *extra_columns: str
    ) -> DataFrame:
        _, source, target = get_edge_column_names(edges)
        lookup_columns = (
            "network",
            f"'{element}' AS element",
            f"{id_column} AS wanted_id",
        )
        edge_columns = (
            "osm_id",
            "piece",
            f"{source} AS source",
            f"{target} AS target",
            "length",
        )
        return edges.withColumn("length", planar_length()).selectExpr(
            *lookup_columns, *edge_columns, *extra_columns
        )

    def index_and_lookup(network_store: Store, *network_names: str) -> DataFrame:
        index_network_ids(network_store, *network_names)
        lookup = NetworkLookup(network_store, *network_names)
        node_edges, vertices, way_edges = run_concurrently(
            spark,
            lambda: format_matches(
                lookup.edges_at_nodes(node_ids), "node", "node", "listed"
            ),
            lambda: lookup.vertices(node_ids).selectExpr(
                "network", "id AS wanted_id", "geom.lon", "geom.lat"
            ),
            lambda: format_matches(lookup.edges_of_ways(way_ids), "way", "osm_id"),
        )
        node_edges_with_coords = node_edges.join(
            vertices, ["network", "wanted_id"], "left"
        ).select(*node_edges.columns, "lon", "lat")
        return node_edges_with_coords.unionByName(way_edges, allowMissingColumns=True)

    general_matches, road_matches = run_concurrently(
        spark,
        lambda: index_and_lookup(
            _store_general_networks(store, data_dir), *_GENERAL_PROFILE_NAMES
        ),
        lambda: index_and_lookup(_store_road_network(store, data_dir), ROUTING.name),
    )
    return general_matches.union(road_matches)


def export_georeferenced_layers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the edges and vertices of all five networks as GeoParquet, then read back and summarize each layer."""
    store = Store(spark, output)
    legacy = LegacyNetwork.open(spark, data_dir)
    build_tasks = (
        partial(build, store, data_dir)
        for build in (_store_general_networks, _store_road_network)
    )
    general_store, road_store = run_concurrently(spark, *build_tasks)
    point_geom = F.expr("IF(lon IS NULL OR lat IS NULL, NULL, struct(lon, lat))")
    networks = {
        name: read_network(general_store, name) for name in _GENERAL_PROFILE_NAMES
    } | {
        ROUTING.name: read_network(road_store, ROUTING.name),
        "legacy": LegacyNetwork(
            legacy.vertices.withColumn("geom", point_geom),
            legacy.edges.withColumn("geom", from_wkb("the_geom")),
        ),
    }
    tables = {
        f"{name}/{kind}": getattr(networks[name], kind)
        for name in networks
        for kind in ("edges", "vertices")
    }
    export_georeferenced(store, tables)
    layers = run_concurrently(
        spark, *(partial(read_georeferenced, store, name) for name in tables)
    )
    return reduce(
        DataFrame.union,
        (
            _summarize_layer(layer, *name.split("/"))
            for name, layer in zip(tables, layers)
        ),
    )


def publish_network(store: Store, name: str, namespace: str | None = None) -> None:
    """Create or replace the catalog tables for a stored network. The namespace defaults to the network name."""
    network = read_network(store, name)
    edge_table, vertex_table = ROAD_TABLES if name in ROAD_NETWORKS else GENERAL_TABLES
    vertices_with_coords = network.vertices.withColumns(
        {axis: to_degrees(f"geom.{axis}") for axis in ("lon", "lat")}
    )
    tables = {
        edge_table: (network.edges, get_edge_column_names(network.edges)[1]),
        vertex_table: (vertices_with_coords, "id"),
    }
    publish_tables(store, namespace or name, tables)


def publish_legacy_network(store: Store, legacy: LegacyNetwork, namespace: str) -> None:
    """Copy another importer's network to the store and publish it as :func:`publish_network` does."""
    publish_tables(
        store,
        namespace,
        dict(zip(ROAD_TABLES, ((legacy.edges, "source"), (legacy.vertices, "id")))),
    )


def _store_general_networks(store: Store, data_dir: str) -> Store:
    write_profile_networks(
        general_store := store.namespace("general"),
        *read_map(store.spark, data_dir),
        GENERAL_PROFILES,
    )
    return general_store


def _store_road_network(store: Store, data_dir: str) -> Store:
    write_road_network(
        road_store := store.namespace("roads"), *read_map(store.spark, data_dir)
    )
    return road_store


def _summarize_layer(layer: Layer, network: str, name: str) -> DataFrame:
    bounds = line_bounds("points")
    return (
        layer.with_points()
        .withColumns({"length": planar_length("points") * UNITS_PER_DEGREE, **bounds})
        .selectExpr(
            f"'{network}' AS network",
            f"'{name}' AS layer",
            f"'{layer.geometry_type}' AS geometry_type",
            f"{layer.srid} AS srid",
            "count(*) AS n_features",
            "count_if(points IS NULL) AS n_blank",
            "coalesce(sum(array_size(points)), 0) AS n_points",
            "coalesce(sum(length), 0D) AS length",
            *(f"{bound[:3]}({bound}) AS {bound}" for bound in bounds),
        )
    )
