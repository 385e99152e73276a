"""Detect topology errors that break network connectivity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.functions import tags as T
from wayweave.functions.geometry import distance_to_segment, z_order
from wayweave.operators.graph.components import with_islands
from wayweave.operators.grid import POINT, find_crossing_pairs, points_near_segments
from wayweave.operators.lines import SEGMENT, explode_segments
from wayweave.operators.network import Network
from wayweave.operators.noding import TOLERANCE
from wayweave.operators.skew import with_group_aggregates
from wayweave.operators.weights import explode_edge_endpoints
from wayweave.scratch import materialize

# A dead end within this distance of another way, in coordinate units, was probably meant to connect to it.
GAP_LIMIT = 1000


def find_dead_end_gaps(network: Network, limit: int = GAP_LIMIT) -> DataFrame:
    """Join each dead end (``vertex_id, lon, lat, own_way``) to the segments of other ways within ``limit``.

    The result includes the segment's columns and its ``distance`` from the dead end.
    """
    dead_ends = (
        explode_edge_endpoints(network.edges, "osm_id")
        .groupBy("id")
        .agg(F.expr("count(*) AS n_ends"), F.expr("min(osm_id) AS own_way"))
        .filter("n_ends = 1")
        .join(network.vertices, "id")
        .selectExpr("id AS vertex_id", "geom.lon", "geom.lat", "own_way")
    )
    return (
        points_near_segments(
            materialize(dead_ends), explode_segments(network.ways, "osm_id"), limit
        )
        .filter("osm_id != own_way")
        .withColumn("distance", distance_to_segment(POINT, SEGMENT))
    )


def cluster_duplicate_vertices(
    vertices: DataFrame, tolerance: int = TOLERANCE
) -> DataFrame:
    """Return ``id, cluster_id, n_members, n_twins`` for each vertex within ``tolerance`` of another.

    The join runs on distinct locations, so many coincident vertices do not increase the number of pairs.
    """
    points = vertices.selectExpr("id", "geom.lon", "geom.lat")
    locations = points.groupBy("lon", "lat").agg(
        F.expr("min(id) AS source"), F.expr("count(*) AS n_here")
    )
    zero_length_segments = locations.selectExpr(
        "source AS target",
        "n_here AS n_there",
        *(
            f"bigint({axis}) AS {name}"
            for endpoint in SEGMENT
            for axis, name in zip(POINT, endpoint)
        ),
    )
    nearby_pairs = (
        points_near_segments(locations, zero_length_segments, tolerance)
        .filter("source != target OR n_here > 1")
        .select(
            "lon",
            "lat",
            "source",
            "target",
            "n_here",
            "n_there",
            z_order(*POINT).alias("place"),
        )
    )
    clustered_locations = materialize(
        with_islands(nearby_pairs)
        .groupBy("lon", "lat", "n_here", "island")
        .agg(
            F.expr("int(n_here - 1 + sum(IF(source = target, 0, n_there))) AS n_twins")
        )
    )
    return (
        with_group_aggregates(
            clustered_locations, "island", "lon", "int(sum(n_here)) AS n_members"
        )
        .join(points, ["lon", "lat"])
        .selectExpr("id", "island AS cluster_id", "n_members", "n_twins")
    )


def with_levels(staged_ways: DataFrame) -> DataFrame:
    """Add ``is_raised_or_sunk`` (true for bridges and tunnels) and ``layer`` (the raw tag value, default '0')."""
    is_bridge_or_tunnel = T.is_flag_set(staged_ways.tags, "bridge") | T.is_flag_set(
        staged_ways.tags, "tunnel"
    )
    return staged_ways.withColumns(
        {
            "is_raised_or_sunk": is_bridge_or_tunnel,
            "layer": F.expr("coalesce(tags['layer'], '0')"),
        }
    )


def find_crossing_segments(staged_ways: DataFrame) -> DataFrame:
    """Find pairs of segments from different ways that cross without a shared geometry point.

    The lower ``osm_id`` comes first. ``separated`` flags grade-separated crossings, which involve
    a bridge, a tunnel or different layers.
    """
    segments = explode_segments(
        with_levels(staged_ways), "osm_id", "is_raised_or_sunk", "layer"
    )
    crossings = find_crossing_pairs(segments).filter("osm_id < other_osm_id")
    return crossings.selectExpr(
        "*",
        "is_raised_or_sunk OR other_is_raised_or_sunk OR layer != other_layer AS separated",
    )


def find_shared_links(staged_ways: DataFrame) -> DataFrame:
    """Return ``way_a, way_b, n_shared, identical`` for each pair of ways that directly link the same two nodes.

    Ways are deduplicated by their set of links before the self-join, so many copies of a long way
    only add output rows.
    """
    link_sql = (
        "(a, b) -> IF(a = b, NULL, struct(least(a, b) AS low, greatest(a, b) AS high))"
    )
    node_pairs_sql = f"zip_with(slice(nodes, 1, size(nodes) - 1), slice(nodes, 2, size(nodes) - 1), {link_sql})"
    ways = materialize(
        staged_ways.selectExpr(
            "osm_id",
            f"sort_array(array_distinct(array_compact({node_pairs_sql}))) AS links",
        ).selectExpr("*", "unhex(sha2(string(links), 256)) AS shape")
    )
    links = ways.dropDuplicates(["shape"]).selectExpr("shape", "inline(links)")
    overlaps = (
        links.toDF("shape_a", "low", "high")
        .join(links.toDF("shape_b", "low", "high"), ["low", "high"])
        .groupBy("shape_a", "shape_b")
        .agg(F.expr("int(count(*)) AS n_shared"))
    )
    for side in "ab":
        overlaps = overlaps.join(
            ways.selectExpr(f"shape AS shape_{side}", f"osm_id AS way_{side}"),
            f"shape_{side}",
        )
    return overlaps.filter("way_a < way_b").selectExpr(
        "way_a", "way_b", "n_shared", "shape_a = shape_b AS identical"
    )
