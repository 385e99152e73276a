"""Repair digitizing errors in built networks.

Both repair functions return edges with a ``repair`` column naming the fix applied, or null if there was none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.functions.geometry import is_on_segment
from wayweave.operators import faults, noding
from wayweave.operators.graph.cells import partition_graph
from wayweave.operators.graph.strong import with_zones
from wayweave.operators.grid import POINT
from wayweave.operators.lines import SEGMENT
from wayweave.operators.network import Network
from wayweave.operators.noding import EDGE_KEY
from wayweave.operators.numbering import number_rows
from wayweave.operators.weights import as_graph, explode_edge_endpoints
from wayweave.scratch import materialize
from wayweave.session import run_concurrently

_EDGE_COLUMNS = ("network", *EDGE_KEY, "geom")


def repair_roads(network: Network, first_free_id: int) -> DataFrame:
    """Join level crossings, close gaps at dead ends and merge twin vertices. The ways need their tags.

    New junctions are numbered from ``first_free_id``. ``repair`` is ``gap_closed`` for a new edge
    (piece 0 of the dead end's way), ``junction_added`` for an edge that now ends at a new
    junction, and ``twins_merged`` for one that ends at a merged vertex.
    """
    spark = network.ways.sparkSession
    crossings, gaps = run_concurrently(
        spark,
        lambda: materialize(_find_at_grade_crossings(network.ways)),
        lambda: materialize(_find_dead_end_gaps(network)),
    )
    # A dead end that overshoots a crossing is already connected by the new junction.
    gaps = gaps.join(
        crossings.selectExpr("osm_id", "other_way AS own_way"),
        ["osm_id", "own_way"],
        "left_anti",
    )
    new_points = crossings.select("osm_id", "seg", "point").union(
        gaps.select("osm_id", "seg", "point")
    )
    junction_points = (
        new_points.join(network.ways, "osm_id")
        .selectExpr("network", "point AS geom")
        .distinct()
    )
    junctions = number_rows(junction_points, "id", ["geom"], within=["network"])
    junctions = junctions.withColumn("id", F.expr(f"id + {first_free_id - 1}"))
    vertices = materialize(
        network.vertices.select("network", "id", "geom").unionByName(junctions)
    )

    def rebuild_edges() -> DataFrame:
        ways = materialize(
            _insert_points(
                network.ways,
                new_points.union(_find_vertices_on_segments(network, new_points)),
            )
        )
        return noding.link_all(noding.split_ways(ways, vertices)).select(*_EDGE_COLUMNS)

    edges, duplicate_clusters = run_concurrently(
        spark, rebuild_edges, lambda: faults.cluster_duplicate_vertices(vertices)
    )
    connectors = gaps.join(
        vertices.filter(f"id >= {first_free_id}"), F.expr("point = geom")
    ).selectExpr(
        "network", "own_way", "0", "vertex_id", "id", "array(struct(lon, lat), point)"
    )
    repair_expr = f"""CASE
        WHEN piece = 0 THEN 'gap_closed'
        WHEN greatest(source, target) >= {first_free_id} THEN 'junction_added'
        WHEN has_twins THEN 'twins_merged' END AS repair"""
    merged_edges = _merge_duplicate_vertices(
        edges.union(connectors), duplicate_clusters
    )
    return merged_edges.filter("piece > 0 OR source != target").selectExpr(
        *_EDGE_COLUMNS, repair_expr
    )


def repair_waterways(edges: DataFrame) -> DataFrame:
    """Reverse ways that were probably digitized backwards, setting ``repair`` to ``reversed`` on their edges.

    Two heuristics identify them: a way runs from a fork to a sink shared with another way, or
    it runs from the outlet of a cycle back into that cycle. One way is reversed per sink or
    strongly connected component. A backwards headwater is indistinguishable from a ditch that
    branches off, so it is left unchanged.
    """
    zoned_edges = materialize(
        with_zones(
            partition_graph(
                as_graph(edges, "0", keep=["network", "osm_id", "piece", "geom"])
            )
        )
    )
    non_loop_edges = zoned_edges.filter("source != target")
    way_endpoints = (
        non_loop_edges.groupBy("osm_id")
        .agg(
            F.expr("min(struct(piece, source)).source AS head"),
            F.expr("max(struct(piece, target)).target AS foot"),
        )
        .filter("head != foot")
    )
    vertices = (
        explode_edge_endpoints(non_loop_edges, "osm_id")
        .groupBy("id")
        .agg(
            F.expr(
                "min(IF(starts, osm_id, NULL)) < max(IF(starts, osm_id, NULL)) AS forks"
            ),
            F.expr("NOT bool_or(starts) AND min(osm_id) < max(osm_id) AS is_head_on"),
        )
    )
    fork_to_sink_ways = (
        way_endpoints.join(vertices.filter("forks").selectExpr("id AS head"), "head")
        .join(vertices.filter("is_head_on").selectExpr("id AS foot"), "foot")
        .groupBy("foot")
        .agg(F.expr("min(osm_id) AS osm_id"))
    )
    cycle_closing_ways = (
        non_loop_edges.filter("source_zone = target_zone")
        .join(
            non_loop_edges.filter("source_zone != target_zone"), "source", "left_semi"
        )
        .join(
            way_endpoints.selectExpr("osm_id", "head AS source"), ["osm_id", "source"]
        )
        .groupBy("source_zone")
        .agg(F.expr("min(osm_id) AS osm_id"))
    )
    ways_to_reverse = (
        fork_to_sink_ways.select("osm_id")
        .union(cycle_closing_ways.select("osm_id"))
        .distinct()
    )
    reversed_exprs = {"source": "target", "target": "source", "geom": "reverse(geom)"}
    return (
        zoned_edges.join(
            ways_to_reverse.withColumn("repair", F.lit("reversed")), "osm_id", "left"
        )
        .withColumns(
            {
                name: F.expr(f"IF(repair IS NULL, {name}, {value})")
                for name, value in reversed_exprs.items()
            }
        )
        .select(*_EDGE_COLUMNS, "repair")
    )


def _interpolate_point_expr(fraction: str) -> str:
    """Return SQL for the point at ``fraction`` along the segment, rounded to integer coordinates."""
    return f"struct(int(rint(ax + {fraction} * (bx - ax))) AS lon, int(rint(ay + {fraction} * (by - ay))) AS lat)"


def _find_at_grade_crossings(ways: DataFrame) -> DataFrame:
    """Return ``point, osm_id, seg, other_way`` for each at-grade crossing, once for each of the two ways."""

    def abs_cross_product_expr(x: str, y: str) -> str:
        return f"abs(double(other_bx - other_ax) * ({y} - other_ay) - double(other_by - other_ay) * ({x} - other_ax))"

    intersection = _interpolate_point_expr(
        f"{abs_cross_product_expr('ax', 'ay')} / ({abs_cross_product_expr('ax', 'ay')} + {abs_cross_product_expr('bx', 'by')})"
    )
    unpivot_expr = "stack(2, osm_id, seg, other_osm_id, other_osm_id, other_seg, osm_id) AS (osm_id, seg, other_way)"
    return (
        faults.find_crossing_segments(ways)
        .filter("NOT separated")
        .selectExpr(f"{intersection} AS point", unpivot_expr)
    )


def _find_dead_end_gaps(network: Network) -> DataFrame:
    """Find the closest ``point`` on another nearby way on the same level for each dead end."""
    at_grade_ways = faults.with_levels(network.ways).filter("NOT is_raised_or_sunk")
    fraction = "((lon - ax) * double(bx - ax) + (lat - ay) * double(by - ay)) / (pow(bx - ax, 2) + pow(by - ay, 2))"
    projected_point = _interpolate_point_expr(f"least(1D, greatest(0D, {fraction}))")
    return (
        faults.find_dead_end_gaps(network)
        .join(at_grade_ways.select("osm_id", "layer"), "osm_id")
        .join(
            at_grade_ways.selectExpr("osm_id AS own_way", "layer"), ["own_way", "layer"]
        )
        .groupBy("vertex_id", "lon", "lat", "own_way")
        .agg(
            F.expr(
                f"min(struct(distance, osm_id, seg, {projected_point} AS point)) AS closest"
            )
        )
        .select("vertex_id", "lon", "lat", "own_way", "closest.*")
    )


def _find_vertices_on_segments(network: Network, new_points: DataFrame) -> DataFrame:
    """Find the vertices lying exactly on segments of the ways that receive new points.

    Inserting a rounded point would otherwise shift the segment off these vertices.
    """
    nearby_vertices = noding.vertices_near_ways(
        network.ways.join(new_points, "osm_id", "left_semi"), network.vertices
    )
    return nearby_vertices.filter(is_on_segment(POINT, SEGMENT)).selectExpr(
        "osm_id", "seg", "struct(lon, lat) AS point"
    )


def _merge_duplicate_vertices(
    edges: DataFrame, duplicate_clusters: DataFrame
) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = edges.join(
            duplicate_clusters.selectExpr(
                f"id AS {endpoint}", f"cluster_id AS merged_{endpoint}"
            ),
            endpoint,
            "left",
        )
    merged_cols = {
        endpoint: F.coalesce(f"merged_{endpoint}", endpoint)
        for endpoint in ("source", "target")
    }
    merged_cols["has_twins"] = F.coalesce("merged_source", "merged_target").isNotNull()
    return edges.withColumns(merged_cols).dropDuplicates(EDGE_KEY)


def _insert_points(ways: DataFrame, points: DataFrame) -> DataFrame:
    """Insert each ``point`` into segment ``seg`` of the geometry of way ``osm_id``."""
    offset_expr = "abs(bigint(new.point.lon) - geom[new.seg].lon) + abs(bigint(new.point.lat) - geom[new.seg].lat)"
    merged_expr = f"""sort_array(concat(
        transform(geom, (point, seg) -> struct(seg AS seg, 0L AS along, point AS point)),
        transform(additions, new -> struct(new.seg, {offset_expr} AS along, new.point)))).point"""
    deduplicated_expr = "filter(merged, (point, i) -> i = 0 OR point != merged[i - 1])"
    additions = points.groupBy("osm_id").agg(
        F.expr("collect_set(struct(seg, point)) AS additions")
    )
    return (
        ways.join(additions, "osm_id", "left")
        .withColumn("merged", F.expr(merged_expr))
        .withColumn("geom", F.expr(f"coalesce({deduplicated_expr}, geom)"))
        .drop("additions", "merged")
    )
