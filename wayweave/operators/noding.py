"""Split staged ways into edges at vertices.

Every step is keyed by ``network``, so any number of networks are processed independently in one
pass. One spatial join serves both splitting and linking: a piece's endpoints lie on its way's
line, so the vertices near an endpoint are a subset of those already found near the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.functions.geometry import (
    Point,
    distance_to_segment,
    is_on_segment,
    squared_distance_sql,
)
from wayweave.operators.grid import POINT, points_near_segments
from wayweave.operators.lines import SEGMENT, explode_segments
from wayweave.session import spread

# Maximum distance at which a vertex affects a line, in coordinate units (equal to 0.00001 degrees).
TOLERANCE = 100

WAY_KEY = ["network", "osm_id"]
EDGE_KEY = ["osm_id", "piece", "source", "target"]

_WHOLE_WAY_COLUMNS = (
    "joins_shared_nodes",
    "nodes",
    "located",
    "original_source_node_id",
    "original_target_node_id",
)


def find_vertices(staged_ways: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Return ``network, id, geom, n_way_ends`` for the located nodes at which ways are split.

    ``among`` restricts the result to a table of node ids.
    """
    is_endpoint = "(p.pos = 0 OR p.pos = last_pos)"
    node_refs = (
        staged_ways.selectExpr(
            "network",
            "joins_shared_nodes",
            "size(nodes) - 1 AS last_pos",
            "explode(located) AS p",
        )
        .filter(f"joins_shared_nodes OR {is_endpoint}")
        .selectExpr("network", "p.id", "p.lon", "p.lat", f"{is_endpoint} AS is_end")
    )
    if among is not None:
        node_refs = node_refs.join(among, "id", "left_semi")
    return (
        node_refs.groupBy("network", "id", "lon", "lat")
        .agg(
            F.expr("int(count_if(is_end)) AS n_way_ends"),
            F.expr("count(*) AS n_visits"),
        )
        .filter("n_way_ends > 0 OR n_visits > 1")
        .selectExpr("network", "id", "struct(lon, lat) AS geom", "n_way_ends")
    )


def get_tagged_nodes(nodes: DataFrame) -> DataFrame:
    """Return ``id, tags`` for nodes with at least one tag, deduplicated by ``id``."""
    return nodes.filter("size(tags) > 0").select("id", "tags").dropDuplicates(["id"])


def with_node_tags(vertices: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add each vertex's ``tags``, null if it has none."""
    return vertices.join(get_tagged_nodes(nodes), "id", "left")


def vertices_near_ways(
    staged_ways: DataFrame, vertices: DataFrame, tolerance: int = TOLERANCE
) -> DataFrame:
    """Return one row per way segment and vertex (``vertex_id, lon, lat``) within ``tolerance`` of it."""
    points = vertices.selectExpr("network", "id AS vertex_id", "geom.lon", "geom.lat")
    return points_near_segments(
        points, explode_segments(staged_ways, *WAY_KEY), tolerance, within=["network"]
    )


def snap_vertices(
    staged_ways: DataFrame, vertices: DataFrame, tolerance: int = TOLERANCE
) -> DataFrame:
    """Return one row per way and nearby vertex: ``vertex_id, distance, snapped, lon, lat``.

    A vertex snaps to the nearest point in the way's ``geom`` array within the tolerance, the earliest
    on ties, and otherwise keeps its position. It is never projected onto a segment.
    """
    return (
        vertices_near_ways(staged_ways, vertices, tolerance)
        .groupBy(*WAY_KEY, "vertex_id", "lon", "lat")
        .agg(
            F.min(distance_to_segment(POINT, SEGMENT)).alias("distance"),
            F.expr(f"min({_nearest_endpoint_expr(tolerance)}) AS snap"),
        )
        .selectExpr(
            *WAY_KEY,
            "vertex_id",
            "distance",
            "snap IS NOT NULL AS snapped",
            "int(coalesce(snap.x, lon)) AS lon",
            "int(coalesce(snap.y, lat)) AS lat",
        )
    )


def split_ways(
    staged_ways: DataFrame, vertices: DataFrame, tolerance: int = TOLERANCE
) -> DataFrame:
    """Split each way wherever it passes through a snapped vertex, returning one row per ``piece``.

    ``geom`` is the piece's geometry. ``sources`` and ``targets`` list the vertices within the
    tolerance of its two endpoints, nearest first. ``near_vertex`` is false for a way with no nearby
    vertex, which is left unsplit. Tags and attributes are inherited from the way.
    """

    def default_endpoint_expr(index: str) -> str:
        return f"array(struct({index} AS seg, 0L AS along, geom[{index}] AS point, array() AS vertices))"

    last_index = "size(geom) - 1"
    split_points_expr = f"""concat(
        IF(get(marks, 0).seg = 0 AND get(marks, 0).along = 0, array(), {default_endpoint_expr("0")}),
        coalesce(marks, array()),
        IF(try_element_at(marks, -1).seg = {last_index}, array(), {default_endpoint_expr(last_index)}))"""
    interior_points_expr = "slice(geom, head.seg + 2, marks[i + 1].seg - head.seg - int(marks[i + 1].along = 0))"
    pieces = f"""transform(slice(marks, 1, size(marks) - 1), (head, i) -> struct(
        i + 1 AS piece,
        concat(array(head.point), {interior_points_expr}, array(marks[i + 1].point)) AS piece_geom,
        head.vertices AS sources,
        marks[i + 1].vertices AS targets))"""
    return (
        staged_ways.drop(*_WHOLE_WAY_COLUMNS)
        .join(_find_split_points(staged_ways, vertices, tolerance), WAY_KEY, "left")
        .withColumns(
            {
                "near_vertex": F.expr("marks IS NOT NULL"),
                "marks": F.expr(split_points_expr),
            }
        )
        .selectExpr("* EXCEPT (geom, marks)", f"inline({pieces})")
        .withColumnRenamed("piece_geom", "geom")
    )


def link_all(pieces: DataFrame) -> DataFrame:
    """Return one edge per piece and combination of ``source`` and ``target`` vertices near its endpoints."""
    return (
        pieces.selectExpr("*", "explode(sources) AS source")
        .selectExpr("*", "explode(targets) AS target")
        .drop("sources", "targets", "near_vertex")
    )


def link_closest(pieces: DataFrame) -> DataFrame:
    """Return one edge per piece, between the vertices nearest its endpoints. Pieces missing either are dropped."""
    nearest_vertices = {name: F.slice(name, 1, 1) for name in ("sources", "targets")}
    return link_all(pieces.withColumns(nearest_vertices))


def split_at_listed_vertices(staged_ways: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return edges between consecutive vertices in each way's node list, matching by node id rather than position.

    ``geom`` has one point per list entry, so distinct nodes at the same position produce duplicate points.
    """
    path_expr = "filter(located, (p, i) -> i = 0 OR p.id != located[i - 1].id)"
    split_indices = (
        staged_ways.selectExpr(*WAY_KEY, f"posexplode({path_expr}.id) AS (stop, id)")
        .join(vertices, ["network", "id"], "left_semi")
        .groupBy(*WAY_KEY)
        .agg(F.expr("sort_array(collect_list(stop)) AS stops"))
    )
    edges_expr = """transform(slice(stops, 1, size(stops) - 1), (head, i) -> struct(
        i + 1 AS piece,
        transform(slice(path, head + 1, stops[i + 1] - head + 1), p -> struct(p.lon, p.lat)) AS piece_geom,
        path[head].id AS source,
        path[stops[i + 1]].id AS target))"""
    return (
        staged_ways.withColumn("path", F.expr(path_expr))
        .drop("geom", *_WHOLE_WAY_COLUMNS)
        .join(split_indices, WAY_KEY)
        .selectExpr("* EXCEPT (path, stops)", f"inline({edges_expr})")
        .withColumnRenamed("piece_geom", "geom")
    )


def _nearest_endpoint_expr(tolerance: int) -> str:
    """Return SQL for the segment endpoint a vertex would snap to, ordered by distance and then point index."""

    def candidate_expr(endpoint: Point, index: str) -> str:
        squared_distance = squared_distance_sql(POINT, endpoint)
        return f"IF({squared_distance} <= {tolerance**2}, struct({squared_distance} AS gap, {index} AS place, {endpoint.x} AS x, {endpoint.y} AS y), NULL)"

    return f"least({candidate_expr(SEGMENT.a, 'seg')}, {candidate_expr(SEGMENT.b, 'seg + 1')})"


def _find_split_points(
    staged_ways: DataFrame, vertices: DataFrame, tolerance: int
) -> DataFrame:
    """Return each way's ordered split points (``marks``), with the vertices near each.

    A split point lies at offset ``along`` in segment ``seg``; the end of one segment is the start of
    the next. The line's own endpoints are included only if a vertex is near their segment.
    """

    def location_expr(segment_index: str, offset: str, point: Point) -> str:
        return f"struct({segment_index} AS seg, {offset} AS along, struct(int({point.x}) AS lon, int({point.y}) AS lat) AS point)"

    split_point = Point("cut_x", "cut_y")
    locations_expr = f"""array_distinct(concat(
        cuts,
        IF(seg = 0, array({location_expr("seg", "0L", SEGMENT.a)}), array()),
        IF(is_last, array({location_expr("seg + 1", "0L", SEGMENT.b)}), array())))"""
    squared_distance = squared_distance_sql(
        Point("v.lon", "v.lat"), Point("s.point.lon", "s.point.lat")
    )
    sorted_vertices_expr = f"sort_array(transform(nearby, v -> struct({squared_distance} AS gap, v.vertex_id)))"
    nearby_ids_expr = (
        f"filter({sorted_vertices_expr}, v -> v.gap <= {tolerance**2}).vertex_id"
    )
    split_points_expr = f"transform({locations_expr}, s -> struct(s.seg, s.along, s.point, {nearby_ids_expr} AS vertices))"
    return (
        spread(vertices_near_ways(staged_ways, vertices, tolerance), *WAY_KEY)
        .selectExpr(
            "*",
            f"min({_nearest_endpoint_expr(tolerance)}) OVER (PARTITION BY network, osm_id, vertex_id) AS snap",
        )
        .selectExpr(
            "*", "coalesce(snap.x, lon) AS cut_x", "coalesce(snap.y, lat) AS cut_y"
        )
        .withColumn(
            "is_cut",
            is_on_segment(split_point, SEGMENT) & F.expr("cut_x != bx OR cut_y != by"),
        )
        .groupBy(*WAY_KEY, "seg", "is_last", "ax", "ay", "bx", "by")
        .agg(
            F.expr("collect_list(struct(vertex_id, lon, lat)) AS nearby"),
            F.expr(
                f"collect_list(IF(is_cut, {location_expr('seg', 'abs(cut_x - ax) + abs(cut_y - ay)', split_point)}, NULL)) AS cuts"
            ),
        )
        .groupBy(*WAY_KEY)
        .agg(F.expr(f"sort_array(flatten(collect_list({split_points_expr}))) AS marks"))
    )
