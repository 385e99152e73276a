"""Assemble way geometries from node id lists and split them into segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayweave.functions.geometry import Point, Segment

# The endpoint columns produced by :func:`explode_segments`.
SEGMENT = Segment(Point("ax", "ay"), Point("bx", "by"))


def deduplicate_ways(ways: DataFrame, *columns: str) -> DataFrame:
    """Select ``osm_id`` and ``columns``, dropping exact duplicates with partial aggregation before the shuffle.

    Grouping by all columns uses hash aggregation instead of sorting, and lets downstream steps that
    read different columns reuse the same shuffle.
    """
    return (
        ways.selectExpr("id AS osm_id", *columns)
        .groupBy("osm_id", *columns)
        .count()
        .drop("count")
    )


def interior_nodes(nodes_column: str = "nodes") -> Column:
    """Return a way's node ids, excluding the first and last."""
    return F.expr(f"slice({nodes_column}, 2, greatest(size({nodes_column}) - 2, 0))")


def locate_nodes(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``located`` and ``geom`` to ways that have a unique ``osm_id`` and a ``nodes`` list.

    ``located`` holds ``struct<pos, id, lon, lat>`` for each list entry found in the ``nodes`` table.
    ``geom`` holds their coordinates without consecutive duplicates; it may have fewer than two points.
    """
    # collect_set drops duplicate nodes, which avoids an extra shuffle of the largest table.
    located = (
        ways.selectExpr("osm_id", "posexplode(nodes) AS (pos, id)")
        .join(nodes.select("id", "lon", "lat"), "id")
        .groupBy("osm_id")
        .agg(F.expr("sort_array(collect_set(struct(pos, id, lon, lat))) AS located"))
    )
    position_changed = (
        "(p, i) -> i = 0 OR p.lon != located[i - 1].lon OR p.lat != located[i - 1].lat"
    )
    return (
        ways.join(located, "osm_id", "left")
        .withColumn("located", F.expr("coalesce(located, array())"))
        .withColumn(
            "geom",
            F.expr(
                f"transform(filter(located, {position_changed}), p -> struct(p.lon, p.lat))"
            ),
        )
    )


def assemble_lines(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Apply :func:`locate_nodes` and drop ways with fewer than two distinct points."""
    return locate_nodes(ways, nodes).filter(
        "exists(located, p -> p.lon != located[0].lon OR p.lat != located[0].lat)"
    )


def explode_segments(lines: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per ``geom`` segment: ``keep_columns``, the index ``seg``, ``is_last`` and ``ax, ay, bx, by``."""
    return (
        lines.selectExpr(
            *keep_columns,
            "slice(geom, 1, size(geom) - 1) AS a",
            "slice(geom, 2, size(geom) - 1) AS b",
        )
        .selectExpr(
            *keep_columns,
            "size(a) AS n_segments",
            "posexplode(arrays_zip(a, b)) AS (seg, ends)",
        )
        .selectExpr(
            *keep_columns,
            "seg",
            "seg = n_segments - 1 AS is_last",
            "bigint(ends.a.lon) AS ax",
            "bigint(ends.a.lat) AS ay",
            "bigint(ends.b.lon) AS bx",
            "bigint(ends.b.lat) AS by",
        )
    )
