"""Road attributes and routing costs.

The *standard* network keeps the conventions of the widely used routing tables that it replaces:
no road class, distance costs that ignore one-way streets, and travel times based on the backward
speed even where it is invalid. Use the *corrected* network for vehicle routing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayweave.functions import tags as T
from wayweave.functions.geodesy import geodesic_length
from wayweave.functions.geometry import to_degrees, planar_length


def road_attributes(tags: Column) -> dict[str, Column]:
    """Derive the standard network's attribute columns from a way's tags."""
    return {
        "tag_id": F.expr("int(NULL)"),
        "name": tags["name"],
        "one_way": T.oneway_code(tags["oneway"]),
        "oneway": T.oneway_label(tags["oneway"]),
        "maxspeed_forward": T.directional_speed(tags, "forward"),
        "maxspeed_backward": T.directional_speed(tags, "backward"),
        "priority": F.lit(0),
    }


def corrected_road_attributes(tags: Column) -> dict[str, Column]:
    """Return :func:`road_attributes` with the road class populated and invalid speeds set to the default."""
    attributes = road_attributes(tags) | {"tag_id": T.road_class(tags)}
    for name in ("maxspeed_forward", "maxspeed_backward"):
        attributes[name] = F.when(attributes[name] > 0, attributes[name]).otherwise(
            T.DEFAULT_SPEED
        )
    return attributes


def standard_costs(edges: DataFrame) -> DataFrame:
    """Add lengths, endpoint coordinates and the standard costs. A speed of 0 gives a null travel time."""
    forward_seconds = _travel_seconds_expr("maxspeed_forward")
    backward_seconds = _travel_seconds_expr("maxspeed_backward")
    return _with_geometry_measures(edges).selectExpr(
        "*",
        "source AS source_osm",
        "target AS target_osm",
        "length AS cost",
        "length AS reverse_cost",
        f"IF(one_way = -1, -{forward_seconds}, {backward_seconds}) AS cost_s",
        f"IF(one_way = 1, -1, 1) * {backward_seconds} AS reverse_cost_s",
        "string(NULL) AS rule",
    )


def corrected_costs(edges: DataFrame) -> DataFrame:
    """Add lengths, endpoint coordinates and costs, negating costs only in a one-way street's prohibited direction."""
    forward_sign = "IF(one_way = -1, -1, 1)"
    backward_sign = "IF(one_way = 1, -1, 1)"
    return _with_geometry_measures(edges).selectExpr(
        "*",
        f"{forward_sign} * length AS cost",
        f"{backward_sign} * length AS reverse_cost",
        f"{forward_sign} * {_travel_seconds_expr('maxspeed_forward')} AS cost_s",
        f"{backward_sign} * {_travel_seconds_expr('maxspeed_backward')} AS reverse_cost_s",
    )


def build_road_vertex_table(vertices: DataFrame, *keep: str) -> DataFrame:
    """Project vertices to the routing table schema, with the four connectivity columns initialized to null."""
    placeholders = (
        F.expr(f"string(NULL) AS {name}") for name in ("eout", "cnt", "chk", "ein")
    )
    return vertices.select(
        "network",
        "id",
        F.expr("id AS osm_id"),
        to_degrees("geom.lon").alias("lon"),
        to_degrees("geom.lat").alias("lat"),
        *placeholders,
        "geom",
        *keep,
    )


def _with_geometry_measures(edges: DataFrame) -> DataFrame:
    return edges.withColumns(
        {
            "length": planar_length(),
            "length_m": geodesic_length(),
            "x1": to_degrees("geom[0].lon"),
            "y1": to_degrees("geom[0].lat"),
            "x2": to_degrees("element_at(geom, -1).lon"),
            "y2": to_degrees("element_at(geom, -1).lat"),
        }
    )


def _travel_seconds_expr(speed_kmh: str) -> str:
    return f"try_divide(length_m, {speed_kmh} * 5D / 18)"
