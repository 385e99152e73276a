"""Compute how map changes affect the travel times of a previously built network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayweave.functions.tags import directional_speed, has_road_class
from wayweave.operators.changes import WAYS, get_applicable_changes


def compute_way_disruptions(ways: DataFrame, way_changes: DataFrame) -> DataFrame:
    """Return ``osm_id, forward, backward``: travel time multipliers for the snapshot roads affected by the changes.

    Both are null if the way was deleted or is no longer a road. Otherwise each is the ratio of the old to the new
    speed limit, or 1 if either limit is invalid. Unaffected roads are omitted.
    """
    applicable_changes = get_applicable_changes(WAYS, ways, way_changes).selectExpr(
        "id", "is_removed", "tags AS new_tags"
    )
    is_open = ~F.col("is_removed") & has_road_class(F.col("new_tags"))

    def compute_multiplier(direction: str) -> Column:
        old_speed, new_speed = (
            directional_speed(F.col(column), direction)
            for column in ("tags", "new_tags")
        )
        return F.when(
            is_open,
            F.when(
                F.least(old_speed, new_speed) > 0, F.try_divide(old_speed, new_speed)
            ).otherwise(1.0),
        ).alias(direction)

    return (
        ways.filter(has_road_class(F.col("tags")))
        .join(applicable_changes, "id")
        .select(
            F.col("id").alias("osm_id"),
            compute_multiplier("forward"),
            compute_multiplier("backward"),
        )
        .filter("forward IS DISTINCT FROM 1 OR backward IS DISTINCT FROM 1")
        .distinct()
    )


def compute_disrupted_times(edges: DataFrame, disruptions: DataFrame) -> DataFrame:
    """Return updated ``edge, cost, reverse_cost`` for road edges on disrupted ways, in seconds or null if closed."""
    return edges.join(disruptions, "osm_id").selectExpr(
        "gid AS edge",
        "cost_s * forward AS cost",
        "reverse_cost_s * backward AS reverse_cost",
    )
