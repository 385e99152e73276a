"""Profiles define which ways belong to a network and which attributes are derived for them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayweave.functions import tags as T
from wayweave.operators.lines import assemble_lines, deduplicate_ways
from wayweave.operators.roads import corrected_road_attributes, road_attributes


@dataclass(frozen=True)
class Profile:
    """The definition of a network type.

    ``accepts`` and ``attributes`` take a way's tags column and return, respectively, a filter
    predicate and extra columns for its edges. Way endpoints are always vertices; with
    ``joins_shared_nodes``, so is every node that is referenced more than once.
    """

    name: str
    accepts: Callable[[Column], Column]
    attributes: Callable[[Column], dict[str, Column]] | None = None
    joins_shared_nodes: bool = False


PEDESTRIAN = Profile("pedestrian", T.is_walkable)
WATERWAY = Profile("waterway", T.is_waterway)
POWER = Profile("power", T.is_power_line)
ROUTING = Profile("routing", T.is_routable, road_attributes, joins_shared_nodes=True)
CORRECTED_ROUTING = Profile(
    "corrected_routing",
    T.has_road_class,
    corrected_road_attributes,
    joins_shared_nodes=True,
)

GENERAL_PROFILES = (PEDESTRIAN, WATERWAY, POWER)
ALL_PROFILES = (*GENERAL_PROFILES, ROUTING)


def stage_lines(
    nodes: DataFrame,
    ways: DataFrame,
    profiles: Sequence[Profile],
    with_tags: bool = False,
) -> DataFrame:
    """Return one row per profile (``network``) and accepted way with a valid line geometry.

    Columns are ``network, joins_shared_nodes, osm_id, nodes, located, geom``, the original endpoint node
    ids and, optionally, ``tags``. Ways are filtered before any shuffle, and a way that several
    profiles accept is assembled once.
    """
    tags = F.col("tags")
    predicates = [profile.accepts(tags) for profile in profiles]
    memberships = F.array(
        *(
            F.when(predicate, _profile_struct(profile))
            for predicate, profile in zip(predicates, profiles)
        )
    )
    # Filter on nodes explicitly: Spark would infer it for only one branch of the plan and scan the ways twice.
    accepted_ways = ways.filter("size(nodes) > 0 AND nodes IS NOT NULL").filter(
        reduce(or_, predicates)
    )
    columns = ["nodes", "networks", "tags"] if with_tags else ["nodes", "networks"]
    return _stage_accepted_ways(
        deduplicate_ways(accepted_ways.withColumn("networks", memberships), *columns),
        nodes,
    )


def stage_ways(
    nodes: DataFrame, ways: DataFrame, profiles: Sequence[Profile]
) -> DataFrame:
    """Apply :func:`stage_lines` and add each profile's attribute columns."""
    tags = F.col("tags")
    attributes: dict[str, Column] = {}
    for profile in profiles:
        is_member = F.col("network") == profile.name
        for name, value in (
            profile.attributes(tags) if profile.attributes else {}
        ).items():
            attributes[name] = F.when(is_member, value).otherwise(attributes.get(name))
    return stage_lines(nodes, ways, profiles, with_tags=True).withColumns(attributes)


def stage_ways_by_rules(
    nodes: DataFrame, ways: DataFrame, rules: DataFrame
) -> DataFrame:
    """Stage ways like :func:`stage_lines`, using a rule table of ``profile, accepts, tag_key, tag_value``.

    A profile includes a way that matches at least one of its accept rules and none of its reject
    rules. A null ``tag_value`` matches any value.
    """
    rules = rules.select("profile", "accepts", "tag_key", "tag_value").distinct()
    # Emit each tag with its value and with null, so that both exact and wildcard rules match in an equi-join.
    exploded_tags = ways.selectExpr("id", "explode(tags) AS (key, value)").selectExpr(
        "id", "key", "explode(array(value, NULL)) AS value"
    )
    memberships = (
        exploded_tags.join(rules, F.expr("key = tag_key AND value <=> tag_value"))
        .groupBy("id")
        .agg(
            F.expr(
                "array_except(collect_set(IF(accepts, profile, NULL)), collect_set(IF(accepts, NULL, profile)))"
            ).alias("profiles")
        )
        .filter("size(profiles) > 0")
        .selectExpr(
            "id",
            "transform(profiles, p -> struct(p AS network, false AS joins_shared_nodes)) AS networks",
        )
    )
    return _stage_accepted_ways(
        deduplicate_ways(ways.join(memberships, "id"), "nodes", "tags", "networks"),
        nodes,
    )


def _profile_struct(profile: Profile) -> Column:
    return F.struct(
        F.lit(profile.name).alias("network"),
        F.lit(profile.joins_shared_nodes).alias("joins_shared_nodes"),
    )


def _stage_accepted_ways(accepted_ways: DataFrame, nodes: DataFrame) -> DataFrame:
    endpoint_exprs = (
        "nodes[0] AS original_source_node_id",
        "element_at(nodes, -1) AS original_target_node_id",
    )
    lines = assemble_lines(accepted_ways, nodes)
    return lines.selectExpr(
        "inline_outer(networks)", "* EXCEPT (networks)", *endpoint_exprs
    ).filter("network IS NOT NULL")
