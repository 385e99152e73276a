"""Resumable builds that commit after each stage, so a restart reruns only incomplete stages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from wayweave.operators import noding
from wayweave.operators.keys import validate_keys
from wayweave.operators.network import (
    build_general_edge_table,
    network_table,
    build_road_edge_table,
)
from wayweave.operators.profiles import CORRECTED_ROUTING, ROUTING, Profile, stage_ways
from wayweave.operators.roads import build_road_vertex_table
from wayweave.session import run_concurrently
from wayweave.sources.store import Snapshot, Store

STAGES = ("ways", "vertices", "edges")


def build_missing_stages(
    store: Store,
    nodes: DataFrame,
    ways: DataFrame,
    profiles: Sequence[Profile],
    last_stage: str = "edges",
) -> None:
    """Build the missing stages in each profile's namespace, up to and including ``last_stage``.

    Committed stages are not revalidated, so a store must always be resumed with the same input map.
    """

    def build_profile(profile: Profile) -> None:
        namespace = store.namespace(profile.name)
        for stage in STAGES[: STAGES.index(last_stage) + 1]:
            table = network_table(profile.name, stage)
            if table in namespace.snapshot().tables:
                continue
            with namespace.transaction() as transaction:
                df, key = _compute_stage(stage, transaction, nodes, ways, profile)
                validate_keys({stage: (transaction.replace(table, df), [key])})

    run_concurrently(
        store.spark, *(partial(build_profile, profile) for profile in profiles)
    )


def _compute_stage(
    stage: str, snapshot: Snapshot, nodes: DataFrame, ways: DataFrame, profile: Profile
) -> tuple[DataFrame, str]:
    """Compute a stage from the previously committed stages and return its DataFrame and key column."""
    if stage == "ways":
        return stage_ways(nodes, ways, [profile]), "osm_id"
    is_road = profile in (ROUTING, CORRECTED_ROUTING)
    staged_ways = snapshot.read(network_table(profile.name, "ways"))
    if stage == "vertices":
        vertices = noding.find_vertices(staged_ways)
        return (
            noding.with_node_tags(
                build_road_vertex_table(vertices) if is_road else vertices, nodes
            ),
            "id",
        )
    vertices = snapshot.read(network_table(profile.name, "vertices"))
    if is_road:
        return (
            build_road_edge_table(
                staged_ways, vertices, corrected=profile == CORRECTED_ROUTING
            ),
            "gid",
        )
    return build_general_edge_table(staged_ways, vertices), "id"
