"""Whole networks, built for analysis or for storage."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.operators import noding
from wayweave.operators.keys import validate_keys
from wayweave.operators.noding import EDGE_KEY
from wayweave.operators.numbering import number_rows
from wayweave.operators.profiles import (
    CORRECTED_ROUTING,
    ROUTING,
    Profile,
    stage_lines,
    stage_ways,
    stage_ways_by_rules,
)
from wayweave.operators.roads import (
    corrected_costs,
    build_road_vertex_table,
    standard_costs,
)
from wayweave.scratch import materialize
from wayweave.sources.store import Snapshot, Store, Transaction

# What the stored tables of general networks call an edge's ends.
NODE_ID_NAMES = {"source": "source_node_id", "target": "target_node_id"}
ROAD_NETWORKS = (ROUTING.name, CORRECTED_ROUTING.name)
# The partition column of a road network that has been laid out for edits.
TILE = "tile"

_NETWORK_FOLDER_PREFIX = "network-"


@dataclass(frozen=True)
class Network:
    """The staged ways, vertices and edges of one or more networks, told apart by ``network``."""

    ways: DataFrame
    vertices: DataFrame
    edges: DataFrame


def build_lines_and_vertices(
    nodes: DataFrame,
    ways: DataFrame,
    profiles: Sequence[Profile],
    with_tags: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """The staged lines of some profiles and their vertices, both computed once for repeated use."""
    staged = materialize(stage_lines(nodes, ways, profiles, with_tags))
    return staged, materialize(noding.find_vertices(staged))


def build_network(
    nodes: DataFrame,
    ways: DataFrame,
    profiles: Sequence[Profile],
    with_tags: bool = False,
) -> Network:
    """Networks for analysis. Edges are not numbered; ``osm_id, piece, source, target`` names them."""
    staged, vertices = build_lines_and_vertices(nodes, ways, profiles, with_tags)
    return Network(
        staged, vertices, noding.link_all(noding.split_ways(staged, vertices))
    )


def build_general_edge_table(staged: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges as they are stored for general networks, with ``id`` running 1..N in each network."""
    edges = noding.link_all(noding.split_ways(staged, vertices))
    return number_rows(edges, "id", EDGE_KEY, within=["network"]).withColumnsRenamed(
        NODE_ID_NAMES
    )


def build_road_edge_table(
    staged: DataFrame,
    vertices: DataFrame,
    corrected: bool = False,
    by_node_id: bool = False,
) -> DataFrame:
    """Edges as they are stored for a road network, with costs and ``gid`` running 1..N."""
    if by_node_id:
        edges = noding.split_at_listed_vertices(staged, vertices)
    else:
        link = noding.link_closest if corrected else noding.link_all
        edges = link(noding.split_ways(staged, vertices))
    add_costs = corrected_costs if corrected else standard_costs
    return add_costs(number_rows(edges, "gid", EDGE_KEY, within=["network"]))


def write_networks(
    store: Store, staged: DataFrame, nodes: DataFrame, names: Collection[str]
) -> Network:
    """Build general networks from staged ways, and replace the stored networks of these ``names`` with them.

    Whatever was derived from the old ones goes with them, and other networks stay as they are. Nothing is
    published unless all keys are sound.
    """
    with store.transaction() as transaction:
        replace = _make_table_replacer(transaction, names, names)
        staged = replace("ways", staged)
        vertices = replace(
            "vertices", noding.with_node_tags(noding.find_vertices(staged), nodes)
        )
        edges = replace("edges", build_general_edge_table(staged, vertices))
        validate_keys(
            {
                "vertices": (vertices, ["network", "id"]),
                "edges": (edges, ["network", "id"]),
            }
        )
    return Network(staged, vertices, edges)


def write_profile_networks(
    store: Store, nodes: DataFrame, ways: DataFrame, profiles: Sequence[Profile]
) -> Network:
    """:func:`write_networks` for general profiles."""
    return write_networks(
        store,
        stage_ways(nodes, ways, profiles),
        nodes,
        [profile.name for profile in profiles],
    )


def write_rule_networks(
    store: Store, nodes: DataFrame, ways: DataFrame, rules: DataFrame
) -> Network:
    """:func:`write_networks` for each profile of a rule table, also one that no longer accepts any way."""
    names = [name for (name,) in rules.select("profile").distinct().collect()]
    return write_networks(store, stage_ways_by_rules(nodes, ways, rules), nodes, names)


def write_road_network(
    store: Store,
    nodes: DataFrame,
    ways: DataFrame,
    corrected: bool = False,
    by_node_id: bool = False,
) -> Network:
    """Build a road network and make it the store's only one, if all keys are sound.

    ``corrected`` chooses the corrected conventions over the standard ones. With ``by_node_id``,
    ways are joined only where they list the same node, not where they merely touch.
    """
    profile = CORRECTED_ROUTING if corrected else ROUTING
    with store.transaction() as transaction:
        replace = _make_table_replacer(transaction, ROAD_NETWORKS, [profile.name])
        staged = replace("ways", stage_ways(nodes, ways, [profile]))
        vertices = replace(
            "vertices",
            noding.with_node_tags(
                build_road_vertex_table(noding.find_vertices(staged)), nodes
            ),
        )
        edges = replace(
            "edges", build_road_edge_table(staged, vertices, corrected, by_node_id)
        )
        validate_keys({"vertices": (vertices, ["id"]), "edges": (edges, ["gid"])})
    return Network(staged, vertices, edges)


def read_network(store: Store, *names: str) -> Network:
    """The three tables of the stored networks, or of those with these names, all from the same commit."""
    snapshot = store.snapshot()
    names = names or list_stored_networks(snapshot)
    return Network(
        *(
            read_network_table(snapshot, names, table).drop(TILE)
            for table in ("ways", "vertices", "edges")
        )
    )


def read_road_network(store: Store) -> Network:
    """The store's road network, whichever conventions it follows."""
    return read_network(store, *ROAD_NETWORKS)


def list_stored_networks(snapshot: Snapshot) -> list[str]:
    found = (
        re.fullmatch(f"{_NETWORK_FOLDER_PREFIX}([^/]*)/edges", table)
        for table in snapshot.tables
    )
    return [unquote(match[1]) for match in found if match]


def network_table(name: str, table: str) -> str:
    """What a table of one network is called in a store."""
    return f"{_network_folder_name(name)}/{table}"


def read_network_table(
    snapshot: Snapshot, names: Collection[str], table: str
) -> DataFrame:
    """One table of those of the networks that have it. Networks that were written together are scanned together."""
    owners = defaultdict(list)
    for name in names:
        if stored := snapshot.tables.get(network_table(name, table)):
            owners[tuple(stored["rows"])].append(name)
    if not owners:
        raise LookupError(
            f"{snapshot.location} has no table {table} for {', '.join(names) or 'any network'}"
        )
    parts = (
        _named(snapshot.read(network_table(own[0], table)), own)
        for own in owners.values()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)


def replace_network_table(
    transaction: Transaction,
    names: Collection[str],
    table: str,
    rows: DataFrame,
    partition_by: str | None = None,
) -> DataFrame:
    """Write the rows of several networks in one pass, as that table of each of them, and return them as stored."""
    shared = f"networks/{table}"
    stored = transaction.replace(
        shared, rows, partition_by or ("network" if len(names) > 1 else None)
    )
    for name in names:
        transaction.link(network_table(name, table), shared)
    del transaction.tables[shared]
    return _named(stored, names)


def get_edge_column_names(edges: DataFrame) -> tuple[str, str, str]:
    """What a table of stored edges calls their id, their source and their target."""
    return (
        ("gid", *NODE_ID_NAMES)
        if "gid" in edges.columns
        else ("id", *NODE_ID_NAMES.values())
    )


def _make_table_replacer(
    transaction: Transaction, old: Collection[str], new: Collection[str]
) -> Callable[..., DataFrame]:
    for name in old:
        transaction.clear(_network_folder_name(name))
    return partial(replace_network_table, transaction, new)


def _named(rows: DataFrame, names: Collection[str]) -> DataFrame:
    # As the value of a partition, an empty name reads as null.
    rows = rows.fillna("", ["network"]) if "" in names else rows
    return rows.filter(F.col("network").isin(*names))


def _network_folder_name(name: str) -> str:
    return _NETWORK_FOLDER_PREFIX + quote(name, safe="")
