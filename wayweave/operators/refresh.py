"""Incrementally refresh a stored road network from an edited map, rewriting only what the edits affect.

The stored tables are first partitioned into square *tiles*, and an index maps each node to the roads that reference it.
Each refresh then uses that index to find the roads affected by the edited nodes. It reads only the tiles around those
roads and the edited ways, plus a narrow table that maps each way to its tile.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayweave.operators import noding
from wayweave.operators.changes import (
    NODES,
    WAYS,
    get_applicable_changes,
    apply_changes,
)
from wayweave.operators.listings import update_node_way_index, find_ways_by_nodes
from wayweave.operators.network import TILE, network_table
from wayweave.operators.noding import EDGE_KEY, WAY_KEY
from wayweave.operators.numbering import number_rows
from wayweave.operators.profiles import ROUTING, stage_ways
from wayweave.operators.roads import build_road_vertex_table, standard_costs
from wayweave.scratch import materialize, materialize_and_count
from wayweave.session import run_concurrently
from wayweave.sources.store import Store, Transaction
from wayweave.sources.tables import read_map, read_table

# All other edge columns are derived from these.
_EDGE_CONTENT_EXPR = "struct(geom, sort_array(map_entries(tags)) AS tags)"

# A line is assigned to the tile of its bounding box's south-west corner; oversized lines go to the _WIDE partition.
_TILE_BITS = 24
_TILED_EXTENT = 1 << 22
_WIDE = "wide"
_LINE_TILE_EXPR = f"""IF(
    greatest(bigint(array_max(geom.lon)) - array_min(geom.lon), bigint(array_max(geom.lat)) - array_min(geom.lat))
        < {_TILED_EXTENT},
    concat(array_min(geom.lon) >> {_TILE_BITS}, '_', array_min(geom.lat) >> {_TILE_BITS}),
    '{_WIDE}')"""
_POINT_TILE_EXPR = f"concat(geom.lon >> {_TILE_BITS}, '_', geom.lat >> {_TILE_BITS})"
_TILE_EXPR_BY_TABLE = {
    "ways": _LINE_TILE_EXPR,
    "vertices": _POINT_TILE_EXPR,
    "edges": _LINE_TILE_EXPR,
}

_table = partial(network_table, ROUTING.name)
_WAY_TILES = _table("way_tiles")
_LISTINGS = _table("listings")
_MAINTAINED_TABLES = (*map(_table, _TILE_EXPR_BY_TABLE), _WAY_TILES, _LISTINGS)


@dataclass(frozen=True)
class EditedMap:
    """The current nodes and ways, and the ``id`` of each that was edited since a network was stored."""

    nodes: DataFrame
    ways: DataFrame
    edited_nodes: DataFrame
    edited_ways: DataFrame

    @classmethod
    def from_feeds(
        cls,
        nodes: DataFrame,
        ways: DataFrame,
        node_changes: DataFrame,
        way_changes: DataFrame,
    ) -> EditedMap:
        node_edits, way_edits = run_concurrently(
            nodes.sparkSession,
            lambda: materialize(get_applicable_changes(NODES, nodes, node_changes)),
            lambda: materialize(get_applicable_changes(WAYS, ways, way_changes)),
        )
        return cls(
            apply_changes(NODES, nodes, node_edits),
            apply_changes(WAYS, ways, way_edits),
            node_edits,
            way_edits,
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> EditedMap:
        """Read the snapshot in ``data_dir`` and apply its node and way change feeds."""
        feeds = (
            read_table(spark, data_dir, name)
            for name in ("node_changes", "way_changes")
        )
        return cls.from_feeds(*read_map(spark, data_dir), *feeds)


def refresh_road_network(store: Store, edited_map: EditedMap) -> None:
    """Update a stored standard road network to match a full rebuild of the edited map, in one commit.

    An edge that still exists keeps its ``gid``; new edges get previously unused ids. Tables derived
    from the old edges, such as the id lookup indexes, are dropped.
    The refresh is idempotent: rerunning it with the same edits changes nothing.
    """
    with store.transaction() as transaction:
        if _LISTINGS not in transaction.tables:
            prepare_for_edits(transaction, edited_map.ways)
        for table in [
            table
            for table in transaction.tables
            if table.startswith(_table("")) and table not in _MAINTAINED_TABLES
        ]:
            transaction.clear(table)
        parent_way_ids = find_ways_by_nodes(
            transaction, _LISTINGS, edited_map.edited_nodes.select("id")
        )
        affected_ids = materialize(
            edited_map.edited_ways.select("id").union(parent_way_ids).distinct()
        )
        affected_keys = affected_ids.selectExpr(
            f"'{ROUTING.name}' AS network", "id AS osm_id"
        )
        affected_ways = materialize(
            edited_map.ways.join(affected_ids, "id", "left_semi")
        )

        old_tiles = (
            transaction.read(_WAY_TILES)
            .join(affected_keys, WAY_KEY, "left_semi")
            .select(TILE)
            .distinct()
        )
        old_ways = _read_road_tiles(
            transaction, "ways", {tile for (tile,) in old_tiles.collect()}
        ).join(affected_keys, WAY_KEY)
        new_ways, _ = run_concurrently(
            store.spark,
            lambda: _upsert_road_table(
                transaction,
                "ways",
                stage_ways(edited_map.nodes, affected_ways, [ROUTING]),
                WAY_KEY,
                affected_keys,
            ),
            lambda: update_node_way_index(
                transaction,
                _LISTINGS,
                _filter_routable_ways(affected_ways),
                replaced=affected_keys,
            ),
        )
        transaction.upsert(
            _WAY_TILES, new_ways.select(*WAY_KEY, TILE), WAY_KEY, delete=affected_keys
        )

        old_and_new_ways = materialize(
            old_ways.select("nodes", "geom").union(new_ways.select("nodes", "geom"))
        )
        tiles = _find_nearby_tiles(old_and_new_ways)
        ways = _read_road_tiles(transaction, "ways", tiles)
        candidate_ids = old_and_new_ways.selectExpr("explode(nodes) AS id").distinct()
        changed_vertices = _refresh_vertices(
            transaction, tiles, ways, candidate_ids, edited_map.nodes
        )
        nearby_way_keys = noding.vertices_near_ways(ways, changed_vertices).select(
            *WAY_KEY
        )
        _refresh_edges(
            transaction,
            tiles,
            ways,
            materialize(affected_keys.union(nearby_way_keys).distinct()),
        )


def prepare_for_edits(transaction: Transaction, map_ways: DataFrame) -> None:
    """Partition the road network's tables by tile and index the nodes of all roads, even those without a valid line.

    A refresh calls this automatically if the network has not been prepared yet.
    """

    def rewrite_by_tile(table: str) -> DataFrame:
        return transaction.replace(
            _table(table),
            _repartition_by_tile(table, transaction.read(_table(table))),
            TILE,
        )

    def build_index() -> None:
        update_node_way_index(transaction, _LISTINGS, _filter_routable_ways(map_ways))

    transaction.clear(_LISTINGS)
    ways, _, edges, _ = run_concurrently(
        transaction.spark,
        *(partial(rewrite_by_tile, table) for table in _TILE_EXPR_BY_TABLE),
        build_index,
    )
    transaction.replace(_WAY_TILES, ways.select(*WAY_KEY, TILE))
    last_gid = edges.selectExpr("coalesce(max(gid), 0)").first()[0]
    transaction.marks["last_gid"] = max(transaction.marks.get("last_gid", 0), last_gid)


def _filter_routable_ways(map_ways: DataFrame) -> DataFrame:
    return map_ways.filter(ROUTING.accepts(F.col("tags"))).selectExpr(
        "id AS osm_id", "nodes"
    )


def _read_road_tiles(
    transaction: Transaction, table: str, tiles: set[str]
) -> DataFrame:
    return (
        transaction.read(_table(table))
        .filter(F.col(TILE).isin(sorted(tiles)))
        .drop(TILE)
    )


def _upsert_road_table(
    transaction: Transaction,
    table: str,
    df: DataFrame,
    key: list[str],
    delete: DataFrame,
) -> DataFrame:
    return transaction.upsert(
        _table(table), _repartition_by_tile(table, df), key, delete
    )


def _repartition_by_tile(table: str, df: DataFrame) -> DataFrame:
    """Add the tile column and repartition by it. Otherwise every task would write a file into every tile."""
    return df.withColumn(TILE, F.expr(_TILE_EXPR_BY_TABLE[table])).hint(
        "rebalance", TILE
    )


def _find_nearby_tiles(lines: DataFrame) -> set[str]:
    """Collect the tiles that may hold rows within the tolerance of the lines. There are only 23,000 tiles worldwide."""
    search_margin = _TILED_EXTENT + noding.TOLERANCE
    x_range_expr, y_range_expr = (
        f"sequence(array_min(geom.{axis}) - {search_margin}L >> {_TILE_BITS}, "
        f"array_max(geom.{axis}) + {noding.TOLERANCE}L >> {_TILE_BITS})"
        for axis in ("lon", "lat")
    )
    tiles = (
        lines.selectExpr(f"explode({x_range_expr}) AS x", f"{y_range_expr} AS ys")
        .selectExpr("x", "explode(ys) AS y")
        .distinct()
    )
    return {_WIDE, *(f"{tile.x}_{tile.y}" for tile in tiles.collect())}


def _refresh_vertices(
    transaction: Transaction,
    tiles: set[str],
    ways: DataFrame,
    candidate_ids: DataFrame,
    nodes: DataFrame,
) -> DataFrame:
    """Recompute the candidate vertices and return the old and new states of those inserted, deleted or updated."""
    state_columns = [
        "network",
        "id",
        "geom",
        "sort_array(map_entries(tags)) AS entries",
    ]
    old_vertices = _read_road_tiles(transaction, "vertices", tiles).join(
        candidate_ids, "id", "left_semi"
    )
    new_vertices = noding.with_node_tags(
        noding.find_vertices(ways, among=candidate_ids), nodes.join(candidate_ids, "id")
    )
    changed_vertices = materialize(
        old_vertices.selectExpr(*state_columns, "false AS is_current")
        .union(new_vertices.selectExpr(*state_columns, "true"))
        .groupBy("network", "id", "geom", "entries")
        .agg(
            F.expr("count(*) AS n_states"), F.expr("bool_or(is_current) AS is_current")
        )
        .filter("n_states = 1")
        .withColumn("tags", F.map_from_entries("entries"))
    )
    vertex_upserts = build_road_vertex_table(
        changed_vertices.filter("is_current"), "tags"
    )
    _upsert_road_table(
        transaction,
        "vertices",
        vertex_upserts,
        ["network", "id"],
        delete=changed_vertices,
    )
    return changed_vertices


def _refresh_edges(
    transaction: Transaction, tiles: set[str], ways: DataFrame, way_keys: DataFrame
) -> None:
    ways = materialize(ways.join(way_keys, WAY_KEY, "left_semi"))
    tiles = tiles | _find_nearby_tiles(ways)
    stored_edges = _read_road_tiles(transaction, "edges", tiles).join(
        way_keys, WAY_KEY, "left_semi"
    )
    old_edges = stored_edges.selectExpr(
        "network", *EDGE_KEY, "gid", f"{_EDGE_CONTENT_EXPR} AS content"
    )
    changed_edges, n_added = materialize_and_count(
        noding.link_all(
            noding.split_ways(ways, _read_road_tiles(transaction, "vertices", tiles))
        )
        .join(old_edges, ["network", *EDGE_KEY], "full")
        .filter(f"NOT (content <=> {_EDGE_CONTENT_EXPR})")
        .drop("content"),
        where="gid IS NULL",
    )
    updated_edges = changed_edges.filter("gid IS NOT NULL AND geom IS NOT NULL")
    added_edges = number_rows(
        changed_edges.filter("gid IS NULL").drop("gid"),
        "gid",
        EDGE_KEY,
        within=["network"],
    )
    edge_upserts = standard_costs(
        updated_edges.unionByName(
            added_edges.withColumn("gid", F.col("gid") + transaction.marks["last_gid"])
        )
    )
    transaction.marks["last_gid"] += n_added
    _upsert_road_table(
        transaction,
        "edges",
        edge_upserts,
        ["network", "gid"],
        delete=changed_edges.filter("geom IS NULL"),
    )
