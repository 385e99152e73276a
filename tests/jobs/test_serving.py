import json
import struct
import uuid
from pathlib import Path

import pyarrow.parquet as pq

from tests.helpers import assert_rows_equal, job
from tests.model.networks import ALL_PROFILE_NAMES, GENERAL_PROFILE_NAMES
from wayweave.plans import serving

MORE_WORLDS = ["empty"]


def in_namespaces_of_its_own(spark, data_dir):
    """Run the catalog job with a unique namespace prefix, since jobs run concurrently and share one catalog."""
    return serving.catalog_network_tables(
        spark, data_dir, prefix=f"t{uuid.uuid4().hex}_"
    )


@job(in_namespaces_of_its_own)
def test_catalog_exposes_all_networks_and_road_updates(report, world):
    networks = {name: world.map.network(name) for name in GENERAL_PROFILE_NAMES} | {
        "routing": world.edited_map.network("routing")
    }
    expected = [
        (
            name,
            None,
            *edge,
            *(coord / 1e7 for vertex in edge[2:] for coord in network.vertices[vertex]),
        )
        for name, network in networks.items()
        for edge in network.edges
    ]
    positions = {row.id: (row.lon, row.lat) for row in world.table("legacy_vertices")}
    for edge in world.legacy_edges.values():
        coords = (
            coord
            for vertex in (edge.source, edge.target)
            for coord in positions.get(vertex, (None, None))
        )
        expected.append(
            ("legacy", edge.gid, edge.osm_id, None, edge.source, edge.target, *coords)
        )
    assert_rows_equal(report, expected)


@job(serving.lookup_network_ids)
def test_edge_lookup_by_node_and_way_id(report, world, stored):
    node_ids = {row.root for row in world.table("search_roots")} | {
        row.id for row in world.table("node_changes")
    }
    way_ids = {row.id for row in world.table("way_changes")}
    expected = []
    for name in ALL_PROFILE_NAMES:
        network = world.map.network(name)
        for edge, length in network.length.items():
            way_nodes = network.ways[edge.osm_id].nodes
            expected += [
                (name, "way", edge.osm_id, *edge, length, None, None, None)
            ] * (edge.osm_id in way_ids)
            expected += [
                (
                    name,
                    "node",
                    node,
                    *edge,
                    length,
                    node in way_nodes,
                    *network.vertices.get(node, (None, None)),
                )
                for node in node_ids.intersection(
                    [*way_nodes, edge.source, edge.target]
                )
            ]
    assert_rows_equal(report, expected)


def parse_wkb_linestring(wkb):
    try:
        byte_order = "><"[wkb[0]]
        line = list(struct.iter_unpack(f"{byte_order}dd", wkb[9:]))
        return (
            line
            if struct.unpack_from(f"{byte_order}II", wkb, 1) == (2, len(line))
            and len(line) > 1
            else None
        )
    except (IndexError, TypeError, struct.error):
        return None
