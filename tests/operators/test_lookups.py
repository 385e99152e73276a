"""Test that lookups on stored networks by id, outlet or table name scan only the data they need."""

import pytest

from tests.helpers import (
    assert_rows_equal,
    count_scanned_files,
    create_map_tables,
    get_executed_plan,
    rows_of,
)
from wayweave.operators.catchments import index_catchments, look_up_catchments
from wayweave.operators.listings import update_node_way_index, find_ways_by_nodes
from wayweave.operators.lookups import NetworkLookup, index_network_ids
from wayweave.operators.network import (
    read_network,
    write_profile_networks,
    write_road_network,
)
from wayweave.operators.profiles import WATERWAY
from wayweave.plans.serving import publish_network
from wayweave.sources.store import Store

RIVER = {"waterway": "river"}
ROAD = {"highway": "road"}


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark.newSession(), str(tmp_path))


def create_ways_from_links(spark, links, tags):
    """Create map tables with one way per link. Nodes lie on a parabola so that no three are collinear."""
    positions = {
        node: (10_000 * node, 1000 * node * node) for link in links for node in link
    }
    return create_map_tables(
        spark,
        positions,
        {way_id: (list(link), tags) for way_id, link in enumerate(links)},
    )


def test_id_lookup_scans_one_shard_and_rebuild_invalidates_index(store):
    tables = create_ways_from_links(
        store.spark, [(node, node + 1) for node in range(60)], ROAD
    )
    edges = rows_of(write_road_network(store, *tables).edges)
    index_network_ids(store, "routing")
    lookup, (expected,) = NetworkLookup(store, "routing"), [
        edge for edge in edges if edge.osm_id == 7
    ]
    for actual in (
        lookup.edges_of_ways([7]),
        lookup.edges([expected.gid, expected.gid, None]),
    ):
        assert (
            rows_of(actual.select(*expected._fields)) == [expected]
            and count_scanned_files(actual, "edges_by_way") == 1
        )
    assert len(store.read("network-routing/edges_by_way").inputFiles()) > 1
    assert_rows_equal(
        rows_of(lookup.edges_at_nodes([7, 999]).select("osm_id", "listed")),
        [(6, True), (7, True)],
    )
    assert rows_of(lookup.vertices([2]).select("id", "geom.*")) == [(2, 20_000, 4000)]
    assert rows_of(lookup.vertices([])) == []

    write_road_network(store, *tables)
    with pytest.raises(LookupError, match="edges_by_way"):
        NetworkLookup(store, "routing").edges_of_ways([7])


def test_node_way_index_reflects_way_edits(store):
    def make_ways(*rows):
        return store.spark.createDataFrame(
            list(rows), "osm_id bigint, nodes array<bigint>"
        )

    with store.transaction() as transaction:
        update_node_way_index(
            transaction,
            "listings",
            make_ways(*((way, [way, way + 1, way]) for way in range(40)), (50, [])),
        )
    assert (
        count_scanned_files(
            find_ways_by_nodes(store.snapshot(), "listings", [5]), "listings"
        )
        == 1
    )
    with store.transaction() as transaction:
        update_node_way_index(
            transaction,
            "listings",
            make_ways((4, [90, 91]), (60, [5])),
            replaced=make_ways((4, None), (9, None)),
        )
    assert_rows_equal(
        rows_of(find_ways_by_nodes(store.snapshot(), "listings", [5, 9, 91])),
        [(4,), (5,), (8,), (60,)],
    )
    assert_rows_equal(
        rows_of(find_ways_by_nodes(store.snapshot(), "listings", [4])), [(3,)]
    )


def test_catchment_range_lookup_handles_braids_canals_and_cycles(store):
    braided = [(0, 1), (1, 2), (1, 3), (2, 4), (3, 4), (4, 5)]
    cyclic = [(10, 11), (11, 12), (12, 13), (13, 11), (13, 14)]
    links = [
        *braided,
        *cyclic,
        (3, 12),
        (14, 14),
        *((node, node + 1) for node in range(20, 150)),
    ]
    write_profile_networks(
        store, *create_ways_from_links(store.spark, links, RIVER), [WATERWAY]
    )
    index = {row.id: row for row in rows_of(index_catchments(store))}
    assert [len(index[node].ranges) for node in (0, 5, 150)] == [1, 1, 1] and index[
        14
    ].n_upstream == 8
    assert index[11].ranges == index[12].ranges == index[13].ranges and index[0][
        3:
    ] == (1, 0, 0)

    actual = look_up_catchments(store, [5, 11, 11, 0, 149, 777, None])
    assert set(actual.columns) == {
        "root",
        *read_network(store).edges.columns,
    } and "InArrow" not in get_executed_plan(actual)
    upstream = {
        5: braided,
        11: [*cyclic[:4], (3, 12), (1, 3), (0, 1)],
        149: links[-130:-1],
    }
    expected = [
        (root, *link)
        for root, upstream_links in upstream.items()
        for link in upstream_links
    ]
    assert_rows_equal(
        rows_of(actual.select("root", "source_node_id", "target_node_id")), expected
    )
    assert (
        count_scanned_files(look_up_catchments(store, [20]), "edges_by_label")
        == 1
        < count_scanned_files(actual, "edges_by_label")
    )


def test_published_tables_join_without_shuffle_and_are_replaced_per_namespace(store):
    spark = store.spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    write_road_network(
        store,
        *create_ways_from_links(spark, [(node, node + 1) for node in range(30)], ROAD),
    )
    for namespace in ("town", "neighbour"):
        publish_network(store, "routing", namespace)
    by_source, by_target = (
        spark.sql(
            f"SELECT e.gid, v.lon FROM town.ways e JOIN town.ways_vertices_pgr v ON v.id = e.{join_key}"
        )
        for join_key in ("source", "target")
    )
    assert "Exchange" not in get_executed_plan(
        by_source
    ) and "Bucketed: true" in get_executed_plan(by_source)
    assert "hashpartitioning(target" in get_executed_plan(
        by_target
    ) and "hashpartitioning(id" not in get_executed_plan(by_target)

    write_road_network(store, *create_ways_from_links(spark, [(1, 2)], ROAD))
    publish_network(store, "routing", "town")
    assert [spark.table(f"{name}.ways").count() for name in ("town", "neighbour")] == [
        1,
        30,
    ]
    assert sorted(table.name for table in spark.catalog.listTables("town")) == [
        "ways",
        "ways_vertices_pgr",
    ]
    assert by_source.count() == 30

    spark.sql("CREATE NAMESPACE theirs")
    spark.range(3).write.saveAsTable("theirs.ways")
    with pytest.raises(ValueError, match="MANAGED"):
        publish_network(store, "routing", "theirs")
