import pytest

from tests.helpers import (
    assert_rows_equal,
    count_scanned_files,
    get_executed_plan,
    rows_of,
)
from wayweave.operators.network import (
    read_network_table,
    replace_network_table,
    list_stored_networks,
)
from wayweave.sources.spatial import scan_intersecting_tiles, scan_bbox, write_spatial
from wayweave.sources.store import Store
from wayweave.sources.tables import SchemaMismatchError, validate_schema


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "key int, value string")


def test_aborted_transaction_preserves_previous_state(spark, store):
    store.replace("a", pairs(spark, (1, "old")))
    with pytest.raises(InterruptedError), store.transaction() as transaction:
        transaction.replace("a", pairs(spark, (1, "new")))
        transaction.replace("b", pairs(spark, (2, "new")))
        assert_rows_equal(rows_of(store.read("a")), [(1, "old")])
        raise InterruptedError
    reopened = Store(spark, store.location)
    assert list(reopened.snapshot().tables) == ["a"]
    assert_rows_equal(rows_of(reopened.read("a")), [(1, "old")])


def test_replace_does_not_affect_existing_readers(spark, store):
    previous_df = store.replace("a", pairs(spark, (1, "old")))
    store.replace("a", pairs(spark, (2, "new")))
    assert_rows_equal(rows_of(previous_df), [(1, "old")])
    assert_rows_equal(rows_of(store.read("a")), [(2, "new")])


def test_upsert_inserts_updates_and_deletes_rows(spark, store):
    store.replace(
        "a",
        pairs(spark, (1, "kept"), (2, "old"), (3, "old"), (4, "old"), (None, "old")),
    )
    expected = [(1, "kept"), (2, "new"), (3, "back"), (5, "newer"), (None, "new")]
    with store.transaction() as transaction:
        transaction.upsert(
            "a",
            pairs(spark, (2, "new"), (5, "new"), (None, "new")),
            ["key"],
            pairs(spark, (3, ""), (4, "")),
        )
        transaction.upsert("a", pairs(spark, (3, "back"), (5, "newer")), ["key"])
    assert_rows_equal(rows_of(store.read("a")), expected)
    with store.transaction() as transaction:
        transaction.compact("a")
    assert_rows_equal(rows_of(store.read("a")), expected)
    assert len(store.snapshot().tables["a"]["rows"]) == 1


def test_repeated_upserts_trigger_compaction(spark, store, monkeypatch):
    monkeypatch.setattr("wayweave.sources.store._MAX_PATCHES", 2)
    for i in range(5):
        with store.transaction() as transaction:
            transaction.upsert("a", pairs(spark, (i % 3, str(i))), ["key"])
    assert_rows_equal(rows_of(store.read("a")), [(0, "3"), (1, "4"), (2, "2")])
    assert len(store.snapshot().tables["a"]["rows"]) == 3


def test_snapshot_reads_latest_commit(spark, store):
    for i in range(13):
        with store.transaction() as transaction:
            transaction.marks["number"] = i
        assert Store(spark, store.location).snapshot().marks == {"number": i}


def test_second_of_two_concurrent_commits_fails(spark, store):
    with pytest.raises(FileExistsError), store.transaction(), Store(
        spark, store.location
    ).transaction() as first_committer:
        first_committer.marks["winner"] = "faster"
    assert store.snapshot().marks == {"winner": "faster"}


def test_schema_validation_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    spark.sql("SELECT 1L AS id, 'x' AS osm_id, 0D AS lon").write.parquet(
        str(tmp_path / "legacy_vertices.parquet")
    )
    with pytest.raises(
        SchemaMismatchError, match="osm_id is string, not bigint; lat is missing"
    ):
        validate_schema(spark, str(tmp_path), "legacy_vertices")


def test_spatial_scans_use_predicate_pushdown_and_partition_pruning(
    spark, store, capsys
):
    lon = "int(id % 100 - 50) * 9000"
    lat = "int(id div 100 - 50) * 9000"
    points_df = spark.range(10_000).selectExpr(
        "id", f"{lon} min_lon", f"{lat} min_lat", f"{lon} max_lon", f"{lat} max_lat"
    )
    stored_df = write_spatial(store, "points", points_df, tile_rows=300)
    bbox_scan_df = scan_bbox(stored_df, [(9000, 9000, 36_000, 36_000)])
    assert bbox_scan_df.count() == 16 and len(stored_df.inputFiles()) > 30
    assert bbox_scan_df.selectExpr("input_file_name()").distinct().count() <= 2
    bbox_scan_df.explain("formatted")
    assert "GreaterThanOrEqual(max_lon,9000)" in capsys.readouterr().out

    corner_bboxes = [
        (x, y, x + 9000, y + 9000)
        for x in (-450_000, 432_000)
        for y in (-450_000, 432_000)
    ]
    tile_scan_df = scan_intersecting_tiles(
        store,
        "points",
        spark.createDataFrame(corner_bboxes, points_df.drop("id").schema),
    )
    assert (
        count_scanned_files(tile_scan_df, "points") == 4
        and scan_bbox(tile_scan_df, corner_bboxes).count() == 16
    )
    assert "PartitionFilters: [tile" in get_executed_plan(tile_scan_df)


def test_networks_with_unusual_names_are_replaced_and_read_independently(spark, store):
    network_names = ["", "a b+c", "{*}/%41", "é", "..", "007"]
    with store.transaction() as transaction:
        all_networks_df = pairs(spark, *enumerate(network_names)).toDF("key", "network")
        replace_network_table(transaction, network_names, "edges", all_networks_df)
        extra_column_df = spark.sql(
            "SELECT 7 AS key, 'a b+c' AS network, true AS is_new"
        )
        replace_network_table(transaction, ["a b+c"], "edges", extra_column_df)
    snapshot = store.snapshot()
    expected = [
        (7, name, True) if name == "a b+c" else (key, name, None)
        for key, name in enumerate(network_names)
    ]
    assert_rows_equal(
        rows_of(read_network_table(snapshot, list_stored_networks(snapshot), "edges")),
        expected,
    )
    for name in network_names:
        network_df = read_network_table(snapshot, [name], "edges")
        assert [row.network for row in rows_of(network_df)] == [
            name
        ] and count_scanned_files(network_df, "edges") == 1
