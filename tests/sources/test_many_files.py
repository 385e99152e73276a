"""Test that task count scales with data size and core count rather than file count."""

from pyspark.sql.streaming import StreamingQuery

from tests.helpers import get_max_tasks_per_stage
from wayweave.session import run_concurrently
from wayweave.sources.store import Store
from wayweave.streaming.downloads import ingest_downloads


def test_reading_partitioned_table_does_not_launch_one_task_per_tile(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    original_value = spark.conf.get(conf_key)
    store.replace("tiled", spark.range(50).selectExpr("id", "id AS tile"), "tile")

    def count_rows():
        spark.sparkContext.setJobGroup(str(tmp_path), "open the tiles")
        return store.read("tiled").count()

    assert run_concurrently(spark, count_rows) == [50]
    assert (
        get_max_tasks_per_stage(spark, str(tmp_path))
        <= spark.sparkContext.defaultParallelism
    )
    assert spark.conf.get(conf_key) == original_value


def test_ingesting_many_small_files_uses_few_tasks(spark, tmp_path, monkeypatch):
    (input_dir := tmp_path / "inbox").mkdir()
    for node_id in range(1500):
        # Synthetic test data: one node per file.
        (input_dir / f"{node_id}.xml").write_text(
            f'<osm version="0.6"><node id="{node_id}" lat="1" lon="2"/></osm>'
        )
    store = Store(spark, str(tmp_path / "store"))
    run_ids = []
    await_termination = StreamingQuery.awaitTermination
    monkeypatch.setattr(
        StreamingQuery,
        "awaitTermination",
        lambda query: run_ids.append(query.runId) or await_termination(query),
    )
    ingest_downloads(store, str(input_dir), "xml")
    assert store.read("map_nodes").count() == 1500
    assert get_max_tasks_per_stage(spark, *run_ids) < 30
