import pytest

from tests.helpers import rows_of
from wayweave.operators import refresh
from wayweave.sources.store import Store


@pytest.mark.parametrize(("n_tiles", "n_tasks"), [(4, 3), (12, 9)])
def test_upsert_writes_one_file_per_tile_regardless_of_task_count(
    spark, tmp_path, n_tiles, n_tasks
):
    geom_expr = f"named_struct('lon', int(id % {n_tiles}) << 24, 'lat', 0) AS geom"
    vertices_df = spark.range(0, 900, 1, n_tasks).selectExpr("id", geom_expr)
    with Store(spark, str(tmp_path)).transaction() as transaction:
        transaction.replace(
            refresh._table("vertices"),
            vertices_df.limit(1).selectExpr("*", "'0_0' AS tile"),
            "tile",
        )
        written_df = refresh._upsert_road_table(
            transaction, "vertices", vertices_df, ["id"], delete=vertices_df
        )
        assert sorted(
            row.id for row in rows_of(transaction.read(refresh._table("vertices")))
        ) == list(range(900))
    assert len(written_df.inputFiles()) == n_tiles
