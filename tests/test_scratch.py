from pathlib import Path
from types import SimpleNamespace

import pytest

from wayweave.scratch import (
    materialize,
    materialize_and_count,
    materialize_result,
    release,
    scratch_scope,
)
from wayweave.session import get_shared_folder, run_concurrently


def make_fake_session(conf, master="yarn"):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def get_input_dir(df):
    return Path(df.inputFiles()[0].removeprefix("file:")).parent


def test_materialize_and_count_writes_to_shared_folder(spark):
    materialized_df, n_odd = materialize_and_count(spark.range(5), where="id % 2 = 1")
    assert (materialized_df.count(), n_odd) == (5, 2)
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session({}, master))


def test_only_intermediate_tables_are_released(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = materialize(source_df)
    paths = [get_input_dir(source_df), get_input_dir(materialized_df)]
    release(source_df, materialized_df)
    assert [path.exists() for path in paths] == [True, False]


def test_scope_releases_only_its_own_tables_across_threads(spark):
    unscoped_dir = get_input_dir(materialize(spark.range(3)))
    with scratch_scope():
        scoped_dirs = run_concurrently(
            spark, *[lambda: get_input_dir(materialize(spark.range(3)))] * 2
        )
    assert [path.exists() for path in (unscoped_dir, *scoped_dirs)] == [
        True,
        False,
        False,
    ]


def test_materialize_preserves_session_config(spark):
    session = spark.newSession()
    run_concurrently(
        session, *[lambda: materialize(session.range(9).repartition(2))] * 3
    )
    assert (
        session.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


def test_result_outlives_intermediate_tables_and_is_released_on_scope_exit(spark):
    def compute():
        intermediate_dirs.append(
            get_input_dir(intermediate_df := materialize(spark.range(5)))
        )
        return intermediate_df.filter("id > 2")

    intermediate_dirs = []
    with scratch_scope():
        result_df = materialize_result(compute)
        assert result_df.count() == 2 and not intermediate_dirs[0].exists()
    assert not get_input_dir(result_df).exists()
