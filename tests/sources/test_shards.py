from tests.helpers import rows_of
from wayweave.sources import shards
from wayweave.sources.store import Store


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(-50_000, 50_000)
    ids_df = spark.range(-50_000, 50_000, 20)
    candidate_ids = [
        row.id for row in rows_of(shards.prefilter_by_ids(df, "id", ids_df, 5000))
    ]
    assert (
        set(candidate_ids) >= set(range(-50_000, 50_000, 20))
        and len(set(candidate_ids)) == len(candidate_ids) < 10_000
    )


def test_lookup_prefilters_before_shuffle_when_ids_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(shards, "_FEW_IDS", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = session.range(2000).selectExpr("id div 2 AS way", "id AS piece")
    sharded_df = Store(session, str(tmp_path)).replace(
        "edges", shards.repartition_by_shard(df, "way", "shard_of_3"), "shard_of_3"
    )
    result_df = shards.fetch_by_ids(sharded_df, "way", [*range(0, 1200, 10), 0, None])
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange hashpartitioning(way") < plan.index("BroadcastHashJoin")
    assert sorted(rows_of(result_df)) == [
        (piece // 2, piece) for piece in range(2000) if piece // 2 % 10 == 0
    ]
