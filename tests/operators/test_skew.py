from collections import Counter

import pytest
from pyspark.sql.types import StructType

from tests.helpers import assert_rows_equal, rows_of
from tests.model.grids import SCHEMA, make_grid_edges
from wayweave.operators import naive_bayes
from wayweave.operators.graph.cells import partition_graph
from wayweave.operators.graph.lanes import Lanes
from wayweave.operators.skew import salted_join, with_group_aggregates
from wayweave.session import HOT_KEY_ROWS


@pytest.fixture
def rows(configure):
    spark = configure({HOT_KEY_ROWS: 50})
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    return spark.range(900).selectExpr(
        "id", "CASE WHEN id < 600 THEN 0 WHEN id < 890 THEN id END AS key"
    )


def test_salted_join_matches_unsalted_join(rows):
    lookup_df = rows.sparkSession.range(0, 900, 2).selectExpr(
        "id AS key", "-id AS value"
    )
    assert_rows_equal(
        rows_of(salted_join(rows, lookup_df, "key", "id", "left")),
        rows_of(rows.join(lookup_df, "key", "left")),
    )


def test_hot_key_is_fully_aggregated_and_spread_across_partitions(rows):
    aggregated_df = with_group_aggregates(rows, "key", "id", "count(*) AS size")
    hot_key_rows = [
        row
        for row in rows_of(
            aggregated_df.selectExpr("*", "spark_partition_id() AS task")
        )
        if row.key == 0
    ]
    assert [row.size for row in hot_key_rows] == [600] * 600 and len(
        {row.task for row in hot_key_rows}
    ) > 3


def assert_not_skewed(df, n_rows, by="spark_partition_id()"):
    partition_sizes = Counter(
        partition for (partition,) in rows_of(df.selectExpr(f"{by} AS share"))
    )
    assert (
        partition_sizes.total() == n_rows and max(partition_sizes.values()) < n_rows / 2
    )


def count_requests_per_lane(graph, requests_df):
    """Return the number of requests assigned to each lane."""
    lanes = Lanes(graph, graph.at_home(requests_df))
    sizes_df = lanes.cogroup(
        lanes.requests,
        lambda _, lane: [{"size": [len(lane)]}],
        StructType().add("size", "long"),
    )
    return [size for (size,) in rows_of(sizes_df)]


def test_single_search_or_hot_origin_does_not_skew_lanes(rows):
    graph = partition_graph(
        rows.sparkSession.createDataFrame(make_grid_edges(30), SCHEMA), cell_edges=300
    )
    for search_expr, node_expr in (("0L", "id"), ("id", "0L")):
        sizes = count_requests_per_lane(
            graph, rows.selectExpr(f"{search_expr} AS search", f"{node_expr} AS node")
        )
        assert sum(sizes) == 900 and max(sizes) < 900 / 2


def test_feature_shared_by_all_examples_does_not_cause_skew(rows):
    examples_df = rows.selectExpr(
        "id", "int(id div 1000) AS model", "array('paved') AS features"
    )
    models_df = rows.filter("id < 2").selectExpr(
        "int(id) AS model", "repeat('paved', 1 + int(id)) feature", "id weights"
    )
    assert_not_skewed(naive_bayes.evidence(examples_df, models_df), 900)
