"""Streaming job that processes route requests against a static network."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wayweave.operators.graph.index import FOR_ONE_BATCH, route_index
from wayweave.operators.graph.overlay import Overlay
from wayweave.operators.graph.routes import shortest_paths
from wayweave.operators.legacy import LegacyNetwork
from wayweave.operators.trials import ROUTE_TABLE, edges_on_paths
from wayweave.scratch import materialize
from wayweave.session import run_concurrently
from wayweave.sources.store import Store, Transaction
from wayweave.streaming.sink import replay_feed


def stream_route_requests(
    spark: SparkSession, data_dir: str, output: str | None = None, n_deliveries: int = 3
) -> DataFrame:
    """Stream route requests and store the status, shortest travel time and route once per trial.

    All micro-batches share one stored overlay. Trials are deduplicated using Spark's state store, so no batch
    needs to read earlier results.
    """
    legacy = LegacyNetwork.read(spark, data_dir)
    store = Store(spark, output)
    process_batch = partial(
        answer_requests,
        legacy,
        route_index(store, "time", legacy.graph("time"), FOR_ONE_BATCH),
    )
    replay_feed(
        store, data_dir, "route_requests", process_batch, n_deliveries, once_per="trial"
    )
    return store.read("answers")


def answer_requests(
    legacy: LegacyNetwork, overlay: Overlay, transaction: Transaction, batch: DataFrame
) -> None:
    """Route a batch of trials and append the requests, results and route edges. All trials must be new."""
    requests = materialize(
        legacy.translate_requests(transaction.append("requests", batch))
    )
    paths = materialize(
        shortest_paths(overlay, requests).selectExpr(
            "trial", "total_cost AS seconds", "steps"
        )
    )
    status_expr = "CASE WHEN status != 'ready' THEN status WHEN seconds IS NULL THEN 'unreachable' ELSE 'routed' END"
    results = requests.join(paths, "trial", "left").selectExpr(
        "trial", f"{status_expr} AS status", "seconds"
    )
    run_concurrently(
        transaction.spark,
        lambda: transaction.append("answers", results),
        lambda: transaction.append(ROUTE_TABLE, edges_on_paths(paths, legacy.edges)),
    )
