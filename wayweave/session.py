"""Spark session defaults and tuning settings for task and partition sizes."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Line geometries are small but expensive to process, so even small inputs benefit from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Iterations and batches repeat the same plans; these three settings reduce planning and codegen overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_lock = threading.Lock()
# Maps (session, config key) to (number of active overrides, original value).
_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}


@dataclass(frozen=True)
class Setting:
    """A positive integer read from the session config. Settings affect performance, never results."""

    key: str
    default: int

    def read(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Number of graph edges held in memory per task.
CELL_EDGES = Setting("spark.wayweave.cellEdges", 1_000_000)
# Row count threshold at which a spatial join grid cell is subdivided.
CROWDED_ROWS = Setting("spark.wayweave.crowdedRows", 512)
# Number of rows per task for a single key in a salted join.
HOT_KEY_ROWS = Setting("spark.wayweave.hotKeyRows", 5_000_000)
# Input split size in bytes for decoding map files.
SPLIT_BYTES = Setting("spark.wayweave.splitBytes", 2 * 1024 * 1024)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName("wayweave").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session whose executor is its own process may go without one; it is given a new folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wayweave-"))
    return sc.getCheckpointDir()


def compute_task_count(
    spark: SparkSession, total_units: int, units_per_task: int
) -> int:
    """Return the number of tasks needed to use every core without exceeding ``units_per_task``."""
    return max(spark.sparkContext.defaultParallelism, -(-total_units // units_per_task))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overriding(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a config value, restoring the original when the last overlapping override exits."""
    with _lock:
        ref_count, original_value = _overrides.get((spark, key)) or (
            0,
            spark.conf.get(key),
        )
        _overrides[spark, key] = ref_count + 1, original_value
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _lock:
            ref_count, original_value = _overrides.pop((spark, key))
            if ref_count > 1:
                _overrides[spark, key] = ref_count - 1, original_value
            else:
                spark.conf.set(key, original_value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core instead of one per path."""
    return overriding(
        spark, _LISTING_PARALLELISM_KEY, str(spark.sparkContext.defaultParallelism)
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a step that is expensive relative to its input size.

    Adaptive query execution would coalesce such input into one or two tasks, so the partition
    count is fixed unless the session has many more shuffle partitions than cores.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    use_fixed_count = (
        n_partitions <= 4 * df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.repartition(n_partitions, *keys)
        if use_fixed_count
        else df.repartition(*keys)
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in submission order.

    This lets one step use the cores left idle while another waits for its last tasks.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
