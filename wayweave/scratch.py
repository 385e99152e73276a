"""Intermediate tables in the cluster's shared checkpoint folder.

Results that are reused, or that end a loop iteration, are written as Parquet and read back.
This tolerates executor loss, truncates the lineage and gives the optimizer accurate size statistics.
A table is retained until it is released, its scope exits or the application ends.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wayweave.session import overriding, get_shared_folder
from wayweave.sources.filesystem import HadoopFolder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_scratch_folders: dict[str, str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[list[DataFrame] | None] = ContextVar("scratch_scope", default=None)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared checkpoint folder."""
    return output or f"{get_shared_folder(spark)}/wayweave-output-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = new_scratch_path(spark)
    # The shuffle files are not reused after the write, so clean them up without waiting for garbage collection.
    with overriding(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    if (scope := _scope.get()) is not None:
        scope.append(materialized_df)
    return materialized_df


def materialize_and_aggregate(
    df: DataFrame, agg_expr: str, write: Callable[[DataFrame], DataFrame] = materialize
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` using ``write`` and evaluate a SQL aggregate in the same pass."""
    observation = Observation()
    materialized_df = write(df.observe(observation, F.expr(f"{agg_expr} AS measure")))
    return materialized_df, observation.get["measure"]


def materialize_and_count(df: DataFrame, where: str = "true") -> tuple[DataFrame, int]:
    """Materialize ``df`` and count the rows matching ``where`` in the same pass."""
    return materialize_and_aggregate(df, f"count_if({where})")


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            HadoopFolder(df.sparkSession, path).remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release every table materialized inside the block."""
    scoped_dfs: list[DataFrame] = []
    token = _scope.set(scoped_dfs)
    try:
        yield
    finally:
        _scope.reset(token)
        release(*scoped_dfs)


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and release its intermediate tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, compute())


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the application's scratch folder, which is deleted when the application ends."""
    parent = get_shared_folder(spark)
    with _lock:
        if parent not in _scratch_folders:
            folder = f"{parent}/wayweave-scratch-{uuid.uuid4().hex}"
            HadoopFolder(spark, folder).create_for_this_run()
            _scratch_folders[parent] = folder
    return f"{_scratch_folders[parent]}/{uuid.uuid4().hex}"
