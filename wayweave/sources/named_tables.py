"""Publish networks as tables in the session catalog so they can be queried with SQL.

Each network has its own namespace. Vertices are bucketed and sorted by id, and edges by source, so joins on the vertex
id never shuffle the vertices, and joining edges to their source vertices needs no shuffle at all.

The tables are external. Publishing writes new folders in the store and then points the table names at them, so running
queries can still read their files. Other sessions see the change after ``REFRESH TABLE``.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wayweave.session import run_concurrently, compute_task_count
from wayweave.sources.filesystem import HadoopFolder
from wayweave.sources.store import Store

_ROWS_PER_BUCKET = 2_000_000


def publish_tables(
    store: Store, namespace: str, tables: Mapping[str, tuple[DataFrame, str]]
) -> None:
    """Create or replace tables in a namespace, each from a materialized DataFrame and its bucketing column.

    All staging tables are written before any is renamed. Raises ``ValueError`` if a name belongs to a view or to a
    managed table, since dropping a managed table would delete its files.
    """
    spark, version_id = store.spark, uuid.uuid4().hex
    base_uri = HadoopFolder(spark, f"{store.location}/catalog/{namespace}").uri
    spark.sql(
        "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION :home",
        {"name": namespace, "home": base_uri},
    )
    for name in tables:
        _require_replaceable(spark, f"{namespace}.{name}")
    n_buckets = compute_task_count(
        spark, max(df.count() for df, _ in tables.values()), _ROWS_PER_BUCKET
    )

    def write_staging_table(name: str, df: DataFrame, bucket_column: str) -> None:
        # Use one task per bucket so that each bucket is a single sorted file.
        writer = (
            df.repartition(n_buckets, bucket_column)
            .write.bucketBy(n_buckets, bucket_column)
            .sortBy(bucket_column)
        )
        writer.saveAsTable(
            f"{namespace}.{name}_{version_id}",
            "parquet",
            path=f"{base_uri}/{name}/{version_id}",
        )

    run_concurrently(
        spark,
        *(partial(write_staging_table, name, *table) for name, table in tables.items()),
    )
    for name in tables:
        spark.sql(f"DROP TABLE IF EXISTS {namespace}.{name}")
        spark.sql(
            f"ALTER TABLE {namespace}.{name}_{version_id} RENAME TO {namespace}.{name}"
        )


def _require_replaceable(spark: SparkSession, name: str) -> None:
    if (
        spark.catalog.tableExists(name)
        and (table_type := spark.catalog.getTable(name).tableType) != "EXTERNAL"
    ):
        raise ValueError(f"{name} is already taken by a table of type {table_type}")
