"""A folder of Parquet tables with atomic multi-table commits.

Every write goes to a new immutable subfolder, and a small commit file then lists the subfolders that make up
each table. Readers use the latest commit, so they never see a partially written table, or vertices and edges
from different snapshots. An interrupted job leaves the previous snapshot intact.

Each subfolder is plain Parquet, optionally written with ``partitionBy``; Spark handles partition discovery and
pruning. Files are never deleted. A store supports only one writer at a time.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayweave.scratch import resolve_output_folder
from wayweave.session import limit_listing_parallelism
from wayweave.sources.filesystem import HadoopFolder

# Number of upserts after which a table is compacted.
_MAX_PATCHES = 64
_PATCH = "_patch"


class Snapshot:
    """A consistent view of a store's tables and the progress markers committed with them."""

    def __init__(self, spark: SparkSession, location: str, state: dict[str, Any]):
        self.spark = spark
        self.location = location
        self.tables: dict[str, dict[str, Any]] = state["tables"]
        self.marks: dict[str, Any] = state["marks"]

    def read(self, name: str) -> DataFrame:
        metadata = self.tables[name]
        schema = StructType.fromJson(metadata["schema"])
        if not metadata["removed"]:
            return self._scan(metadata, metadata["rows"], schema)
        key_cols = metadata["key"]
        rows = self._scan(
            metadata, metadata["rows"], StructType([*schema]).add(_PATCH, "integer")
        )
        tombstones = self._scan(
            metadata,
            metadata["removed"],
            StructType([schema[k] for k in key_cols]).add(_PATCH, "integer"),
        )
        keys_match = " AND ".join(f"kept.{k} <=> gone.{k}" for k in key_cols)
        is_superseded = F.expr(
            f"{keys_match} AND coalesce(kept.{_PATCH}, 0) < gone.{_PATCH}"
        )
        return (
            rows.alias("kept")
            .join(tombstones.alias("gone"), is_superseded, "left_anti")
            .drop(_PATCH)
        )

    def _scan(
        self, metadata: dict[str, Any], folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        paths = [f"{self.location}/{folder}" for folder in folders]
        if not metadata["partition_by"]:
            return self.spark.read.schema(schema).parquet(*paths)
        # Spark's partition discovery supports only one root path per read.
        with limit_listing_parallelism(self.spark):
            scans = [
                self.spark.read.schema(schema).parquet(path).select(*schema.names)
                for path in paths
            ]
        return reduce(DataFrame.union, scans)


class Transaction(Snapshot):
    """A set of writes that are committed atomically. Each write returns its rows, read back from storage."""

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows``."""
        self.tables.pop(name, None)
        return self._add(name, self._table(name, rows, partition_by), rows)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table, creating it if needed."""
        return self._add(name, self._table(name, rows), rows)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key_cols: Sequence[str],
        delete: DataFrame | None = None,
    ) -> DataFrame:
        """Delete existing rows whose key is in ``rows`` or ``delete``, then insert ``rows``."""
        written = self.exchange(name, rows, key_cols, delete)
        if self.tables[name]["patches"]:
            self.tables[name]["removed"].append(self.tables[name]["rows"][-1])
        return written

    def exchange(
        self,
        name: str,
        rows: DataFrame,
        key_cols: Sequence[str],
        delete: DataFrame | None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Delete existing rows whose key is in ``delete``, then insert ``rows``.

        Only the new rows and the deleted keys are written, and the table is compacted periodically.
        ``partition_by`` applies only when the table is created.
        """
        is_new = name not in self.tables
        if not is_new and self.tables[name]["patches"] >= _MAX_PATCHES:
            self.compact(name)
        metadata = self._table(name, rows, partition_by)
        if metadata.setdefault("key", list(key_cols)) != list(key_cols):
            raise ValueError(
                f"{name} is keyed by {metadata['key']}, not {list(key_cols)}"
            )
        metadata["patches"] += not is_new
        if delete is not None and not is_new:
            metadata["removed"].append(
                self._write(
                    name,
                    delete.selectExpr(*key_cols, f"{metadata['patches']} AS {_PATCH}"),
                )
            )
        return self._add(name, metadata, rows)

    def compact(self, name: str) -> None:
        """Rewrite a table to restore read performance after many upserts."""
        self.replace(name, self.read(name), self.tables[name]["partition_by"])

    def link(self, name: str, source_name: str) -> None:
        """Create a shallow clone of another table's current state, without copying data."""
        self.tables[name] = copy.deepcopy(self.tables[source_name])

    def clear(self, name: str) -> None:
        """Unregister the table ``name`` and all tables with the prefix ``<name>/``."""
        for table_name in [
            table_name
            for table_name in self.tables
            if f"{table_name}/".startswith(f"{name}/")
        ]:
            del self.tables[table_name]

    def _table(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> dict[str, Any]:
        initial_metadata = {
            "schema": rows.schema.jsonValue(),
            "rows": [],
            "removed": [],
            "patches": 0,
        }
        return self.tables.setdefault(
            name, initial_metadata | {"partition_by": partition_by}
        )

    def _add(self, name: str, metadata: dict[str, Any], rows: DataFrame) -> DataFrame:
        if metadata["patches"]:
            rows = rows.withColumn(_PATCH, F.lit(metadata["patches"]))
        metadata["rows"].append(self._write(name, rows, metadata["partition_by"]))
        return self._scan(
            metadata, metadata["rows"][-1:], StructType.fromJson(metadata["schema"])
        )

    def _write(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> str:
        folder = f"{name}/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.location}/{folder}", partitionBy=partition_by)
        return folder


class Store:
    """A transactional table store at ``location``, which defaults to a new subfolder of the shared folder."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = resolve_output_folder(spark, location)
        self._commits = HadoopFolder(spark, f"{self.location}/_commits")
        self._version = 0
        self._state: dict[str, Any] = {"tables": {}, "marks": {}}

    def namespace(self, name: str) -> Store:
        """Return an independent store in a subfolder."""
        return Store(self.spark, f"{self.location}/{name}")

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed state."""
        return Snapshot(self.spark, self.location, self._latest_state())

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite one table in its own transaction and return the stored rows."""
        with self.transaction() as transaction:
            return transaction.replace(name, rows, partition_by)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits if the ``with`` block exits without an exception."""
        state = self._latest_state()
        version = self._version + 1
        yield Transaction(self.spark, self.location, state)
        self._commits.publish_text(_commit_file_name(version), json.dumps(state))
        self._version, self._state = version, state

    def _latest_state(self) -> dict[str, Any]:
        """Load the latest commit. Versions are contiguous, so exponential search avoids a directory listing."""
        version, stride = self._version, 1
        while stride:
            if self._commits.holds(_commit_file_name(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._version:
            self._version, self._state = version, json.loads(
                self._commits.read_text(_commit_file_name(version))
            )
        return copy.deepcopy(self._state)


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"
