"""Apply change feeds to the nodes or ways of a map.

A *history* table has one row per id, with its ``version``, the ``change_id`` that produced it (null for
snapshot rows), an ``is_removed`` flag, and its state. Deleted ids are kept as tombstones so that a
late-arriving older change cannot restore them.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from wayweave.operators.versions import get_latest_records, upsert_newer
from wayweave.sources.store import Store

# Rank by version. Ties go to the snapshot row, then to the highest change_id.
CHANGE_RANK = "struct(version, change_id IS NULL AS is_snapshot, change_id)"


@dataclass(frozen=True)
class ElementKind:
    """An element type (node or way): its table name and the columns that must be non-null for an element to exist."""

    table: str
    shape: tuple[str, ...]

    def history_of_snapshot(self, snapshot: DataFrame) -> DataFrame:
        return snapshot.selectExpr(
            "id",
            "version",
            "bigint(NULL) AS change_id",
            "false AS is_removed",
            *self.shape,
            "tags",
        )

    def history_of_changes(self, changes: DataFrame) -> DataFrame:
        is_removed = " OR ".join(
            ["op = 'delete'", *(f"{column} IS NULL" for column in self.shape)]
        )
        records = changes.selectExpr(
            "id",
            "version",
            "change_id",
            f"{is_removed} AS is_removed",
            *self.shape,
            "tags",
        )
        return get_latest_records(records, ["id"], CHANGE_RANK)


NODES = ElementKind("nodes", ("lon", "lat"))
WAYS = ElementKind("ways", ("nodes",))


def store_snapshot(store: Store, kind: ElementKind, snapshot: DataFrame) -> None:
    """Initialize the history table from a snapshot."""
    store.replace(kind.table, kind.history_of_snapshot(snapshot).dropDuplicates(["id"]))


def merge_changes(store: Store, kind: ElementKind, changes: DataFrame) -> None:
    """Upsert and soft-delete elements by id, writing only the changed rows."""
    with store.transaction() as transaction:
        upsert_newer(
            transaction,
            kind.table,
            kind.history_of_changes(changes),
            ["id"],
            CHANGE_RANK,
        )


def read_current(store: Store, kind: ElementKind) -> DataFrame:
    """Read the current elements, excluding tombstones."""
    return store.read(kind.table).filter("NOT is_removed")


def get_applicable_changes(
    kind: ElementKind, snapshot: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return history rows for the ids whose latest change is newer than the snapshot."""
    latest_changes = kind.history_of_changes(changes)
    snapshot_versions = (
        snapshot.join(changes, "id", "left_semi")
        .selectExpr("id", "version AS known_version")
        .distinct()
    )
    is_newer = "known_version IS NULL OR version > known_version"
    return (
        latest_changes.join(snapshot_versions, "id", "left")
        .filter(is_newer)
        .drop("known_version")
    )


def apply_changes(
    kind: ElementKind, snapshot: DataFrame, applicable_changes: DataFrame
) -> DataFrame:
    """Apply the output of :func:`get_applicable_changes` to a snapshot without storing the result.

    Unchanged rows are not deduplicated.
    """
    unchanged = kind.history_of_snapshot(snapshot).join(
        applicable_changes, "id", "left_anti"
    )
    return unchanged.unionByName(applicable_changes.filter("NOT is_removed"))


def split_by_arrival(
    feed: DataFrame, arrival_column: str, n_batches: int
) -> list[DataFrame]:
    """Split a feed into at most ``n_batches`` similarly sized batches by the timestamp in ``arrival_column``."""
    arrival_micros = f"unix_micros({arrival_column})"
    fractions_sql = ", ".join(
        f"{(batch + 1) / n_batches}D" for batch in range(n_batches)
    )
    quantiles = (
        feed.selectExpr(
            f"approx_percentile({arrival_micros}, array({fractions_sql}))"
        ).first()[0]
        or []
    )
    boundaries = [-(2**63), *sorted(set(quantiles[:-1])), 2**63 - 1]
    return [
        feed.filter(f"{arrival_micros} > {lower}L AND {arrival_micros} <= {upper}L")
        for lower, upper in pairwise(boundaries)
    ]
