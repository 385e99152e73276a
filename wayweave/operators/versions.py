"""Deduplicate and upsert records, keeping the latest version per key within a table and across batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.sources.store import Snapshot, Transaction


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], version_expr: str
) -> DataFrame:
    """Return the row with the highest ``version_expr`` (SQL) per key. Hot keys are reduced before the shuffle."""
    value_cols = ", ".join(name for name in df.columns if name not in key_cols)
    return (
        df.groupBy(*key_cols)
        .agg(F.expr(f"max_by(struct({value_cols}), {version_expr}) AS winner"))
        .select(*key_cols, "winner.*")
    )


def filter_newer_records(
    snapshot: Snapshot,
    table: str,
    updates: DataFrame,
    key_cols: Sequence[str],
    version_expr: str,
) -> DataFrame:
    """Return the updates whose key is not in the table or whose version is higher than the stored one."""
    if table not in snapshot.tables:
        return updates
    # Semi-join on the incoming keys first so that a small batch avoids shuffling the whole table.
    stored_versions = (
        snapshot.read(table)
        .join(updates, list(key_cols), "left_semi")
        .selectExpr(*key_cols, f"{version_expr} AS _rival")
    )
    return (
        updates.join(stored_versions, list(key_cols), "left")
        .filter(f"_rival IS NULL OR {version_expr} > _rival")
        .drop("_rival")
    )


def upsert_newer(
    transaction: Transaction,
    table: str,
    updates: DataFrame,
    key_cols: Sequence[str],
    version_expr: str,
) -> DataFrame:
    """Upsert and return the rows with a new key or a higher version. ``updates`` must have one row per key.

    The operation is idempotent, and the final table does not depend on batch order.
    """
    return transaction.upsert(
        table,
        filter_newer_records(transaction, table, updates, key_cols, version_expr),
        key_cols,
    )
