"""Shared types and helpers for the map file decoders.

Decoding has two stages. First, ``decode`` runs in a task and unpacks file splits into rows that each hold many
elements, with the split index in ``part``. Corrupt data produces a row with a ``reason``, while file system errors fail
the task so that Spark retries it. Then ``elements`` explodes these into one row per ``element``: a node, a way or a
relation (relations are only counted). Within a split, ``position`` increases across elements of the same type.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An open file with the start and end offsets of a split.
FileSplit = tuple[pa.NativeFile, int, int]

EMPTY_FILE_REASON = "the file is empty"


class CorruptFileError(ValueError):
    """The input is not a valid map file."""


class AmbiguousSplitError(ValueError):
    """A split cannot be validated in isolation, so the whole file must be read."""


def make_failure_row(split_index: int, error: Exception) -> dict:
    """Build a row that records why a split could not be decoded."""
    failure_type = "unsure" if isinstance(error, AmbiguousSplitError) else "damage"
    return {"part": [split_index], "element": [failure_type], "reason": [str(error)]}


def tag_map_expr(keys: str, values: str) -> str:
    """Return SQL that builds a map from two arrays (empty if they are null). Duplicate keys keep their last value."""
    distinct_keys = f"array_distinct({keys})"
    last_values = f"transform({distinct_keys}, key -> element_at({values}, -int(array_position(reverse({keys}), key))))"
    return f"""CASE
        WHEN {keys} IS NULL THEN map()
        WHEN size({distinct_keys}) = size({keys}) THEN map_from_arrays({keys}, {values})
        ELSE map_from_arrays({distinct_keys}, {last_values}) END"""


def validate_elements(
    df: DataFrame, column_exprs: Mapping[str, str], error_conditions: Mapping[str, str]
) -> DataFrame:
    """Evaluate ``column_exprs`` and fill in a missing ``reason`` from the first match in ``error_conditions``."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in error_conditions.items()
    )
    return df.withColumns(
        {name: F.expr(sql) for name, sql in column_exprs.items()}
    ).selectExpr(
        "path",
        "part_start",
        "position",
        f"coalesce(reason, CASE {when_clauses} END) AS reason",
        "element",
        *column_exprs,
    )
