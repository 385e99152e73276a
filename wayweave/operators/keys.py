"""Detect null and duplicate keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyConstraintError(ValueError):
    """Raised when a table about to be published has a null or duplicate key."""


def find_key_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the null or duplicate key values, with their ``problem`` and ``n_rows``."""
    is_null = " OR ".join(f"{column} IS NULL" for column in key_columns)
    return (
        df.groupBy(*key_columns)
        .agg(F.expr("count(*) AS n_rows"))
        .filter(f"n_rows > 1 OR {is_null}")
        .selectExpr(
            *key_columns, f"IF({is_null}, 'null', 'repeated') AS problem", "n_rows"
        )
    )


def validate_keys(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> None:
    """Raise :class:`KeyConstraintError` unless every table's key is unique and non-null."""
    violations = [
        find_key_violations(df, key).select(
            F.concat_ws(" ", F.lit(f"{name}:"), "problem", F.to_json(F.struct(*key)))
        )
        for name, (df, key) in tables.items()
    ]
    examples = (
        reduce(DataFrame.union, violations)
        .toDF("finding")
        .orderBy("finding")
        .limit(5)
        .collect()
    )
    if examples:
        raise KeyConstraintError("; ".join(row.finding for row in examples))
