"""Salted joins for skewed data, where one group, such as a continent's roads, holds most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.session import HOT_KEY_ROWS


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str | list[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an ``inner`` or ``left`` join, salting hot keys with a hash of the ``spread_by`` columns.

    Adaptive query execution splits skewed joins only between plain shuffles, not where ``lookup`` is
    aggregated by the join key. ``rows`` is read twice.
    """
    hot_key_threshold, key = HOT_KEY_ROWS.read(rows.sparkSession), (
        [key] if isinstance(key, str) else key
    )
    # Safe to broadcast: there is at most one hot key per ``hot_key_threshold`` rows.
    hot_keys = F.broadcast(
        rows.groupBy(key)
        .agg(F.expr(f"ceil(count(*) / {hot_key_threshold}) AS _n_salts"))
        .filter("_n_salts > 1")
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return df.join(hot_keys, key, "left").selectExpr(
            "* EXCEPT (_n_salts)", f"{salt_expr} AS _salt"
        )

    salted_rows = add_salt(rows, f"pmod(xxhash64({spread_by}), coalesce(_n_salts, 1))")
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0, coalesce(_n_salts, 1) - 1))"
    )
    return salted_rows.join(replicated_lookup, [*key, "_salt"], how).drop("_salt")


def with_group_aggregates(
    rows: DataFrame, key: str, spread_by: str, *aggregates: str
) -> DataFrame:
    """Add per-group SQL aggregates to each row, like a window function but without sending a hot key to one task."""
    return salted_join(
        rows, rows.groupBy(key).agg(*map(F.expr, aggregates)), key, spread_by
    )
