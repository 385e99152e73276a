"""Compute running totals and row numbers over a whole table without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_BLOCKS = 16_384


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, str],
    block_expr: str,
    order: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a column per entry of ``totals``: the cumulative sum of its expression, including the current row.

    Rows are ordered by ``block_expr`` and then by ``order``, separately for each ``within`` group.
    Blocks are summed in parallel and only their subtotals are accumulated sequentially,
    so ``block_expr`` should divide the rows into many blocks of moderate size.
    """
    block_columns = [*within, "_block"]
    df = df.selectExpr("*", f"{block_expr} AS _block")
    preceding_blocks_window = _window_clause(within, ["_block"], "1 PRECEDING")
    offsets = (
        df.groupBy(*block_columns)
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in totals.items()))
        .selectExpr(
            *block_columns,
            *(
                f"coalesce(sum({name}) {preceding_blocks_window}, 0) AS _before_{name}"
                for name in totals
            ),
        )
    )
    running_window = _window_clause(block_columns, order, "CURRENT ROW")
    return (
        df.selectExpr(
            "*",
            *(
                f"sum({expr}) {running_window} AS {name}"
                for name, expr in totals.items()
            ),
        )
        .join(offsets, block_columns)
        .withColumns({name: F.expr(f"_before_{name} + {name}") for name in totals})
        .drop("_block", *(f"_before_{name}" for name in totals))
    )


def number_rows(
    df: DataFrame, output_column: str, key: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_column`` with row numbers 1..N, separately for each ``within`` group.

    The numbers depend only on the rows' unique ``key``, so they are deterministic across reruns and task retries.
    """
    return with_running_totals(
        df,
        {output_column: "1L"},
        f"pmod(xxhash64({', '.join(key)}), {_HASH_BLOCKS})",
        key,
        within,
    )


def _window_clause(
    partition_columns: Sequence[str], order: Sequence[str], frame_end: str
) -> str:
    partition_by = (
        f"PARTITION BY {', '.join(partition_columns)} " if partition_columns else ""
    )
    return f"OVER ({partition_by}ORDER BY {', '.join(order)} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
