"""Spatial join between two tables of bounding boxes of widely varying sizes.

The join uses a hierarchical grid whose cells are eight times as wide at each successive level. A box's
*home level* is the finest level at which it spans only a few cells. Two boxes are joined at the
coarser of their home levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

BOUNDS_COLUMNS = ("min_lon", "min_lat", "max_lon", "max_lat")

# At each level, a grid cell is 2 ** bits coordinate units wide.
_LEVEL_BITS = (14, 17, 20, 23, 26, 29)
_SPAN_BITS = 3
_GRID_CELL_KEY = ["_bits", "_is_box_home", "_column", "_row"]


def filter_valid_boxes(boxes: DataFrame) -> DataFrame:
    """Keep boxes whose four bounds are non-null and satisfy min <= max."""
    return boxes.filter("min_lon <= max_lon AND min_lat <= max_lat")


def grid_level_sql() -> str:
    """Return a SQL expression for the home level of the box in ``min_lon, min_lat, max_lon, max_lat``."""
    extent = "greatest(bigint(max_lon) - min_lon, bigint(max_lat) - min_lat)"
    return f"CASE {' '.join(f'WHEN {extent} < {2 ** (bits + _SPAN_BITS)} THEN {bits}' for bits in _LEVEL_BITS)} END"


def join_overlapping_boxes(df: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each row to the valid boxes that its bounding box overlaps or touches, returning each pair once.

    Both inputs need ``min_lon, min_lat, max_lon, max_lat``; those from ``boxes`` are prefixed with ``box_``.
    """
    row_levels, box_levels = (
        [level for (level,) in side.selectExpr(grid_level_sql()).distinct().collect()]
        for side in (df, boxes)
    )
    df = _explode_to_grid_cells(
        df,
        "false",
        [
            f"IF(_home <= {bits}, {_level_struct_sql(bits, 'true')}, NULL)"
            for bits in box_levels
        ],
    )
    boxes = _explode_to_grid_cells(
        boxes,
        "true",
        [
            f"IF(_home < {bits}, {_level_struct_sql(bits, 'false')}, NULL)"
            for bits in row_levels
        ],
    )
    west = "greatest(min_lon, box_min_lon)"
    south = "greatest(min_lat, box_min_lat)"
    return (
        df.join(
            boxes.withColumnsRenamed({name: f"box_{name}" for name in BOUNDS_COLUMNS}),
            _GRID_CELL_KEY,
        )
        .filter(
            f"{west} <= least(max_lon, box_max_lon) AND {south} <= least(max_lat, box_max_lat)"
        )
        # Deduplicate pairs that share several cells: keep the cell containing the intersection's south-west corner.
        .filter(
            f"shiftright({west}, _bits) = _column AND shiftright({south}, _bits) = _row"
        )
        .drop(*_GRID_CELL_KEY)
    )


def _level_struct_sql(bits: int | str, is_box_home: str) -> str:
    return f"struct({bits} AS _bits, {is_box_home} AS _is_box_home)"


def _explode_to_grid_cells(
    df: DataFrame, is_box: str, extra_levels: list[str]
) -> DataFrame:
    return (
        df.selectExpr("*", f"{grid_level_sql()} AS _home")
        .selectExpr(
            "* EXCEPT (_home)",
            f"inline(array({', '.join([_level_struct_sql('_home', is_box), *extra_levels])}))",
        )
        .selectExpr(
            "*",
            "explode(sequence(shiftright(min_lon, _bits), shiftright(max_lon, _bits))) AS _column",
        )
        .selectExpr(
            "*",
            "explode(sequence(shiftright(min_lat, _bits), shiftright(max_lat, _bits))) AS _row",
        )
    )
