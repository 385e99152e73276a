"""Spatially partitioned tables for bounding box queries.

Rows are sorted along a Z-order curve and store their bounding box in plain columns. They are range-partitioned
into equally sized *tiles*, and a small index table records the extent of each tile. A lookup filters on the
tiles it intersects, and Spark prunes the other partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.functions.geometry import z_order
from wayweave.operators.boxes import BOUNDS_COLUMNS, join_overlapping_boxes
from wayweave.scratch import materialize_and_count, release
from wayweave.session import compute_task_count
from wayweave.sources.store import Store

# A tile of this size holds about 100 MB of road geometries.
_ROWS_PER_TILE = 1_000_000
# The Z-order curve is discontinuous, so tile extents are recorded per grid cell of 2 ** 20 coordinate units.
_GRID_CELL_BITS = 20


def write_spatial(
    store: Store, name: str, df: DataFrame, tile_rows: int = _ROWS_PER_TILE
) -> DataFrame:
    """Overwrite a table with rows that have ``min_lon, min_lat, max_lon, max_lat``, adding ``place`` and ``tile``."""
    # Materialize first because range partitioning reads its input twice.
    with_z_order, n_rows = materialize_and_count(
        df.withColumn("place", z_order("min_lon", "min_lat"))
    )
    n_tiles = compute_task_count(store.spark, n_rows, tile_rows)
    tiled = with_z_order.repartitionByRange(
        n_tiles, "place", *BOUNDS_COLUMNS
    ).withColumn("tile", F.spark_partition_id())
    with store.transaction() as transaction:
        stored = transaction.replace(
            name, tiled.sortWithinPartitions("tile", "place"), "tile"
        )
        grid_cells = stored.groupBy(
            "tile",
            *(F.shiftright(axis, _GRID_CELL_BITS) for axis in BOUNDS_COLUMNS[:2]),
        )
        tile_extents = grid_cells.agg(
            *(F.expr(f"{bound[:3]}({bound}) AS {bound}") for bound in BOUNDS_COLUMNS)
        )
        transaction.replace(
            f"{name}_tiles", tile_extents.select("tile", *BOUNDS_COLUMNS)
        )
    release(with_z_order)
    return stored


def scan_intersecting_tiles(store: Store, name: str, boxes: DataFrame) -> DataFrame:
    """Return the rows of all tiles that intersect any of ``boxes``, which must be valid bounding boxes."""
    snapshot = store.snapshot()
    matching_tiles = (
        join_overlapping_boxes(
            snapshot.read(f"{name}_tiles"), boxes.select(*BOUNDS_COLUMNS)
        )
        .select("tile")
        .distinct()
    )
    # Safe to collect: there is at most one id per partition, and the driver lists the partitions anyway.
    return snapshot.read(name).filter(
        F.col("tile").isin([tile for (tile,) in matching_tiles.collect()])
    )


def scan_bbox(table: DataFrame, boxes: Iterable[Sequence[int]]) -> DataFrame:
    """Return the rows whose bounding box intersects any of a few ``(min_lon, min_lat, max_lon, max_lat)`` boxes.

    The predicate is pushed down to the scan, which skips most row groups based on their statistics.
    """
    predicates = [
        f"(max_lon >= {west} AND max_lat >= {south} AND min_lon <= {east} AND min_lat <= {north})"
        for west, south, east, north in boxes
    ]
    return table.filter(" OR ".join(predicates) or "false")
