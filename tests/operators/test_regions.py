import math
from collections import Counter

from tests.helpers import rows_of
from wayweave.operators.regions import assign_regions

GRID_SIZE = 160


def test_grid_regions_are_balanced_and_cut_no_more_edges_than_square_tiles(spark):
    lon = f"int(12345678 + id % {GRID_SIZE} * 9000)"
    lat = f"int(456789012 + id div {GRID_SIZE} * 9000)"
    vertices = spark.range(GRID_SIZE**2).selectExpr(
        "id", f"({lon} AS lon, {lat} AS lat) AS geom"
    )
    edges = vertices.selectExpr(
        "id AS source", f"explode(array(id + 1, id + {GRID_SIZE})) AS target"
    ).filter(
        f"target < {GRID_SIZE**2} AND (target > source + 1 OR target % {GRID_SIZE} > 0)"
    )
    region_by_vertex = dict(rows_of(assign_regions(vertices, edges, 16)))
    sizes = Counter(region_by_vertex.values())
    assert len(region_by_vertex) == GRID_SIZE**2 and sizes.keys() == set(range(16))
    assert max(sizes.values()) <= math.ceil(1.1 * GRID_SIZE**2 / 16)
    assert (
        sum(
            region_by_vertex[source] != region_by_vertex[target]
            for source, target in rows_of(edges)
        )
        <= 6 * GRID_SIZE
    )
