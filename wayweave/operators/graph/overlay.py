"""A nested multi-level overlay of a graph (after Delling et al. 2011, Customizable Route Planning).

Level 0 is the graph itself. A cell of the next level is a region of neighbouring cells, and holds only their
shortcuts. Levels are added until no vertex lies between two regions, or larger regions would not fit a task.

The regions follow from the numbers of the cells alone. Only the shortcuts depend on the costs, so a new metric
takes one pass per level, each over a smaller graph, and no new division.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from wayweave.operators.graph.cells import (
    CellGraph,
    PersistFn,
    partition_graph,
    in_scratch,
)
from wayweave.operators.graph.landmarks import compute_landmark_potentials
from wayweave.operators.graph.shortcuts import shortcuts
from wayweave.operators.graph.trails import SHORTCUT_BITS
from wayweave.scratch import materialize_and_aggregate
from wayweave.session import CELL_EDGES

# A long route searches the cells at both its ends whole, so they are far smaller than a task could hold.
ROUTING_CELL_EDGES = 16_384

# A region has up to 2 ** 4 cells of the level below.
_REGION_BITS = 4


@dataclass(frozen=True)
class Overlay:
    """A graph as it is routed on: its ``levels`` from 0 up, and perhaps the ``landmarks`` of the highest.

    The number of a cell loses ``bits[level]`` to become that of its region. ``Overlay([graph])`` routes on the
    bare graph.
    """

    levels: Sequence[CellGraph]
    bits: Sequence[int] = ()
    landmarks: DataFrame | None = None

    def with_level(self, links: DataFrame, n_links: int, bits: int) -> Overlay:
        return Overlay(
            [*self.levels, self.levels[-1].merged(links, n_links, bits)],
            [*self.bits, bits],
        )

    def with_landmarks(
        self, n_landmarks: int = 8, keep: PersistFn = in_scratch
    ) -> Overlay:
        """Direct the searches on the highest level at their goals. ``keep`` gets the table ``landmarks``."""
        return replace(
            self,
            landmarks=keep(
                "landmarks", compute_landmark_potentials(self.levels[-1], n_landmarks)
            ),
        )


def customize(graph: CellGraph, keep: PersistFn = in_scratch) -> Overlay:
    """The overlay of a divided graph for its present costs. ``keep`` gets the tables ``level_1`` and so on."""
    overlay = Overlay([graph])
    capacity = CELL_EDGES.read(graph.edges.sparkSession)
    sizes = f"array(count(*), max(edge % {1 << SHORTCUT_BITS}) + 1)"
    while overlay.levels[-1].is_cut and 0 not in overlay.bits:
        write = partial(keep, f"level_{len(overlay.levels)}")
        links, (n_links, most_in_a_cell) = materialize_and_aggregate(
            shortcuts(overlay.levels[-1]), sizes, write
        )
        n_fitting = max(capacity // most_in_a_cell, 1)
        overlay = overlay.with_level(
            links, n_links, min(_REGION_BITS, n_fitting.bit_length() - 1)
        )
    return overlay


def build_overlay(edges: DataFrame) -> Overlay:
    """Divide a graph for routing and customize it, for use within this application."""
    return customize(partition_graph(edges, ROUTING_CELL_EDGES))
