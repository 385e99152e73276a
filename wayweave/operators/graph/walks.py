"""Reconstruct many paths in bounded memory when their lengths are not known in advance."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

# A backward traversal of several paths. Each step yields the indices of the active paths and their arcs.
Walk = Iterator[tuple[np.ndarray, np.ndarray]]

# Maximum number of arcs a task holds in memory, unless a single path is longer.
_WALKED_STEPS = 500_000


def collect_path_arcs(
    walk: Walk, max_arcs: float = np.inf
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return path indices and arcs, each path ordered from start to end, or None if ``max_arcs`` is exceeded."""
    steps = [(np.zeros(0, dtype=np.int64),) * 2]
    for step in walk:
        steps.append(step)
        if (max_arcs := max_arcs - len(step[0])) < 0:
            return None
    path, arc = (np.concatenate(chunks[::-1]) for chunks in zip(*steps))
    del steps
    order = np.argsort(path, kind="stable")
    return path[order], arc[order]


def iter_path_batches(
    paths: np.ndarray, backtrack: Callable[[np.ndarray], Walk], batch_size: int
) -> Iterator[tuple]:
    """Yield batches of paths with their :func:`collect_path_arcs` output, halving batches that have too many arcs."""
    while len(batch := paths[:batch_size]):
        if arcs := collect_path_arcs(
            backtrack(batch), _WALKED_STEPS if len(batch) > 1 else np.inf
        ):
            yield batch, *arcs
            paths = paths[batch_size:]
        else:
            batch_size = len(batch) // 2
