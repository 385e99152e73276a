"""Synthetic planar road graphs, generated as rows of the graph edge schema."""

import random

SCHEMA = "edge bigint, source bigint, target bigint, cost double, reverse_cost double, place bigint"


def place(x, y):
    return int(f"{x:b}", 4) + 2 * int(f"{y:b}", 4)


def make_grid_edges(size, seed=0, first_id=0):
    """Return the edges of a square grid with random costs, about 10% of which are one-way."""
    rng, edges = random.Random(seed), []
    for vertex in range(size * size):
        y, x = divmod(vertex, size)
        for neighbour in [vertex + 1] * (x + 1 < size) + [vertex + size] * (
            y + 1 < size
        ):
            cost = rng.uniform(1, 3)
            endpoints = first_id + vertex, first_id + neighbour
            edges.append(
                (
                    first_id + len(edges),
                    *endpoints,
                    cost,
                    cost if rng.random() < 0.9 else -1.0,
                    place(x, y),
                )
            )
    return edges


def random_pairs(edges, n_pairs):
    rng = random.Random(1)
    vertices = sorted({vertex for edge in edges for vertex in edge[1:3]})
    return sorted({tuple(rng.sample(vertices, 2)) for _ in range(n_pairs)})
