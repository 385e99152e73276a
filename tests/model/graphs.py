"""Reference graph algorithms. A graph maps each vertex to its ``(neighbour, cost, edge)`` arcs."""

import heapq
import math
from collections import defaultdict


def build_graph(edges):
    """Build a graph from ``(edge, source, target, cost, reverse_cost)`` rows, omitting null- or negative-cost arcs."""
    graph = defaultdict(list)
    for edge, source, target, *costs in edges:
        for (tail, head), cost in zip(((source, target), (target, source)), costs):
            graph[tail] += (
                [(head, cost, edge)] if cost is not None and cost >= 0 else []
            )
    return dict(graph)


def shortest_distances(graph, *roots, limit=math.inf, goal=None):
    distances = {}
    queue = [(0.0, root) for root in sorted(roots)]
    while queue and goal not in distances:
        cost, vertex = heapq.heappop(queue)
        if vertex not in distances and cost <= limit:
            distances[vertex] = cost
            for neighbour, arc_cost, _ in graph.get(vertex, ()):
                if neighbour not in distances:
                    heapq.heappush(queue, (cost + arc_cost, neighbour))
    return distances


def shortest_path_cost(graph, origin, destination):
    """Return the shortest path cost, or None if the endpoints are null, equal, unknown or disconnected."""
    if None in (origin, destination) or origin == destination:
        return None
    return shortest_distances(graph, origin, goal=destination).get(destination)


def islands(pairs):
    graph = build_graph((None, a, b, 0, 0) for a, b in pairs)
    labels = {}
    for vertex in sorted(graph):
        if vertex not in labels:
            labels |= dict.fromkeys(shortest_distances(graph, vertex), vertex)
    return labels


def label_components(graph):
    reverse_graph = build_graph(
        (None, b, a, 0, None) for a, arcs in graph.items() for b, _, _ in arcs
    )
    labels = {}
    for vertex in sorted(graph):
        if vertex not in labels:
            labels |= dict.fromkeys(
                shortest_distances(graph, vertex).keys()
                & shortest_distances(reverse_graph, vertex).keys(),
                vertex,
            )
    return labels


def spanning_tree_cost(graph, root):
    seen, total, queue = set(), 0.0, [(0.0, root)]
    while queue:
        cost, vertex = heapq.heappop(queue)
        if vertex not in seen:
            seen.add(vertex)
            total += cost
            for neighbour, arc_cost, _ in graph[vertex]:
                heapq.heappush(queue, (arc_cost, neighbour))
    return total


def reachable_without_edge(graph, excluded_edge, start):
    """Return the vertices reachable from ``start`` without using ``excluded_edge``."""
    seen, stack = {start}, [start]
    while stack:
        for neighbour, _, edge in graph[stack.pop()]:
            if edge != excluded_edge and neighbour not in seen:
                seen.add(neighbour)
                stack.append(neighbour)
    return seen


def path_counts(graph):
    """For each edge, count the ordered vertex pairs that use it on all shortest paths, and on at least one.

    Costs must be positive. Edge sets are stored as bit masks.
    """
    edges = list({edge for arcs in graph.values() for _, _, edge in arcs})
    edge_bits = {edge: 1 << index for index, edge in enumerate(edges)}
    totals = [], []
    for origin in graph:
        distances = shortest_distances(graph, origin)
        on_all_paths = {origin: 0}
        on_any_path = {origin: 0}
        for tail in distances:
            for head, arc_cost, edge in graph[tail]:
                if math.isclose(
                    distances[tail] + arc_cost, distances[head], rel_tol=1e-12
                ):
                    on_all_paths[head] = on_all_paths.get(head, -1) & (
                        on_all_paths[tail] | edge_bits[edge]
                    )
                    on_any_path[head] = (
                        on_any_path.get(head, 0) | on_any_path[tail] | edge_bits[edge]
                    )
        for bit_slices, masks in zip(totals, (on_all_paths, on_any_path)):
            for mask in masks.values():
                _increment_bit_counters(bit_slices, mask)
    return [
        {
            edge: sum(
                bool(bits & edge_bits[edge]) << index
                for index, bits in enumerate(bit_slices)
            )
            for edge in edges
        }
        for bit_slices in totals
    ]


def _increment_bit_counters(bit_slices, mask):
    """Increment the bit-sliced counters selected by ``mask``; ``bit_slices[i]`` holds bit ``i`` of every counter."""
    for index, bits in enumerate(bit_slices):
        bit_slices[index], mask = bits ^ mask, bits & mask
        if not mask:
            return
    bit_slices.append(mask)
