"""Load a folder of Parquet input tables as plain Python objects."""

from collections import Counter
from functools import cached_property, partial
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.model import files, graphs
from tests.model.networks import Map, Network


class World:
    def __init__(self, folder):
        self.folder = str(folder)

    def table(self, name):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return [
            SimpleNamespace(**{**row, "tags": dict(row.get("tags") or ())})
            for row in rows
        ]

    @cached_property
    def map(self):
        return Map(
            *(
                {row.id: row for row in self.table(name)}
                for name in ("map_nodes", "map_ways")
            )
        )

    @cached_property
    def edited_map(self):
        def apply_changes(snapshot, change_table, geometry_columns):
            current = dict(snapshot)
            for change in sorted(
                self.table(change_table),
                key=lambda change: (change.version, change.change_id),
            ):
                if (
                    change.id not in snapshot
                    or change.version > snapshot[change.id].version
                ):
                    current[change.id] = change
                    if change.op == "delete" or any(
                        getattr(change, name) is None for name in geometry_columns
                    ):
                        del current[change.id]
            return current

        return Map(
            apply_changes(self.map.nodes, "node_changes", ["lon", "lat"]),
            apply_changes(self.map.ways, "way_changes", ["nodes"]),
        )

    def files(self, file_format):
        """Map each extract's file ID to its parsed elements, or to None if the file is unreadable."""
        read = files.read_pbf if file_format == "pbf" else files.read_xml
        return {
            row.file_id: read(row.body) for row in self.table(f"{file_format}_extracts")
        }

    def imported_map(self, *file_formats):
        elements = [
            SimpleNamespace(**vars(item), file_id=file_id)
            for file_format in file_formats
            for file_id, items in sorted(self.files(file_format).items())
            for item in items or ()
        ]
        elements.sort(key=lambda item: item.version or 0)
        return Map(
            *(
                {item.id: item for item in elements if item.kind == kind}
                for kind in ("node", "way")
            )
        )

    @cached_property
    def requests(self):
        return {
            row.trial: (row.from_node, row.to_node)
            for row in self.table("route_requests")
        }

    def roots(self, kind):
        return {row.root for row in self.table("search_roots") if row.kind == kind} - {
            None
        }

    @cached_property
    def vertex_of(self):
        return {row.osm_id: row.id for row in self.table("legacy_vertices")}

    @cached_property
    def legacy_edges(self):
        return {row.gid: row for row in self.table("legacy_edges")}

    @cached_property
    def legacy_requests(self):
        return {
            trial: tuple(map(self.vertex_of.get, pair))
            for trial, pair in self.requests.items()
        }

    def legacy_roots(self, kind):
        return {
            root: self.vertex_of[root]
            for root in self.roots(kind)
            if root in self.vertex_of
        }

    def custom_networks(self, source_map):
        """Build a network from ``source_map`` for each profile in the ``profile_rules`` table."""
        rules = self.table("profile_rules")

        def matches_profile(profile, tags):
            applicable_rules = (
                rule
                for rule in rules
                if rule.profile == profile and rule.tag_key in tags
            )
            return {
                rule.accepts
                for rule in applicable_rules
                if rule.tag_value in (None, tags[rule.tag_key])
            } == {True}

        profiles = {rule.profile for rule in rules}
        return {
            name: Network(
                source_map.positions,
                source_map.ways,
                partial(matches_profile, name),
                False,
            )
            for name in profiles
        }

    def largest_island(self, network_name):
        """Return the edge count of the largest connected component of a built or legacy network."""
        edges = (
            self.legacy_edges.values()
            if network_name == "legacy"
            else self.map.network(network_name).edges
        )
        vertex_pairs = [
            (edge.source, edge.target)
            for edge in edges
            if None not in (edge.source, edge.target)
        ]
        if network_name == "corrected_routing":
            vertex_pairs = [
                row[3:5] for row in self.map.network(network_name).corrected_rows()
            ]
        component_by_vertex = graphs.islands(vertex_pairs)
        return max(
            Counter(component_by_vertex[source] for source, _ in vertex_pairs).values(),
            default=0,
        )

    def legacy_graph(self, cost_column):
        return graphs.build_graph(
            (
                edge.gid,
                edge.source,
                edge.target,
                getattr(edge, cost_column),
                getattr(edge, f"reverse_{cost_column}"),
            )
            for edge in self.legacy_edges.values()
            if None not in (edge.source, edge.target)
        )


def build_undirected_graph(costs):
    """Build an undirected graph from a mapping of edges to costs."""
    return graphs.build_graph(
        (edge, edge.source, edge.target, cost, cost) for edge, cost in costs.items()
    )


def build_downstream_graph(costs):
    return graphs.build_graph(
        (edge, edge.source, edge.target, cost, None) for edge, cost in costs.items()
    )


def build_upstream_graph(costs):
    return graphs.build_graph(
        (edge, edge.source, edge.target, None, cost) for edge, cost in costs.items()
    )
