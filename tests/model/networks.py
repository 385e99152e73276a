"""Reference network builder that processes one OSM way at a time."""

import math
from collections import Counter
from functools import cached_property
from itertools import groupby, pairwise
from typing import NamedTuple

from tests.model import plane

HIGHWAYS = """road motorway motorway_link motorway_junction trunk trunk_link primary primary_link secondary tertiary
residential living_street service track pedestrian services bus_guideway path cycleway footway bridleway byway steps
unclassified secondary_link tertiary_link""".split()
CYCLEWAYS = ["lane", "track", "opposite_lane", "opposite"]
TRACKTYPES = [f"grade{grade}" for grade in range(1, 6)]
WALKABLE_HIGHWAYS = """bridleway crossing footway living_street path pedestrian residential road service sidewalk steps
track""".split()
GENERAL_PROFILE_NAMES = ("pedestrian", "waterway", "power")
ALL_PROFILE_NAMES = (*GENERAL_PROFILE_NAMES, "routing")


def road_class(tags):
    for key, first_class_id, values in (
        ("highway", 100, HIGHWAYS),
        ("cycleway", 201, CYCLEWAYS),
        ("tracktype", 301, TRACKTYPES),
    ):
        if tags.get(key) in values:
            return first_class_id + values.index(tags[key])
    return None


PROFILE_FILTERS = {
    "pedestrian": lambda tags: tags.get("highway") in WALKABLE_HIGHWAYS
    and tags.get("area") != "yes",
    "waterway": lambda tags: "waterway" in tags and tags.get("area") != "yes",
    "power": lambda tags: tags.get("power") in ("line", "minor_line", "cable")
    and tags.get("area") != "yes",
    "routing": lambda tags: tags.get("highway") in HIGHWAYS
    or {tags.get("cycleway"), tags.get("tracktype")} & {*CYCLEWAYS},
    "corrected_routing": road_class,
}


def parse_speed(text):
    try:
        value = math.floor(float(text.encode("ascii").replace(b"_", b"?")) + 0.5)
    except (ValueError, OverflowError):
        return -9999
    return value if -(2**31) <= value < 2**31 else -9999


def parse_directional_speeds(tags):
    return tuple(
        parse_speed(tags.get("maxspeed", tags.get(f"maxspeed:{direction}", "50")))
        for direction in ("forward", "backward")
    )


def oneway(tags):
    oneway_codes = {"yes": (1, "YES"), "no": (2, "NO"), "reversed": (-1, "REVERSED")}
    return oneway_codes.get(tags.get("oneway", "").lower(), (0, "UNKNOWN"))


def build_line(node_ids, positions):
    return [
        point
        for point, _ in groupby(
            positions[node] for node in node_ids if node in positions
        )
    ]


def format_line(line):
    return ",".join(f"{lon} {lat}" for lon, lat in line)


def format_tags(tags):
    return "|".join(f"{key}={value}" for key, value in sorted(tags.items()))


class Edge(NamedTuple):
    osm_id: int
    piece: int
    source: int
    target: int


class Network:
    """Reference network built from the ways that match a profile filter.

    ``positions`` maps node IDs to points; ``ways`` maps way IDs to rows with ``nodes`` and ``tags``.
    """

    def __init__(self, positions, ways, tag_filter, joins_shared_nodes):
        lines = {
            way_id: build_line(way.nodes, positions)
            for way_id, way in ways.items()
            if tag_filter(way.tags)
        }
        self.lines = {way_id: line for way_id, line in lines.items() if len(line) > 1}
        self.ways = {way_id: ways[way_id] for way_id in self.lines}
        vertex_ids = {way.nodes[end] for way in self.ways.values() for end in (0, -1)}
        if joins_shared_nodes:
            interior_counts = Counter(
                node for way in self.ways.values() for node in way.nodes[1:-1]
            )
            vertex_ids |= {node for node, count in interior_counts.items() if count > 1}
        self.vertices = {
            node: positions[node] for node in vertex_ids if node in positions
        }
        self.index = plane.PointIndex(self.vertices)

    def snaps(self, way_id):
        """Map each vertex within snapping tolerance of a way to ``(distance, snapped, position)``."""
        matches = {}
        for vertex, squared_distance in self.index.near(
            self.lines[way_id], 100
        ).items():
            position = self.vertices[vertex]
            closest = min(
                self.lines[way_id],
                key=lambda point: plane.squared_distance(point, position),
            )
            snapped = plane.squared_distance(closest, position) <= 100**2
            matches[vertex] = (
                math.sqrt(squared_distance),
                snapped,
                closest if snapped else position,
            )
        return matches

    @cached_property
    def pieces(self):
        pieces = {}
        for way_id, line in self.lines.items():
            split_points = {position for _, _, position in self.snaps(way_id).values()}
            points = line[:1]
            for a, b in pairwise(line):
                interior_points = [
                    point
                    for point in split_points - {a, b}
                    if not plane.turn(a, b, point)
                    and not plane.squared_distance_to_segment(point, a, b)
                ]
                points += [
                    *sorted(
                        interior_points,
                        key=lambda point: plane.squared_distance(a, point),
                    ),
                    b,
                ]
            split_indices = [
                index
                for index, point in enumerate(points)
                if point in split_points or index in (0, len(points) - 1)
            ]
            for piece_number, (start, end) in enumerate(pairwise(split_indices), 1):
                pieces[way_id, piece_number] = points[start : end + 1]
        return pieces

    def pieces_near_vertices(self):
        matched_way_ids = {way_id for way_id in self.lines if self.snaps(way_id)}
        return {
            key: line for key, line in self.pieces.items() if key[0] in matched_way_ids
        }

    def near(self, point):
        """Return the vertices within snapping tolerance of a point, closest first."""
        squared_distances = self.index.near([point, point], 100)
        return sorted(
            squared_distances, key=lambda vertex: (squared_distances[vertex], vertex)
        )

    @cached_property
    def edges(self):
        return {
            Edge(*piece, source, target): line
            for piece, line in self.pieces.items()
            for source in self.near(line[0])
            for target in self.near(line[-1])
        }

    @cached_property
    def length(self):
        return {edge: plane.planar_length(line) for edge, line in self.edges.items()}

    @cached_property
    def metres(self):
        return {edge: plane.metres(line) for edge, line in self.edges.items()}

    def general_rows(self):
        return [
            (*edge, len(line), self.length[edge]) for edge, line in self.edges.items()
        ]

    def standard_times(self, edge):
        tags = self.ways[edge.osm_id].tags
        forward, backward = (
            self.metres[edge] / (speed * 5 / 18) if speed else None
            for speed in parse_directional_speeds(tags)
        )
        oneway_code = oneway(tags)[0]
        return forward and -forward if oneway_code == -1 else backward, (
            backward and -backward if oneway_code == 1 else backward
        )

    def road_rows(self):
        rows = []
        for edge, line in self.edges.items():
            tags = self.ways[edge.osm_id].tags
            length = self.length[edge]
            attributes = (
                *edge[:2],
                None,
                length,
                self.metres[edge],
                tags.get("name"),
                *edge[2:],
                *edge[2:],
            )
            endpoint_coords = (value / 1e7 for value in (*line[0], *line[-1]))
            rows.append(
                (
                    *attributes,
                    length,
                    length,
                    *self.standard_times(edge),
                    None,
                    *oneway(tags),
                    *endpoint_coords,
                    *parse_directional_speeds(tags),
                    0,
                )
            )
        return rows

    def corrected_rows(self):
        rows = []
        for edge, line in self.edges.items():
            if edge[2:] == (self.near(line[0])[0], self.near(line[-1])[0]):
                tags, metres = self.ways[edge.osm_id].tags, self.metres[edge]
                oneway_code, speeds = oneway(tags)[0], [
                    speed if speed > 0 else 50
                    for speed in parse_directional_speeds(tags)
                ]
                signs = (-1 if oneway_code == -1 else 1, -1 if oneway_code == 1 else 1)
                distances = [sign * self.length[edge] for sign in signs]
                times = [
                    sign * metres / (speed * 5 / 18)
                    for sign, speed in zip(signs, speeds)
                ]
                rows.append(
                    (
                        *edge[:2],
                        road_class(tags),
                        *edge[2:],
                        oneway_code,
                        *speeds,
                        metres,
                        *distances,
                        *times,
                    )
                )
        return rows


class Map:
    """Nodes and ways keyed by ID, with a cached network for each built-in profile."""

    def __init__(self, nodes, ways):
        self.nodes, self.ways = nodes, ways
        self.positions = {
            node_id: (node.lon, node.lat) for node_id, node in nodes.items()
        }
        self._networks = {}

    def network(self, profile):
        if profile not in self._networks:
            self._networks[profile] = Network(
                self.positions,
                self.ways,
                PROFILE_FILTERS[profile],
                profile.endswith("routing"),
            )
        return self._networks[profile]
