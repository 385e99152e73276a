"""Synthetic test data: a small map and related input tables that cover edge cases."""

import random
import struct
from datetime import UTC, datetime, timedelta
from itertools import count, product

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.model import files
from wayweave.sources.tables import SCHEMAS

START = datetime(2026, 3, 1, tzinfo=UTC)
UNKNOWN_NODE = 999
NAME_VALUES = [
    "",
    " Pad ",
    "Say \"hi\", <b> & \\ 'co'",
    "two\r\nlines\t",
    "Café",
    "Café",
    "\U0001f30a",
    "～",
]
SPEED_VALUES = [
    "30",
    "49.5",
    "-2.5",
    "0",
    " 40\n",
    "1e2",
    "5.",
    ".5",
    "50 mph",
    "50d",
    "NaN",
    "",
    "٥٠",
    "3e9",
    "1e999",
]
PRIMARY_TAGS = [
    *(
        {"highway": value}
        for value in (
            "residential",
            "footway",
            "primary",
            "road",
            "sidewalk",
            "Footway",
            "service",
        )
    ),
    *({"waterway": value} for value in ("river", "stream", "")),
    *({"power": value} for value in ("line", "cable")),
    {"highway": "path", "waterway": "drain", "power": "minor_line"},
    {"cycleway": "lane"},
    {"tracktype": "grade2"},
    {"tracktype": "lane", "railway": "rail"},
]
OPTIONAL_TAG_VALUES = {
    "name": NAME_VALUES,
    "maxspeed": SPEED_VALUES,
    "maxspeed:forward": SPEED_VALUES,
    "maxspeed:backward": SPEED_VALUES,
    "oneway": ["yes", "YES", "no", "Reversed", "-1", "yes ", ""],
    "area": ["yes", "no", "Yes"],
    "bridge": ["yes", "no", ""],
    "layer": ["0", "1"],
}


def write_tables(folder, tables):
    """Write each input table to Parquet from a list of tuples. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")


class EdgeCaseTables:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.nodes, self.ways = {}, {}
        self._draw_tangle()
        self.town = self._draw_town()
        self._draw_broken_ways()

    def tables(self):
        tables = {
            "map_nodes": [
                (node_id, *node, 2, *self._edit())
                for node_id, node in self.nodes.items()
            ],
            "map_ways": [
                (way_id, *way, 2, *self._edit()) for way_id, way in self.ways.items()
            ],
            "node_changes": self._changes(
                self.nodes, self._moved_node, (None, None, None), 70
            ),
            "way_changes": self._changes(
                self.ways, self._redrawn_way, (None, None), 40
            ),
            "route_requests": self._requests(),
            "search_roots": self._roots(),
        }
        for rows in tables.values():
            rows += self.random.sample(rows, 5) + rows[:1] * (len(rows) // 2)
            self.random.shuffle(rows)
        tables |= self._legacy() | self._downloads()
        return tables | {"search_boxes": self._boxes(), "profile_rules": self._rules()}

    def _node(self, lon, lat):
        node_id = self.random.randrange(-(2**20), 2**40)
        tags = self.random.choice(
            [
                None,
                {},
                {},
                {"amenity": self.random.choice(NAME_VALUES)},
                dict(zip(["junction", *NAME_VALUES], NAME_VALUES)),
            ]
        )
        self.nodes[node_id] = (lon, lat, tags)
        return node_id

    def _way(self, nodes, primary_tags=None):
        optional_tags = {
            key: self.random.choice(values)
            for key, values in OPTIONAL_TAG_VALUES.items()
            if self.random.random() < 0.25
        }
        self.ways[self.random.randrange(2**40)] = (
            list(nodes),
            (primary_tags or self.random.choice(PRIMARY_TAGS)) | optional_tags,
        )

    def _draw_tangle(self):
        """Add ways on a dense grid around the origin to produce many intersections, overlaps and near misses."""
        offsets = [(0, 0)] * 9 + [
            (60, 80),
            (100, 0),
            (0, 101),
            (1, 100),
            (30, 0),
            (0, 700),
        ]
        points = [
            (self.random.randint(-3, 3) * 2048, self.random.randint(-3, 3) * 2048)
            for _ in range(70)
        ]
        nodes = [
            self._node(*map(sum, zip(point, self.random.choice(offsets))))
            for point in points
        ]
        for _ in range(55):
            self._way(self.random.choices(nodes, k=self.random.randint(2, 5)))
        self._way(
            nodes[:4] + nodes[1:2] * 2 + nodes[:1],
            {"highway": "path", "waterway": "canal"},
        )

    def _draw_town(self):
        """Add a street grid with waterways and power lines along it, plus one road about a degree long."""
        grid = {
            (x, y): self._node(
                -15_000_000 + 30_000 * x,
                600_000_000 + 20_000 * y + self.random.choice([0, 0, 450]),
            )
            for x, y in product(range(-3, 4), repeat=2)
        }
        for index in range(-3, 4):
            self._way(
                (grid[index, y] for y in range(-3, 4)), {"highway": "residential"}
            )
            self._way(
                (grid[x, index] for x in range(-3, self.random.randint(0, 4))),
                self.random.choice(PRIMARY_TAGS[:4]),
            )
        for tags in [{"waterway": "stream"}] * 26 + [{"power": "line"}] * 20:
            walk = [self.random.choice(list(grid))]
            for _ in range(self.random.randint(1, 3)):
                x, y = walk[-1]
                walk.append(
                    self.random.choice(
                        [
                            point
                            for point in (
                                (x + 1, y),
                                (x - 1, y),
                                (x, y - 1),
                                (x, y + 1),
                            )
                            if point in grid
                        ]
                    )
                )
            self._way(map(grid.get, walk), tags)
        self._way(
            [grid[3, 3], self._node(-5_000_000, 603_000_000)], {"highway": "trunk"}
        )
        self._way(
            [
                self._node(-10_000_000, 601_000_000),
                self._node(-10_000_000, 602_000_000),
            ],
            {"highway": "track"},
        )
        self._way(
            [
                self._node(-14_985_000, 600_010_000),
                self._node(-14_999_000, 600_010_000),
            ],
            {"highway": "track"},
        )
        zigzag_nodes = [
            self._node(90_000 + 400 * step, self.random.randint(-450, 450))
            for step in range(25)
        ]
        self._way(zigzag_nodes, {"highway": "path"})
        return grid

    def _draw_broken_ways(self):
        a, b, c = (self._node(500_000 + 9000 * step, -500_000) for step in range(3))
        isolated_nodes = [self._node(700_000, 5000 * step) for step in range(2)]
        unknown = UNKNOWN_NODE
        for nodes in (
            [],
            [a],
            [a, a],
            [unknown, a, b],
            [a, unknown, c],
            [a, b, c],
            [c, b, a],
            [unknown, *isolated_nodes, unknown],
        ):
            self._way(nodes, {"highway": "steps"})
        self.ways[7] = ([a, c], None)

    def _edit(self):
        edited_at = START + timedelta(minutes=30 * self.random.randrange(12))
        return self.random.choice([None, *[edited_at] * 6]), self.random.choice(
            [None, 1, 1, 1, 2, 3]
        )

    def _moved_node(self, node_id):
        lon, lat, tags = self.nodes.get(node_id, (0, 2048, None))
        return self.random.choice(
            [
                (lon, lat, tags),
                (lon + 2048, lat, {}),
                (lon, lat - 40, {"a": ""}),
                (lon, None, tags),
            ]
        )

    def _redrawn_way(self, way_id):
        other_nodes, other_tags = self.random.choice(list(self.ways.values()))
        nodes, tags = self.ways.get(way_id, (other_nodes, {"highway": "path"}))
        return self.random.choice(
            [
                (nodes, tags),
                (nodes[::-1], tags),
                (nodes, other_tags),
                (other_nodes, tags),
                (None, tags),
            ]
        )

    def _changes(self, elements, make_state, deleted_state, n_changes):
        element_ids = [
            *self.random.sample(list(elements), n_changes // 3),
            UNKNOWN_NODE,
            5,
        ]
        rows = []
        for change_id in range(n_changes):
            element_id = self.random.choice(element_ids)
            op = self.random.choice(["create", "delete", "Delete", "modify", "modify"])
            state = deleted_state if op == "delete" else make_state(element_id)
            arrival_time = START + timedelta(minutes=30 * self.random.randrange(16))
            rows.append(
                (
                    change_id,
                    element_id,
                    self.random.randint(1, 4),
                    op,
                    *state,
                    *self._edit(),
                    arrival_time,
                )
            )
        return rows

    def _requests(self):
        endpoints = [*self.town.values()] * 4 + [
            *list(self.nodes)[:70],
            None,
            None,
            UNKNOWN_NODE,
        ]
        pairs = [self.random.choices(endpoints, k=2) for _ in range(40)] + [
            self.random.sample(list(self.nodes)[:70], 2) for _ in range(12)
        ]
        pairs += [(self.town[0, 0], target) for target in self.town.values()] + [
            (None, None),
            pairs[0],
            pairs[0][::-1],
        ]
        return [
            (trial, *pair, None, START + timedelta(self.random.random()))
            for trial, pair in enumerate(pairs)
        ]

    def _roots(self):
        node_ids = [*self.town.values(), *self.nodes, None, UNKNOWN_NODE]
        kinds = (
            ["outlet"] * 30 + ["stop", "plant"] * 14 + ["depot"] * 12 + ["Outlet", None]
        )
        roots = [(self.random.choice(node_ids), kind) for kind in kinds]
        roots += [
            (None, "depot"),
            (self.town[0, 0], "depot"),
            (self.town[0, 0], "stop"),
            (UNKNOWN_NODE, "depot"),
        ]
        return [(*root, "") for root in roots]

    def _legacy(self):
        vertex_ids = dict(
            zip(self.random.sample(list(self.town), len(self.town)), count(1))
        )
        vertices = [
            (
                vertex_ids[point],
                node_id,
                *(value / 1e7 for value in self.nodes[node_id][:2]),
            )
            for point, node_id in self.town.items()
        ]
        vertices = [
            *vertices[2:],
            (*vertices[1][:2], None, None),
            (77, UNKNOWN_NODE, 0.0, 0.0),
        ]
        vertex_pairs = [
            (vertex_ids[x, y], vertex_ids.get(neighbour))
            for x, y in self.town
            for neighbour in ((x + 1, y), (x, y + 1))
            if x != 2 or neighbour[0] == 2
        ]
        vertex_pairs += self.random.sample(vertex_pairs, 6) + [
            (5, 5),
            (None, 5),
            (88, 88),
        ]
        coords = [1.5, 42.5, 1.5, 42.5, 2.5, 43.0]
        wkb_geometries = [
            struct.pack("<BII6d", 1, 2, 3, *coords),
            struct.pack(">BII4d", 0, 2, 2, *coords[2:]),
            None,
            b"",
        ]
        wkb_geometries += [
            wkb_geometries[0][:-3],
            struct.pack("<BII2d", 1, 2, 1, 0, 0),
            struct.pack("<BI2d", 1, 1, 0, 0),
        ]
        way_ids = [
            None,
            *(
                way_id
                for way_id, (nodes, _) in self.ways.items()
                if {*nodes} & {*self.town.values()}
            ),
        ]
        costs = [
            None,
            -1.0,
            -50.0,
            0.0,
            0.0,
            50.0,
            50.0,
            100.0,
            100.0,
            150.0,
            400.0,
            0.1,
        ]
        edges = [
            (
                gid,
                self.random.choice(way_ids),
                *pair,
                *self.random.choices(costs, k=4),
                self.random.choice(wkb_geometries),
            )
            for gid, pair in enumerate(vertex_pairs)
        ]
        return {"legacy_vertices": vertices, "legacy_edges": edges}

    def _downloads(self):
        def pick_version():
            return self.random.choice([None, 0, 1, 2])

        extracts = [[] for _ in range(5)]
        for element_id, (lon, lat, tags) in self.nodes.items():
            for offset in range(self.random.choice([1, 1, 3])):
                self.random.choice(extracts).append(
                    files.element(
                        "node", element_id, pick_version(), lon + offset, lat, tags=tags
                    )
                )
        for element_id, (nodes, tags) in self.ways.items():
            for step in self.random.choice([[1], [1, -1]]):
                self.random.choice(extracts).append(
                    files.element(
                        "way",
                        element_id,
                        pick_version(),
                        nodes=nodes[::step],
                        tags=tags,
                    )
                )
        extracts += [[], [files.element("relation", 1, tags={"highway": "path"})]]
        sentinel_nodes = [
            files.element("node", element_id, 99, 0, 0) for element_id in self.nodes
        ]

        # The last files in each format are deliberately corrupt.
        xml, valid_body = [
            files.write_xml(extract) for extract in extracts
        ], files.write_xml(sentinel_nodes)
        xml += [
            None,
            "",
            valid_body[:-9],
            valid_body.replace('lat="0.0', 'alt="0.0', 1),
            "<html><body>Busy</body></html>",
        ]
        pbf_options = product([True, False], [True, False], [(100, 0), (10, -1200)])
        pbf = [
            files.write_pbf(extract, dense, compress, *scale)
            for extract, (dense, compress, scale) in zip(extracts, pbf_options)
        ]
        valid_body = files.write_pbf(sentinel_nodes)
        pbf += [
            None,
            b"",
            valid_body[:-9],
            valid_body[:-9] + bytes(9),
            b"<html><body>Busy</body></html>",
        ]
        return {
            f"{file_format}_extracts": [
                (file_id, "../same name", START + timedelta(self.random.random()), body)
                for file_id, body in enumerate(bodies, 6)
            ]
            for file_format, bodies in (("xml", xml), ("pbf", pbf))
        }

    def _boxes(self):
        boxes = [
            (-1_800_000_000, -900_000_000, 1_800_000_000, 900_000_000),
            (None, 0, 9, 9),
            (9, 0, 0, 9),
        ]
        boxes += [
            (-9_000_000, 601_000_000, -9_000_000, 603_000_000),
            (-9_000_000, 600_100_000, -8_990_000, 600_110_000),
        ]
        for lon, lat, _ in self.random.sample(list(self.nodes.values()), 25):
            west, south, east, north = self.random.choices(
                [0, 0, 1024, 2048, 40_000, 3_000_000], k=4
            )
            boxes.append((lon - west, lat - south, lon + east, lat + north))
        return [(box_id, *box) for box_id, box in enumerate(boxes + boxes[-1:])]

    @staticmethod
    def _rules():
        rules = [
            ("roads", True, "highway", None),
            ("roads", True, "highway", "primary"),
            ("roads", False, "oneway", "yes"),
            ("roads", False, "bridge", None),
            ("Roads", True, "highway", "Footway"),
            ("wet/it's odd=%", True, "waterway", ""),
            ("wet/it's odd=%", True, "waterway", ""),
            ("", True, "power", None),
            ("only rejects", False, "area", "yes"),
            ("matches nothing", True, "aerialway", None),
        ]
        return [(rule_id, *rule) for rule_id, rule in enumerate(rules)]
