import pytest

from tests.helpers import (
    assert_consecutive_from_one,
    assert_rows_equal,
    assert_stored_network,
    job,
    rows_of,
)
from tests.model import networks
from wayweave.plans import imports


@pytest.mark.parametrize(
    "file_format",
    [
        pytest.param("pbf", marks=job(imports.read_pbf_extracts)),
        pytest.param("xml", marks=job(imports.read_xml_extracts)),
    ],
)
def test_keeps_latest_version_of_each_element(file_format, report, world, stored):
    imported = world.imported_map(file_format)
    expected = [
        (
            element.kind,
            element.id,
            element.file_id,
            element.version,
            element.lon,
            element.lat,
        )
        + (
            None if element.nodes is None else ",".join(map(str, element.nodes)),
            networks.format_tags(element.tags),
        )
        for element in [*imported.nodes.values(), *imported.ways.values()]
    ]
    assert_rows_equal(report, expected)
    corrupt_files = [
        (file_id, True)
        for file_id, elements in world.files(file_format).items()
        if elements is None
    ]
    assert_rows_equal(
        rows_of(
            stored.read("damaged_files").selectExpr(
                "file_id", "reason != '' AS is_told"
            )
        ),
        corrupt_files,
    )


@job(imports.import_pbf_networks)
def test_networks_from_pbf_files(report, world, stored):
    imported = world.imported_map("pbf")
    for name in networks.GENERAL_PROFILE_NAMES:
        assert_consecutive_from_one(row.id for row in report if row.profile == name)
        assert_stored_network(stored, name, imported.network(name), imported.nodes)
    expected = [
        (name, *row)
        for name in networks.GENERAL_PROFILE_NAMES
        for row in imported.network(name).general_rows()
    ]
    assert_rows_equal([(row.profile, *row[2:]) for row in report], expected)


@job(imports.import_xml_routing_network)
def test_road_network_from_xml_files(report, world, stored):
    imported = world.imported_map("xml")
    assert_consecutive_from_one(row.gid for row in report)
    assert_rows_equal(
        [row[1:] for row in report], imported.network("routing").road_rows()
    )
    assert_stored_network(
        stored, "routing", imported.network("routing"), imported.nodes
    )


@job(imports.import_custom_networks)
def test_custom_networks_from_xml_and_pbf_files(report, world, stored):
    imported = world.imported_map("xml", "pbf")
    expected = []
    for name, network in world.custom_networks(imported).items():
        expected += [(name, *row) for row in network.general_rows()]
        assert_consecutive_from_one(row.id for row in report if row.profile == name)
        assert_stored_network(stored, name, network, imported.nodes)
    assert_rows_equal([(row.profile, *row[2:]) for row in report], expected)
    n_corrupt_files = [
        *world.files("xml").values(),
        *world.files("pbf").values(),
    ].count(None)
    assert stored.read("damaged_files").count() == n_corrupt_files


@job(imports.audit_extract_files)
def test_audit_checks_each_file_independently(report, world):
    def compute_file_stats(elements):
        nodes, ways, relations = (
            [element for element in elements if element.kind == kind]
            for kind in ("node", "way", "relation")
        )
        missing_nodes = {node for way in ways for node in way.nodes} - {
            node.id for node in nodes
        }
        axes = [node.lon for node in nodes], [node.lat for node in nodes]
        bounds = (agg(axis, default=None) for agg in (min, max) for axis in axes)
        return True, len(nodes), len(ways), len(relations), len(missing_nodes), *bounds

    expected = [
        (
            file_format,
            file_id,
            *(
                (False, *[None] * 8)
                if elements is None
                else compute_file_stats(elements)
            ),
        )
        for file_format in ("xml", "pbf")
        for file_id, elements in world.files(file_format).items()
    ]
    assert_rows_equal(report, expected)
