import random
from itertools import product

import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.helpers import assert_rows_equal, rows_of
from tests.model import files
from wayweave.session import SPLIT_BYTES
from wayweave.sources import osm_xml, pbf
from wayweave.sources.extracts import read_osm_pbf, read_osm_xml

IDS = st.integers(-(2**61), 2**61)
TEXT = st.text(
    st.characters(exclude_categories=["Cs", "Cc", "Cn"]) | st.sampled_from("\n\r\t"),
    max_size=6,
)
COMMON_FIELDS = {
    "element_id": IDS,
    "version": st.none() | st.integers(0, 999),
    "tags": st.dictionaries(TEXT, TEXT, max_size=3),
}
POSITION_FIELDS = {
    "lon": st.integers(-1_800_000_000, 1_800_000_000),
    "lat": st.integers(-900_000_000, 900_000_000),
}
ELEMENTS = st.lists(
    st.builds(files.element, st.just("node"), **POSITION_FIELDS, **COMMON_FIELDS)
    | st.builds(
        files.element, st.just("way"), nodes=st.lists(IDS, max_size=30), **COMMON_FIELDS
    ),
    max_size=20,
)
SAMPLE_ELEMENTS = [
    files.element("node", key, 1, 10 * key, -key, tags={"n": str(key)})
    for key in range(1, 60)
]
SAMPLE_ELEMENTS.append(files.element("way", 1, 2, nodes=list(range(1, 60))))


def decode_files(spark, codec, payloads, split_bytes=10**9):
    """Decode all files in one job, returning each file's nodes then ways in file order, or None if it is rejected."""
    ddl = f"path int, part_start int, position bigint, reason string, element string, {codec.COLUMNS}"
    rows = []
    for file_index, payload in enumerate(payloads):
        file = pa.BufferReader(payload)
        offsets = codec.split_points(file, split_bytes)
        for columns in codec.decode(
            (file, start, end)
            for start, end in zip(offsets, [*offsets[1:], len(payload)])
        ):
            rows += (
                row | {"path": file_index, "part_start": row["part"]}
                for row in pa.table(columns).to_pylist()
            )
    decoded_df = spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(ddl)))
    )
    elements_by_file = [[] for _ in payloads]
    for row in rows_of(
        codec.elements(decoded_df).orderBy("element", "part_start", "position")
    ):
        elements_by_file[row.path].append(
            None if row.reason else (*row[4:-1], dict(row.tags))
        )
    return [None if None in elements else elements for elements in elements_by_file]


def as_tuples(elements):
    return [
        tuple(vars(item).values())
        for item in sorted(elements, key=lambda item: item.kind)
    ]


@settings(
    deadline=None,
    database=None,
    max_examples=12,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(ELEMENTS, min_size=8, max_size=8), st.integers(1, 400))
def test_pbf_round_trips_across_splits(spark, elements_by_file, split_bytes):
    encodings = [
        *product([True, False], [True, False], [(100, 0), (1, 77), (50, -12_300)])
    ]
    payloads = [
        files.write_pbf(elements, dense, compress, *scale)
        for elements in elements_by_file
        for dense, compress, scale in encodings
    ]
    assert decode_files(spark, pbf, payloads, split_bytes) == [
        as_tuples(elements) for elements in elements_by_file for _ in encodings
    ]


@settings(
    deadline=None,
    database=None,
    max_examples=13,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(ELEMENTS, min_size=8, max_size=8), st.integers(20, 900))
def test_xml_round_trips_across_splits(spark, elements_by_file, split_bytes):
    payloads = [files.write_xml(elements).encode() for elements in elements_by_file]
    assert decode_files(spark, osm_xml, payloads, split_bytes) == [
        *map(as_tuples, elements_by_file)
    ]


def test_corrupt_pbf_is_decoded_or_rejected_without_crashing(spark):
    rng, payloads = random.Random(0), []
    for _ in range(600):
        # One byte is deliberately corrupted.
        payload = bytearray(
            files.write_pbf(
                SAMPLE_ELEMENTS[-rng.choice([5, 60]) :],
                rng.random() < 0.5,
                compress=False,
            )
        )
        payload[rng.randrange(len(payload))] = rng.randrange(256)
        payloads.append(bytes(payload))
    assert 100 < decode_files(spark, pbf, payloads).count(None) < 550


def test_pbf_rejects_out_of_range_numbers(spark):
    nodes = [
        files.element("node", 1, version, lon, 0)
        for version, lon in ((1, 2**31 - 1), (1, 2**31), (2**31, 0))
    ]
    assert decode_files(spark, pbf, [files.write_pbf([node]) for node in nodes]) == [
        as_tuples(nodes[:1]),
        None,
        None,
    ]


def test_pbf_decodes_blocks_with_many_elements(spark):
    elements = [
        files.element(
            "node", 3 ** (key % 39), key % 3 or None, -key, key, tags={"": "é"}
        )
        for key in range(200)
    ]
    elements += [
        files.element("way", -key, key, nodes=[*range(2**40, 2**40 + key)])
        for key in range(200)
    ]
    payloads = [
        files.write_pbf(elements, dense, block_size=90) for dense in (True, False)
    ]
    assert decode_files(spark, pbf, payloads) == [as_tuples(elements)] * 2


def test_xml_parsing_edge_cases(spark):
    cases = {
        '<osm><node id="1" lon="1e-7" lat="-0.00000016"/></osm>': (
            "node",
            1,
            None,
            1,
            -2,
            None,
            {},
        ),
        '<osm><way id="2" version="x"><tag k="a" v="1"/><tag k="" v=""/><tag k="a" v=" &lt;"/></way></osm>': (
            ("way", 2, None, None, None, [], {"a": " <", "": ""})
        ),
        '<osm><note><node id="9"/></note><way id="3"/></osm>': (
            "way",
            3,
            None,
            None,
            None,
            [],
            {},
        ),
        '\ufeff<?xml version="1.0"?><!DOCTYPE osm><osm x:y="">a<way id="4">b<nd ref="5">c</nd><x><nd/></x><nd ref="6">'
        '</nd><tag v="keyless"/><tag k="null"/><?pi?></way></osm><!-- end -->': (
            ("way", 4, None, None, None, [5, 6], {"null": ""})
        ),
    }
    assert decode_files(spark, osm_xml, [*map(str.encode, cases)]) == [
        [expected] for expected in cases.values()
    ]


def test_malformed_xml_is_rejected(spark):
    # Each fragment is deliberately malformed.
    fragments = [
        '<node id="1" lon="NaN" lat="0"/>',
        '<node id="1" lon="0" lat="215"/>',
        '<way id="1_0"/>',
        '<way id="1.0"/>',
        '<way id="1" version="2147483648"/>',
        '<way id="1"><nd/></way>',
        '<relation id="1"><member ref="x"/></relation>',
        "<way",
        "<way/>",
        "</osm><osm>",
    ]
    assert (
        decode_files(
            spark,
            osm_xml,
            [f"<osm>{fragment}</osm>".encode() for fragment in fragments],
        )
        == [None] * 10
    )


def test_large_xml_file_is_decoded_in_bounded_frames(spark, monkeypatch):
    monkeypatch.setattr(osm_xml, "_FRAME_BYTES", 300)
    payload = (
        files.write_xml(SAMPLE_ELEMENTS[:-1])
        .replace('<node id="7" ', '<!-- <node/> --><node id="7" ')
        .encode()
    )
    frames = [
        columns["frame"][0]
        for columns in osm_xml.decode([(pa.BufferReader(payload), 0, len(payload))])
    ]
    assert len(frames) > 9 and max(map(len, frames)) < 900
    assert decode_files(spark, osm_xml, [payload]) == [as_tuples(SAMPLE_ELEMENTS[:-1])]


def test_large_pbf_is_read_in_splits_and_corrupt_file_is_fully_discarded(
    configure, tmp_path
):
    input_dir = tmp_path / "with space & 100%"
    input_dir.mkdir()
    (input_dir / "a street.osm.pbf").write_bytes(files.write_pbf(SAMPLE_ELEMENTS))
    # Deliberately truncated.
    (input_dir / "2.pbf").write_bytes(
        files.write_pbf([files.element("node", key, 9, 0, 0) for key in range(90)])[:-2]
    )
    extracts = read_osm_pbf(configure({SPLIT_BYTES: 200}), str(input_dir))
    assert extracts.copies.select("part_start").distinct().count() > 3
    assert_rows_equal(
        rows_of(extracts.nodes.select("id", "lon")),
        [(item.id, item.lon) for item in SAMPLE_ELEMENTS[:-1]],
    )
    assert [
        (row.file_id, "cut short" in row.reason) for row in rows_of(extracts.damaged)
    ] == [(2, True)]


def test_xml_splitting_handles_tags_inside_comments(configure, tmp_path):
    (tmp_path / "1.xml").write_text(files.write_xml(SAMPLE_ELEMENTS[:30]))
    (tmp_path / "2.xml").write_text(
        files.write_xml(
            SAMPLE_ELEMENTS[30:], between='<!-- <node id="777" lat="0" lon="0"/> -->'
        )
    )
    # Deliberately malformed: the first node is never closed.
    malformed_xml = files.write_xml(
        [files.element("node", key, 9, 0, 0) for key in range(30)]
    ).replace("</node>", "", 1)
    (tmp_path / "3.xml").write_text(malformed_xml)
    extracts = read_osm_xml(configure({SPLIT_BYTES: 300}), str(tmp_path))
    assert (
        extracts.copies.where("file_id = 1").select("part_start").distinct().count() > 3
    )
    assert_rows_equal(
        rows_of(extracts.copies.select("element", "id")),
        [(item.kind, item.id) for item in SAMPLE_ELEMENTS],
    )
    assert [row.file_id for row in rows_of(extracts.damaged)] == [3]
