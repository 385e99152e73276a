"""OSM XML and PBF writers, and in-memory reference readers that share no code with the library's parsers."""

import struct
import zlib
from fractions import Fraction
from itertools import accumulate, groupby, pairwise
from types import SimpleNamespace
from xml.etree import ElementTree
from xml.sax.saxutils import quoteattr


def element(kind, element_id, version=None, lon=None, lat=None, nodes=None, tags=None):
    return SimpleNamespace(
        kind=kind,
        id=element_id,
        version=version,
        lon=lon,
        lat=lat,
        nodes=nodes,
        tags=tags or {},
    )


def write_xml(elements, between=""):
    parts = [
        '<?xml version="1.0" encoding="UTF-8"?>\r\n<osm version="0.6"><bounds minlat="0"/>'
    ]
    for item in elements:
        attributes = f'id="{item.id}"' + (
            f" version='{item.version}'" if item.version is not None else ""
        )
        if item.kind == "node":
            attributes += f' lat="{item.lat / 1e7:.7f}" lon="{item.lon / 1e7:.9f}"'
        children = [f'<nd ref="{node}"/>' for node in item.nodes or ()]
        children += [
            f"<tag k={quoteattr(key)} v={quoteattr(value)}/>"
            for key, value in item.tags.items()
        ]
        parts.append(
            f"{between}<{item.kind} {attributes}>{''.join(children)}</{item.kind}>"
        )
    return "\n".join([*parts, "</osm>"])


def read_xml(body):
    try:
        root = ElementTree.fromstring(body)
        return (
            [_parse_xml_element(child) for child in root if child.tag != "bounds"]
            if root.tag == "osm"
            else None
        )
    except (ElementTree.ParseError, TypeError, ValueError):
        return None


def write_pbf(
    elements, dense=True, compress=True, granularity=100, offset=0, block_size=7
):
    blocks = [
        _encode_file_block(b"OSMHeader", _encode_field(4, b"OsmSchema-V0.6"), compress)
    ]
    for start in range(0, len(elements), block_size):
        chunk = elements[start : start + block_size]
        string_table = [
            "",
            *sorted(
                {text for item in chunk for tag in item.tags.items() for text in tag}
            ),
        ]
        block = _encode_field(
            1, b"".join(_encode_field(1, text.encode()) for text in string_table)
        )
        for kind, items in groupby(chunk, key=lambda item: item.kind):
            block += _encode_field(
                2,
                _encode_primitive_group(
                    kind, list(items), dense, string_table, granularity, offset
                ),
            )
        blocks.append(
            _encode_file_block(
                b"OSMData",
                block
                + _encode_field(17, granularity)
                + _encode_field(19, offset)
                + _encode_field(20, offset),
                compress,
            )
        )
    return b"".join(blocks)


def read_pbf(body):
    elements, offset = [], 0
    try:
        while offset < len(body):
            blob_start = offset + 4 + struct.unpack_from(">I", body, offset)[0]
            header = dict(_fields(body[offset + 4 : blob_start]))
            offset = blob_start + header[3]
            blob = dict(_fields(body[blob_start:offset]))
            content = blob[1] if 1 in blob else zlib.decompress(blob[3])
            if header[1] == b"OSMData":
                elements += _decode_pbf_block(list(_fields(content)))
    except (KeyError, IndexError, TypeError, ValueError, struct.error, zlib.error):
        return None
    return elements if 0 < offset == len(body) else None


def _parse_xml_element(child):
    lon, lat = (
        round(Fraction(child.get(axis)) * 10**7) if child.tag == "node" else None
        for axis in ("lon", "lat")
    )
    nodes = (
        [int(entry.get("ref")) for entry in child.findall("nd")]
        if child.tag == "way"
        else None
    )
    version = int(child.get("version")) if "version" in child.attrib else None
    tags = {tag.get("k"): tag.get("v") for tag in child.findall("tag")}
    return element(child.tag, int(child.get("id")), version, lon, lat, nodes, tags)


def _encode_varint(value):
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_field(field_number, value):
    if isinstance(value, int):
        return _encode_varint(field_number * 8) + _encode_varint(value)
    body = value if isinstance(value, bytes) else b"".join(map(_encode_varint, value))
    return _encode_varint(field_number * 8 + 2) + _encode_varint(len(body)) + body


def _encode_zigzag_deltas(values):
    return [
        2 * (b - a) if b >= a else 2 * (a - b) - 1 for a, b in pairwise([0, *values])
    ]


def _encode_file_block(kind, content, compress):
    blob = (
        _encode_field(2, len(content)) + _encode_field(3, zlib.compress(content))
        if compress
        else _encode_field(1, content)
    )
    header = _encode_field(1, kind) + _encode_field(3, len(blob))
    return struct.pack(">I", len(header)) + header + blob


def _encode_primitive_group(kind, items, dense, string_table, granularity, offset):
    def encode_coordinates(nodes, axis):
        return _encode_zigzag_deltas(
            (getattr(node, axis) * 100 - offset) // granularity for node in nodes
        )

    def get_string_ids(texts):
        return [string_table.index(text, 1) for text in texts]

    if kind == "node" and dense:
        info = _encode_field(
            5,
            _encode_field(
                1, [-1 if item.version is None else item.version for item in items]
            ),
        )
        tags = [
            string_id
            for item in items
            for string_id in [
                *get_string_ids(text for tag in item.tags.items() for text in tag),
                0,
            ]
        ]
        coordinates = _encode_field(
            8, encode_coordinates(items, "lat")
        ) + _encode_field(9, encode_coordinates(items, "lon"))
        return _encode_field(
            2,
            _encode_field(1, _encode_zigzag_deltas(item.id for item in items))
            + info
            + coordinates
            + _encode_field(10, tags),
        )
    messages = []
    for item in items:
        body = _encode_field(2, get_string_ids(item.tags)) + _encode_field(
            3, get_string_ids(item.tags.values())
        )
        body += (
            b""
            if item.version is None
            else _encode_field(4, _encode_field(1, item.version))
        )
        if kind == "node":
            body += (
                _encode_field(1, *_encode_zigzag_deltas([item.id]))
                + _encode_field(8, *encode_coordinates([item], "lat"))
                + _encode_field(9, *encode_coordinates([item], "lon"))
            )
        else:
            body += _encode_field(1, item.id) + _encode_field(
                8, _encode_zigzag_deltas(item.nodes or ())
            )
        messages.append(_encode_field({"node": 1, "way": 3, "relation": 4}[kind], body))
    return b"".join(messages)


def _decode_varints(data):
    digits = []
    for byte in data:
        digits.append(byte % 128)
        if byte < 128:
            yield sum(digit * 128**position for position, digit in enumerate(digits))
            digits = []


def _fields(data):
    stream = iter(data)
    for key in _decode_varints(stream):
        value = next(_decode_varints(stream), None)
        if key % 8 not in (0, 2) or value is None:
            raise ValueError(key)
        yield key // 8, (
            bytes(next(stream, None) for _ in range(value)) if key % 8 else value
        )


def _to_signed_int64(value):
    return value - 2**64 if value >= 2**63 else value


def _decode_zigzag_deltas(values):
    return list(
        accumulate(-(value + 1) // 2 if value % 2 else value // 2 for value in values)
    )


def _decode_pbf_block(block):
    block_fields = dict(block)
    string_table = [text.decode() for _, text in _fields(block_fields[1])]

    def build_node(node_id, version, lat, lon, tags):
        lon, lat = (
            round(
                Fraction(
                    _to_signed_int64(block_fields.get(field, 0))
                    + block_fields.get(17, 100) * value,
                    100,
                )
            )
            for field, value in ((20, lon), (19, lat))
        )
        return element(
            "node",
            node_id,
            None if version == 2**64 - 1 else version,
            lon,
            lat,
            tags=tags,
        )

    for field_number, body in (
        entry for field, group in block if field == 2 for entry in _fields(group)
    ):
        message = dict(_fields(body))
        if field_number == 2:
            versions, string_ids = _decode_varints(
                dict(_fields(message.get(5, b""))).get(1, b"")
            ), _decode_varints(message.get(10, b""))
            for node_id, lat, lon in zip(
                *(
                    _decode_zigzag_deltas(_decode_varints(message[field]))
                    for field in (1, 8, 9)
                )
            ):
                tags = {
                    string_table[key]: string_table[next(string_ids)]
                    for key in iter(lambda: next(string_ids, 0), 0)
                }
                yield build_node(node_id, next(versions, None), lat, lon, tags)
            continue
        version = dict(_fields(message.get(4, b""))).get(1)
        tags = dict(
            zip(
                *(
                    [
                        string_table[string_id]
                        for string_id in _decode_varints(message.get(field, b""))
                    ]
                    for field in (2, 3)
                )
            )
        )
        if field_number == 1:
            node_id, lat, lon = (
                _decode_zigzag_deltas([message[field]])[0] for field in (1, 8, 9)
            )
            yield build_node(node_id, version, lat, lon, tags)
        elif field_number == 3:
            yield element(
                "way",
                _to_signed_int64(message[1]),
                version,
                nodes=_decode_zigzag_deltas(_decode_varints(message.get(8, b""))),
                tags=tags,
            )
        else:
            yield element("relation", message[1])
