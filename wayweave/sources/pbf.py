"""Decode a range of blocks from an OSM PBF file.

A file is a sequence of independent blocks, each consisting of a length, a header and a blob of protocol buffer
messages. The numeric literals in this module are field numbers from the format specification.

The Python task only splits and decompresses the blocks and decodes their varints into integer arrays. Spark
resolves string table indices, builds the tags, scales the coordinates and validates all ranges.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wayweave.functions.ragged import build_list_array, spans
from wayweave.sources.elements import (
    EMPTY_FILE_REASON,
    CorruptFileError,
    FileSplit,
    validate_elements,
    make_failure_row,
    tag_map_expr,
)
from wayweave.sources.protobuf import MessageBatch, parse_message

# ``words`` holds the indices of an element's tag keys and values in ``strings``.
_RAW_ELEMENT_FIELDS = {
    "place": "bigint",
    "raw_id": "bigint",
    "raw_version": "bigint",
    "raw_lon": "bigint",
    "raw_lat": "bigint",
}
_RAW_ELEMENT_FIELDS |= {
    "refs": "array<bigint>",
    "words": "array<struct<k: bigint, v: bigint>>",
}
COLUMNS = (
    "strings array<string>, granularity bigint, lon_offset bigint, lat_offset bigint, "
    f"items array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in _RAW_ELEMENT_FIELDS.items())}>>"
)

# Size limits from the format specification.
_MAX_HEADER_BYTES = 64 * 1024
_MAX_BLOB_BYTES = 32 * 1024 * 1024

_NANODEGREES_PER_UNIT = 100
_NO_VERSION = -1
_DECODING_ERRORS = (LookupError, TypeError, ValueError, zlib.error)
# Decompressed size at which the buffered blocks are decoded as one batch.
_BATCH_BYTES = 2 * 1024 * 1024


def split_points(file: pa.NativeFile, split_bytes: int) -> list[int]:
    """Return block offsets roughly ``split_bytes`` apart, reading only the block headers."""
    split_offsets = [0]
    offset = 0
    file_size = file.size()
    try:
        while offset < file_size:
            if offset - split_offsets[-1] >= split_bytes:
                split_offsets.append(offset)
            _, _, offset = _read_blob_header(file, offset, file_size)
    except _DECODING_ERRORS:
        # The last split contains the corrupt data, so the error is reported when that split is decoded.
        return split_offsets
    return split_offsets


def decode(splits: Iterable[FileSplit]) -> Iterator[dict]:
    """Decode splits into one row per block and element type. Small blocks are batched, even across files."""
    pending_blocks = []
    n_bytes = 0
    block_counter = count()
    for split_idx, (file, start, end) in enumerate(splits):
        try:
            for content in _iter_data_blocks(file, start, end):
                pending_blocks.append((split_idx, next(block_counter), content))
                if (n_bytes := n_bytes + len(content)) >= _BATCH_BYTES:
                    yield from _decode_blocks(pending_blocks)
                    pending_blocks, n_bytes = [], 0
        except CorruptFileError as error:
            yield make_failure_row(split_idx, error)
    if pending_blocks:
        yield from _decode_blocks(pending_blocks)


def elements(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per element, setting ``reason`` on elements with an out-of-range value."""

    def coordinate_expr(axis: str) -> str:
        nanodegrees = f"try_add({axis}_offset, try_multiply(granularity, raw_{axis}))"
        rounding_offset = f"IF({nanodegrees} < 0, -1, 1) * {_NANODEGREES_PER_UNIT // 2}"
        return f"try_cast(try_add({nanodegrees}, {rounding_offset}) div {_NANODEGREES_PER_UNIT} AS int)"

    # Resolve strings before exploding the block to avoid copying the string table to every element.
    key_expr, value_expr = (
        f"get(strings, try_cast(word.{field} AS int)) AS {field}" for field in "kv"
    )
    items_with_tags = f"transform(items, item -> struct(item, transform(item.words, word -> struct({key_expr}, {value_expr})) AS tag))"
    rows = blocks.selectExpr(
        "* EXCEPT (strings, items)", f"inline_outer({items_with_tags})"
    )
    columns = {
        "id": "raw_id",
        "version": f"try_cast(nullif(raw_version, {_NO_VERSION}) AS int)",
        "lon": coordinate_expr("lon"),
        "lat": coordinate_expr("lat"),
        "nodes": "refs",
        "tags": f"IF(lacks_string, NULL, {tag_map_expr('tag.k', 'tag.v')})",
    }
    error_conditions = {
        "a tag is not in the string table": "lacks_string",
        "a coordinate is out of range": "element = 'node' AND (lon IS NULL OR lat IS NULL)",
        "a version is out of range": f"version IS NULL AND raw_version != {_NO_VERSION}",
    }
    missing_string_expr = (
        "exists(tag, entry -> entry.k IS NULL OR entry.v IS NULL) AS lacks_string"
    )
    rows = rows.selectExpr(
        "* EXCEPT (position)",
        "position + item.place AS position",
        "item.*",
        missing_string_expr,
    )
    return validate_elements(rows, columns, error_conditions)


def _iter_data_blocks(file: pa.NativeFile, offset: int, end: int) -> Iterator[bytes]:
    if not end:
        raise CorruptFileError(EMPTY_FILE_REASON)
    try:
        while offset < end:
            block_type, blob_start, blob_end = _read_blob_header(file, offset, end)
            content = _decompress_blob(
                parse_message(file.read_at(blob_end - blob_start, blob_start))
            )
            if block_type == b"OSMData":
                yield content
            elif block_type == b"OSMHeader":
                parse_message(content)
            offset = blob_end
    except _DECODING_ERRORS as error:
        raise CorruptFileError(f"block at byte {offset}: {error}") from error


def _decode_blocks(blocks: list[tuple[int, int, bytes]]) -> list[dict]:
    """Decode ``(split index, sequence number, content)`` tuples, bisecting on failure to isolate corrupt blocks."""
    split_indices, sequence_numbers, contents = zip(*blocks)
    try:
        batches = list(_PrimitiveBlocks(MessageBatch.of(contents)).by_kind())
    except _DECODING_ERRORS as error:
        if len(blocks) == 1:
            return [
                make_failure_row(
                    split_indices[0], CorruptFileError(f"undecodable block: {error}")
                )
            ]
        return _decode_blocks(blocks[: len(blocks) // 2]) + _decode_blocks(
            blocks[len(blocks) // 2 :]
        )
    return [
        columns
        | {
            "part": np.take(split_indices, idx),
            "position": np.take(sequence_numbers, idx) << 32,
        }
        for idx, columns in batches
    ]


class _PrimitiveBlocks:
    """A batch of data blocks with their string tables and coordinate scaling parameters."""

    def __init__(self, blocks: MessageBatch):
        self._starts = blocks.starts
        self._groups, _ = blocks.nested(2)
        string_tables, table_to_block = blocks.nested(1)
        strings, table_idx = string_tables.texts(1)
        self._shared = {
            "strings": build_list_array(
                table_to_block[table_idx], len(blocks), strings
            ),
            "granularity": blocks.last(17, 100),
            "lat_offset": blocks.last(19, 0),
            "lon_offset": blocks.last(20, 0),
        }

    def by_kind(self) -> Iterator[tuple[np.ndarray, dict]]:
        """Yield ``(block indices, columns)`` for each message type, with one row per block containing that type."""
        decoders = (
            ("node", _decode_nodes),
            ("node", _decode_dense_nodes),
            ("way", _decode_ways),
            ("relation", lambda _: {}),
        )
        for field_number, (element_type, decoder) in enumerate(decoders, 1):
            messages, _ = self._groups.nested(field_number)
            if len(messages):
                fields = {"place": messages.starts} | decoder(messages)
                block_idx, row_idx = np.unique(
                    np.searchsorted(self._starts, fields["place"]) - 1,
                    return_inverse=True,
                )
                fields["place"] = fields["place"] - self._starts[block_idx[row_idx]]
                items = pa.record_batch(
                    {
                        name: fields.get(name, pa.nulls(len(row_idx)))
                        for name in _RAW_ELEMENT_FIELDS
                    }
                )
                columns = {
                    name: values.take(block_idx)
                    for name, values in self._shared.items()
                }
                columns["items"] = build_list_array(
                    row_idx, len(block_idx), items.to_struct_array()
                )
                yield block_idx, columns | {
                    "element": pa.repeat(element_type, len(block_idx))
                }


def _decode_nodes(nodes: MessageBatch) -> dict:
    ids, lat, lon = (
        _zigzag_decode(nodes.last(field_number)) for field_number in (1, 8, 9)
    )
    return {
        "raw_id": ids,
        "raw_lon": lon,
        "raw_lat": lat,
        **_decode_version_and_tags(nodes),
    }


def _decode_ways(ways: MessageBatch) -> dict:
    refs, way_idx = _delta_decode(*ways.numbers(8))
    return {
        "raw_id": ways.last(1),
        "refs": build_list_array(way_idx, len(ways), refs),
        **_decode_version_and_tags(ways),
    }


def _decode_dense_nodes(dense: MessageBatch) -> dict:
    (ids, msg_idx), (lat, lat_msg_idx), (lon, lon_msg_idx) = (
        _delta_decode(*dense.numbers(field_number)) for field_number in (1, 8, 9)
    )
    infos, info_to_msg = dense.nested(5)
    raw_versions, info_idx = infos.numbers(1)
    keys_vals, tag_msg_idx = dense.numbers(10)
    # Each node's tags are a zero-terminated list of alternating keys and values, so a key is expected after every zero.
    positions = np.arange(len(keys_vals))
    is_key_position = (
        positions
        - np.maximum.accumulate(
            np.where(np.append(0, keys_vals)[:-1] == 0, positions, 0)
        )
    ) % 2 == 0
    is_delimiter = is_key_position & (keys_vals == 0)
    key_idx = np.flatnonzero(is_key_position & (keys_vals != 0))
    versioned_idx, tagged_idx = (
        np.flatnonzero(np.isin(msg_idx, indices))
        for indices in (info_to_msg[info_idx], tag_msg_idx)
    )
    index_pairs = (
        (lat_msg_idx, msg_idx),
        (lon_msg_idx, msg_idx),
        (info_to_msg[info_idx], msg_idx[versioned_idx]),
        (tag_msg_idx[is_delimiter], msg_idx[tagged_idx]),
    )
    if (
        not all(np.array_equal(*pair) for pair in index_pairs)
        or not is_delimiter[np.diff(tag_msg_idx, append=-1) != 0].all()
    ):
        raise CorruptFileError("the columns of dense nodes differ in length")

    versions = np.full(len(ids), _NO_VERSION)
    versions[versioned_idx] = raw_versions
    return {
        "place": spans(dense.starts, np.bincount(msg_idx, minlength=len(dense)))[1],
        "raw_id": ids,
        "raw_version": versions,
        "raw_lon": lon,
        "raw_lat": lat,
        "words": _build_tag_index_pairs(
            tagged_idx[np.cumsum(is_delimiter)[key_idx]],
            len(ids),
            keys_vals[key_idx],
            keys_vals[key_idx + 1],
        ),
    }


def _decode_version_and_tags(messages: MessageBatch) -> dict:
    infos, info_to_msg = messages.nested(4)
    raw_versions, info_idx = infos.numbers(1, may_be_packed=False)
    versions = np.full(len(messages), _NO_VERSION)
    versions[info_to_msg[info_idx]] = raw_versions
    (keys, key_msg_idx), (values, value_msg_idx) = messages.numbers(
        2
    ), messages.numbers(3)
    if not np.array_equal(key_msg_idx, value_msg_idx):
        raise CorruptFileError("keys and values differ in number")
    return {
        "raw_version": versions,
        "words": _build_tag_index_pairs(key_msg_idx, len(messages), keys, values),
    }


def _build_tag_index_pairs(
    element_idx: np.ndarray, n_elements: int, keys: np.ndarray, values: np.ndarray
) -> pa.ListArray:
    return build_list_array(
        element_idx, n_elements, pa.StructArray.from_arrays([keys, values], ["k", "v"])
    )


def _read_blob_header(
    file: pa.NativeFile, offset: int, end: int
) -> tuple[bytes, int, int]:
    """Return the type of the block at ``offset`` and the start and end offsets of its blob."""
    header_size = int.from_bytes(file.read_at(4, offset), "big")
    blob_start = offset + 4 + header_size
    if header_size > _MAX_HEADER_BYTES or blob_start > end:
        raise CorruptFileError("no whole block header")
    header = parse_message(file.read_at(header_size, offset + 4))
    if header[3] > min(_MAX_BLOB_BYTES, end - blob_start):
        raise CorruptFileError("cut short")
    return header[1], blob_start, blob_start + header[3]


def _decompress_blob(blob: dict[int, int | bytes]) -> bytes:
    if isinstance(blob.get(1), bytes):
        return blob[1]
    if 3 not in blob:
        raise CorruptFileError("neither raw nor zlib data")
    decompressor = zlib.decompressobj()
    content = decompressor.decompress(blob[3], _MAX_BLOB_BYTES)
    if not decompressor.eof:
        raise CorruptFileError("incomplete or oversized zlib data")
    return content


def _delta_decode(
    deltas: np.ndarray, msg_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert zigzag-encoded deltas to absolute values, restarting the running sum for each message."""
    deltas = _zigzag_decode(deltas)
    running_totals = np.cumsum(deltas)
    first_idx = np.maximum.accumulate(
        np.where(np.diff(msg_idx, prepend=-1), np.arange(len(msg_idx)), 0)
    )
    values = running_totals - (running_totals - deltas)[first_idx]
    if ((values ^ deltas) & (values ^ values - deltas) < 0).any():
        raise CorruptFileError("a sum of differences is out of range")
    return values, msg_idx


def _zigzag_decode(values: np.ndarray) -> np.ndarray:
    return (values.view(np.uint64) >> 1).view(np.int64) ^ -(values & 1)


def _to_nullable_versions(versions: np.ndarray) -> pa.Array:
    return pa.array(versions, pa.int32(), mask=versions == _NO_VERSION)
