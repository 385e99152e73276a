"""Read byte-range splits of an OSM XML file with Spark's built-in parser.

Spark's XML source reads each file in one task and skips corrupt records instead of rejecting the file. Here, each task
only divides its split into *fragments*: sequences of complete elements wrapped in their own root. If every fragment is
well-formed, so is the file. ``from_xml`` then parses the fragments in the JVM, so no element becomes a Python object.

A fragment ends at an opening tag. If that tag is inside a comment or another element, the fragment is extended.
It cannot extend past the end of its split; that case is reported as an ambiguous split rather than as corruption.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.functions.geometry import UNITS_PER_DEGREE
from wayweave.sources.elements import (
    EMPTY_FILE_REASON,
    CorruptFileError,
    FileSplit,
    AmbiguousSplitError,
    validate_elements,
    make_failure_row,
    tag_map_expr,
)

COLUMNS = "frame string"

_OPENING_TAG = re.compile(rb"<(?:node|way|relation)[\s/>]")
_MAX_OPENING_TAG_BYTES = len(b"<relation ")
_FRAME_BYTES = 256 * 1024
_INTEGER_PATTERN = r"^\s*[+-]?\d{1,40}\s*\z"
_DECIMAL_PATTERN = r"^\s*[+-]?(\d{1,40}(\.\d*)?|\.\d+)([eE][+-]?\d{1,3})?\s*\z"
_ELEMENT_TYPES = ("node", "way", "relation")
_REFS_SCHEMA = "array<struct<_ref: string>>"
_ELEMENT_SCHEMA = (
    "struct<_id: string, _version: string, _lon: string, _lat: string, "
    f"nd: {_REFS_SCHEMA}, member: {_REFS_SCHEMA}, tag: array<struct<_k: string, _v: string>>>"
)


def split_points(file: pa.NativeFile, split_bytes: int) -> list[int]:
    return list(range(0, file.size(), split_bytes))


def decode(splits: Iterable[FileSplit]) -> Iterator[dict]:
    """Yield XML fragments containing the elements whose opening tag starts within one of the splits."""
    for split_index, (file, start, end) in enumerate(splits):
        try:
            for position, fragment in _iter_fragments(file, start, end):
                yield {
                    "part": [split_index],
                    "position": [position],
                    "frame": [fragment],
                }
        except (CorruptFileError, AmbiguousSplitError) as error:
            yield make_failure_row(split_index, error)


def elements(fragments: DataFrame) -> DataFrame:
    """Parse fragments into one row per element, setting ``reason`` for missing or invalid numeric attributes."""

    def coordinate_expr(axis: str) -> str:
        should_parse = f"element = 'node' AND _{axis} RLIKE r'{_DECIMAL_PATTERN}'"
        return f"IF({should_parse}, try_cast(try_cast(_{axis} AS decimal(10, 7)) * {UNITS_PER_DEGREE} AS int), NULL)"

    schema = ", ".join(
        [
            *(f"{kind} array<{_ELEMENT_SCHEMA}>" for kind in _ELEMENT_TYPES),
            "_unparsed string",
        ]
    )
    options = {
        "ignoreSurroundingSpaces": "false",
        "columnNameOfCorruptRecord": "_unparsed",
    }
    stack_args = ", ".join(f"'{kind}', osm.{kind}" for kind in _ELEMENT_TYPES)
    parse_error_expr = "IF(osm._unparsed IS NULL, NULL, 'the XML uses entities or markup that Spark does not read')"
    parsed_elements = (
        fragments.withColumn("osm", F.from_xml("frame", schema, options))
        .withColumn("reason", F.expr(f"coalesce(reason, {parse_error_expr})"))
        .selectExpr(
            "* EXCEPT (frame, osm)",
            f"stack({len(_ELEMENT_TYPES)}, {stack_args}) AS (kind, items)",
        )
        .selectExpr("* EXCEPT (items)", "posexplode_outer(items) AS (pos, item)")
        .filter("pos IS NOT NULL OR reason IS NOT NULL")
        .withColumns(
            {
                "element": F.coalesce("element", "kind"),
                "position": F.expr("position + pos"),
            }
        )
        .select("*", "item.*")
        .withColumn("tag", F.expr("filter(tag, entry -> entry._k IS NOT NULL)"))
    )
    column_exprs = {
        "id": "try_cast(_id AS bigint)",
        "version": "try_cast(_version AS int)",
        "lon": coordinate_expr("lon"),
        "lat": coordinate_expr("lat"),
        "nodes": "IF(element = 'way', try_cast(coalesce(nd._ref, array()) AS array<bigint>), NULL)",
        "tags": tag_map_expr(
            "tag._k", "transform(tag, entry -> coalesce(entry._v, ''))"
        ),
    }
    refs_expr = (
        "IF(element = 'relation', try_cast(member._ref AS array<bigint>), nodes)"
    )
    error_conditions = {
        "an element lacks a numeric id": "id IS NULL",
        "a node lacks a numeric position in range": "element = 'node' AND (lon IS NULL OR lat IS NULL)",
        "an element lacks a numeric ref": f"exists({refs_expr}, ref -> ref IS NULL)",
        "a version is out of range": f"version IS NULL AND _version RLIKE r'{_INTEGER_PATTERN}'",
    }
    return validate_elements(parsed_elements, column_exprs, error_conditions)


def _iter_fragments(
    file: pa.NativeFile, start: int, end: int
) -> Iterator[tuple[int, bytes]]:
    if not end:
        raise CorruptFileError(EMPTY_FILE_REASON)
    start = _find_next_opening_tag(file, start) if start else 0
    end = _find_next_opening_tag(file, end)
    target_bytes = _FRAME_BYTES
    while start < end:
        stop = (
            _find_next_opening_tag(file, start + target_bytes)
            if start + target_bytes < end
            else end
        )
        head = b"<osm>" * (start > 0)
        tail = b"</osm>" * (stop < file.size())
        if _is_well_formed(file, head, start, stop, tail):
            yield start, head + file.read_at(stop - start, start).removeprefix(
                codecs.BOM_UTF8
            ) + tail
            start, target_bytes = stop, _FRAME_BYTES
        elif stop < end:
            target_bytes *= 2
        else:
            raise AmbiguousSplitError("the part does not end between two elements")


def _is_well_formed(
    file: pa.NativeFile, head: bytes, start: int, stop: int, tail: bytes
) -> bool:
    """Check whether a fragment is well-formed XML.

    A parse error in the synthetic closing tag ``tail`` may be due to the fragment boundary, so it returns False.
    Any other parse error raises :class:`CorruptFileError`.
    """

    def check_root(name: str, _: dict) -> None:
        parser.StartElementHandler = None
        if name != "osm":
            raise CorruptFileError(f"the root is {name}, not osm")

    parser = expat.ParserCreate("utf-8")
    is_parsing_tail = False
    parser.StartElementHandler = check_root
    try:
        parser.Parse(head)
        for offset in range(start, stop, _FRAME_BYTES):
            parser.Parse(file.read_at(min(_FRAME_BYTES, stop - offset), offset))
        is_parsing_tail = bool(tail)
        parser.Parse(tail, True)
    except expat.ExpatError as error:
        if is_parsing_tail:
            return False
        raise CorruptFileError(
            f"not well-formed: {expat.ErrorString(error.code)}"
        ) from error
    return True


def _find_next_opening_tag(file: pa.NativeFile, offset: int) -> int:
    for start in range(offset, file.size(), _FRAME_BYTES):
        match = _OPENING_TAG.search(
            file.read_at(_FRAME_BYTES + _MAX_OPENING_TAG_BYTES, start)
        )
        if match:
            return start + match.start()
    return file.size()
