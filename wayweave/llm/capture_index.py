"""A two-level index of web archive captures, modeled on ZipNum CDX files.

Each capture is one line containing its reversed-host URL, record id and record location.
Spark sorts the lines into *shards* of separately compressed *blocks*. A sparse *directory* stores the
first and last line of each block, so a lookup costs a binary search plus one range read per candidate
block. The directory is stored per shard, and each task loads only the parts it needs.
"""

from __future__ import annotations

import gzip
import re
import string
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wayweave.llm.batches import (
    Columns,
    rows_to_columns,
    map_batches,
    map_partitions,
    iter_row_tuples,
)
from wayweave.session import spread
from wayweave.sources.files import new_file, open_file
from wayweave.sources.filesystem import HadoopFolder

BLOCK_LINES = 512

_MANIFEST_FILE = "shards.idx"
_URL_PATTERN = re.compile(
    r"[^:/?#]+://(?:[^/?#]*@)?([^/?#]*?)(?::(?:80|443)|(:[0-9]+))?(?=[/?#]|$)([^#]*)"
)
# Upper bound for prefix scans: sorts after every character in an index line.
_MAX_KEY_CHAR = "\x7f"


class Capture(NamedTuple):
    url_key: str
    record_id: str
    file: str
    offset: int
    length: int


CAPTURES_SCHEMA = (
    "url_key string, record_id string, file string, offset bigint, length bigint"
)


class _Extent(NamedTuple):
    """A byte range of a file containing the lines from ``first`` to ``last``, or their directory."""

    first: str
    last: str
    file: str
    offset: int
    length: int


def percent_encode_url(url: str) -> str:
    """Percent-encode whitespace, control characters and non-ASCII characters in a URL."""
    return quote(url, safe=string.punctuation)


def url_key(url: str | None) -> str:
    """Return a SURT-style key so that pages from the same site sort together.

    ``https://www.Example.org/a?b#c`` becomes ``org,example,www)/a?b``. Unparseable URLs get an empty host.
    """
    url = percent_encode_url(url or "")
    if not (match := _URL_PATTERN.match(url)):
        return f"){url}"
    host, port, path_and_query = match.groups("")
    return f"{','.join(reversed(host.lower().split('.')))}{port})/{path_and_query.removeprefix('/')}"


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored in ``folder``. ``shards`` has one entry per writer task."""

    folder: str
    shards: Sequence[_Extent]

    @classmethod
    def write(
        cls, captures_df: DataFrame, folder: str, block_lines: int = BLOCK_LINES
    ) -> CaptureIndex:
        """Build an index from :data:`CAPTURES_SCHEMA` rows. The shard manifest is written last and commits the index."""
        target = HadoopFolder(captures_df.sparkSession, folder)
        uri = target.create()

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            lines = (line for batch in batches for line in batch["line"].to_pylist())
            if block := [*islice(lines, block_lines)]:
                filename = f"{uuid.uuid4().hex}.cdx.gz"
                directory = []
                with new_file(f"{uri}/{filename}") as stream:
                    while block:
                        directory.append(
                            _Extent(
                                block[0],
                                block[-1],
                                filename,
                                *_append_gzip_member(stream, block),
                            )
                        )
                        block = [*islice(lines, block_lines)]
                    shard = (
                        directory[0].first,
                        directory[-1].last,
                        filename,
                        *_append_gzip_member(stream, map(_format_extent, directory)),
                    )
                yield {"shard": [_format_extent(shard)]}

        # The record id follows the URL key, so even a single URL's captures can be spread across shards.
        lines_df = captures_df.selectExpr(
            f"concat_ws(' ', {', '.join(Capture._fields)}) AS line"
        )
        shards_df = map_partitions(lines_df.sort("line"), write_shard, "shard string")
        target.publish_text(
            _MANIFEST_FILE, "\n".join(sorted(row.shard for row in shards_df.collect()))
        )
        return cls.open(captures_df.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> CaptureIndex:
        source = HadoopFolder(spark, folder)
        return cls(
            source.uri, _parse_extents(source.read_text(_MANIFEST_FILE).splitlines())
        )

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        return HadoopFolder(spark, folder).holds(_MANIFEST_FILE)

    def captures_of(self, urls_df: DataFrame) -> DataFrame:
        """Look up captures by the key of each ``url``, returning each capture once."""

        def build_prefixes(batch: pa.RecordBatch) -> Iterator[Columns]:
            yield {"prefix": [f"{url_key(url)} " for url in batch["url"].to_pylist()]}

        return self.captures_under(
            map_batches(urls_df.select("url"), build_prefixes, "prefix string")
        ).drop("prefix")

    def captures_under(self, prefixes_df: DataFrame) -> DataFrame:
        """Return each distinct key ``prefix`` (e.g. ``org,example,``) with all of its matching captures.

        Blocks are located and read in separate stages, so a prefix spanning many blocks is read in parallel.
        """

        def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            reader = IndexReader(self)
            for batch in batches:
                matches = (
                    (prefix, *block)
                    for (prefix,) in iter_row_tuples([batch])
                    for block in reader.blocks_under(prefix)
                )
                yield rows_to_columns(matches, "prefix", "file", "offset", "length")

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            reader = IndexReader(self)
            matches = (
                (row[0], *capture)
                for row in iter_row_tuples(batches)
                for capture in reader.captures_in(row[1:], row[0])
            )
            while chunk := [*islice(matches, 1 << 14)]:
                yield rows_to_columns(chunk, "prefix", *Capture._fields)

        sorted_prefixes_df = (
            prefixes_df.select("prefix").dropna().distinct().sort("prefix")
        )
        blocks_df = map_partitions(
            sorted_prefixes_df,
            find_blocks,
            "prefix string, file string, offset bigint, length bigint",
        )
        blocks_df = spread(blocks_df, "file", "offset").sortWithinPartitions(
            "file", "offset"
        )
        return map_partitions(
            blocks_df, read_blocks, f"prefix string, {CAPTURES_SCHEMA}"
        )


class IndexReader:
    """A per-task index reader with LRU caches for open files, blocks and directories."""

    def __init__(self, index: CaptureIndex):
        self._shards = index.shards
        self._file = lru_cache(16)(
            lambda filename: open_file(f"{index.folder}/{filename}")
        )
        self._lines = lru_cache(256)(
            lambda *location: self.read(*location).decode().split("\n")[:-1]
        )
        self._directory = lru_cache(64)(
            lambda *location: _parse_extents(self.read(*location).decode().splitlines())
        )

    def read(self, file: str, offset: int, length: int) -> bytes:
        """Read and decompress one gzip member."""
        return gzip.decompress(self._file(file).read_at(length, offset))

    def blocks_under(self, prefix: str) -> Iterator[tuple[str, int, int]]:
        for shard in _find_overlapping_extents(self._shards, prefix):
            yield from (
                block[2:]
                for block in _find_overlapping_extents(
                    self._directory(*shard[2:]), prefix
                )
            )

    def captures_in(
        self, block: tuple[str, int, int], prefix: str
    ) -> Iterator[Capture]:
        lines = self._lines(*block)
        for line in lines[
            bisect_left(lines, prefix) : bisect_left(lines, prefix + _MAX_KEY_CHAR)
        ]:
            *string_fields, offset, length = line.split(" ")
            yield Capture(*string_fields, int(offset), int(length))

    def capture(self, url: str | None, record_id: str) -> Capture:
        prefix = f"{url_key(url)} {record_id} "
        for block in self.blocks_under(prefix):
            for capture in self.captures_in(block, prefix):
                return capture
        raise LookupError(f"the index has no record {record_id} of {url}")


def _find_overlapping_extents(
    extents: Sequence[_Extent], prefix: str
) -> Sequence[_Extent]:
    start = bisect_left(extents, prefix, key=attrgetter("last"))
    return extents[
        start : bisect_left(
            extents, prefix + _MAX_KEY_CHAR, start, key=attrgetter("first")
        )
    ]


def _append_gzip_member(stream: pa.NativeFile, lines: Iterator[str]) -> tuple[int, int]:
    """Write lines as one gzip member and return its offset and length."""
    return stream.tell(), stream.write(
        gzip.compress("".join(f"{line}\n" for line in lines).encode(), 6, mtime=0)
    )


def _format_extent(extent: tuple) -> str:
    return "\t".join(map(str, extent))


def _parse_extents(lines: Sequence[str]) -> list[_Extent]:
    rows = (line.split("\t") for line in lines)
    return [
        _Extent(*string_fields, int(offset), int(length))
        for *string_fields, offset, length in rows
    ]
