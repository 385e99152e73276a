"""Write pages to WARC 1.1 archives with revisit records, and read them back by byte range.

Each record is a separate gzip member, so the capture index can address it directly.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.llm.batches import (
    Columns,
    rows_to_columns,
    map_partitions,
    iter_row_tuples,
)
from wayweave.llm.capture_index import (
    BLOCK_LINES,
    CAPTURES_SCHEMA,
    Capture,
    CaptureIndex,
    IndexReader,
    percent_encode_url,
    url_key,
)
from wayweave.llm.texts import BATCH_BYTES
from wayweave.operators.skew import salted_join
from wayweave.scratch import materialize, scratch_scope
from wayweave.session import spread
from wayweave.sources.files import new_file
from wayweave.sources.filesystem import HadoopFolder

# Values defined by the WARC specification.
_WARC_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"

_BLANK_LINE = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
# Records that start in the same 2**18-byte range of a file are read by the same task.
_ID_RANGE_BITS = 18

_RECORDS_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary"
)


class CorruptRecordError(ValueError):
    """Raised when a record does not match its declared length or digest."""


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    block_lines: int = BLOCK_LINES,
) -> CaptureIndex:
    """Write and index one record per ``page_id, url, html`` row. ``folder`` must not already contain an index.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the largest id becomes a response record and its duplicates become revisit
    records. Null ids rank lowest, and all rows tied for the largest id become responses. Ids and URLs
    round-trip unchanged, including nulls.

    Each task writes one file. The index only references files from successful tasks.
    """
    spark = pages.sparkSession
    if CaptureIndex.exists(spark, folder):
        raise FileExistsError(f"{folder} already holds archives")
    uri = HadoopFolder(spark, folder).create()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        filename, batch = f"{uuid.uuid4().hex}.warc.gz", next(batches, None)
        if batch:
            with new_file(f"{uri}/{filename}") as stream:
                stream.write(_build_warcinfo_record(filename, date))
                while batch:
                    records = (
                        _build_page_record(date, *page)
                        for page in iter_row_tuples([batch])
                    )
                    capture_rows = [
                        (*keys, filename, stream.tell(), stream.write(record))
                        for *keys, record in records
                    ]
                    yield rows_to_columns(capture_rows, *Capture._fields)
                    batch = next(batches, None)

    pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    # Deduplicate on SHA-256, because the WARC payload digest uses SHA-1, which has known collisions.
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.expr("max((page_id, url)) AS original"), F.count("*").alias("n_pages"))
    )
    with scratch_scope():
        joined = salted_join(
            pages,
            materialize(originals.filter("n_pages > 1")),
            "content",
            "page_id, url",
            "left",
        )
        original_sql = "IF(page_id <=> original.page_id, NULL, original) AS original"
        captures = map_partitions(
            joined.selectExpr("page_id", "url", "payload", original_sql),
            write_partition,
            CAPTURES_SCHEMA,
        )
        return CaptureIndex.write(materialize(captures), folder, block_lines)


def read_records(index: CaptureIndex, captures: DataFrame) -> DataFrame:
    """Read ``page_id, url, record_type, refers_to, payload`` for captures looked up in ``index``.

    Revisit records are resolved through the index: they get the payload of the original response, and its
    page id as ``refers_to``. Each payload is validated against the digest in its record.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        reader = IndexReader(index)

        @lru_cache(8)
        def resolve_revisit(page_json: str, record_id: str) -> tuple[int, bytes]:
            page_id, url = json.loads(page_json)
            return (
                page_id,
                _parse_record(
                    reader.read(*reader.capture(url, _strip_urn(record_id))[2:])
                )[1],
            )

        rows, n_bytes = [], 0
        for location in iter_row_tuples(batches):
            (headers, payload), refers_to = _parse_record(reader.read(*location)), None
            if headers["WARC-Type"] == "revisit":
                refers_to, payload = resolve_revisit(
                    headers["Refers-To-Page"], headers["WARC-Refers-To"]
                )
            if _compute_digest(payload) != headers["WARC-Payload-Digest"]:
                raise CorruptRecordError(
                    f"the payload of {headers['WARC-Record-ID']} does not have its digest"
                )
            rows.append(
                (*json.loads(headers["Page"]), headers["WARC-Type"], refers_to, payload)
            )
            if (n_bytes := n_bytes + len(payload) + location[-1]) >= BATCH_BYTES:
                yield rows_to_columns(rows, *column_names)
                rows, n_bytes = [], 0
        yield rows_to_columns(rows, *column_names)

    column_names = [field.split()[0] for field in _RECORDS_SCHEMA.split(",")]
    partitioned = spread(
        captures.withColumn("stretch", F.shiftright("offset", _ID_RANGE_BITS)),
        "file",
        "stretch",
    )
    sorted_captures = partitioned.sortWithinPartitions("file", "offset")
    return map_partitions(
        sorted_captures.select("file", "offset", "length"),
        read_partition,
        _RECORDS_SCHEMA,
    )


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> tuple[str, str, bytes]:
    """Return the URL key, record id and compressed record.

    ``Page`` and ``Refers-To-Page`` are JSON-encoded extension headers.
    """
    digest = _compute_digest(payload)
    page_json = json.dumps([page_id, url])
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(date, page_json, digest),
        "WARC-Date": date,
        "WARC-Target-URI": percent_encode_url(url or _PLACEHOLDER_URL),
        "WARC-Payload-Digest": digest,
        "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
        "Page": page_json,
    }
    if original:
        original_page_json = json.dumps([original["page_id"], original["url"]])
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(date, original_page_json, digest),
            "WARC-Refers-To-Target-URI": percent_encode_url(
                original["url"] or _PLACEHOLDER_URL
            ),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page": original_page_json,
        }
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return (
        url_key(url),
        _strip_urn(headers["WARC-Record-ID"]),
        _serialize_record(
            headers, http_headers if original else http_headers + payload
        ),
    )


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(date, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: wayweave\r\nformat: WARC File Format 1.1\r\n"
    )


def _serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    return gzip.compress(
        _format_headers(_WARC_VERSION, {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE,
        6,
        mtime=0,
    )


def _format_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in headers.items())]
        ).encode()
        + _BLANK_LINE
    )


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's WARC headers and the payload that follows the HTTP headers in its content block."""
    raw_headers, _, block = record.removesuffix(_BLANK_LINE).partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    if len(block) != int(headers["Content-Length"]):
        raise CorruptRecordError(
            f"{headers['WARC-Record-ID']} does not have its length"
        )
    return headers, block.partition(_BLANK_LINE)[2]


def _compute_digest(payload: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"


def _make_record_id(*parts: str) -> str:
    """Derive a deterministic id from the content, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(parts)).urn}>"


def _strip_urn(record_id: str) -> str:
    return record_id.removeprefix("<urn:uuid:").removesuffix(">")
