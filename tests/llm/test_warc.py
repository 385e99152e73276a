import base64
import gzip
import hashlib
import io
from collections import Counter
from datetime import UTC, datetime
from email.parser import BytesHeaderParser

import pytest

from tests.helpers import assert_rows_equal, rows_of
from tests.llm.corpus import generate_text, table
from wayweave.llm import warc
from wayweave.llm.capture_index import CaptureIndex, IndexReader, url_key
from wayweave.llm.warc import read_records, write_archives
from wayweave.session import HOT_KEY_ROWS

PAGES_SCHEMA = "page_id bigint, url string, html string"
LARGE, SMALL = "é" * 500, "é" * 499 + "x"
# The edge-case URLs and payloads are crafted to mimic WARC record syntax.
ROWS = [
    *(
        (i, f"https://{['a', 'www.a', 'b'][i % 3]}.example/{i}", generate_text(i, i))
        for i in range(120)
    ),
    *((i, "https://hot.example/", LARGE) for i in range(200, 260)),
    *[(260, "http://x/\r\nWARC-Type: revisit é\t", LARGE)] * 2,
    *(
        (None, None, LARGE),
        (None, "", None),
        (7, "no url", ""),
        (300, "a://b", SMALL),
        (301, "a://b", SMALL),
    ),
    *(
        (302, "https://b.example/", "\r\n\r\nWARC/1.1\r\n\r\n"),
        (303, "https://b.example", "x" * 5_000_000),
    ),
]


@pytest.fixture(scope="module")
def archive(cluster, tmp_path_factory):
    spark = cluster({HOT_KEY_ROWS: 10})
    output_dir = tmp_path_factory.mktemp("crawl") / "with space 100%"
    write_archives(
        table(spark, ROWS, PAGES_SCHEMA),
        str(output_dir),
        captured_at=datetime(2026, 1, 2, tzinfo=UTC),
        block_lines=8,
    )
    return spark, output_dir, CaptureIndex.open(spark, str(output_dir))


def test_pages_round_trip_with_full_payload(archive):
    spark, _, index = archive
    record_types = [
        ("revisit", 260) if html == LARGE and page_id != 260 else ("response", None)
        for page_id, _, html in ROWS
    ]
    expected = [
        (page_id, url, *record_type, (html or "").encode())
        for (page_id, url, html), record_type in zip(ROWS, record_types)
    ]
    assert_rows_equal(
        rows_of(
            read_records(index, index.captures_of(table(spark, ROWS, PAGES_SCHEMA)))
        ),
        expected,
    )


def test_files_parse_sequentially_per_warc_spec(archive):
    records = []
    for path in archive[1].glob("*.warc.gz"):
        stream = io.BytesIO(gzip.decompress(path.read_bytes()))
        while version := stream.readline():
            headers = BytesHeaderParser().parsebytes(
                b"".join(iter(stream.readline, b"\r\n"))
            )
            records.append(
                (
                    headers,
                    stream.read(int(headers["Content-Length"])).partition(b"\r\n\r\n")[
                        2
                    ],
                )
            )
            assert (
                version + stream.read(4) == b"WARC/1.1\r\n\r\n\r\n"
                and headers["WARC-Date"] == "2026-01-02T00:00:00Z"
            )
    assert Counter(headers["WARC-Type"] for headers, _ in records) == {
        "warcinfo": 3,
        "response": 128,
        "revisit": 61,
    }
    payload_by_id = {headers["WARC-Record-ID"]: payload for headers, payload in records}
    for headers, payload in records:
        if headers["WARC-Type"] != "warcinfo":
            digest = hashlib.sha1(
                payload_by_id.get(headers["WARC-Refers-To"], payload)
            ).digest()
            assert (
                headers["WARC-Payload-Digest"]
                == f"sha1:{base64.b32encode(digest).decode()}"
            )
            assert headers["WARC-Type"] == "response" or not payload


def test_prefix_lookup_finds_site_and_subdomains(archive):
    spark, _, index = archive
    prefixes = [
        "example,a)",
        "example,a,",
        "example,a,",
        "example,hot)/",
        "",
        "example,c",
        "zzz",
        None,
    ]
    captures = rows_of(
        index.captures_under(
            spark.createDataFrame([(prefix,) for prefix in prefixes], "prefix string")
        )
    )
    expected_counts = {
        "example,a)": 40,
        "example,a,": 40,
        "example,hot)/": 60,
        "": len(ROWS),
    }
    assert Counter(capture.prefix for capture in captures) == expected_counts


def test_point_lookup_reads_one_block_and_hot_url_spans_multiple_blocks(archive):
    reader = IndexReader(archive[2])
    assert all(
        len([*reader.blocks_under(f"{url_key(url)} ")]) == 1 for _, url, _ in ROWS[:120]
    )
    assert (
        8
        <= len([*reader.blocks_under("example,hot)")])
        <= 10
        < len([*reader.blocks_under("")])
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        (
            "https://me@WWW.Example.org:443/A b?q=é#top",
            "org,example,www)/A%20b?q=%C3%A9",
        ),
        ("http://example.org:8080?q", "org,example:8080)/?q"),
        ("mailto:x", ")mailto:x"),
        (None, ")"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


def test_archives_are_never_overwritten(archive):
    with pytest.raises(FileExistsError):
        write_archives(table(archive[0], [], PAGES_SCHEMA), str(archive[1]))


def test_rejects_truncated_record():
    record = gzip.decompress(
        warc._build_page_record("2026-01-02T00:00:00Z", 1, "a://b", b"payload", None)[
            -1
        ]
    )
    with pytest.raises(warc.CorruptRecordError):
        warc._parse_record(record[:-6])


def test_empty_input_produces_empty_index(spark, tmp_path):
    index = write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert (
        read_records(
            index, index.captures_of(table(spark, ROWS[:3], PAGES_SCHEMA))
        ).collect()
        == []
    )
