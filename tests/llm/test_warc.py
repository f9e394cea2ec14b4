"""Test that bundles are valid Zstandard and WARC, round-trip, and support random access. Pages are synthetic."""

import hashlib
import struct
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PySparkException

from tastevote.llm.queries import archive_pages
from tastevote.llm.seekable import SeekableReader
from tastevote.llm.warc import BundleLayout, fetch_records, read_archive, write_archive
from tests.helpers import frame, collect_tuples
from tests.llm.corpus import TextGenerator, edge_case_texts, with_conflicting_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def pages(spark, bodies):
    return frame(
        spark,
        [(i, f"https://example.com/{i}", body) for i, body in enumerate(bodies)],
        PAGES_SCHEMA,
    )


def test_duplicate_payloads_become_revisit_records(spark, tmp_path, no_broadcasts):
    bodies = [*edge_case_texts(), "é" * 50, "x" * 99, "WARC/1.1\r\n\r\n" * 20] * 3
    pages(spark, bodies).orderBy("url").write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, body in enumerate(bodies):
        payload = (body or "").encode()
        first_id = bodies.index(body)
        type_and_ref = (
            ("revisit", first_id)
            if first_id < page_id and len(payload) >= 100
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    assert (
        collect_tuples(archive_pages(spark, str(tmp_path)).drop("record_id"))
        == expected
    )


def test_bundle_is_valid_zstandard_with_seek_table(spark, tmp_path):
    write_archive(
        pages(spark, ["<p>hi</p>"]),
        str(tmp_path),
        captured_at=datetime(2020, 1, 2, tzinfo=UTC),
    )
    (data,) = (path.read_bytes() for path in (tmp_path / "bundles").iterdir())
    record = (
        zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    )
    header, block = record.split(b"\r\n\r\n", 1)
    assert (
        header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        and b"WARC-Date: 2020-01-02T00:00:00Z" in header
    )
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4)) and block.endswith(
        b"<p>hi</p>\r\n\r\n"
    )
    assert struct.unpack("<5IBI", data[-25:]) == (
        0x184D2A5E,
        17,
        len(data) - 25,
        len(record),
        1,
        0,
        0x8F92EAB1,
    )
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(data[:-1]))


def test_fetch_reads_only_required_frames(spark, tmp_path):
    bodies = [TextGenerator(seed).text(100) for seed in range(60)]
    archive = write_archive(
        pages(spark, bodies).coalesce(1), str(tmp_path), BundleLayout(3000, 8000)
    )
    index = archive.table("index")
    assert (
        index.select("bundle").distinct().count() > 1
        and not index.filter("offset > 0").isEmpty()
    )
    # An orphan file from a failed task is ignored because it is not in the index.
    (tmp_path / "bundles" / "00000000-lost.warc.zst").write_bytes(bytes(50))
    assert [
        bytes(row[1]).decode()
        for row in collect_tuples(read_archive(archive), "page_id", "payload")
    ] == bodies

    # Deliberately corrupt the first frame of every bundle.
    for path in (tmp_path / "bundles").iterdir():
        path.write_bytes(bytes(40) + path.read_bytes()[40:])
    requested_df = index.filter("frame > 0")
    fetched = collect_tuples(fetch_records(archive, requested_df), "page_id", "payload")
    assert (
        fetched
        == [
            (page_id, bodies[page_id].encode())
            for (page_id,) in collect_tuples(requested_df, "page_id")
        ]
        != []
    )
    with pytest.raises(PySparkException):
        read_archive(archive).collect()


def test_edge_case_rows(spark):
    body = "b" * 100
    rows = [
        (None, "u", body),
        (5, None, body),
        (5, None, body),
        (6, "a b\r\nWARC-Type: x", body),
        (7, "", None),
    ]
    records = read_archive(
        write_archive(with_conflicting_columns(frame(spark, rows, PAGES_SCHEMA)))
    )
    assert collect_tuples(records, "page_id", "url", "record_type", "refers_to") == [
        (None, "u", "response", None),
        *[(5, "about:blank", "response", None)] * 2,
        (6, "a%20b%0D%0AWARC-Type:%20x", "revisit", 5),
        (7, "", "response", None),
    ]


def test_empty_table(spark):
    assert read_archive(write_archive(pages(spark, []))).isEmpty()
