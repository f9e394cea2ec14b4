"""Archive web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive consists of `bundles/*.warc.zst` and a published `index` table that maps each record id to its bundle,
frame and offset within the frame. Fetching a record therefore decompresses only one frame, while records in the
same frame are still compressed together.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastevote.llm.binary_files import SharedDirectory, map_records
from tastevote.llm.seekable import SeekableReader, SeekableWriter
from tastevote.operators.frames import (
    aggregate,
    broadcast_if_small,
    salted_left_join,
    get_shuffle_partitions,
)
from tastevote.sources.store import Snapshot, publish
from tastevote.workspace import materialize, resolve_output_folder, scratch_scope

MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_URI_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_INDEX_SCHEMA = "record_id STRING, page_id BIGINT, bundle STRING, frame INT, offset BIGINT, length BIGINT"
_RECORD_SCHEMA = (
    "record_id STRING, page_id BIGINT, url STRING, record_type STRING, refers_to BIGINT, refers_to_record STRING, "
    "payload_bytes BIGINT, payload_digest STRING, payload BINARY"
)


@dataclass(frozen=True)
class BundleLayout:
    """Rollover thresholds: `frame_bytes` of uncompressed records per frame, `bundle_bytes` compressed per bundle."""

    frame_bytes: int = 1 << 18
    bundle_bytes: int = 1 << 30
    level: int = 3


def write_archive(
    pages: DataFrame,
    location: str | None = None,
    layout: BundleLayout = BundleLayout(),
    captured_at: datetime | None = None,
) -> Snapshot:
    """Write one WARC record per (`page_id`, `url`, `html`) row, timestamped `captured_at` (default: now).

    Payloads of at least 100 bytes are deduplicated: the lowest id is written as a response, and the rest as revisit
    records that refer to it and store no payload. Records never span frames, so a large page produces a large frame.

    Null html becomes an empty payload and a null URL becomes `about:blank`. Spaces and control characters in URLs are
    percent-encoded. Rows with a null id, or tied for the lowest id, are responses. Duplicate rows are all written
    and share a record id. Other columns are ignored. Empty input produces an empty archive.
    """
    spark = pages.sparkSession
    location = resolve_output_folder(spark, location)
    bundle_dir = SharedDirectory.at(spark, f"{location}/bundles")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_bundles(captures: Iterator[dict]) -> Iterator[dict]:
        for first_capture in captures:
            bundle_name, stream = bundle_dir.create(".warc.zst")
            with stream:
                writer = SeekableWriter(stream, layout.frame_bytes, layout.level)
                for capture in itertools.chain([first_capture], captures):
                    record = _format_record(capture, date)
                    frame, offset = writer.add(record)
                    position = {
                        "bundle": bundle_name,
                        "frame": frame,
                        "offset": offset,
                        "length": len(record),
                    }
                    yield {
                        "record_id": capture["record_id"],
                        "page_id": capture["page_id"],
                        **position,
                    }
                    if writer.n_bytes >= layout.bundle_bytes:
                        break
                writer.finish()

    with scratch_scope(spark):
        index = map_records(
            _with_revisit_references(_build_captures(pages)),
            write_bundles,
            _INDEX_SCHEMA,
        )
        return publish(spark, location, {"index": index})


def read_archive(archive: Snapshot, payloads: bool = True) -> DataFrame:
    """Read all records in the archive and verify their payload digests. Revisit records have a null `payload`.

    If `payloads` is false, payloads are still verified but are returned as null.
    """
    bundle_dir = SharedDirectory.at(archive.spark, f"{archive.location}/bundles")

    def read_bundles(bundles: Iterator[dict]) -> Iterator[dict]:
        for row in bundles:
            with bundle_dir.open(row["bundle"]) as file:
                reader = SeekableReader(file)
                for frame in map(reader.frame, range(reader.n_frames)):
                    offset = 0
                    while offset < len(frame):
                        record, offset = _parse_record(frame, offset)
                        yield record if payloads else record | {"payload": None}

    index = archive.table("index")
    return map_records(
        index.select("bundle").distinct().repartition(get_shuffle_partitions(index)),
        read_bundles,
        _RECORD_SCHEMA,
    )


def fetch_records(archive: Snapshot, record_ids: DataFrame) -> DataFrame:
    """Fetch the records whose `record_id` is in `record_ids`, reading only their frames. Unknown ids are skipped."""
    bundle_dir = SharedDirectory.at(archive.spark, f"{archive.location}/bundles")

    def read_records(entries: Iterator[dict]) -> Iterator[dict]:
        for bundle_name, bundle_entries in itertools.groupby(
            entries, itemgetter("bundle")
        ):
            with bundle_dir.open(bundle_name) as file:
                reader = SeekableReader(file)
                for frame_number, frame_entries in itertools.groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.frame(frame_number)
                    yield from (
                        _parse_record(frame, entry["offset"])[0]
                        for entry in frame_entries
                    )

    index_entries = archive.table("index").join(
        record_ids.select("record_id").distinct(), "record_id", "left_semi"
    )
    sorted_entries = index_entries.repartition("bundle", "frame").sortWithinPartitions(
        "bundle", "frame", "offset"
    )
    return map_records(sorted_entries, read_records, _RECORD_SCHEMA)


def _build_captures(pages: DataFrame) -> DataFrame:
    """Normalize pages and add `digest` and `record_id`. Ids are name-based UUIDs (version 8), stable across reruns."""
    hash_expr = "sha2(concat_ws(' ', coalesce(string(page_id), ''), digest, url), 256)"
    uuid_expr = f"regexp_replace({hash_expr}, '^(.{{8}})(.{{4}})(.{{3}})(.{{3}})(.{{12}}).*', 'urn:uuid:$1-$2-8$3-8$4-$5')"
    return (
        pages.selectExpr(
            "bigint(page_id) AS page_id",
            "coalesce(make_valid_utf8(url), 'about:blank') AS url",
            "binary(coalesce(html, '')) AS payload",
        )
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn("record_id", F.expr(uuid_expr))
    )


def _with_revisit_references(captures: DataFrame) -> DataFrame:
    """Add `original`, the record that each revisit refers to. Payloads are never shuffled by digest."""
    eligible = captures.filter(
        f"page_id IS NOT NULL AND length(payload) >= {MIN_REVISIT_BYTES}"
    )
    metadata = materialize(eligible.drop("payload"))
    digest_groups = aggregate(
        metadata,
        ["digest"],
        original="min(struct(page_id, record_id, url))",
        n="count(*)",
    )
    with_originals = salted_left_join(
        metadata, materialize(digest_groups.filter("n > 1")), "digest", "page_id"
    )
    revisits = materialize(
        with_originals.filter("page_id > original.page_id")
        .select("record_id", "original")
        .distinct()
    )
    # Scale the count for the broadcast check: a row with a URL is about 20 times the size of a narrow row.
    return captures.join(
        broadcast_if_small(revisits, 20 * revisits.count()), "record_id", "left"
    )


def _format_record(capture: dict, date: str) -> bytes:
    original = capture["original"]
    payload = capture["payload"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{capture['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(capture["url"]),
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return _format_header("WARC/1.1", warc_headers) + block + _BLANK_LINE


def _parse_record(frame: bytes, offset: int) -> tuple[dict, int]:
    """Parse the record at `offset` and return it with the offset of the next record."""
    warc_headers, block_start = _parse_header(frame, offset)
    http_headers, payload_start = _parse_header(frame, block_start)
    block_end = block_start + int(warc_headers["Content-Length"])
    payload = (
        frame[payload_start:block_end]
        if warc_headers["WARC-Type"] == "response"
        else None
    )
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha256:")
    if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"The payload of {warc_headers['WARC-Record-ID']} does not match its digest."
        )
    record = {
        "record_id": warc_headers["WARC-Record-ID"].strip("<>"),
        "page_id": int(warc_headers["Page-ID"]) if "Page-ID" in warc_headers else None,
        "url": warc_headers["WARC-Target-URI"],
        "record_type": warc_headers["WARC-Type"],
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "payload": payload,
    }
    if payload is None:
        record["refers_to"] = int(warc_headers["Refers-To-Page-ID"])
        record["refers_to_record"] = warc_headers["WARC-Refers-To"].strip("<>")
    return record, block_end + len(_BLANK_LINE)


def _format_header(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_header(frame: bytes, offset: int) -> tuple[dict[str, str], int]:
    end = frame.index(_BLANK_LINE, offset)
    lines = frame[offset:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)


def _escape_url(url: str) -> str:
    return _UNSAFE_URI_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", url)
