"""Store token ids as length-delimited binary records, with a separate offset index for shuffled reads.

Record layout (little-endian):

    uint64 length | uint32 masked CRC of the length | payload | uint32 masked CRC of the payload

The payload is `bool has_id | int64 doc_id | uint8 bytes per id | ids`. The checksum is zlib's CRC-32, masked by a
rotation and an offset so that it stays effective on data with embedded checksums. The published `index` lists the
files under `records/`; reading them in filename order yields the sequences in order.
"""

from __future__ import annotations

import itertools
import struct
import zlib
from collections.abc import Iterator, Sequence
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastevote.llm.binary_files import SharedDirectory, map_records
from tastevote.llm.text import iter_chunks, text_hash, whole_text
from tastevote.llm.tokenization import TokenEncoder
from tastevote.operators.frames import aggregate, get_shuffle_partitions
from tastevote.sources.store import Snapshot, publish
from tastevote.workspace import resolve_output_folder

_LENGTH_FORMAT = "<Q"
_CHECKSUM_FORMAT = "<I"
_SEQUENCE_HEADER_FORMAT = "<?qB"
_MASK_DELTA = 0xA282EAD8
_CHUNK_BYTES = 1 << 20
_INDEX_SCHEMA = (
    "doc_id BIGINT, file STRING, offset BIGINT, length BIGINT, n_tokens BIGINT"
)
_SEQUENCE_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, ids BINARY"


def write_token_records(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    location: str | None = None,
    order_by: Sequence[Column | str] | None = ("doc_id",),
) -> Snapshot:
    """Tokenize each full text, append `eos_token_id`, and write one record per row in ascending `order_by` order.

    If `order_by` is None, there is no shuffle, and rows read from a single directory keep their part file order.
    `tokenizer_file` only needs to exist on the driver.

    A null or empty text produces only the EOS token. Null keys sort first, and null ids are preserved. Ties are broken
    by text hash, and duplicate rows are all written. Other columns are ignored, and empty input produces an empty
    index.
    """
    spark = docs.sparkSession
    location = resolve_output_folder(spark, location)
    records_dir = SharedDirectory.at(spark, f"{location}/records")
    # Python workers reuse broadcast values across tasks, so storing the encoder here preserves it and its word cache.
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch.filter(pc.equal(batch["run"], run))
            for batch in batches
            for run in batch["run"].unique()
        )
        for run, run_batches in itertools.groupby(
            sub_batches, lambda sub_batch: sub_batch["run"][0].as_py()
        ):
            yield from write_file(run, iter_chunks(run_batches, _CHUNK_BYTES))

    def write_file(
        run: str, chunks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TokenEncoder(
                broadcast.value["definition"], eos_token_id
            )
        encoder = broadcast.value["encoder"]
        bytes_written = 0
        bytes_per_id = encoder.dtype.itemsize
        file_name, stream = records_dir.create(".records", prefix=run)
        with stream:
            for chunk in chunks:
                sequences = encoder.encode(chunk["text"])
                doc_sequences = zip(chunk["doc_id"].to_pylist(), sequences)
                records = [
                    frame_record(_serialize_sequence(doc_id, ids, bytes_per_id))
                    for doc_id, ids in doc_sequences
                ]
                lengths = np.array(list(map(len, records)))
                index_entries = {
                    "doc_id": chunk["doc_id"],
                    "file": [file_name] * len(chunk),
                    "offset": bytes_written + lengths.cumsum() - lengths,
                    "length": lengths,
                    "n_tokens": [len(ids) // bytes_per_id for ids in sequences],
                }
                bytes_written += stream.write(b"".join(records))
                yield pa.record_batch(index_entries)

    index = _to_sorted_runs(docs, order_by).mapInArrow(write_files, _INDEX_SCHEMA)
    return publish(spark, location, {"index": index}, {"end_id": eos_token_id})


def read_token_records(records: Snapshot) -> DataFrame:
    """Read all record files sequentially, verifying every checksum.

    Each row has the sequence's global token offset in `start` and its `ids` packed as little-endian uint32.
    """
    records_dir = SharedDirectory.at(records.spark, f"{records.location}/records")

    def read_files(files: Iterator[dict]) -> Iterator[dict]:
        for row in files:
            with records_dir.open(row["file"]) as file:
                stream, start = (
                    pa.input_stream(file, compression=None, buffer_size=_CHUNK_BYTES),
                    row["start"],
                )
                while (payload := read_record(stream)) is not None:
                    sequence = _parse_sequence(payload)
                    yield sequence | {"start": start}
                    start += sequence["n_tokens"]
            if start != row["start"] + row["n_tokens"]:
                raise ValueError(
                    f"{row['file']} does not hold the records that the index lists."
                )

    index = records.table("index")
    files = aggregate(index, ["file"], n_tokens="sum(n_tokens)")
    file_offsets = files.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY file) - n_tokens AS start"
    )
    return map_records(
        file_offsets.repartition(get_shuffle_partitions(index)),
        read_files,
        f"{_SEQUENCE_SCHEMA}, start BIGINT",
    )


def read_shuffled(records: Snapshot, seed: int) -> DataFrame:
    """Read the sequences in a pseudorandom order determined by the files and `seed`. Only the index is shuffled."""
    records_dir = SharedDirectory.at(records.spark, f"{records.location}/records")

    def read_sequences(index_entries: Iterator[dict]) -> Iterator[dict]:
        for file_name, file_entries in itertools.groupby(
            index_entries, itemgetter("file")
        ):
            with records_dir.open(file_name) as file:
                for entry in file_entries:
                    yield _parse_sequence(
                        read_record(
                            pa.BufferReader(
                                file.read_at(entry["length"], entry["offset"])
                            )
                        )
                    )

    shuffled_index = records.table("index").orderBy(
        F.xxhash64(F.lit(seed), "doc_id", "offset"), "file", "offset"
    )
    return map_records(shuffled_index, read_sequences, _SEQUENCE_SCHEMA)


def frame_record(payload: bytes) -> bytes:
    """Frame a payload with its length prefix and checksums."""
    length = struct.pack(_LENGTH_FORMAT, len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def read_record(stream: pa.NativeFile) -> bytes | None:
    """Return the next payload, or None at end of stream. Raise an error if the record is corrupt or truncated."""

    def verify_checksum(data: bytes, field_name: str) -> bytes:
        if _masked_checksum(data) != stream.read(struct.calcsize(_CHECKSUM_FORMAT)):
            raise ValueError(f"The {field_name} of a record is damaged.")
        return data

    if not (length := stream.read(struct.calcsize(_LENGTH_FORMAT))):
        return None
    return verify_checksum(
        stream.read(*struct.unpack(_LENGTH_FORMAT, verify_checksum(length, "length"))),
        "payload",
    )


def _to_sorted_runs(
    docs: DataFrame, order_by: Sequence[Column | str] | None
) -> DataFrame:
    """Return rows that are sorted within each `run` and partition. Run names define the order across runs."""
    doc_id = F.col("doc_id").cast("long")
    if order_by is None:
        return docs.select(doc_id, whole_text(), _file_order_key().alias("run"))
    keyed = docs.select(F.struct(*order_by).alias("key"), doc_id, text_hash(), "text")
    sort_keys = [F.col("key")[name] for name in keyed.schema["key"].dataType.names]
    return keyed.orderBy(*sort_keys, "text_hash").select(
        "doc_id", whole_text(), F.lit("").alias("run")
    )


def _file_order_key() -> Column:
    """Build a string key that sorts a directory's file splits in the order they were written.

    Spark numbers part files by task and by a per-task counter, but pads neither enough to sort lexicographically.
    """
    file_name = F.substring_index(F.input_file_name(), "/", -1)
    task, counter = (
        F.lpad(F.regexp_extract(file_name, pattern, 1), 10, "0")
        for pattern in (r"^part-(\d+)", r"[-.]c(\d+)\.")
    )
    return F.format_string(
        "%s-%s-%s-%016d-",
        task,
        counter,
        file_name,
        F.greatest(F.input_file_block_start(), F.lit(0)),
    )


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    return struct.pack(
        _CHECKSUM_FORMAT, ((checksum >> 15 | checksum << 17) + _MASK_DELTA) & 0xFFFFFFFF
    )


def _serialize_sequence(doc_id: int | None, ids: bytes, bytes_per_id: int) -> bytes:
    return (
        struct.pack(
            _SEQUENCE_HEADER_FORMAT, doc_id is not None, doc_id or 0, bytes_per_id
        )
        + ids
    )


def _parse_sequence(payload: bytes) -> dict:
    has_id, doc_id, bytes_per_id = struct.unpack_from(_SEQUENCE_HEADER_FORMAT, payload)
    ids = np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(_SEQUENCE_HEADER_FORMAT)
    )
    return {
        "doc_id": doc_id if has_id else None,
        "n_tokens": len(ids),
        "ids": ids.astype("<u4").tobytes(),
    }
