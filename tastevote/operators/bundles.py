"""Serialize rows into compressed bundles once, before a shuffle replicates them.

Spark converts arrays element by element on every transfer to Python, but copies a binary value as a whole. Which rows
share a bundle depends on row order, which can change when a task is retried. A bundle must therefore be routed by a
`part` key that each of its rows would get on its own, never by a key derived from the bundle's contents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

from tastevote.operators.grid import ColumnBatch

BUNDLE_SCHEMA = "part INT, bundle BINARY"

_BUNDLE_BYTES = 1 << 20


def serialize_bundles(table: pa.Table, partition_id: int) -> Iterator[ColumnBatch]:
    """Serialize `table` into `BUNDLE_SCHEMA` rows, each holding about 1 MiB of uncompressed data on average."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in table.to_batches(
        max(len(table) * _BUNDLE_BYTES // max(table.nbytes, 1), 1)
    ):
        with pa.ipc.new_stream(
            sink := pa.BufferOutputStream(), batch.schema, options=options
        ) as writer:
            writer.write_batch(batch)
        yield {"part": [partition_id], "bundle": [sink.getvalue().to_pybytes()]}


def deserialize_bundles(bundles: pa.Table) -> Iterator[pa.RecordBatch]:
    """Deserialize the bundles in order and yield their record batches."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for bundle in bundles["bundle"]:
        yield from pa.ipc.open_stream(bundle.as_buffer(), options=options)
