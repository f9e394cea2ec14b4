"""Write binary files from tasks to shared storage and read them back by offset.

Each task attempt writes uniquely named files and returns index rows that reference them. Spark commits the rows of
only one attempt, and readers open only indexed files, so an executor failure cannot leave a partially written file
in the result.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastevote.filesystem import FileSystem

_BUFFER_BYTES = 1 << 20
_ROWS_PER_BATCH = 64
_ROW_OVERHEAD_BYTES = 256


@dataclass(frozen=True)
class SharedDirectory:
    """A directory on any file system accessible to both Spark and PyArrow."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> SharedDirectory:
        """Resolve `path` as Spark would, rewriting the s3a and s3n schemes because PyArrow supports only s3."""
        return cls(re.sub(r"^s3[an]:", "s3:", FileSystem(spark, path).uri(path)))

    def create(self, suffix: str, prefix: str = "") -> tuple[str, pa.NativeFile]:
        """Create a file and return its name and output stream. Names sort by `prefix`, then by partition id."""
        fs, directory = pyarrow.fs.FileSystem.from_uri(self.uri)
        fs.create_dir(directory)
        filename = (
            f"{prefix}{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}{suffix}"
        )
        return filename, fs.open_output_stream(
            f"{directory}/{filename}", compression=None, buffer_size=_BUFFER_BYTES
        )

    def open(self, filename: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        fs, directory = pyarrow.fs.FileSystem.from_uri(self.uri)
        return fs.open_input_file(f"{directory}/{filename}")


def map_records(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `transform`, buffering about 1 MB of output at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for record in transform(iter_records(batches)):
            buffer.append(record)
            n_bytes += _ROW_OVERHEAD_BYTES + sum(
                len(value) for value in record.values() if type(value) is bytes
            )
            if n_bytes >= _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)
