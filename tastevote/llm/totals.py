"""Sum fixed-size arrays computed per partition, such as model counts or parameter updates."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastevote.functions.arrays import flatten
from tastevote.functions.vectors import elementwise_sql
from tastevote.operators.frames import aggregate

_ROW_WIDTH = 32


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `partition_fn` to each partition and return the float32 sum. Spark aggregates the arrays in chunks."""
    size = math.prod(shape)
    n_chunks = math.ceil(size / _ROW_WIDTH)

    def compute_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.pad(
            partition_fn(batches).astype(np.float32).ravel(), (0, -size % _ROW_WIDTH)
        )
        chunks = pa.ListArray.from_arrays(np.arange(n_chunks + 1) * _ROW_WIDTH, values)
        yield pa.record_batch({"piece": np.arange(n_chunks), "terms": chunks})

    partials = df.mapInArrow(compute_chunks, "piece BIGINT, terms ARRAY<FLOAT>")
    sums = aggregate(
        partials, ["piece"], terms=elementwise_sql("float(sum(terms[{i}]))", _ROW_WIDTH)
    )
    total = _assemble_array(sums.toArrow(), n_chunks)
    # Otherwise Arrow's memory pool retains several times the result size for the rest of the application.
    pa.default_memory_pool().release_unused()
    return total[:size].reshape(shape)


def _assemble_array(chunks: pa.Table, n_chunks: int) -> np.ndarray:
    total = np.zeros((n_chunks, _ROW_WIDTH), np.float32)
    for batch in chunks.to_batches():
        total[batch["piece"].to_numpy()] = flatten(batch["terms"]).reshape(
            -1, _ROW_WIDTH
        )
    return total.ravel()
