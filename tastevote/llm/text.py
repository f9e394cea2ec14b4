"""Column expressions for text, and helpers that apply vectorized functions to text through Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CHUNK_BYTES = 1 << 17


def word_count(text: str = "text") -> Column:
    """Count the words in a text column. Null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def whole_text(text: str = "text") -> Column:
    """Sanitize a text column for Python workers by replacing null with an empty string and repairing invalid UTF-8."""
    return F.coalesce(F.make_valid_utf8(text), F.lit("")).alias(text)


def text_hash() -> Column:
    """Hash the `text` column to distinguish rows that share a `doc_id`."""
    return F.xxhash64("text").alias("text_hash")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def with_text_metrics(
    docs: DataFrame, compute_metrics: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Add the columns in `schema` using `compute_metrics`, which maps a chunk of texts to a dict of column arrays."""

    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(compute_metrics(texts[chunk_slice]))
            for chunk_slice in chunk_slices(texts)
        ]
        return pa.concat_batches(results).to_struct_array()

    metrics_udf = F.arrow_udf(compute_batch_metrics, schema)
    names = metrics_udf.returnType.names
    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for every filter on its output.
    with_metrics = docs.withColumn(
        names[0], metrics_udf.asNondeterministic()(whole_text())
    )
    return with_metrics.withColumns({name: F.col(names[0])[name] for name in names})


def iter_chunks(
    batches: Iterable[pa.RecordBatch], n_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about `n_bytes` of data in the `text` column."""
    for batch in batches:
        for chunk_slice in chunk_slices(batch["text"], n_bytes):
            yield batch[chunk_slice]


def chunk_slices(texts: pa.Array, n_bytes: int = _CHUNK_BYTES) -> list[slice]:
    """Return slices that split a batch at row boundaries into chunks whose working arrays fit in the CPU cache."""
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy() + 8) // n_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]
