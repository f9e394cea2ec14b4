"""Compress embeddings to one byte per subvector using product quantization in integer arithmetic.

Components are scaled to integers, each vector is split into equal-length contiguous subvectors, and each subvector is
replaced by the index of the nearest centroid in its subspace's codebook. Integer sums are order-independent, so the
codebooks are deterministic across partitionings and task retries.

Vectors that are null or contain a null or non-finite component are excluded. Vectors are zero-padded to the maximum
length, rounded up to a multiple of the number of subvectors, so an empty vector becomes all zeros. Scaled components
are clipped to [-2^62, 2^62].
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastevote.llm.embeddings import as_matrix, is_finite
from tastevote.llm.orchard import Codebook
from tastevote.operators.frames import aggregate

_MAX_COMPONENT = 2.0**62
_MAX_ERROR = 2**63 - 1
_VALUES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class QuantizerSettings:
    """Settings to train `n_parts` codebooks of `n_entries` centroids for `n_iterations`, on floor(`scale` * x)."""

    n_parts: int = 8
    n_entries: int = 16
    n_iterations: int = 6
    scale: int = 4096

    def __post_init__(self) -> None:
        if min(self.n_parts, self.n_entries, self.scale) < 1 or self.n_entries > 256:
            raise ValueError(
                "The scale and the number of parts must be positive, and a codebook has 1 to 256 entries."
            )


@dataclass(frozen=True)
class Quantizer:
    """A product quantizer. `entries` holds integer centroids, indexed by (subspace, centroid, component)."""

    entries: np.ndarray
    scale: int

    @property
    def sha256(self) -> str:
        """Fingerprint of the codebooks: the SHA-256 digest of their components as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    @cached_property
    def _codebooks(self) -> list[Codebook]:
        return [Codebook(centroids) for centroids in self.entries]

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Scale vectors to integers and split them into subvectors, indexed by (subspace, row, component)."""
        n_parts, _, subvector_dim = self.entries.shape
        limit = _MAX_COMPONENT / self.scale
        scaled = np.floor(
            as_matrix(vectors, n_parts * subvector_dim).clip(-limit, limit) * self.scale
        ).astype(np.int64)
        return scaled.reshape(len(scaled), n_parts, subvector_dim).swapaxes(0, 1)

    def assign(
        self, vectors: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of subvectors, nearest centroid indices and squared distances, indexed by (subspace, row)."""
        batch_size = max(_VALUES_PER_BATCH // self.entries[:, 0].size, 1)
        for start in range(0, len(vectors), batch_size):
            subvectors = self.cut(vectors[start : start + batch_size])
            codes, distances, _ = zip(
                *map(Codebook.nearest, self._codebooks, subvectors)
            )
            yield subvectors, np.stack(codes), np.stack(distances)


def train_quantizer(
    vectors: DataFrame, settings: QuantizerSettings = QuantizerSettings()
) -> Quantizer:
    """Train codebooks on `embedding` with k-means, initialized from the vectors with the lowest `vec_id`.

    Each iteration moves every centroid to the floored mean of its assigned subvectors; empty clusters keep their
    centroid. An iteration is a single scan in which each task emits only partial sums the size of the codebooks.
    Rows are not deduplicated. Null ids sort last, and ties on id are broken by the vector. With fewer than
    `n_entries` vectors (possibly none), each codebook has one centroid per vector. Other columns are ignored.
    """
    valid_df = vectors.filter(is_finite()).select(
        "vec_id", F.col("embedding").cast("array<double>")
    )
    max_dim = valid_df.selectExpr("greatest(max(size(embedding)), 1)").first()[0]
    empty_quantizer = Quantizer(
        np.zeros((settings.n_parts, 0, -(-max_dim // settings.n_parts)), np.int64),
        settings.scale,
    )
    seed_vectors = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(settings.n_entries)
        .toArrow()
    )
    quantizer = replace(
        empty_quantizer, entries=empty_quantizer.cut(seed_vectors["embedding"])
    )
    for _ in range(settings.n_iterations if len(seed_vectors) else 0):
        quantizer = _update_centroids(quantizer, valid_df.select("embedding"))
    return quantizer


def compress_vectors(vectors: DataFrame, quantizer: Quantizer) -> DataFrame:
    """Keep rows with a valid `embedding`, adding its `code` (one byte per subvector) and squared quantization `error`.

    Each subvector maps to its nearest centroid, with ties going to the lower index. Rows are encoded independently,
    so duplicates and nulls in other columns have no effect. `error` is null if it overflows 64 bits. Existing `code`
    and `error` columns are replaced, and empty input gives empty output. Vectors must not have more dimensions than
    the quantizer was trained for.
    """

    @F.arrow_udf("code BINARY, error BIGINT")
    def encode(embeddings: pa.Array) -> pa.Array:
        codes, errors = [], []
        for _, centroid_ids, distances in quantizer.assign(embeddings):
            codes += map(bytes, centroid_ids.T.tolist())
            errors += [
                error if error <= _MAX_ERROR else None
                for error in map(sum, distances.T.tolist())
            ]
        columns = {
            "code": pa.array(codes, pa.binary()),
            "error": pa.array(errors, pa.int64()),
        }
        return pa.record_batch(columns).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its output.
    encoded_col = encode.asNondeterministic()(F.col("embedding").cast("array<double>"))
    encoded_df = vectors.filter(is_finite()).withColumn("code", encoded_col)
    return encoded_df.withColumns(
        {"code": F.col("code.code"), "error": F.col("code.error")}
    )


def decompress_vectors(codes: DataFrame, quantizer: Quantizer) -> DataFrame:
    """Add or replace `embedding` with the vector reconstructed from `code`, or null if the code is null."""
    codebooks = F.lit((quantizer.entries / quantizer.scale).tolist()).cast(
        "array<array<array<double>>>"
    )

    def lookup_centroid(codebook, subspace):
        return codebook[
            F.conv(F.hex(F.substring("code", subspace + 1, 1)), 16, 10).cast("int")
        ]

    return codes.withColumn(
        "embedding", F.flatten(F.transform(codebooks, lookup_centroid))
    )


def _update_centroids(quantizer: Quantizer, vectors: DataFrame) -> Quantizer:
    shape = n_parts, n_entries, subvector_dim = quantizer.entries.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_parts, n_entries), np.int64)
        sums = np.zeros(shape, object)
        for batch in batches:
            for subvectors, codes, _ in quantizer.assign(batch["embedding"]):
                indices = np.arange(n_parts)[:, None], codes
                np.add.at(counts, indices, 1)
                # Sum the high and low 32 bits separately to avoid int64 overflow.
                for halves, multiplier in (
                    (subvectors >> 32, 1 << 32),
                    (subvectors & 0xFFFFFFFF, 1),
                ):
                    np.add.at(partial := np.zeros(shape, np.int64), indices, halves)
                    sums += partial.astype(object) * multiplier
        totals = pa.array(sums.ravel().tolist(), pa.decimal128(38))
        yield pa.record_batch(
            {
                "component": np.arange(sums.size),
                "n": counts.ravel().repeat(subvector_dim),
                "total": totals,
            }
        )

    partials = vectors.mapInArrow(
        compute_partial_sums, "component BIGINT, n BIGINT, total DECIMAL(38, 0)"
    ).filter("n > 0")
    centroids = quantizer.entries.copy()
    for component, n, total in aggregate(
        partials, ["component"], n="sum(n)", total="sum(total)"
    ).collect():
        centroids.flat[component] = int(total) // n
    return replace(quantizer, entries=centroids)
