"""Latent semantic passage embeddings from a distributed randomized SVD (Halko, Martinsson and Tropp, 2011).

Texts are split into passages of 16 words. The TF-IDF matrix has one row per passage and one column per term. Term
frequencies are binary, so repeated words cannot outweigh a quote in the same passage. Words are hashed into a fixed
number of buckets, so one space supports any number of query texts. The vocabulary is limited to the buckets used by
the queries, since other buckets cannot increase a passage's similarity to a query. The matrix includes both corpus
and query passages, so the leading singular vectors represent both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastevote.functions.arrays import group_indices_by_value, split_rows
from tastevote.llm.text import chunk_slices, iter_chunks, whole_text
from tastevote.llm.totals import sum_over_partitions
from tastevote.llm.words import TokenizedTexts, index_within_groups, split_normalized
from tastevote.operators.frames import aggregate
from tastevote.settings import SEED
from tastevote.workspace import materialize_wide, scratch_scope

PASSAGE_WORDS = 16

_N_BUCKETS = 1 << 15
_OVERSAMPLING = 16
_TERM_DTYPE = np.dtype("<u2")
_BLOCK_TERMS = 1 << 19
_CACHE_BLOCK_VALUES = 1 << 15


@dataclass(frozen=True)
class LatentSpaceSettings:
    """Settings for a latent space with `rank` dimensions.

    IDF weights are computed over the whole corpus, and every passage is projected. The SVD is fitted on the queries
    and on all corpus passages, whose total weight is `corpus_weight` times that of the queries.
    """

    rank: int = 128
    power_iterations: int = 1
    corpus_weight: float = 0.5
    seed: int = SEED


@dataclass(frozen=True)
class Passages:
    """One row of term ids per passage (`terms`), with its text index (`texts`) and word offset (`first_words`).

    Term id 0 pads short rows and replaces duplicate terms. Out-of-vocabulary words have negative ids.
    """

    terms: np.ndarray
    texts: np.ndarray
    first_words: np.ndarray

    @classmethod
    def cut(
        cls, tokens: TokenizedTexts, term_ids: np.ndarray, stride: int = PASSAGE_WORDS
    ) -> Passages:
        """Split texts into passages that start every `stride` words and cover all words. A short text is one passage."""
        n_passages = np.maximum(-((PASSAGE_WORDS - tokens.counts) // stride), 0) + 1
        padded_lengths = stride * (n_passages - 1) + PASSAGE_WORDS
        offsets = np.cumsum(padded_lengths) - padded_lengths
        padded = np.zeros(padded_lengths.sum(), np.int32)
        padded[
            np.arange(len(term_ids))
            + np.repeat(offsets - tokens.bounds[:-1], tokens.counts)
        ] = term_ids
        text_indices = np.repeat(np.arange(len(padded_lengths)), n_passages)
        first_words = stride * index_within_groups(n_passages)
        passage_terms = np.sort(
            sliding_window_view(padded, PASSAGE_WORDS)[
                offsets[text_indices] + first_words
            ]
        )
        passage_terms[:, 1:] *= passage_terms[:, 1:] != passage_terms[:, :-1]
        return cls(passage_terms, text_indices, first_words)


@dataclass(frozen=True)
class LatentSpace:
    """A fitted latent space. Term `t` has hash bucket `vocabulary[t - 1]`, IDF `weights[t]` and SVD row `directions[t]`."""

    vocabulary: np.ndarray
    weights: np.ndarray
    directions: np.ndarray

    @cached_property
    def term_vectors(self) -> np.ndarray:
        """Term vectors with norm equal to their IDF. The SVD alone would shrink the rare, most informative terms."""
        return self.weights[:, None] * _normalize_rows(self.directions)

    @cached_property
    def _typical_square(self) -> float:
        """The mean squared IDF over all term occurrences."""
        frequencies = np.exp(-self.weights[1:])
        return float(
            frequencies @ self.weights[1:] ** 2 / max(frequencies.sum(), 1e-12)
        )

    def embed(self, term_ids: np.ndarray) -> np.ndarray:
        """Embed passages from their `term_ids`. Dot products with query embeddings are cosine similarities.

        An out-of-vocabulary word is treated as an average term orthogonal to the space, which reduces the embedding's
        norm. Otherwise a single known word would make an unrelated passage match every query containing that word.
        """
        embeddings = np.empty((len(term_ids), self.directions.shape[1]), np.float32)
        for rows in split_rows(
            np.arange(len(term_ids)), embeddings.shape[1], _CACHE_BLOCK_VALUES
        ):
            sums = _sum_term_rows(self.term_vectors, np.maximum(term_ids[rows], 0))
            embeddings[rows] = _normalize_rows(
                sums,
                self._typical_square
                * (term_ids[rows] < 0).sum(axis=1, dtype=np.float32),
            )
        return embeddings


def words_to_term_ids(tokens: TokenizedTexts, vocabulary: np.ndarray) -> np.ndarray:
    """Map each word to its term id."""
    return hashes_to_term_ids(tokens.hashes(), vocabulary)


def hashes_to_term_ids(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Map each word hash to its term id."""
    bucket_to_term = -1 - np.arange(_N_BUCKETS, dtype=np.int32)
    bucket_to_term[vocabulary] = np.arange(len(vocabulary)) + 1
    return bucket_to_term[(hashes & (_N_BUCKETS - 1)).view(np.int64)]


def fit_latent_space(
    docs: DataFrame,
    queries: DataFrame,
    settings: LatentSpaceSettings = LatentSpaceSettings(),
) -> LatentSpace:
    """Fit a latent space for comparing passages of `docs` and `queries`. Both need a `text` column.

    The corpus is tokenized once. Each SVD iteration then reads the materialized term ids of all its passages.
    """
    n_query_passages, *query_frequencies = _count_passage_frequencies(
        _encode_passages(queries, np.arange(_N_BUCKETS)), _N_BUCKETS
    )
    vocabulary = np.flatnonzero(query_frequencies)
    with scratch_scope(docs.sparkSession):
        corpus_df, query_df = (
            materialize_wide(_encode_passages(df, vocabulary)) for df in (docs, queries)
        )
        n_passages, *frequencies = _count_passage_frequencies(
            corpus_df, len(vocabulary)
        )
        idf = np.array(
            [0, *np.log((n_passages + 2) / (np.array(frequencies) + 1))], np.float32
        )

        row_weight = settings.corpus_weight * n_query_passages / max(n_passages, 1)
        passages = corpus_df.withColumn("weight", F.lit(row_weight)).union(
            query_df.withColumn("weight", F.lit(1.0))
        )
        shape = len(idf), settings.rank + _OVERSAMPLING
        sketch = np.random.default_rng(settings.seed).standard_normal(shape, np.float32)
        for _ in range(settings.power_iterations + 2):
            basis = _orthonormal_basis(sketch)
            sketch = _apply_gram_matrix(passages, idf, basis)
    _, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    directions = basis @ eigenvectors[:, ::-1][:, : settings.rank]
    return LatentSpace(vocabulary, idf, directions.astype(np.float32))


def _encode_passages(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Pack passages into a binary `terms` column, many per row, as uint16 ids. Out-of-vocabulary words become 0."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            tokens = split_normalized(chunk["text"])
            term_ids = Passages.cut(tokens, words_to_term_ids(tokens, vocabulary)).terms
            yield pa.record_batch(
                {"terms": [np.maximum(term_ids, 0).astype(_TERM_DTYPE).tobytes()]}
            )

    return docs.select(whole_text()).mapInArrow(encode_partition, "terms BINARY")


def _decode_terms(row: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(row.as_buffer(), _TERM_DTYPE).reshape(-1, PASSAGE_WORDS)


def _count_passage_frequencies(passages: DataFrame, n_terms: int) -> list[int]:
    """Return the total passage count, followed by the number of passages containing each term."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_terms + 1, np.int64)
        for batch in batches:
            for term_ids in map(_decode_terms, batch["terms"]):
                counts += np.bincount(term_ids[term_ids > 0], minlength=len(counts))
                counts[0] += len(term_ids)
        yield pa.record_batch({"term": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = passages.mapInArrow(count_partition, "term BIGINT, n BIGINT")
    totals = aggregate(partial_counts, ["term"], n="sum(n)").toArrow()
    counts = np.zeros(n_terms + 1, np.int64)
    counts[totals["term"].to_numpy()] = totals["n"].to_numpy()
    return counts.tolist()


def _apply_gram_matrix(
    passages: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ basis` for the TF-IDF matrix A by summing per-partition products."""

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        product = np.zeros(basis.shape)
        weighted_basis = idf[:, None] * basis
        for term_ids, row_weights in _iter_passage_blocks(batches):
            # Rows of A are L2-normalized and appear twice in the product, so divide by the squared norm.
            scales = row_weights / np.maximum((idf**2)[term_ids].sum(axis=1), 1e-24)
            projections = np.empty((len(term_ids), basis.shape[1]), np.float32)
            for block in split_rows(
                np.arange(len(term_ids)), basis.shape[1], _CACHE_BLOCK_VALUES
            ):
                projections[block] = scales[block, None] * _sum_term_rows(
                    weighted_basis, term_ids[block]
                )
            for term_id, flat_indices in group_indices_by_value(
                term_ids.ravel(), term_ids.ravel() > 0
            ):
                product[term_id] += projections.take(
                    flat_indices // PASSAGE_WORDS, axis=0
                ).sum(axis=0)
        return idf[:, None] * product

    return sum_over_partitions(passages, multiply_partition, basis.shape)


def _iter_passage_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the term ids and row weights of encoded passages in blocks of bounded size."""
    for batch in batches:
        for rows in chunk_slices(batch["terms"], _BLOCK_TERMS * _TERM_DTYPE.itemsize):
            decoded = list(map(_decode_terms, batch["terms"][rows]))
            term_ids = np.concatenate(decoded)
            row_weights = (
                batch["weight"][rows]
                .to_numpy()
                .astype(np.float32)
                .repeat(list(map(len, decoded)))
            )
            for block in split_rows(
                np.arange(len(term_ids)), PASSAGE_WORDS, 2 * _BLOCK_TERMS
            ):
                yield term_ids[block], row_weights[block]


def _sum_term_rows(matrix: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
    """For each passage, sum the rows of `matrix` indexed by its `term_ids`."""
    first_column, *other_columns = term_ids.T.astype(np.intp, order="C")
    sums = matrix.take(first_column, axis=0)
    for column in other_columns:
        sums += matrix.take(column, axis=0)
    return sums


def _orthonormal_basis(matrix: np.ndarray) -> np.ndarray:
    """Orthonormalize the columns of a tall matrix, zeroing linearly dependent ones. Avoids the large copies of QR."""
    blocks = (
        matrix[start : start + 256].astype(float)
        for start in range(0, len(matrix), 256)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(sum(block.T @ block for block in blocks))
    singular_values = np.sqrt(
        np.where(eigenvalues > 1e-10 * eigenvalues[-1], eigenvalues, np.inf)
    )
    return matrix @ (eigenvectors / singular_values).astype(matrix.dtype)


def _normalize_rows(
    matrix: np.ndarray, extra_squared_norm: np.ndarray | float = 0.0
) -> np.ndarray:
    return (
        matrix
        / np.maximum(
            np.sqrt(np.einsum("ij,ij->i", matrix, matrix) + extra_squared_norm), 1e-12
        )[:, None]
    )
