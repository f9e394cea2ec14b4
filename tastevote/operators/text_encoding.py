"""Encode movie descriptions as content embeddings."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastevote.functions.arrays import flatten
from tastevote.functions.attributes import genre_names, words
from tastevote.functions.vectors import elementwise_sql, norm
from tastevote.operators.frames import aggregate, join_skewed_lookup
from tastevote.settings import SEED
from tastevote.workspace import materialize

_WINDOWS_PER_BATCH = 32
_RANDOM_SHARE = 0.02


def build_movie_descriptions(movies: DataFrame, content: DataFrame) -> DataFrame:
    """Concatenate each movie's genres and full synopsis into `text`, dropping movies that have neither."""
    genres = movies.select(
        "movie_id", F.array_join(genre_names(), ", ").alias("genres")
    )
    text_sql = "concat_ws('. ', nullif(replace(genres, '_', ' '), ''), nullif(trim(synopsis), '')) AS text"
    return (
        genres.join(content, "movie_id", "full")
        .selectExpr("movie_id", text_sql)
        .filter("text != ''")
    )


def encode_pretrained(
    texts: DataFrame, encoder_dir: str, window: int = 256
) -> DataFrame:
    """Compute each text's `embedding` by mean-pooling the token vectors from a pretrained transformer.

    `encoder_dir` contains `model.onnx` and `tokenizer.json`, as exported for sentence encoders. Each task loads
    them once. Long texts are encoded in consecutive chunks of `window` tokens, so nothing is truncated.
    """
    texts.sparkSession.sparkContext.addFile(encoder_dir, recursive=True)
    encoder_dir_name = PurePosixPath(encoder_dir).name

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _OnnxEncoder(SparkFiles.get(encoder_dir_name), window)
        for batch in batches:
            embeddings = pa.array(
                encoder.embed(batch["text"].to_pylist()), pa.list_(pa.float32())
            )
            yield batch.select(["movie_id"]).append_column("embedding", embeddings)

    repartitioned = texts.repartition(
        texts.sparkSession.sparkContext.defaultParallelism, "movie_id"
    )
    return repartitioned.mapInArrow(
        encode, "movie_id BIGINT, embedding ARRAY<FLOAT>"
    ).filter("embedding IS NOT NULL")


def encode_lsa(
    texts: DataFrame, n_dims: int, seed: int = SEED, n_iterations: int = 2
) -> DataFrame:
    """Compute a unit-length `embedding` for each text with at least one word, by latent semantic analysis of `texts`.

    Starts from a seeded random projection of the TF-IDF matrix. Power iterations, alternating between word and
    text vectors, then approximate its leading singular vectors. A small fraction of the initial projection is added
    back, so even a word unique to one text affects that embedding. The vocabulary stays in a DataFrame, so its size
    is not limited.
    """
    tokens = texts.select("movie_id", F.explode(words("text")).alias("word"))
    term_counts = materialize(aggregate(tokens, ["movie_id", "word"], n="count(*)"))
    n_texts, n_words = term_counts.selectExpr(
        "count(DISTINCT movie_id)", "count(DISTINCT word)"
    ).first()
    idf = aggregate(term_counts, ["word"], rarity=f"ln({n_texts + 1} / count(*))")
    raw_tfidf = join_skewed_lookup(
        term_counts, idf, "word", "movie_id", n_words
    ).selectExpr("*", "(1 + ln(n)) * rarity AS raw")
    l2_normalize_sql = (
        "raw / sqrt(sum(raw * raw) OVER (PARTITION BY movie_id)) AS weight"
    )
    tfidf = materialize(raw_tfidf.selectExpr("movie_id", "word", l2_normalize_sql))
    weighted_sum_sql = elementwise_sql("sum(weight * vector[{i}])", n_dims)

    random_projection_sql = elementwise_sql(
        f"sum(weight * xxhash64(word, {{i}}, {seed:d}) / pow(2, 63)) * sqrt(3 / {n_dims})",
        n_dims,
    )
    initial_vectors = text_vectors = materialize(
        aggregate(tfidf, ["movie_id"], vector=random_projection_sql)
    )
    for _ in range(n_iterations if n_words else 0):
        word_vectors = materialize(
            aggregate(
                tfidf.join(text_vectors, "movie_id"), ["word"], vector=weighted_sum_sql
            )
        )
        tfidf_with_vectors = join_skewed_lookup(
            tfidf,
            _orthonormalize(word_vectors, n_dims),
            "word",
            "movie_id",
            n_words * n_dims,
        )
        text_vectors = aggregate(
            tfidf_with_vectors, ["movie_id"], vector=weighted_sum_sql
        )
    return (
        text_vectors.join(
            initial_vectors.withColumnRenamed("vector", "start"), "movie_id"
        )
        .withColumn(
            "vector",
            F.expr(f"zip_with(vector, start, (a, b) -> a + {_RANDOM_SHARE}D * b)"),
        )
        .withColumn("length", norm("vector"))
        .selectExpr(
            "movie_id",
            f"{elementwise_sql('float(vector[{i}] / length)', n_dims)} AS embedding",
        )
    )


def _orthonormalize(matrix: DataFrame, n_dims: int) -> DataFrame:
    """Orthonormalize the columns of a tall matrix using its small Gram matrix. Dependent directions become zero."""
    elements = matrix.selectExpr("vector", "posexplode(vector) AS (place, value)")
    gram = aggregate(
        elements, ["place"], sums=elementwise_sql("sum(value * vector[{i}])", n_dims)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        [gram_row for _, gram_row in sorted(gram.collect())]
    )
    is_nonzero = eigenvalues > 1e-9 * eigenvalues[-1]
    whitening = (
        eigenvectors[:, is_nonzero]
        / np.sqrt(eigenvalues[is_nonzero])
        @ eigenvectors[:, is_nonzero].T
    )

    def whiten(vectors: pa.Array) -> pa.Array:
        return pa.array(list(flatten(vectors).reshape(-1, n_dims) @ whitening))

    return matrix.withColumn("vector", F.arrow_udf(whiten, "ARRAY<DOUBLE>")("vector"))


class _OnnxEncoder:
    """An ONNX encoder and its tokenizer. Both libraries are optional dependencies, so they are imported lazily."""

    def __init__(self, encoder_dir: str, window: int) -> None:
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(
            f"{encoder_dir}/model.onnx", options
        )
        self._tokenizer = Tokenizer.from_file(f"{encoder_dir}/tokenizer.json")
        self._tokenizer.no_padding()
        self._tokenizer.enable_truncation(window)

    def embed(self, texts: Sequence[str]) -> list[np.ndarray | None]:
        encodings = enumerate(self._tokenizer.encode_batch(texts))
        chunks = [
            (row, chunk)
            for row, encoding in encodings
            for chunk in (encoding, *encoding.overflowing)
            if len(chunk)
        ]
        sums, counts = [0] * len(texts), [0] * len(texts)
        # Batch chunks of similar length together to minimize padding.
        for batch in batched(
            sorted(chunks, key=lambda entry: len(entry[1])), _WINDOWS_PER_BATCH
        ):
            for (row, chunk), token_vectors in zip(
                batch, self._run([chunk for _, chunk in batch])
            ):
                sums[row] += token_vectors[: len(chunk)].sum(axis=0)
                counts[row] += len(chunk)
        return [total / count if count else None for total, count in zip(sums, counts)]

    def _run(self, chunks: Sequence) -> np.ndarray:
        field_by_input = {
            "input_ids": "ids",
            "attention_mask": "attention_mask",
            "token_type_ids": "type_ids",
        }
        max_length = max(map(len, chunks))

        def pad_field(field: str) -> np.ndarray:
            return np.array(
                [
                    getattr(chunk, field) + [0] * (max_length - len(chunk))
                    for chunk in chunks
                ],
                np.int64,
            )

        inputs = {
            model_input.name: pad_field(field_by_input[model_input.name])
            for model_input in self._session.get_inputs()
        }
        return self._session.run(None, inputs)[0]
