"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal (McMahan et al., 2013).

Each word contributes four features: its unigram, the bigram ending at it, and the word *shape* bigram and trigram
ending at it. A shape encodes case, digits, symbols, and whether the word repeats one of the previous two, which lets
the model detect junk made of unseen words. Feature values are counts normalized by the text's word count.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastevote.functions.arrays import flatten
from tastevote.llm.text import iter_chunks, whole_text, with_text_metrics
from tastevote.llm.totals import sum_over_partitions
from tastevote.llm.words import TokenizedTexts, combine_hashes, split_words_and_symbols
from tastevote.operators.frames import aggregate, broadcast_if_small
from tastevote.operators.ordering import get_top_n_per_group
from tastevote.settings import SEED
from tastevote.workspace import cached, materialize, scratch_scope

MIN_SCORE = 0.3

_EXAMPLE_SCHEMA = (
    "doc_id BIGINT, label DOUBLE, n_words BIGINT, slots ARRAY<INT>, counts ARRAY<INT>"
)
_CHARACTER_GROUPS = (string.ascii_uppercase, string.digits, string.punctuation)
_CHARACTER_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHARACTER_GROUPS, 1) if chr(byte) in chars), 0
        )
        for byte in range(256)
    ],
    np.uint64,
)


@dataclass(frozen=True)
class FtrlSettings:
    """Hyperparameters for a model with 2^`hash_bits` weights, trained on a seeded sample of up to `max_examples` documents.

    `alpha` and `beta` control the per-coordinate learning rates, and `l1` and `l2` the regularization. The sample is
    partitioned into shards of about `examples_per_shard` rows, and features are extracted once. In each of the
    `epochs`, the shards are reordered internally and trained in parallel, and their updates are averaged.
    """

    hash_bits: int = 18
    max_examples: int = 20_000
    examples_per_shard: int = 2_500
    epochs: int = 4
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.001
    seed: int = SEED


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings()
) -> np.ndarray:
    """Train a model to predict `labels.quality` from text, joining on `doc_id`. Return the weights, intercept last.

    Null labels and null ids are ignored. Multiple labels for a document are averaged, and texts that share an id are
    deduplicated by keeping the lowest hash. With no training examples, all weights are 0. The result does not depend
    on the input partitioning.
    """
    state = np.zeros((2, (1 << settings.hash_bits) + 1), np.float32)
    with scratch_scope(docs.sparkSession):
        examples = materialize(_sample_examples(docs, labels, settings))
        n_shards = math.ceil(examples.count() / settings.examples_per_shard)
        if not n_shards:
            return _weights(*state, settings)
        sharded = examples.repartitionById(
            n_shards, F.pmod(_shuffle_key(0, settings), n_shards).cast("int")
        )
        with cached(
            sharded.mapInArrow(
                partial(_count_features, hash_bits=settings.hash_bits), _EXAMPLE_SCHEMA
            )
        ) as shards:
            for epoch in range(settings.epochs):
                ordered = shards.sortWithinPartitions(_shuffle_key(epoch, settings))
                train_shard = partial(_run_ftrl_epoch, start=state, settings=settings)
                state += (
                    sum_over_partitions(ordered, train_shard, state.shape) / n_shards
                )
    return _weights(*state, settings)


def score_quality(
    docs: DataFrame, weights: np.ndarray, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add `score`, the probability that the text is good quality, and `predicted`: 1 if `score >= min_score`, else 0.

    Rows are scored independently on their full text, so nulls in other columns and duplicate rows have no effect, and
    empty input gives empty output. Null and empty texts are scored by the intercept alone. Long texts are not
    truncated; features are averaged over all words. Existing `score` and `predicted` columns are overwritten.
    """
    hash_bits = len(weights).bit_length() - 1

    def compute_scores(texts: pa.Array) -> dict:
        words = split_words_and_symbols(texts)
        dot_products = words.sum_by_text(
            weights[hash_features(words, hash_bits)].sum(axis=0)
        )
        return {
            "score": _sigmoid(dot_products / np.maximum(words.counts, 1) + weights[-1])
        }

    scored = with_text_metrics(docs, compute_scores, "score DOUBLE")
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def hash_features(words: TokenizedTexts, hash_bits: int) -> np.ndarray:
    """Return the hashed feature indices as a matrix with one column per word."""
    text_starts = words.bounds[:-1][words.counts > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[text_starts] = 0
        return shifted

    word = words.hashes()
    prev_word = lag(word)
    is_repeat = (word == prev_word) | (word == lag(prev_word))
    shape = (
        1 + is_repeat.astype(np.uint64) + 2 * _CHARACTER_CLASS[words.data[words.starts]]
    )
    shape += 8 * _CHARACTER_CLASS[words.data[words.ends - 1]]
    shape_bigram = combine_hashes(lag(shape), shape)
    features = np.stack(
        [
            word,
            combine_hashes(prev_word, word),
            shape_bigram,
            combine_hashes(~lag(shape_bigram), shape),
        ]
    )
    return (features >> (64 - hash_bits)).view(np.int64)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, settings: FtrlSettings
) -> DataFrame:
    mean_labels = aggregate(
        labels.filter("quality IS NOT NULL"), ["doc_id"], label="avg(double(quality))"
    )
    matched = mean_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    sampled = matched.orderBy(
        F.xxhash64(F.lit(settings.seed), "doc_id"), "doc_id"
    ).limit(settings.max_examples)
    examples = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled, settings.max_examples), "doc_id"
    )
    deduplicated = get_top_n_per_group(examples, ["doc_id"], ["xxhash64(text)"], 1)
    return deduplicated.select(F.col("doc_id").cast("long"), "label", whole_text())


def _shuffle_key(epoch: int, settings: FtrlSettings) -> Column:
    return F.xxhash64(F.lit(settings.seed), F.lit(epoch), "doc_id")


def _count_features(
    batches: Iterator[pa.RecordBatch], hash_bits: int
) -> Iterator[pa.RecordBatch]:
    """Convert each text to a sparse vector of distinct feature indices (`slots`) and their counts."""
    for chunk in iter_chunks(batches):
        words = split_words_and_symbols(chunk["text"])
        features = hash_features(words, hash_bits).astype(np.int32)
        vectors = [
            np.unique(features[:, start:stop], return_counts=True)
            for start, stop in pairwise(words.bounds)
        ]
        indices, counts = (
            pa.array([values.astype(np.int32) for values in column])
            for column in zip(*vectors)
        )
        sparse_columns = {
            "n_words": words.counts.astype(np.int64),
            "slots": indices,
            "counts": counts,
        }
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "label": chunk["label"], **sparse_columns}
        )


def _run_ftrl_epoch(
    batches: Iterator[pa.RecordBatch], start: np.ndarray, settings: FtrlSettings
) -> np.ndarray:
    """Run one epoch of per-example updates and return the change in the FTRL accumulators `z` and `n`."""
    z, n = state = start.astype(float)
    intercept_index = len(z) - 1
    for batch in batches:
        all_indices = flatten(batch["slots"])
        all_counts = flatten(batch["counts"])
        bounds = pairwise(
            accumulate(batch["slots"].value_lengths().to_pylist(), initial=0)
        )
        for label, n_words, (begin, end) in zip(
            batch["label"].to_pylist(), batch["n_words"].to_pylist(), bounds
        ):
            indices = np.append(all_indices[begin:end], intercept_index)
            values = np.append(all_counts[begin:end] / max(n_words, 1), 1.0)
            prev_z, prev_n = z[indices], n[indices]
            weights = _weights(prev_z, prev_n, settings)
            gradient = (_sigmoid(weights @ values) - label) * values
            n[indices] = new_n = prev_n + gradient**2
            z[indices] = (
                prev_z
                + gradient
                - (np.sqrt(new_n) - np.sqrt(prev_n)) / settings.alpha * weights
            )
    return state - start


def _weights(z: np.ndarray, n: np.ndarray, settings: FtrlSettings) -> np.ndarray:
    """Compute the weights from the FTRL accumulators. A weight is exactly 0 wherever `abs(z) <= l1`."""
    return (z.clip(-settings.l1, settings.l1) - z) / (
        (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
