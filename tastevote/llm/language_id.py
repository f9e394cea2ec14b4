"""Identify the languages of a document with a mixture model, following Lui, Lau and Baldwin (2014).

Each language is modeled as a distribution over hashed byte n-grams, which assigns a likelihood to every word.
Expectation-maximization (EM) estimates the mixture weights that best explain a document's words. Languages are then
selected in descending order of weight, provided that their log-likelihood gain exceeds a penalty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tastevote.llm.text import iter_chunks, whole_text, with_text_metrics
from tastevote.llm.words import TokenizedTexts, combine_hashes, split_normalized
from tastevote.operators.frames import aggregate

UNDETERMINED = "und"

_NGRAM_ORDERS = (2, 3, 4)
_MAX_MODEL_CELLS = 1 << 24
_CELLS_AT_A_TIME = 1 << 19
_SLICES_HELD = 64
# Interpolate each language with the mean of all languages and a uniform floor, so no n-gram has zero probability.
_OWN_SHARE = 0.95
_POOLED_SHARE = 0.04
_UNIFORM_SHARE = 0.01
_LANGUAGE_SHARE_TYPE = pa.struct({"lang": pa.string(), "share": pa.float64()})
_RESULT_SCHEMA = "lang_pred STRING, score DOUBLE, languages ARRAY<STRUCT<lang: STRING, share: DOUBLE>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities with one row per n-gram hash bucket and one column for each of the sorted `languages`."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


@dataclass(frozen=True)
class MixtureSettings:
    """EM settings. Each additional language must raise the log-likelihood by `penalty + penalty_per_word * n_words`."""

    iterations: int = 10
    penalty: float = 12.0
    penalty_per_word: float = 0.1


class WordEvidence:
    """The distinct `words` of each text in a batch and their `counts`, sorted by the text indices in `texts`.

    `score` returns the likelihoods of the given words, with one row per language. Words are processed in slices of
    `slice_size`. To bound memory usage, only the first slices are cached and the rest are rescored on every pass.
    """

    def __init__(
        self,
        score: Callable,
        words: np.ndarray,
        counts: np.ndarray,
        texts: np.ndarray,
        slice_size: int,
    ) -> None:
        self._score = score
        self._words = words
        self._uses = counts
        self._slice_words = slice_size
        self._texts = np.cumsum(np.diff(texts, prepend=-1) > 0) - 1
        self._held: dict[int, np.ndarray] = {}
        self.n_words = np.bincount(self._texts, counts)

    def of_texts(self, chosen: np.ndarray) -> WordEvidence:
        """Return the evidence for the texts selected by the boolean mask `chosen`."""
        word_mask = chosen[self._texts]
        return WordEvidence(
            self._score,
            self._words[word_mask],
            self._uses[word_mask],
            self._texts[word_mask],
            self._slice_words,
        )

    def add_up(
        self, weights: np.ndarray, term: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Sum `term` over all word occurrences in each text.

        `term` receives the words' per-language likelihoods and their mixture likelihoods under `weights`.
        """
        sums = np.zeros(weights.shape)
        for slice_index, start in enumerate(
            range(0, len(self._words), self._slice_words)
        ):
            word_slice = slice(start, start + self._slice_words)
            likelihoods = (
                self._held[slice_index]
                if slice_index in self._held
                else self._score(self._words[word_slice])
            )
            if slice_index < _SLICES_HELD:
                self._held[slice_index] = likelihoods
            first_text = self._texts[start]
            sizes = np.bincount(self._texts[word_slice] - first_text)
            text_slice = slice(first_text, first_text + len(sizes))
            mixture_likelihoods = (
                likelihoods
                * np.repeat(
                    weights[:, text_slice].astype(likelihoods.dtype), sizes, axis=1
                )
            ).sum(axis=0)
            contributions = (
                term(likelihoods, mixture_likelihoods) * self._uses[word_slice]
            )
            sums[:, text_slice] += np.add.reduceat(
                contributions, np.cumsum(sizes) - sizes, axis=-1
            )
        return sums


def train_language_model(docs: DataFrame, slot_bits: int = 16) -> LanguageModel:
    """Train a language model by counting the n-grams of each full `text` by `lang`.

    Rows with a null language are skipped, and duplicate rows are counted each time. The model is limited to 2^24
    values, or 256 languages by default; exceeding the limit raises `ValueError`.
    """
    labelled = docs.filter("lang IS NOT NULL").select("lang", whole_text())
    max_languages = _MAX_MODEL_CELLS >> slot_bits
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages; lower slot_bits."
        )
    n_buckets = 1 << slot_bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), n_buckets), np.int64)
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                for chunk in iter_chunks([batch.filter(pc.equal(batch["lang"], lang))]):
                    ngrams = split_normalized(
                        chunk["text"], digits=False
                    ).at_every_byte("<u4")
                    buckets = np.concatenate(_hash_ngrams(ngrams, slot_bits))
                    counts[languages.index(lang)] += np.bincount(
                        buckets, minlength=n_buckets
                    )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "n": counts.ravel()[nonzero_indices]}
        )

    totals = aggregate(
        labelled.mapInArrow(count_ngrams, "cell BIGINT, n BIGINT"), ["cell"], n="sum(n)"
    ).toArrow()
    counts = np.zeros((len(languages), n_buckets))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    counts[:, 0] = 0
    lang_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    pooled_probs = lang_probs.sum(axis=0) / max(len(languages), 1)
    log_probabilities = np.log(
        _OWN_SHARE * lang_probs
        + _POOLED_SHARE * pooled_probs
        + _UNIFORM_SHARE / n_buckets
    )
    log_probabilities[:, 0] = 0
    return LanguageModel(
        tuple(languages), np.ascontiguousarray(log_probabilities.T, np.float32)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, settings: MixtureSettings = MixtureSettings()
) -> DataFrame:
    """Add the selected `languages` with their shares of the words, and the dominant language as `lang_pred`.

    `score` is that language's weight in the mixture over all languages. Ties go to the first language in code point
    order. Texts that are null or contain no letters get "und", a score of 0 and no languages, as do all texts if the
    model has no languages. Each row is classified independently from its full text, so nulls in other columns and
    duplicate rows have no effect, and empty input produces empty output. Existing columns with the three output names
    are overwritten. Very long texts are scored from their distinct words and counts, with memory usage that does not
    grow with the number of languages.
    """
    labels = np.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> dict:
        words = split_normalized(texts, digits=False)
        weights = np.zeros((len(labels), len(texts)))
        scores = np.zeros(len(texts))
        if model.languages:
            # Letters that double as symbols, such as the micro sign (U+00B5), yield no words, so all languages tie.
            weights[0], scores[:] = 1, 1 / len(model.languages)
            if (has_words := words.counts > 0).any():
                evidence = _build_word_evidence(words, model)
                weights[:-1, has_words], scores[has_words] = select_languages(
                    evidence, len(model.languages), settings
                )
        is_identifiable = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            False
        ) & bool(model.languages)
        rows, lang_indices = np.nonzero((weights * is_identifiable).T)
        entries = pa.array(
            zip(labels[lang_indices].tolist(), weights[lang_indices, rows].tolist()),
            _LANGUAGE_SHARE_TYPE,
        )
        return {
            "lang_pred": labels[
                np.where(is_identifiable, weights.argmax(axis=0), -1)
            ].tolist(),
            "score": scores.clip(0, 1) * is_identifiable,
            "languages": pa.ListArray.from_arrays(
                np.searchsorted(rows, np.arange(len(texts) + 1)), entries
            ),
        }

    return with_text_metrics(docs, predict_batch, _RESULT_SCHEMA)


def select_languages(
    evidence: WordEvidence, n_languages: int, settings: MixtureSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights of each text's best language subset, and its top language's weight in the full mixture."""
    n_texts = len(evidence.n_words)
    full_weights, upper_bound = fit_mixtures(
        evidence, np.ones((n_languages, n_texts)), settings.iterations
    )
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    penalty = settings.penalty + settings.penalty_per_word * evidence.n_words
    weights, best_log_likelihood = fit_mixtures(evidence, ranks == 0, 0)
    for n_extra in range(1, n_languages):
        # The full mixture bounds the likelihood of any subset, so most texts are pruned without refitting.
        can_improve = upper_bound - n_extra * penalty > best_log_likelihood
        if not can_improve.any():
            break
        text_indices = np.flatnonzero(can_improve)
        initial_weights = (full_weights * (ranks <= n_extra))[:, text_indices]
        subset_weights, log_likelihood = fit_mixtures(
            evidence.of_texts(can_improve), initial_weights, settings.iterations
        )
        log_likelihood -= n_extra * penalty[text_indices]
        improved = log_likelihood > best_log_likelihood[text_indices]
        (
            weights[:, text_indices[improved]],
            best_log_likelihood[text_indices[improved]],
        ) = (subset_weights[:, improved], log_likelihood[improved])
    return weights, full_weights[weights.argmax(axis=0), np.arange(n_texts)]


def fit_mixtures(
    evidence: WordEvidence, start: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return each text's mixture weights and log-likelihood. Weights that are 0 in `start` remain 0."""
    weights = start / start.sum(axis=0)
    for _ in range(iterations):
        weights = weights * evidence.add_up(weights, np.divide) / evidence.n_words
        weights[weights < 1e-12] = 0
    return (
        weights,
        evidence.add_up(
            weights,
            lambda _, mixture_likelihoods: np.log(mixture_likelihoods, dtype=float),
        )[0],
    )


def _build_word_evidence(words: TokenizedTexts, model: LanguageModel) -> WordEvidence:
    text_indices = words.owners
    _, first_indices, counts = np.unique(
        combine_hashes(words.hashes(), text_indices.view(np.uint64)),
        return_index=True,
        return_counts=True,
    )
    order = np.argsort(first_indices)
    slice_size = max(_CELLS_AT_A_TIME // len(model.languages), 1)
    score = partial(_compute_word_likelihoods, words, model.log_probabilities)
    return WordEvidence(
        score,
        first_indices[order],
        counts[order].astype(np.float32),
        text_indices[first_indices[order]],
        slice_size,
    )


def _compute_word_likelihoods(
    words: TokenizedTexts, table: np.ndarray, chosen: np.ndarray
) -> np.ndarray:
    """Return per-language likelihoods for the `chosen` words, relative to each word's most likely language.

    Log-probabilities are averaged over the n-gram orders, since they all cover the same bytes. A word's n-grams are
    those starting anywhere from its leading space to its last letter. They are looked up in bounded batches, because
    a text without spaces is a single word.
    """
    ends = words.ends[chosen]
    log_likelihoods = np.zeros((len(chosen), table.shape[1]))
    cum_lengths = np.cumsum(ends - words.starts[chosen] + 1)
    batch_size = max(_CELLS_AT_A_TIME // table.shape[1], 1)
    for start in range(0, cum_lengths[-1], batch_size):
        stop = min(start + batch_size, cum_lengths[-1])
        word_slice = slice(
            np.searchsorted(cum_lengths, start, "right"),
            np.searchsorted(cum_lengths, stop) + 1,
        )
        sizes = np.diff(np.minimum(cum_lengths[word_slice], stop), prepend=start)
        ngrams = words.at_every_byte("<u4")[
            np.arange(start, stop)
            + np.repeat(ends[word_slice] - cum_lengths[word_slice], sizes)
        ]
        byte_log_probs = sum(
            table.take(buckets, axis=0)
            for buckets in _hash_ngrams(ngrams, len(table).bit_length() - 1)
        )
        log_likelihoods[word_slice] += np.add.reduceat(
            byte_log_probs, np.cumsum(sizes) - sizes
        )
    log_likelihoods = np.ascontiguousarray(log_likelihoods.T) / len(_NGRAM_ORDERS)
    return np.exp(
        np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -30), dtype=np.float32
    )


def _hash_ngrams(ngrams: np.ndarray, slot_bits: int) -> list[np.ndarray]:
    """Hash the prefixes of four-byte `ngrams` into buckets, one array per order. All-space n-grams map to bucket 0.

    Bytes past the end of a word are masked out, so a word's n-grams do not depend on its context.
    """
    ngrams = ngrams ^ np.uint32(0x20202020)
    for shift in (8, 16):
        ngrams = np.where(ngrams & (0xFF << shift), ngrams, ngrams & ((1 << shift) - 1))
    return [
        (ngrams << (32 - 8 * order) >> (4 - order)) * np.uint32(0x9E3779B1)
        >> (32 - slot_bits)
        for order in _NGRAM_ORDERS
    ]
