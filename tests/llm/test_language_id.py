"""Tests for language identification and mixture weight estimation, using synthetic languages."""

import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tastevote.llm import language_id
from tastevote.llm.language_id import (
    LanguageModel,
    MixtureSettings,
    WordEvidence,
    fit_mixtures,
    identify_languages,
    select_languages,
    train_language_model,
)
from tastevote.llm.queries import detect_languages, read_corpus_table
from tastevote.llm.words import split_normalized
from tests.helpers import frame, collect_tuples
from tests.llm.corpus import (
    DOCS_SCHEMA,
    SYLLABLES,
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
    edge_case_texts,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text STRING, lang STRING"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(TextGenerator(1, lang).text(4000), lang) for lang in SYLLABLES] + [
        (None, "aa"),
        ("", "bb"),
        ("ignored", None),
    ]
    return train_language_model(frame(spark, rows, LABELLED_SCHEMA))


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = dict(
        collect_tuples(
            read_corpus_table(spark, sample_dir, "documents"), "doc_id", "lang"
        )
    )
    rows = detect_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_recovers_mixtures_and_ignores_isolated_foreign_words(spark, model):
    mixes = [
        {"bb": 200},
        {"aa": 140, "cc": 60},
        {"aa": 40, "bb": 100, "cc": 60},
        {"aa": 199, "bb": 1},
    ]
    texts = [
        " ".join(
            TextGenerator(2, lang).text(count) for lang, count in mix.items()
        ).upper()
        for mix in mixes
    ]
    rows = (
        identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    for mix, row in zip(mixes, rows, strict=True):
        assert dict(row.languages) == pytest.approx(
            {lang: n / 200 for lang, n in mix.items() if n > 1}, abs=0.02
        )
        assert (row.lang_pred, row.score) == (
            max(mix, key=mix.get),
            pytest.approx(max(mix.values()) / 200, abs=0.02),
        )


def test_expectation_maximization_finds_maximum_likelihood_weights():
    likelihoods = np.random.default_rng(1).random((2, 300)) ** np.array([[3], [4]])
    evidence = WordEvidence(
        lambda words: likelihoods[:, words],
        np.arange(300),
        np.ones(300),
        np.zeros(300, int),
        70,
    )
    weights, log_likelihood = fit_mixtures(evidence, np.ones((2, 1)), 200)
    grid = np.linspace(0, 1, 2001)
    grid_scores = np.log(np.stack([grid, 1 - grid], axis=1) @ likelihoods).sum(axis=1)
    assert (weights[0, 0], log_likelihood[0]) == pytest.approx(
        (grid[grid_scores.argmax()], grid_scores.max()), abs=1e-3
    )


def extract_ngrams(word):
    padded = b" %b   " % word.encode()
    return [
        padded[start : start + order]
        for order in (2, 3, 4)
        for start in range(len(padded) - 3)
    ]


def reference_mixture(text, counts):
    """Return the mixture weights of the best language subset, using exhaustive search and unhashed n-grams."""

    def score_word(word):
        probs = np.array(
            [
                [counts[lang][ngram] / totals[lang] for lang in counts]
                for ngram in extract_ngrams(word)
            ]
        )
        return (
            np.log(
                0.95 * probs + 0.04 * probs.mean(axis=1, keepdims=True) + 0.01 / 2**20
            ).sum(axis=0)
            / 3
        )

    def fit_subset(subset):
        word_probs = likelihoods[:, subset]
        weights = np.full(len(subset), 1 / len(subset))
        for _ in range(100):
            weights = (word_probs * weights / (word_probs @ weights)[:, None]).mean(
                axis=0
            )
        penalty = (len(subset) - 1) * (12 + 0.1 * len(word_probs))
        return np.log(word_probs @ weights).sum() - penalty, dict(
            zip(np.array(list(counts))[subset], weights)
        )

    totals = {lang: ngram_counts.total() for lang, ngram_counts in counts.items()}
    log_likelihoods = np.array([score_word(word) for word in text.split()])
    likelihoods = np.exp(
        np.maximum(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True), -30)
    )
    subsets = [
        list(subset) for size in (1, 2, 3) for subset in combinations(range(3), size)
    ]
    return max(map(fit_subset, subsets), key=lambda result: result[0])[1]


def test_language_selection_matches_exhaustive_search(spark):
    samples = {lang: TextGenerator(1, lang).text(4000) for lang in SYLLABLES}
    rng = np.random.default_rng(4)
    counts = {
        lang: Counter(ngram for word in text.split() for ngram in extract_ngrams(word))
        for lang, text in samples.items()
    }
    mixes = [
        mix
        for mix in rng.choice([0, 1, 2, 3, 5, 40, 150], (40, 3)).tolist()
        if any(mix)
    ]
    texts = [
        " ".join(
            TextGenerator(sum(mix), lang).text(n) for lang, n in zip(SYLLABLES, mix)
        )
        for mix in mixes
    ]
    large_model = train_language_model(
        frame(spark, [(text, lang) for lang, text in samples.items()], LABELLED_SCHEMA),
        slot_bits=20,
    )
    actual = [
        dict(languages)
        for _, languages in collect_tuples(
            identify_languages(documents(spark, texts), large_model),
            "doc_id",
            "languages",
        )
    ]
    assert actual == [
        pytest.approx(reference_mixture(text, counts), abs=1e-3) for text in texts
    ]
    assert set(map(len, actual)) == {1, 2, 3}


def test_rescoring_uncached_slices_gives_same_weights(model, monkeypatch):
    texts = [
        f"{TextGenerator(3).text(70)} {TextGenerator(3, 'cc').text(30)}",
        "",
        TextGenerator(4, "bb").text(90).replace(" ", ""),
        "a",
    ]
    words = split_normalized(pa.array(texts), digits=False)
    expected, _ = select_languages(
        language_id._build_word_evidence(words, model), 3, MixtureSettings()
    )
    monkeypatch.setattr(language_id, "_CELLS_AT_A_TIME", 21)
    monkeypatch.setattr(language_id, "_SLICES_HELD", 2)
    actual, _ = select_languages(
        language_id._build_word_evidence(words, model), 3, MixtureSettings()
    )
    np.testing.assert_allclose(actual, expected, atol=1e-5)


def test_20mb_document_with_100_language_model_fits_in_worker_memory(model):
    random_log_probs = np.random.default_rng(5).permuted(
        np.tile(model.log_probabilities, 33)[:, :97], axis=0
    )
    large_model = LanguageModel(
        tuple(map(str, range(100))),
        np.hstack([model.log_probabilities, random_log_probs]),
    )
    text = (
        f"{TextGenerator(6).text(30_000)} " * 70
        + f"{TextGenerator(6, 'cc').text(10_000)} " * 70
    )
    tracemalloc.start()
    try:
        evidence = language_id._build_word_evidence(
            split_normalized(pa.array([text]), digits=False), large_model
        )
        weights, _ = select_languages(evidence, 100, MixtureSettings())
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(text.encode()) > 20e6 and peak_bytes < 400e6
    assert weights[:3, 0] == pytest.approx([0.75, 0, 0.25], abs=0.01)


def test_edge_case_rows(spark, model):
    rows = [
        *enumerate(edge_case_texts()),
        (10, "😀 €"),
        (11, "µ"),
        (None, "жило"),
        (None, "жило"),
    ]
    result = identify_languages(
        with_conflicting_columns(frame(spark, rows, DOCS_SCHEMA)), model
    )
    undetermined = result.filter("lang_pred = 'und'")
    assert collect_tuples(undetermined, "doc_id", "score", "languages") == [
        (doc_id, 0, []) for doc_id in (0, 1, 2, 4, 10)
    ]
    identified = result.filter("doc_id IS NULL OR doc_id IN (7, 11)")
    assert collect_tuples(identified, "doc_id", "lang_pred") == [
        (None, "cc"),
        (None, "cc"),
        (7, "aa"),
        (11, "aa"),
    ]
    assert_extra_columns_preserved(result, "score")


def test_empty_tables(spark, model):
    untrained = train_language_model(frame(spark, [], LABELLED_SCHEMA))
    assert collect_tuples(
        identify_languages(documents(spark, ["text"]), untrained), "lang_pred", "score"
    ) == [("und", 0)]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 256 languages"):
        train_language_model(
            frame(spark, [("a", str(lang)) for lang in range(300)], LABELLED_SCHEMA)
        )
