"""Tests for the compression-ratio rules and the quality classifier. All low-quality text is synthetic."""

import base64
import math
import random
import re
import string
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from tastevote.llm.quality_classifier import (
    FtrlSettings,
    hash_features,
    score_quality,
    train_quality_model,
)
from tastevote.llm.quality_rules import CompressionBands, apply_quality_rules
from tastevote.llm.queries import (
    check_quality_rules,
    classify_quality,
    read_corpus_table,
)
from tastevote.llm.words import split_words_and_symbols
from tests.helpers import frame, collect_tuples
from tests.llm.corpus import (
    DOCS_SCHEMA,
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
    edge_case_texts,
    with_conflicting_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(4)
    fragments = [
        "a ",
        "a ",
        "b ",
        "\n",
        "é#\t",
        "\r\n",
        "longer-than-eight<",
        "longer-than-eight> ",
    ]
    texts = edge_case_texts() + [
        "".join(rng.choices(fragments[: rng.randint(1, 8)], k=rng.randint(0, 90)))
        for _ in range(300)
    ]
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    result = apply_quality_rules(documents(spark, texts))
    assert [row[1:] for row in collect_tuples(result, *columns)] == list(
        map(base_counts, texts)
    )
    assert result.filter("kept AND base_failed").isEmpty()


def plain_compression(text):
    def classify_compression(data):
        ratio = len(zstandard.compress(data, 3)) / len(data)
        limits = CompressionBands().limits
        low, high = limits[-1][1:]
        for shorter, longer in pairwise(limits):
            if shorter[0] <= len(data) < longer[0]:
                fraction = math.log(len(data) / shorter[0], longer[0] / shorter[0])
                low, high = (
                    first + fraction * (last - first)
                    for first, last in zip(shorter[1:], longer[1:])
                )
        return ratio, (
            "ok"
            if low <= ratio <= high
            else "repetitive" if ratio < low else "incompressible"
        )

    if not (data := (text or "").encode()):
        return None, 0, 0, "empty"
    ratio, verdict = classify_compression(data)
    chunks = [
        data[: start + 1024][-1024:]
        for start in range(0, len(data), 1024)
        if len(data) > 1024
    ]
    outliers = [
        chunk_verdict
        for _, chunk_verdict in map(classify_compression, chunks)
        if chunk_verdict != "ok"
    ]
    if verdict == "ok" and 10 * len(outliers) > 3 * len(chunks):
        verdict = (
            "repetitive"
            if 2 * outliers.count("repetitive") >= len(outliers)
            else "incompressible"
        )
    return ratio, len(chunks), len(outliers), verdict


def test_compression_verdicts_match_reference(spark):
    text_gen, rng = TextGenerator(6), random.Random(6)
    generators = [
        text_gen.text,
        lambda n: "buy now " * n,
        lambda n: base64.b85encode(rng.randbytes(5 * n)).decode(),
    ]
    mixes = (
        rng.choices(generators, [3, 1, 1], k=rng.randint(1, 4)) for _ in range(200)
    )
    texts = edge_case_texts() + [
        " ".join(generate(rng.choice([3, 30, 300, 900])) for generate in mix)
        for mix in mixes
    ]
    columns = [
        "doc_id",
        "compression_ratio",
        "n_chunks",
        "n_odd_chunks",
        "compression_verdict",
    ]
    results = [
        row[1:]
        for row in collect_tuples(
            apply_quality_rules(documents(spark, texts)), *columns
        )
    ]
    assert (
        results == list(map(plain_compression, texts))
        and len({row[-1] for row in results}) == 4
    )


def test_bands_keep_prose_and_reject_repetitive_or_incompressible_text(spark):
    text_gen = TextGenerator(5)
    noise = base64.encodebytes(random.Random(5).randbytes(6000)).decode()
    repetitive_text = " ".join(
        f"page {number} of the catalogue" for number in range(400)
    )
    cases = [
        *((text_gen.text(count), "ok") for count in (20, 100, 1000, 50_000)),
        (repetitive_text, "repetitive"),
        (noise, "incompressible"),
        # The overall compression ratio of this document is similar to that of prose.
        (f"{repetitive_text} {noise}", "repetitive"),
    ]
    rows = (
        apply_quality_rules(documents(spark, [text for text, _ in cases]))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.compression_verdict, row.kept) for row in rows] == [
        (verdict, verdict == "ok") for _, verdict in cases
    ]
    assert (
        not any(row.base_failed for row in rows)
        and 0.3 < rows[-1].compression_ratio < 0.5
    )


def test_rules_keep_high_quality_sample_documents(spark, sample_dir):
    checked_df = check_quality_rules(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert (
        checked_df.filter("quality = 1 AND NOT base_failed")
        .selectExpr("avg(int(kept))")
        .first()[0]
        >= 0.99
    )


def test_classifier_is_accurate_on_holdout_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = read_corpus_table(spark, sample_dir, "labels")
    scores = classify_quality(spark, sample_dir)
    rows = collect_tuples(scores)
    true_labels = dict(collect_tuples(labels, "doc_id", "quality"))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, *_ in rows
    )
    assert all(predicted == (score >= 0.3) for *_, score, predicted in rows)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row[3] == label
                    for row in rows
                    if row[1] and true_labels.get(row[0]) == label
                ]
            )
            >= 0.9
        )

    read_corpus_table(spark, sample_dir, "documents").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = F.expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_tuples(classify_quality(spark, str(tmp_path))) == rows


def test_weight_updates_follow_ftrl_rule(spark):
    settings = FtrlSettings(epochs=3)
    text = "a b a b c"
    weights = train_quality_model(
        documents(spark, [text]), frame(spark, [(0, 1)], LABELS_SCHEMA), settings
    )
    indices = hash_features(
        split_words_and_symbols(pa.array([text])), settings.hash_bits
    )
    features = {
        index: count / 5 for index, count in Counter(indices.ravel().tolist()).items()
    } | {-1: 1.0}
    z, n = Counter(), Counter()

    def compute_weight(index):
        thresholded = math.copysign(max(abs(z[index]) - settings.l1, 0), -z[index])
        return thresholded / (
            (settings.beta + math.sqrt(n[index])) / settings.alpha + settings.l2
        )

    for _ in range(settings.epochs):
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(
                        compute_weight(index) * value
                        for index, value in features.items()
                    )
                )
            )
            - 1
        )
        for index, value in features.items():
            new_n = n[index] + (error * value) ** 2
            z[index] += error * value - (
                math.sqrt(new_n) - math.sqrt(n[index])
            ) / settings.alpha * compute_weight(index)
            n[index] = new_n
    assert weights[list(features)] == pytest.approx(
        list(map(compute_weight, features)), rel=1e-5
    )
    assert np.count_nonzero(weights) == len(features)


def reference_features(text):
    """Return unhashed word and shape n-gram frequencies, plus the intercept."""

    def classify_char(char):
        return [
            char in charset
            for charset in (string.ascii_uppercase, string.digits, string.punctuation)
        ]

    words = [
        None,
        None,
        *re.findall(
            r"[A-Za-z0-9\x80-\U0010FFFF]+|[^A-Za-z0-9\x80-\U0010FFFF \t-\r]+",
            text or "",
        ),
    ]
    shapes = [None, None]
    shapes += [
        (word in words[i : i + 2], *classify_char(word[0]), *classify_char(word[-1]))
        for i, word in enumerate(words[2:])
    ]
    ngram_counts = Counter(
        (name, *values[end - size : end])
        for end in range(3, len(words) + 1)
        for name, values, size in (
            ("word", words, 1),
            ("word", words, 2),
            ("shape", shapes, 2),
            ("shape", shapes, 3),
        )
    )
    return {
        ngram: count / (len(words) - 2) for ngram, count in ngram_counts.items()
    } | {"intercept": 1.0}


def test_scores_match_reference_classifier_without_hashing(spark):
    settings = FtrlSettings(hash_bits=20, epochs=2)
    rng = random.Random(8)
    fragments = ["take ", "Mino ", "ru, ", "été\n", "42 ", "### ", "BUY ", "x9|"]
    texts = [
        "".join(
            rng.choices(fragments[:5] if i % 2 else fragments[2:], k=rng.randint(1, 30))
        )
        for i in range(60)
    ]
    labels = frame(spark, [(doc_id, doc_id % 2) for doc_id in range(40)], LABELS_SCHEMA)
    z = Counter()
    n = Counter()

    def compute_weight(ngram):
        thresholded = math.copysign(max(abs(z[ngram]) - settings.l1, 0), -z[ngram])
        return thresholded / (
            (settings.beta + math.sqrt(n[ngram])) / settings.alpha + settings.l2
        )

    def score(text):
        return 1 / (
            1
            + math.exp(
                -sum(
                    compute_weight(ngram) * value
                    for ngram, value in reference_features(text).items()
                )
            )
        )

    for epoch in range(settings.epochs):
        for doc_id, label in labels.orderBy(
            F.xxhash64(F.lit(settings.seed), F.lit(epoch), "doc_id")
        ).collect():
            error = score(texts[doc_id]) - label
            for ngram, value in reference_features(texts[doc_id]).items():
                new_n = n[ngram] + (error * value) ** 2
                z[ngram] += error * value - (
                    math.sqrt(new_n) - math.sqrt(n[ngram])
                ) / settings.alpha * compute_weight(ngram)
                n[ngram] = new_n
    docs = documents(spark, [*texts, None, "unseen words"])
    scored_rows = score_quality(
        docs, train_quality_model(docs, labels, settings)
    ).collect()
    assert [row.score for row in scored_rows] == pytest.approx(
        [score(row.text) for row in scored_rows], abs=1e-5
    )


def test_sharded_training_generalizes_to_unseen_vocabulary(spark):
    def generate_examples(text_gen):
        negatives = [
            text
            for _ in range(100)
            for text in (
                " ".join(text_gen.words(1) * 40),
                " | ".join(text_gen.words(40)),
            )
        ]
        return [
            text for negative in negatives for text in (text_gen.text(40), negative)
        ]

    labels = frame(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(400)], LABELS_SCHEMA
    )
    settings = FtrlSettings(max_examples=300, examples_per_shard=60)
    weights = train_quality_model(
        documents(spark, generate_examples(TextGenerator(1))), labels, settings
    )
    scored_df = score_quality(
        documents(spark, generate_examples(TextGenerator(2, "cc"))), weights
    )
    assert collect_tuples(scored_df, "doc_id", "predicted") == collect_tuples(labels)


def test_edge_case_rows(spark):
    rows = [
        *enumerate(edge_case_texts()),
        (None, "a b"),
        (20, "a b"),
        (20, "a b"),
        (20, "c"),
    ]
    docs = with_conflicting_columns(frame(spark, rows, DOCS_SCHEMA))
    labels = frame(
        spark,
        [(0, 1), (1, None), (None, 0), (7, 1), (20, 0), (20, 1), (99, 0)],
        LABELS_SCHEMA,
    )
    scored_df = score_quality(docs, train_quality_model(docs, labels))
    checked_df = apply_quality_rules(docs)
    scores = [score for _, score in collect_tuples(scored_df, "doc_id", "score")]
    assert len(scores) == checked_df.count() == len(rows) and all(
        0 < score < 1 for score in scores
    )
    assert scores[1] == scores[2] == scores[3]
    assert (
        collect_tuples(
            checked_df.filter("doc_id < 2"), "compression_ratio", "compression_verdict"
        )
        == [(None, "empty")] * 2
    )
    assert_extra_columns_preserved(scored_df, "score", "predicted")
    assert_extra_columns_preserved(checked_df, "kept")


def test_empty_tables(spark):
    weights = train_quality_model(documents(spark, []), frame(spark, [], LABELS_SCHEMA))
    assert collect_tuples(
        score_quality(documents(spark, ["any text"]), weights), "score", "predicted"
    ) == [(0.5, 1)]
    assert score_quality(documents(spark, []), weights).isEmpty()
    assert apply_quality_rules(documents(spark, [])).isEmpty()
