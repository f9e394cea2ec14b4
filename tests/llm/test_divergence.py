"""The source audit matches a brute-force reference that compares every term for every pair of sources."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastevote.llm import divergence
from tastevote.llm.divergence import (
    AuditSettings,
    RunLengthVector,
    profile_sources,
    run_length_columns,
    compute_source_divergences,
)
from tastevote.llm.queries import audit_sources, read_corpus_table
from tastevote.workspace import materialize
from tests.helpers import frame, collect_tuples
from tests.llm.corpus import TextGenerator, edge_case_texts, with_conflicting_columns

DOCS_SCHEMA = "text STRING, lang STRING, source STRING"


def difference(p, q):
    return (p - q) ** 2 // (p + q)


def reference_audit(rows):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def estimate_probs(counts, vocab):
        total = sum(counts[term] for term in vocab) + 2 * len(vocab)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocab}

    def rank_scores(scores):
        ordered = sorted(
            scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
        )
        return [(*entry, rank) for rank, entry in enumerate(ordered, 1)]

    for lang, sources in term_counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= 10]
        q, source_probs = estimate_probs(sum(sources.values(), Counter()), vocab), {
            s: estimate_probs(sources[s], vocab) for s in sources
        }
        for source, p in source_probs.items():
            pair_scores = {
                s: sum(map(difference, p.values(), source_probs[s].values()))
                for s in sources
                if s != source
            }
            term_scores = {
                t: difference(p[t], q[t])
                for t in vocab
                if sources[source][t] and p[t] > q[t]
            }
            yield from (
                (lang, source, "pair", *entry) for entry in rank_scores(pair_scores)
            )
            yield from (
                (lang, source, "term", *entry)
                for entry in rank_scores(term_scores)[:10]
            )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(*[st.sampled_from([1, 7, 8, 10**9 + 1])] * 2), max_size=30))
def test_run_length_divergence_matches_elementwise_sum(pairs):
    columns = np.array(pairs, np.int64).reshape(-1, 2).T
    left, right = (
        RunLengthVector.encode(np.flatnonzero(col > 1), col[col > 1], 1, len(col))
        for col in columns
    )
    assert (
        np.repeat(left.shares, np.diff(left.ends, prepend=0)).tolist()
        == columns[0].tolist()
    )
    assert np.diff(left.shares).all() and left.divergence(right) == sum(
        difference(p, q) for p, q in pairs
    )


def test_sample_matches_brute_force(spark, sample_dir):
    rows = collect_tuples(
        read_corpus_table(spark, sample_dir, "documents"), "text", "lang", "source"
    )
    assert collect_tuples(audit_sources(spark, sample_dir)) == sorted(
        reference_audit(rows)
    )


def test_edge_case_rows_across_blocks_and_tiles(spark, tmp_path, no_broadcasts):
    generator = TextGenerator(4)
    sources = [None, "", "é", "z", "～", "😀", "big", "big", "big"]
    rows = [
        (f"{generator.text(60)} ÜNÏ İx A1b_C", "aa", sources[i % 9]) for i in range(90)
    ]
    rows += [(text, "aa", "odd") for text in edge_case_texts()]
    rows += [(None, "aa", "silent"), ("12 !", "aa", "mute")]
    rows += [("too rare", None, "a"), ("rare", "", "b"), ("", "cc", "a")]
    rows += [("tied equal same", "bb", "copies")] * 10 + [("other", "bb", None)] * 10
    frame(spark, rows, DOCS_SCHEMA).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    audit = audit_sources(
        spark, str(tmp_path), AuditSettings(block_terms=100, tile_sources=4)
    )
    assert collect_tuples(audit) == sorted(reference_audit(rows))
    assert [dtype for _, dtype in audit.dtypes] == ["string"] * 4 + ["bigint", "int"]


def test_block_aggregation_is_independent_of_source_order(spark, monkeypatch):
    generator = TextGenerator(6)
    rows = [(generator.text(80), "aa", str(i % 6)) for i in range(120)]
    profiles = profile_sources(
        frame(spark, rows, DOCS_SCHEMA), AuditSettings(block_terms=20)
    )
    shuffled = materialize(
        run_length_columns(profiles).orderBy(F.xxhash64("source", "block"))
    )
    monkeypatch.setattr(divergence, "run_length_columns", lambda _: shuffled)
    expected = sorted(
        (lang, source, *entry)
        for lang, source, row_type, *entry in reference_audit(rows)
        if row_type == "pair"
    )
    assert collect_tuples(compute_source_divergences(profiles)) == expected


def test_terms_with_equal_counts_form_one_run(spark):
    words = TextGenerator(5).vocabulary[:900]
    docs = frame(
        spark,
        [(" ".join(words[i::3]), "aa", str(i)) for i in range(3)] * 10,
        DOCS_SCHEMA,
    )
    profiles = profile_sources(
        with_conflicting_columns(docs).selectExpr("*", "1 AS term", "1 AS block")
    )
    assert all(
        len(row.ends) <= 3 and row.ends[-1] == 900
        for row in run_length_columns(profiles).collect()
    )
    assert compute_source_divergences(profiles).count() == 6


def test_smoothed_probability_is_exact_for_trillions_of_words(spark):
    probability_sql = divergence._smoothed_probability_sql(
        "n", "total", AuditSettings()
    )
    row = (
        spark.sql(
            "SELECT 7000000000001L AS n, 90000000000007L AS total, 11L AS n_terms"
        )
        .selectExpr(probability_sql)
        .first()
    )
    assert row[0] == 1 + 10**9 * 7000000000003 // 90000000000029


def test_empty_table(spark, tmp_path):
    frame(spark, [], DOCS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert audit_sources(spark, str(tmp_path)).isEmpty()


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="positive"):
        AuditSettings(smoothing=0)
