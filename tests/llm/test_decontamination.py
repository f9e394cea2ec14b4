"""Decontamination detects injected quotes and paraphrases of a synthetic benchmark without false positives."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tastevote.llm.decontamination import (
    LeakThresholds,
    common_subsequence_length,
    find_leaks,
    flag_leaks,
)
from tastevote.llm.latent_space import (
    _N_BUCKETS,
    LatentSpaceSettings,
    fit_latent_space,
    words_to_term_ids,
)
from tastevote.llm.queries import flag_benchmark_leaks, read_corpus_table
from tastevote.llm.words import split_normalized
from tests.helpers import frame, collect_tuples
from tests.llm.corpus import (
    DOCS_SCHEMA,
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
    edge_case_texts,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def reference_lcs_length(left, right):
    row = np.zeros(len(right) + 1, int)
    for word in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + [word == other for other in right])
        )
    return row[-1]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=80)
)
def test_bit_parallel_lcs_matches_dynamic_programming(first, second):
    position_masks = {
        word: sum(1 << pos for pos, token in enumerate(first) if token == word)
        for word in first
    }
    assert common_subsequence_length(
        position_masks, len(first), second
    ) == reference_lcs_length(first, second)


def test_detects_quotes_and_paraphrases_across_benchmark_blocks(spark):
    generator = TextGenerator(7)
    items = [generator.text(generator.rng.randint(15, 120)) for _ in range(60)]
    perturbations = [
        lambda item: item,
        lambda item: "“" + ",\n".join(item.upper().split()) + "”",
        lambda item: generator.edited(item, len(item.split()) // 5),
        lambda item: " ".join(
            f"{word} {generator.text(pos % 6 == 0)}"
            for pos, word in enumerate(item.split())
        ),
    ]
    contaminated = [
        f"{generator.text(generator.rng.randint(0, 300))} {perturb(item)} {generator.text(generator.rng.randint(0, 50))}"
        for perturb in perturbations
        for item in items
    ]
    scrambled = [" ".join(sorted(item.split())) for item in items]
    docs = documents(
        spark, contaminated + scrambled + [generator.text(400) for _ in range(200)]
    )
    leaks = find_leaks(
        docs,
        frame(spark, enumerate(items), ITEMS_SCHEMA),
        LeakThresholds(block_bytes=20_000),
    )
    assert collect_tuples(leaks, "doc_id", "item_id") == [
        (doc_id, doc_id % 60) for doc_id in range(240)
    ]
    assert leaks.filter("doc_id < 120 AND (overlap < 1 OR NOT answer_found)").isEmpty()


def test_detects_low_overlap_leaks_with_answer_or_long_quote(spark):
    words = [f"word{pos}" for pos in range(30)]
    paraphrase = " ".join(
        "other" if pos % 5 < 2 else word for pos, word in enumerate(words)
    )
    docs = documents(
        spark,
        [
            paraphrase,
            f"{paraphrase} It is Forty-Two.",
            " ".join(words[:14]),
            "forty two",
        ],
    )
    benchmark = frame(
        spark, [(1, " ".join(words), "forty two")], f"{ITEMS_SCHEMA}, answer STRING"
    )
    leaks = find_leaks(docs, benchmark)
    assert collect_tuples(leaks, "doc_id", "overlap", "answer_found") == [
        (1, 0.6, True),
        (2, 14 / 30, False),
    ]


def test_detects_short_items_and_quotes_surrounded_by_spam(spark):
    generator = TextGenerator(11)
    items = [generator.words(count) for count in (8, 10, 15, 60) for _ in range(5)]
    quotes = [item[20:33] if len(item) == 60 else item for item in items]
    quotes[10:15] = [
        ["other" if pos % 4 == 3 else word for pos, word in enumerate(item)]
        for item in items[10:15]
    ]
    # Surround each quote with synthetic spam. Its words are also in the benchmark, so they affect cosine similarity.
    spam = ["buy", "now"] * 30
    docs = documents(
        spark, [" ".join(spam[i:] + quote + spam) for i, quote in enumerate(quotes)]
    )
    docs = docs.union(frame(spark, [(-1, generator.text(50_000))], DOCS_SCHEMA))
    benchmark = frame(
        spark,
        enumerate([*map(" ".join, items), f"buy now {generator.text(30)}"]),
        ITEMS_SCHEMA,
    )
    assert collect_tuples(find_leaks(docs, benchmark), "doc_id", "item_id") == [
        (i, i) for i in range(20)
    ]


def test_short_question_requires_exact_match_near_its_answer(spark):
    # The questions and answers are synthetic.
    items = [(1, "Who founded Velmora?", "Ilsa Tarn"), (2, "Red or blue?", "red")]
    items += [(3, "No answer", ""), (4, "?", "red")]
    texts = [
        "Quiz: who founded Velmora? It was Ilsa Tarn.",
        "Ilsa Tarn is the one who founded Velmora.",
        "Red or blue? Red.",
        "Red or blue?",
        "Who founded Velmora? No answer.",
        "Who really founded Velmora? Ilsa Tarn.",
        f"Who founded Velmora? {TextGenerator(2).text(200)} Ilsa Tarn.",
    ]
    leaks = find_leaks(
        documents(spark, texts), frame(spark, items, f"{ITEMS_SCHEMA}, answer STRING")
    )
    assert collect_tuples(leaks, "doc_id", "item_id", "answer_found") == [
        (0, 1, True),
        (1, 1, True),
        (2, 2, True),
    ]


def leaking_window_verdicts(text, item, answer=""):
    """Yield (overlap, answer_found) for every window that leaks the item, treating each character as a word."""
    window_size = len(item) + 2 * (32 + len(item) // 4)
    position_masks = {
        word: sum(1 << pos for pos, token in enumerate(item) if token == word)
        for word in item
    }
    for window in (text[start : start + window_size] for start in range(len(text))):
        lcs_length = common_subsequence_length(position_masks, len(item), window)
        answer_found = (answer or item[-5:]) in window
        has_quote = any(
            item[start : start + 13] in window for start in range(len(item) - 12)
        )
        if lcs_length >= 8 and (
            has_quote or lcs_length / len(item) >= (0.5 if answer_found else 0.7)
        ):
            yield lcs_length / len(item), answer_found


def test_leaks_match_brute_force_window_scan(spark):
    rng = np.random.default_rng(5)

    def sample_letters(count):
        return "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), count))

    # Use single-letter words so that many windows come close to the thresholds by chance.
    items = [
        (sample_letters(count), sample_letters(answer_length))
        for count in (8, 11, 16, 40)
        for answer_length in (0, 1, 6)
    ]
    texts = [
        sample_letters(rng.integers(90))
        + "".join(
            word + sample_letters(gap) for word in item[rng.integers(len(item)) :]
        )
        + answer
        for item, answer in items
        for gap in (0, 0, 1, 5, 9)
    ]
    expected = [
        (doc_id, item_id, *max(matches))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (matches := list(leaking_window_verdicts(text, *item)))
    ]
    rows = [
        (item_id, " ".join(item), " ".join(answer))
        for item_id, (item, answer) in enumerate(items)
    ]
    docs = documents(spark, map(" ".join, texts))
    benchmark = frame(spark, rows, f"{ITEMS_SCHEMA}, answer STRING")
    leaks = find_leaks(docs, benchmark, LeakThresholds(min_cosine=-1.0, n_lists=1000))
    assert (
        len(expected) > 30
        and collect_tuples(leaks, "doc_id", "item_id", "overlap", "answer_found")
        == expected
    )

    # The default cosine threshold misses some subsequences scattered across a window, but no exact 8-gram matches.
    expected_pairs = {(doc_id, item_id) for doc_id, item_id, _, _ in expected}
    ngrams = [
        [item[start : start + 8] for start in range(len(item) - 7)] for item, _ in items
    ]
    quoted_pairs = {
        (doc_id, item_id)
        for doc_id, item_id in expected_pairs
        if any(ngram in texts[doc_id] for ngram in ngrams[item_id])
    }
    assert (
        len(quoted_pairs) > 5
        and quoted_pairs
        <= set(collect_tuples(find_leaks(docs, benchmark), "doc_id", "item_id"))
        <= expected_pairs
    )


def test_cosine_search_alone_has_high_recall_on_hardest_leaks(spark):
    generator = TextGenerator(17)
    rng = generator.rng
    word_to_char = {word: chr(i) for i, word in enumerate(generator.vocabulary)}
    perturbations = {
        (8, 15): lambda item: item,
        (40, 59): lambda item: item[
            (start := rng.randrange(len(item) - 12)) : start + 13
        ],
        (12, 20): lambda item: [
            generator.text(1) if pos % 4 == 3 else word for pos, word in enumerate(item)
        ],
    }
    context_factories = [
        lambda: generator.words(120),
        lambda: rng.choices(generator.words(rng.randint(2, 30)), k=120),
    ]
    items, texts = [], []
    for length_range, perturb in perturbations.items():
        for context in [factory() for factory in context_factories for _ in range(100)]:
            items.append(generator.words(rng.randint(*length_range)))
            texts.append(
                [
                    *context[: (offset := rng.randrange(120))],
                    *perturb(items[-1]),
                    *context[offset:],
                ]
            )
    assert all(
        any(
            leaking_window_verdicts(
                *("".join(map(word_to_char.get, words)) for words in pair)
            )
        )
        for pair in zip(texts, items)
    )

    docs = documents(
        spark, [*map(" ".join, texts), *(generator.text(400) for _ in range(300))]
    )
    benchmark = frame(
        spark,
        enumerate([*map(" ".join, items), *(generator.text(30) for _ in range(600))]),
        ITEMS_SCHEMA,
    )
    leaks = collect_tuples(find_leaks(docs, benchmark), "doc_id", "item_id", "cosine")
    assert (
        np.bincount(
            [doc_id // 100 for doc_id, item_id, _ in leaks if doc_id == item_id],
            minlength=6,
        ).min()
        >= 90
    )
    assert min(cosine for *_, cosine in leaks) >= LeakThresholds().min_cosine
    assert find_leaks(docs, benchmark, LeakThresholds(min_cosine=2.0)).isEmpty()


def test_corpus_scan_count_is_independent_of_block_count(spark):
    generator = TextGenerator(19)
    rows_read = spark.sparkContext.accumulator(0)
    items = [generator.text(20) for _ in range(20)]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, items).mapInArrow(count_rows, DOCS_SCHEMA)
    scan_counts = []
    for thresholds in (LeakThresholds(), LeakThresholds(block_bytes=1)):
        rows_read.value = 0
        assert find_leaks(
            docs, frame(spark, enumerate(items), ITEMS_SCHEMA), thresholds
        ).count() == len(items)
        scan_counts.append(rows_read.value / len(items))
    assert scan_counts == [2, 2]


def test_leak_evidence_is_independent_of_benchmark_block_size(spark):
    generator = TextGenerator(13)
    items = [generator.text(20) for _ in range(12)]
    docs = documents(
        spark, [f"{generator.text(40)} {item} {generator.text(40)}" for item in items]
    )
    benchmark = frame(spark, enumerate(items), ITEMS_SCHEMA)
    single_block_leaks, multi_block_leaks = (
        collect_tuples(
            find_leaks(docs, benchmark, thresholds),
            "doc_id",
            "item_id",
            "cosine",
            "near_word",
        )
        for thresholds in (LeakThresholds(), LeakThresholds(block_bytes=600))
    )
    assert len(single_block_leaks) == len(items)
    np.testing.assert_allclose(multi_block_leaks, single_block_leaks, atol=1e-4)


def test_term_hash_collisions_do_not_cause_false_positives(spark):
    words = np.array([f"word{i}" for i in range(5000)])
    term_ids = words_to_term_ids(
        split_normalized(pa.array(words)), np.arange(_N_BUCKETS)
    )
    colliding_pairs = [
        words[term_ids == term_id][:2]
        for term_id in np.flatnonzero(np.bincount(term_ids) > 1)[:20]
    ]
    item, colliding_text = map(" ".join, zip(*colliding_pairs))
    assert collect_tuples(
        find_leaks(
            documents(spark, [item, colliding_text]),
            frame(spark, [(1, item)], ITEMS_SCHEMA),
        ),
        "doc_id",
    ) == [(0,)]


def test_randomized_svd_recovers_leading_subspace(spark):
    rng = np.random.default_rng(3)
    queries = pa.array(
        " ".join(f"t{i % 3}w{word}" for word in rng.integers(0, 20, 30))
        for i in range(90)
    )
    space = fit_latent_space(
        documents(spark, []),
        documents(spark, queries.to_pylist()),
        LatentSpaceSettings(rank=3),
    )
    words = split_normalized(queries)
    matrix = np.zeros((2 * 90, len(space.directions)))
    matrix[
        2 * words.owners + np.arange(90 * 30) % 30 // 16,
        words_to_term_ids(words, space.vocabulary),
    ] = 1
    exact_basis = np.linalg.svd(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    ).Vh[:3]
    fitted_basis = space.directions / np.linalg.norm(space.directions, axis=0)
    np.testing.assert_allclose(
        np.linalg.svdvals(exact_basis @ fitted_basis), 1, atol=1e-3
    )


def test_latent_space_is_fitted_on_every_passage_of_large_corpus(spark):
    topics = [f"left{i} right{i}" for i in range(12)]
    filler = spark.range(100, 100_100).selectExpr("id AS doc_id", "'filler' AS text")
    docs = documents(spark, topics).select("doc_id", "text").union(filler)
    queries = documents(spark, " ".join(topics).split())
    space = fit_latent_space(
        docs, queries, LatentSpaceSettings(rank=len(topics), corpus_weight=1e5)
    )
    # The two words of each topic co-occur in only one document.
    left, right = (
        words_to_term_ids(split_normalized(pa.array(topics)), space.vocabulary)
        .reshape(-1, 2)
        .T
    )
    np.testing.assert_allclose(
        (space.directions[left] * space.directions[right]).sum(axis=1), 0.5, atol=1e-3
    )


def test_sample_flags_are_consistent_with_substring_search(spark, sample_dir):
    items = [
        text.lower()
        for (text,) in collect_tuples(
            read_corpus_table(spark, sample_dir, "benchmark"), "text"
        )
    ]
    texts = collect_tuples(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    matching_ids = {
        doc_id for doc_id, text in texts if any(map(text.lower().__contains__, items))
    }
    flags = dict(
        collect_tuples(
            flag_benchmark_leaks(spark, sample_dir), "doc_id", "contaminated"
        )
    )
    assert len(flags) == len(texts) and all(flags[doc_id] for doc_id in matching_ids)
    assert 0 < sum(flags.values()) <= 1.1 * len(matching_ids)


def test_edge_case_rows(spark):
    item = TextGenerator(3).text(30)
    texts = edge_case_texts()
    rows = [
        *enumerate(texts),
        (10, f"{texts[-1]} {item}"),
        (None, item),
        (None, "a"),
        *[(11, item)] * 2,
        (11, "a"),
    ]
    docs = with_conflicting_columns(frame(spark, rows, DOCS_SCHEMA))
    benchmark = frame(
        spark,
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "?!"), (5, "one")],
        ITEMS_SCHEMA,
    )
    flagged = flag_leaks(docs, find_leaks(docs, with_conflicting_columns(benchmark)))
    assert collect_tuples(
        flagged.filter("contaminated"), "doc_id", "n_leaked_items"
    ) == [(None, 2), (10, 2), (11, 2), (11, 2)]
    assert flagged.count() == len(rows)
    assert_extra_columns_preserved(flagged, "overlap", "contaminated")


def test_empty_tables(spark):
    docs = documents(spark, ["some text"])
    assert collect_tuples(
        flag_leaks(docs, find_leaks(docs, frame(spark, [], ITEMS_SCHEMA))),
        "contaminated",
    ) == [(False,)]
    assert find_leaks(
        documents(spark, []), frame(spark, [(1, "?")], ITEMS_SCHEMA)
    ).isEmpty()
