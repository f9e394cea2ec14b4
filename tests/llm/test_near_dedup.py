"""Near-duplicate groups match a brute-force pairwise comparison of full shingle sets."""

import random
import re
from itertools import combinations

import pytest

from tastevote.llm import near_dedup
from tastevote.llm.components import COMPONENT_SCHEMA, connected_components
from tastevote.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tastevote.llm.queries import group_near_duplicates, read_corpus_table
from tastevote.llm.sketches import SimilaritySettings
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


def reference_component_ids(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        shingles[doc_id] = {
            " ".join(words[start : start + 4])
            for start in range(max(len(words) - 3, bool(words)))
        }

    def is_near_duplicate(left, right):
        n_common = len(shingles[left] & shingles[right])
        return n_common and 100 * n_common >= 80 * (
            len(shingles[left]) + len(shingles[right]) - n_common
        )

    component_ids = reference_component_ids(
        shingles,
        (pair for pair in combinations(shingles, 2) if is_near_duplicate(*pair)),
    )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in sorted(shingles)
    ]


def make_adversarial_corpus():
    generator = TextGenerator(10)
    base = generator.text(120)
    template = generator.text(100)
    edit_chain = [generator.text(150)]
    for _ in range(40):
        edit_chain.append(generator.edited(edit_chain[-1], 3))
    texts = [
        *edit_chain,
        *[base] * 20,
        base.upper(),
        "É a",
        "é a",
        "A b c",
        "a  B\nc",
        "a b",
        None,
        "",
        " ",
        "",
    ]
    texts += [generator.edited(base, generator.rng.randint(1, 5)) for _ in range(80)]
    texts += [
        f"{template} {generator.text(generator.rng.randint(8, 60))}" for _ in range(80)
    ]
    for n_shingles in range(4, 200, 3):
        # These pairs are at the Jaccard similarity threshold, or one shingle above or below it.
        words = generator.words(n_shingles + 3)
        texts += [
            " ".join(words),
            " ".join(words + generator.words(n_shingles // 4 + n_shingles % 2)),
        ]
    generator.rng.shuffle(texts)
    return texts


def test_adversarial_corpus_matches_brute_force(spark, no_broadcasts):
    texts = make_adversarial_corpus()
    groups = find_near_duplicate_groups(
        documents(spark, texts), SimilaritySettings(shingle_words=4), docs_per_block=16
    )
    assert collect_tuples(groups.drop("text_hash")) == reference_duplicate_groups(
        dict(enumerate(texts))
    )


def test_sample_matches_brute_force(spark, sample_dir):
    texts = dict(
        collect_tuples(
            read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    assert collect_tuples(
        group_near_duplicates(spark, sample_dir)
    ) == reference_duplicate_groups(texts)


def test_near_duplicates_and_shared_boilerplate_skip_pairwise_tiles(spark, monkeypatch):
    monkeypatch.delattr(near_dedup, "_tiles_of_block_pairs")
    base = TextGenerator(1).text(200)
    template = TextGenerator(2).text(100)
    near_duplicates = [f"{base} own{i}" for i in range(600)]
    boilerplate_texts = [
        " ".join([template, *(f"own{i}-{pos}" for pos in range(18))])
        for i in range(600)
    ]
    groups = find_near_duplicate_groups(
        documents(spark, near_duplicates + boilerplate_texts)
    )
    assert [row[1] for row in collect_tuples(groups, "doc_id", "component_id")] == [
        0
    ] * 600 + list(range(600, 1200))


def test_merges_connected_components_across_tasks(spark):
    rng = random.Random(2)
    path = rng.sample(range(-50, 50), 100)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(100, 300)), (7, 7)]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(100)
    ]
    component_ids = reference_component_ids(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        frame(spark, edges, COMPONENT_SCHEMA), links_per_task=100
    )
    assert collect_tuples(actual) == sorted(
        (node, min_id) for node, min_id in component_ids.items() if min_id < node
    )


@pytest.mark.parametrize("max_broadcast_rows", [1000, -1])
def test_edge_case_rows(spark, set_conf, max_broadcast_rows):
    set_conf("spark.tastevote.maxBroadcastRows", max_broadcast_rows)
    texts = edge_case_texts()
    rows = [
        *enumerate(texts),
        (10, f"{texts[-1]} more"),
        (11, None),
        *[(12, "a b"), (None, "a b")] * 2,
        (13, "A B"),
    ]
    rows += [(15, "a  b")] * 2
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(
            frame(spark, [*rows, (14, "c"), (14, "d")], DOCS_SCHEMA)
        )
    )
    assert [doc_id for (doc_id,) in collect_tuples(deduplicated, "doc_id")] == [
        None,
        None,
        *range(len(texts)),
        11,
        12,
        14,
    ]
    assert_extra_columns_preserved(deduplicated)


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
