"""Tests for curriculum mixing: per-source targets, document positions and training order."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tastevote.llm.mixing import (
    MixBudget,
    assign_positions,
    sort_in_training_order,
    assign_schedules_round_robin,
)
from tastevote.llm.queries import CURRICULUM, mix_sources
from tests.helpers import frame, collect_tuples
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    edge_case_texts,
    with_conflicting_columns,
    split_words,
)

SOURCED_DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
SCHEDULES_SCHEMA = "source STRING, weights ARRAY<DOUBLE>"


def reference_targets(sizes, weights):
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        uncapped = sizes.keys() - targets.keys()
        allocations = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if allocations[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | allocations
        targets, remaining_budget = targets | capped, remaining_budget - sum(
            capped.values()
        )


def test_sources_meet_targets_after_budget_redistribution(spark, tmp_path, set_conf):
    rng = random.Random(3)
    sources = ["", "B", "a", "z", "～", "😀", None]
    rows = [
        (
            doc_id,
            "w " * rng.randint(0, 40),
            *rng.choices(sources, [1, 9, 2, 30, 5, 0, 12]),
        )
        for doc_id in range(900)
    ]
    rows.append((900, None, "😀"))
    frame(spark, rows, SOURCED_DOCS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    mix = collect_tuples(mix_sources(spark, str(tmp_path)))

    source_sizes, sampled_sizes = Counter(), Counter()
    for (_, text, source), row in zip(rows, mix, strict=True):
        source_sizes[source] += len(split_words(text))
        sampled_sizes[source] += row[4]
        assert row[1] == len(split_words(text)) and row[4] in (0, row[1], 2 * row[1])
    targets = reference_targets(source_sizes, dict(zip(sources, [3, 1, 2] * 3)))
    assert all(
        row[2:4] == (source_sizes[row[5]], pytest.approx(targets[row[5]]))
        for row in mix
    )
    assert all(abs(sampled_sizes[source] - targets[source]) <= 20 for source in sources)

    set_conf("spark.sql.shuffle.partitions", 3)
    assert collect_tuples(mix_sources(spark, str(tmp_path))) == mix


def test_training_order_follows_schedules(spark):
    schedules = {
        "fading": [2.0, 0.0],
        "late": [0.0, 0.0, 4.0],
        "steady": [1.0],
        "off": [0.0],
    }
    docs = frame(
        spark,
        [
            (doc_id, "w", [*schedules, "unscheduled"][doc_id % 5])
            for doc_id in range(2000)
        ],
        SOURCED_DOCS_SCHEMA,
    )
    mix = sort_in_training_order(
        assign_positions(
            docs, frame(spark, schedules.items(), SCHEDULES_SCHEMA), MixBudget(0.9)
        )
    ).collect()
    assert [row.position for row in mix] == sorted(row.position for row in mix)
    cdfs = {
        "fading": lambda t: 2 * t - t * t,
        "late": lambda t: 4 * (t - 0.5) ** 2,
        "steady": lambda t: t,
    }
    assert Counter(row.source for row in mix) == dict.fromkeys(cdfs, 600)
    for source, cdf in cdfs.items():
        source_rows = [row for row in mix if row.source == source]
        np.testing.assert_allclose(
            [cdf(row.position) for row in source_rows], (np.arange(600) + 0.5) / 600
        )
        assert [row.epoch for row in source_rows] == [0] * 400 + [1] * 200


def test_edge_case_rows(spark):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(edge_case_texts())] + [
        (None, "a b", "s"),
        *[(20, "a b", "s")] * 2,
    ]
    docs = with_conflicting_columns(frame(spark, rows, SOURCED_DOCS_SCHEMA))
    mix = sort_in_training_order(
        assign_positions(
            docs, assign_schedules_round_robin(docs, CURRICULUM), MixBudget(2)
        )
    )
    assert Counter(collect_tuples(mix, "doc_id")) == Counter(
        (row[0],) for row in rows * 2 if split_words(row[1])
    )
    assert_extra_columns_preserved(
        mix, "size", "target", "positions", "position", "epoch"
    )


def test_empty_table(spark):
    docs = frame(spark, [], SOURCED_DOCS_SCHEMA)
    assert sort_in_training_order(
        assign_positions(docs, assign_schedules_round_robin(docs, CURRICULUM))
    ).isEmpty()


def test_rejects_negative_weights(spark):
    with pytest.raises(PySparkException, match="from 0 up"):
        assign_positions(
            frame(spark, [(1, "w", "s")], SOURCED_DOCS_SCHEMA),
            frame(spark, [("s", [1.0, -1.0])], SCHEDULES_SCHEMA),
        )
