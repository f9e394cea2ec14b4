"""Shuffling documents directly to their target partitions gives the same order as a global sort by position."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tastevote.llm.mixed_corpus import mix_documents
from tastevote.llm.mixing import (
    MixBudget,
    assign_positions,
    assign_schedules_round_robin,
)
from tastevote.llm.queries import CURRICULUM
from tastevote.workspace import materialize
from tests.helpers import frame, collect_tuples
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    edge_case_texts,
    with_conflicting_columns,
    split_words,
)

SOURCED_DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    sources = ["", "a", "hot", "😀", None]
    rows = [
        (doc_id, "w " * rng.randint(0, 40), *rng.choices(sources, [1, 4, 20, 2, 6]))
        for doc_id in range(1500)
    ]
    rows += [(None, "w " * count, "hot") for count in range(30)] + [
        (7, "another text", "hot"),
        (1500, None, "a"),
    ]
    return materialize(frame(spark, rows, SOURCED_DOCS_SCHEMA))


def mixed(docs, **options):
    return mix_documents(
        docs, assign_schedules_round_robin(docs, CURRICULUM), **options
    )


@pytest.mark.parametrize(
    ("n_copies", "max_broadcast_rows"), [(0, 1000), (0, -1), (300, 1000)]
)
def test_order_matches_global_sort_by_position(
    spark, docs, set_conf, n_copies, max_broadcast_rows
):
    set_conf("spark.sql.shuffle.partitions", 19)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.tastevote.maxBroadcastRows", max_broadcast_rows)
    docs = docs.union(spark.range(n_copies).selectExpr("-1L", "'the same row'", "'a'"))
    positioned_docs = assign_positions(
        docs,
        assign_schedules_round_robin(docs, CURRICULUM),
        draw=F.expr("xxhash64(5L, doc_id, text)"),
    )
    occurrences = [
        (position, row[:3])
        for row in positioned_docs.collect()
        for position in row.positions
    ]
    expected = [
        row
        for _, row in sorted(
            occurrences, key=lambda entry: (entry[0], entry[1][0] or 0)
        )
    ]
    assert (
        len(expected) > 2000
        and list(map(tuple, mixed(docs, seed=5).collect())) == expected
    )


def test_shuffles_once_into_balanced_partitions_without_recounting_words(docs, capsys):
    mix = mixed(docs)
    mix.explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"\bExchange", plan)) == 1 and "regexp" not in plan
    partition_sizes = Counter(
        collect_tuples(
            materialize(mix.selectExpr("spark_partition_id() AS part", "text")), "part"
        )
    )
    assert max(partition_sizes.values()) < 1.5 * partition_sizes.total() / len(
        partition_sizes
    )


def test_edge_case_rows(spark):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(edge_case_texts())] + [
        (None, "a b", "s"),
        (None, "a b", "t"),
    ]
    docs = with_conflicting_columns(frame(spark, rows, SOURCED_DOCS_SCHEMA)).selectExpr(
        "*", "map(1, 2) AS part", "0 AS cell"
    )
    mix = mixed(docs, budget=MixBudget(2))
    assert Counter(collect_tuples(mix, "doc_id")) == Counter(
        (row[0],) for row in rows * 2 if split_words(row[1])
    )
    assert mix.dtypes == docs.dtypes
    assert_extra_columns_preserved(mix)


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_mix_is_empty_when_table_has_no_words(spark, rows):
    assert mixed(frame(spark, rows, SOURCED_DOCS_SCHEMA)).isEmpty()
