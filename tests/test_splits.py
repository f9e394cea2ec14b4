"""Tests for row ordering, support filtering, train/test splits and their output files."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tastevote.operators import ordering
from tastevote.operators.dataset import filter_by_support
from tastevote.operators.splits import (
    UserHoldout,
    hash_split,
    is_held_out,
    sample_rows,
    with_folds,
    with_user_row_numbers,
)
from tastevote.plans.splitting import (
    holdout_split,
    write_five_folds,
    write_user_holdouts,
)
from tastevote.settings import ModelSettings
from tastevote.sources.store import open_snapshot
from tests.awkward_data import table, write_tables
from tests.helpers import frame, pairs, collect_tuples

LINES_SCHEMA = "line_no BIGINT, user_id BIGINT"
SEVEN_LINES = list(enumerate([1, 2, 1, 1, 2, 3, 2], start=1))


def read_split_lines(spark, output_dir, name):
    split_dir = Path(open_snapshot(spark, str(output_dir)).folders("sets")[0], name)
    return [
        line
        for part in sorted(split_dir.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def test_support_is_counted_once_before_either_filter(spark):
    rows = [(1, 10), (1, 20), (2, 10), (2, 20), (3, 20), (3, 30), (4, 30)]
    assert collect_tuples(filter_by_support(pairs(spark, rows), 2, 2)) == rows[:-1]


def test_row_numbers_handle_hot_key_and_extreme_positions(spark):
    rng = random.Random(3)
    positions = sorted(
        {
            -(2**63),
            *range(2**63 - 200, 2**63),
            *(rng.randrange(2**40) for _ in range(400)),
        }
    )
    rows = [(position, rng.choice([0, rng.randrange(50)])) for position in positions]
    shuffled_df = frame(spark, rng.sample(rows, len(rows)), LINES_SCHEMA)
    user_counts, expected = Counter(), []
    for row_number, (position, user) in enumerate(rows, start=1):
        user_counts[user] += 1
        expected.append((position, user, row_number, user_counts[user]))
    assert (
        collect_tuples(
            ordering.with_row_numbers(
                shuffled_df, "line_no", overall=[], own=["user_id"]
            )
        )
        == expected
    )


@pytest.mark.parametrize("position", [0, 1, 150, 300, 301])
def test_find_nth_sort_key_handles_ties(spark, monkeypatch, position):
    monkeypatch.setattr(ordering, "_MAX_ROWS_TO_SORT", 3)
    rng = random.Random(4)
    rows = [
        (rng.choice([-(2**63), 5, 5, 5, 6, 2**63 - 1]), index**4)
        for index in range(300)
    ]
    df = frame(spark, rows, "major BIGINT, minor BIGINT")
    cutoff_key = ordering.find_nth_sort_key(
        df, ["major", "minor"], lambda n_rows: position
    )
    assert collect_tuples(df.filter(ordering.is_at_or_before(cutoff_key))) == (
        sorted(rows)[:position] if position <= 300 else []
    )


@pytest.mark.parametrize(
    ("fraction", "n_test"), [(0, 0), (0.07, 7), (0.201, 21), (1, 100)]
)
def test_hash_split_has_exact_sizes(spark, fraction, n_test):
    rows = [(user, movie) for user in range(10) for movie in range(10)]
    split = hash_split(pairs(spark, rows), fraction)
    test_rows = collect_tuples(split.test)
    assert (
        len(test_rows) == n_test
        and sorted(test_rows + collect_tuples(split.train)) == rows
    )


def test_hash_split_depends_on_seed_but_not_partitioning(spark):
    df = pairs(spark, [(user, movie) for user in range(10) for movie in range(10)])
    test_rows = collect_tuples(hash_split(df).test)
    assert (
        collect_tuples(hash_split(df.repartition(7)).test)
        == test_rows
        != collect_tuples(hash_split(df, seed=1).test)
    )


def test_sample_larger_than_table_returns_all_rows(spark):
    assert collect_tuples(sample_rows(pairs(spark, [(1, 2), (3, 4)]), 300)) == [
        (1, 2),
        (3, 4),
    ]


def test_folds_are_consecutive_blocks(spark):
    folds = collect_tuples(
        with_folds(frame(spark, SEVEN_LINES[::-1], LINES_SCHEMA), 3), "line_no", "fold"
    )
    assert [fold for _, fold in folds] == [1, 1, 1, 2, 2, 3, 3]


@pytest.mark.parametrize(
    ("limit", "held_out"),
    [(0, [3, 4, 5, 7]), (-1, [3, 4, 5, 7]), (3, [3, 4, 5]), (9, [3, 4, 5, 7])],
)
def test_user_holdout_respects_limit(spark, limit, held_out):
    numbered_df = with_user_row_numbers(frame(spark, SEVEN_LINES, LINES_SCHEMA))
    test_df = numbered_df.filter(
        is_held_out(numbered_df, UserHoldout("x", 2, 3, limit))
    )
    assert collect_tuples(test_df, "line_no") == [(line,) for line in held_out]


def test_fold_files_are_globally_sorted_and_complete(spark, awkward_dir, tmp_path):
    folds = write_five_folds(spark, awkward_dir, str(tmp_path)).collect()
    assert len(folds) == pq.read_metadata(f"{awkward_dir}/ratings.parquet").num_rows
    for fold in range(1, 6):
        for subset in ("base", "test"):
            written = [
                tuple(map(int, line.split("\t")[:2]))
                for line in read_split_lines(spark, tmp_path, f"u{fold}.{subset}")
            ]
            expected_rows = [
                row for row in folds if (row.fold == fold) == (subset == "test")
            ]
            assert written == sorted(
                (row.user_id, row.movie_id) for row in expected_rows
            )


def test_holdout_files_keep_invalid_ratings_and_are_overwritten_on_rerun(
    spark, tmp_path
):
    rows = [
        (1, 10, 5, 4.0, 100),
        (2, 9, 5, 3.5, 101),
        (3, 10, 4, None, 102),
        (4, 9, 30, float("nan"), 103),
    ]
    data_dir = write_tables(tmp_path / "data", {"ratings": table("ratings", rows)})
    output_dir = str(tmp_path / "out")
    write_user_holdouts(spark, data_dir, output_dir)
    expected_lines = [
        "9\t5\t3.5\t101",
        "9\t30\tNaN\t103",
        "10\t4\t\t102",
        "10\t5\t4\t100",
    ]
    assert read_split_lines(spark, output_dir, "ua.test") == expected_lines
    write_user_holdouts(spark, data_dir, output_dir, [UserHoldout("ua", 2, 2, limit=1)])
    assert read_split_lines(spark, output_dir, "ua.test") == ["10\t4\t\t102"]
    assert (
        len(read_split_lines(spark, output_dir, "ua.base")) == 3
        and read_split_lines(spark, output_dir, "ub.base") == []
    )


def test_saved_split_records_seed_and_test_fraction(spark, awkward_dir, tmp_path):
    holdout_split(
        spark, awkward_dir, str(tmp_path), ModelSettings(seed=5, test_fraction=0.5)
    )
    snapshot = open_snapshot(spark, str(tmp_path))
    assert snapshot.properties == {"seed": 5, "test_fraction": 0.5}
    assert snapshot.table("test").count() - snapshot.table("train").count() in (0, 1)
