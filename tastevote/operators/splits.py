"""Reproducible splits and samples.

Random selection is based on a seeded hash of the ids. Results therefore have exact sizes, do not depend on
partitioning, row order or task retries, and can be reproduced by a later job from the seed alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastevote.operators.dataset import PAIR_KEYS, with_user_support
from tastevote.operators.ordering import (
    find_nth_sort_key,
    is_at_or_before,
    with_row_numbers,
)
from tastevote.settings import SEED, TEST_FRACTION
from tastevote.workspace import materialize


@dataclass(frozen=True)
class TrainTestSplit:
    """Disjoint train and test sets of ratings, with their row counts."""

    train: DataFrame
    test: DataFrame
    n_train: int
    n_test: int


@dataclass(frozen=True)
class UserHoldout:
    """Hold out each user's ratings numbered `start` to `stop`, up to `limit` rows in total (0 or less: no limit)."""

    name: str
    start: int
    stop: int
    limit: int = 0


def hash_split(
    ratings: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> TrainTestSplit:
    """Hold out a random fraction of the rows, rounded up. User-movie pairs must be unique.

    Only the cutoff hash is looked up; the train and test sets are then simple filters on it.
    """
    digest = _digest(seed, *PAIR_KEYS)
    prefix = f"CAST(conv(left({digest}, 15), 16, 10) AS BIGINT)"
    df = materialize(ratings.withColumn("_prefix", F.expr(prefix))).withColumn(
        "_digest", F.expr(digest)
    )
    hash_columns = ["_prefix", "_digest"]
    is_test, n_test, n_train = _build_first_n_condition(
        df, hash_columns, lambda n: _ceil_fraction(n, test_fraction)
    )
    return TrainTestSplit(
        df.filter(~is_test).drop(*hash_columns),
        df.filter(is_test).drop(*hash_columns),
        n_train,
        n_test,
    )


def temporal_split(
    ratings: DataFrame,
    test_fraction: float = TEST_FRACTION,
    order_by: Sequence[str] = ("rated_at", "line_no"),
) -> TrainTestSplit:
    """Hold out the most recent fraction of the rows, rounded up. The integer columns `order_by` define the time order."""
    df = materialize(ratings)
    is_train, n_train, n_test = _build_first_n_condition(
        df, order_by, lambda n: n - _ceil_fraction(n, test_fraction)
    )
    return TrainTestSplit(df.filter(is_train), df.filter(~is_train), n_train, n_test)


def with_folds(ratings: DataFrame, n_folds: int) -> DataFrame:
    """Add `line_position` and a 1-based `fold` that splits the rows, in file order, into equal-sized contiguous blocks."""
    if n_folds < 2:
        raise ValueError(f"n_folds must be at least 2, got {n_folds}")
    fold = f"CAST((line_position - 1) * {n_folds:d} DIV {max(ratings.count(), 1)} + 1 AS INT)"
    return with_row_numbers(ratings, "line_no", line_position=[]).withColumn(
        "fold", F.expr(fold)
    )


def with_user_row_numbers(ratings: DataFrame) -> DataFrame:
    """Add `user_ordinal`, which numbers each user's rows from 1 in file order."""
    return with_row_numbers(ratings, "line_no", user_ordinal=["user_id"])


def is_held_out(numbered_ratings: DataFrame, holdout: UserHoldout) -> Column:
    """Return a condition selecting the holdout's rows from `with_user_row_numbers`. A limit keeps the earliest lines."""
    eligible = F.expr(f"user_ordinal BETWEEN {holdout.start:d} AND {holdout.stop:d}")
    if holdout.limit <= 0:
        return eligible
    return eligible & is_at_or_before(
        find_nth_sort_key(
            numbered_ratings.filter(eligible),
            ["line_no"],
            lambda n: min(n, holdout.limit),
        )
    )


def with_holdout_folds(
    ratings: DataFrame, holdouts: Sequence[UserHoldout], min_ratings: int
) -> DataFrame:
    """Add `fold`: the 1-based index of the holdout that contains the row, or null. Holdout limits are ignored.

    Only users with at least `min_ratings` rows are held out. User-movie pairs must be unique, and the
    holdouts must not overlap.
    """
    when_clauses = " ".join(
        f"WHEN user_ordinal BETWEEN {holdout.start:d} AND {holdout.stop:d} THEN {fold}"
        for fold, holdout in enumerate(holdouts, start=1)
    )
    return (
        with_user_support(ratings)
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY user_id ORDER BY line_no) AS user_ordinal",
        )
        .selectExpr(
            *ratings.columns,
            f"CASE WHEN user_support < {min_ratings:d} THEN NULL {when_clauses} END AS fold",
        )
    )


def sample_users(ratings: DataFrame, count: int, seed: int = SEED) -> DataFrame:
    """Return all rows for `count` randomly sampled users."""
    users = (
        ratings.select("user_id")
        .distinct()
        .orderBy(F.expr(_digest(seed, "user_id")))
        .limit(count)
    )
    return ratings.join(users, "user_id", "left_semi")


def sample_rows(ratings: DataFrame, count: int, seed: int = SEED) -> DataFrame:
    """Return `count` random rows, sampled independently of any split with the same seed."""
    return ratings.orderBy(F.expr(_digest(f"sample:{seed:d}", *PAIR_KEYS))).limit(count)


def _build_first_n_condition(
    df: DataFrame, order_by: Sequence[str], count_fn: Callable[[int], int]
) -> tuple[Column, int, int]:
    """Return a condition selecting the first `count_fn(n_rows)` rows, plus the selected and remaining row counts."""
    sizes = []

    def compute_cutoff_position(n_rows: int) -> int:
        sizes.extend([count_fn(n_rows), n_rows - count_fn(n_rows)])
        return sizes[0]

    return (
        is_at_or_before(find_nth_sort_key(df, order_by, compute_cutoff_position)),
        *sizes,
    )


def _digest(salt: int | str, *columns: str) -> str:
    ids = ", ".join(f"CAST({column} AS STRING)" for column in columns)
    return f"md5(concat_ws(':', '{salt}', {ids}))"


def _ceil_fraction(n_rows: int, fraction: float) -> int:
    """Return ceil(n_rows * fraction) using exact arithmetic, since 0.07 * 100 is slightly above 7 in floating point."""
    return math.ceil(n_rows * Fraction(str(fraction)))
