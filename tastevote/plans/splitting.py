"""Jobs that write reproducible train/test splits of the ratings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastevote.operators.dataset import PAIR_KEYS, RATING_COLUMNS
from tastevote.operators.frames import union_with_label
from tastevote.operators.splits import (
    UserHoldout,
    is_held_out,
    with_folds,
    with_user_row_numbers,
)
from tastevote.plans.inputs import read_split
from tastevote.settings import DEFAULT_SETTINGS, ModelSettings
from tastevote.sources.delimited import RATING_FILE, read_raw_lines
from tastevote.sources.rating_sets import export_line_sets, export_rating_sets
from tastevote.sources.store import publish
from tastevote.sources.tables import read_table, table_path
from tastevote.workspace import (
    materialize_and_clean_up,
    map_concurrently,
    materialize,
    scratch_scope,
)

N_FOLDS = 5
# The two standard per-user holdouts: ten ratings per user, capped at 100,000 test rows.
STANDARD_HOLDOUTS = (
    UserHoldout("ua", 1, 10, 100_000),
    UserHoldout("ub", 11, 20, 100_000),
)


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the `train` and `test` sets with the seed and test fraction, and return each row's split assignment."""
    with scratch_scope(spark):
        split = read_split(spark, data_dir, settings, RATING_COLUMNS)
        tables = {"train": split.train, "test": split.test}
        snapshot = publish(
            spark,
            output_dir,
            tables,
            {"seed": settings.seed, "test_fraction": settings.test_fraction},
        )
    return union_with_label(
        {name: snapshot.table(name) for name in tables}, "side"
    ).select(*PAIR_KEYS, "rating", "liked", "side")


def write_five_folds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Split the ratings table into contiguous cross-validation folds and write `u1.base`, `u1.test` and so on."""
    ratings_with_folds = materialize(
        with_folds(read_table(spark, data_dir, "ratings"), n_folds)
    )
    publish(
        spark,
        output_dir,
        {
            "sets": export_rating_sets(
                ratings_with_folds, _build_fold_conditions(n_folds)
            )
        },
    )
    return ratings_with_folds.select("line_no", *PAIR_KEYS, "line_position", "fold")


def write_user_holdouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdouts: Sequence[UserHoldout] = STANDARD_HOLDOUTS,
) -> DataFrame:
    """Write a base and a test set for each per-user holdout, and return each row's split assignment per holdout."""
    numbered_df = materialize(
        with_user_row_numbers(read_table(spark, data_dir, "ratings"))
    )
    test_conditions = _build_holdout_conditions(numbered_df, holdouts)
    publish(
        spark, output_dir, {"sets": export_rating_sets(numbered_df, test_conditions)}
    )
    return numbered_df.select(
        "line_no", *PAIR_KEYS, "user_ordinal", *_build_split_columns(test_conditions)
    )


def split_files(
    spark: SparkSession,
    rating_paths: Sequence[str],
    output_dir: str | None = None,
    n_folds: int = N_FOLDS,
    holdouts: Sequence[UserHoldout] = STANDARD_HOLDOUTS,
) -> DataFrame:
    """Concatenate raw rating files in order, split them into folds and per-user holdouts, and write every set.

    Lines are not validated: all are included and written unchanged. The user ID is a line's first token, as a string.
    """
    lines = read_raw_lines(spark, rating_paths, RATING_FILE)
    keyed_lines = lines.selectExpr(
        "line_id AS line_no", "line", r"regexp_extract(line, r'\S+', 0) AS user_id"
    )
    numbered_df = materialize_and_clean_up(
        spark,
        lambda: with_user_row_numbers(materialize(with_folds(keyed_lines, n_folds))),
    )
    test_conditions = _build_holdout_conditions(numbered_df, holdouts)
    publish(
        spark,
        output_dir,
        {
            "sets": export_line_sets(
                numbered_df, _build_fold_conditions(n_folds) | test_conditions
            )
        },
    )
    return numbered_df.select(
        F.col("line_no").alias("line_id"),
        "line",
        "fold",
        *_build_split_columns(test_conditions),
    )


def split_rating_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdouts: Sequence[UserHoldout] = STANDARD_HOLDOUTS,
) -> DataFrame:
    """Write the five folds and the per-user holdouts for the raw rating lines in a data folder."""
    return split_files(
        spark,
        [table_path(data_dir, RATING_FILE.line_table)],
        output_dir,
        holdouts=holdouts,
    )


def _build_fold_conditions(n_folds: int) -> dict[str, Column]:
    return {f"u{fold}": F.expr(f"fold = {fold}") for fold in range(1, n_folds + 1)}


def _build_holdout_conditions(
    numbered_df: DataFrame, holdouts: Sequence[UserHoldout]
) -> dict[str, Column]:
    conditions = map_concurrently(
        numbered_df.sparkSession,
        lambda holdout: is_held_out(numbered_df, holdout),
        holdouts,
    )
    return {holdout.name: condition for holdout, condition in zip(holdouts, conditions)}


def _build_split_columns(test_conditions: Mapping[str, Column]) -> list[Column]:
    return [
        F.when(condition, "test").otherwise("base").alias(name)
        for name, condition in test_conditions.items()
    ]
