"""Jobs that erase closed accounts' ratings and votes, and handle the superseded versions that still contain them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastevote.operators.dataset import RATING_COLUMNS
from tastevote.operators.frames import aggregate
from tastevote.operators.visitors import rater_counts
from tastevote.operators.votes import explode_vote_columns
from tastevote.plans.inputs import read_current_ratings
from tastevote.reporting import log
from tastevote.settings import ModelSettings
from tastevote.sources.cleanup import (
    remove_intermediate_folders,
    find_nested_locations,
    find_superseded_folders,
)
from tastevote.sources.models import (
    Model,
    SavedModel,
    erase_users,
    load_model,
    read_model,
    save_model,
)
from tastevote.sources.store import open_snapshot
from tastevote.sources.tables import read_path, read_table
from tastevote.workspace import materialize, scratch_scope

_UNFILTERED_SETTINGS = ModelSettings(
    min_user_ratings=1, min_movie_ratings=1, test_fraction=0.0
)


def erase_closed_accounts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Save all current ratings and their vote counts, then erase the accounts that are missing from `users`.

    This run writes the pre-erasure version, so its superseded files are deleted. The output matches `erase_accounts`.
    """
    with scratch_scope(spark):
        ratings = materialize(
            read_current_ratings(spark, data_dir).select(*RATING_COLUMNS)
        )
        empty_titles = ratings.selectExpr("movie_id", "'' AS title").limit(0)
        snapshot = save_model(
            Model.from_training(ratings, empty_titles, _UNFILTERED_SETTINGS), store_dir
        )
    return _erase_and_summarize(
        read_model(snapshot), read_table(spark, data_dir, "users")
    )


def erase_accounts(spark: SparkSession, store_dir: str, users_path: str) -> DataFrame:
    """Erase from a saved model the ratings and votes of all users missing from the users table.

    The remaining ratings and votes match a model trained without those users, and the job is idempotent. Any existing
    calibration or survey is unchanged. Returns one row per movie, with its `n_erased` ratings and remaining counts.
    Files from earlier runs are not deleted: see `list_superseded`.
    """
    return _erase_and_summarize(
        load_model(spark, store_dir), read_path(spark, users_path, "users")
    )


def list_superseded(spark: SparkSession, location: str) -> DataFrame:
    """List the folders not referenced by a location's latest version. Delete them only when no job is running on it."""
    if (snapshot := open_snapshot(spark, location)).version == 0:
        raise FileNotFoundError(f"Nothing has been published at {location}.")
    return spark.createDataFrame(
        [(folder,) for folder in find_superseded_folders(snapshot)], "folder STRING"
    )


def _erase_and_summarize(model: SavedModel, open_accounts: DataFrame) -> DataFrame:
    with scratch_scope(open_accounts.sparkSession):
        snapshot = erase_users(model.snapshot, keep=open_accounts)
    remove_intermediate_folders(snapshot)
    if superseded_folders := find_superseded_folders(snapshot):
        log.warning(
            "%d folders of earlier runs may still hold erased ratings; see list_superseded.",
            len(superseded_folders),
        )
    for location in find_nested_locations(snapshot):
        log.warning("%s is published separately, and was not erased from.", location)

    updated_model = read_model(snapshot)
    vote_aggs = {"n_cells": "count(*)", "n_high": "sum(n_high)", "n_low": "sum(n_low)"}
    return (
        snapshot.table("erased_counts")
        .join(rater_counts(updated_model.ratings), "movie_id", "full")
        .join(
            aggregate(
                explode_vote_columns(updated_model.vote_columns),
                ["movie_id"],
                **vote_aggs,
            ),
            "movie_id",
            "full",
        )
        .fillna(0)
    )
