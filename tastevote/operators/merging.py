"""Compute the changes that new rating events and catalog updates make to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastevote.functions.ratings import is_valid_rating
from tastevote.operators.dataset import PAIR_KEYS, RATING_COLUMNS, filter_valid_ratings
from tastevote.operators.frames import upsert_rows
from tastevote.operators.ordering import get_latest_per_key
from tastevote.operators.votes import CELL_KEY, compute_vote_deltas
from tastevote.settings import LIKE_THRESHOLD
from tastevote.workspace import materialize


def get_invalid_events(events: DataFrame) -> DataFrame:
    """Return the events without a valid rating."""
    return events.filter(~is_valid_rating())


def compute_rating_changes(
    stored: DataFrame, events: DataFrame, like_threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Return the rows to upsert into the current ratings, with a `change_type` of 'inserted' or 'updated'.

    The latest valid event for each user-movie pair is used, unless the stored rating is newer.
    """
    latest_events = get_latest_per_key(
        filter_valid_ratings(events, like_threshold),
        PAIR_KEYS,
        ["rated_at", "event_id"],
    )
    return (
        latest_events.join(
            stored.selectExpr(*PAIR_KEYS, "rated_at AS stored_at"), PAIR_KEYS, "left"
        )
        .filter("stored_at IS NULL OR rated_at >= stored_at")
        .selectExpr(
            *RATING_COLUMNS,
            "IF(stored_at IS NULL, 'inserted', 'updated') AS change_type",
        )
    )


def compute_catalog_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming movies that are new or differ in any column, with their `change_type`."""
    row_struct = f"struct({', '.join(stored.columns)})"
    return (
        incoming.join(
            stored.selectExpr("movie_id", f"{row_struct} AS stored"), "movie_id", "left"
        )
        .filter(f"stored IS DISTINCT FROM {row_struct}")
        .selectExpr(
            *stored.columns, "IF(stored IS NULL, 'inserted', 'updated') AS change_type"
        )
    )


def compute_cell_changes(
    cells: DataFrame, ratings: DataFrame, changed_ratings: DataFrame
) -> DataFrame:
    """Return the old and new counts of the vote cells that change when `changed_ratings` are upserted into `ratings`.

    Only users with a changed rating are recounted: their old history is subtracted and their new history added.
    """
    old_histories = materialize(
        ratings.join(changed_ratings.select("user_id"), "user_id", "left_semi").select(
            *PAIR_KEYS, "liked"
        )
    )
    new_histories = upsert_rows(
        old_histories, changed_ratings.select(*PAIR_KEYS, "liked"), PAIR_KEYS
    )
    old_counts = cells.selectExpr(*CELL_KEY, "n_high AS old_high", "n_low AS old_low")
    return (
        compute_vote_deltas(old_histories, new_histories)
        .join(old_counts.hint("merge"), CELL_KEY, "left")
        .fillna(0, ["old_high", "old_low"])
        .selectExpr(
            *CELL_KEY,
            "old_high",
            "old_low",
            "old_high + n_high AS new_high",
            "old_low + n_low AS new_low",
        )
    )


def compute_rank_changes(old_lists: DataFrame, new_lists: DataFrame) -> DataFrame:
    """Return the recommendations whose `old_rank` and `new_rank` differ. A null rank means not in that list."""
    old_ranks = old_lists.selectExpr(*PAIR_KEYS, "rank AS old_rank")
    new_ranks = new_lists.selectExpr(*PAIR_KEYS, "rank AS new_rank")
    return old_ranks.join(new_ranks, PAIR_KEYS, "full").filter(
        "old_rank IS DISTINCT FROM new_rank"
    )


def with_change_types(
    merged: DataFrame, changes: DataFrame, keys: list[str]
) -> DataFrame:
    """Add a `change_type` of 'inserted', 'updated' or 'unchanged' to every row of a merged table."""
    return merged.join(changes.select(*keys, "change_type"), keys, "left").fillna(
        {"change_type": "unchanged"}
    )
