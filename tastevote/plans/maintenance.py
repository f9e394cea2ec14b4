"""Incrementally update stored tables as new ratings and catalog files arrive.

Each `update_` job merges one batch into the snapshot at `store_dir` and commits all affected tables
atomically. An interrupted run therefore leaves the previous tables readable, and reruns are idempotent.
Jobs that take a `data_dir` first publish the initial state from that directory, then merge its batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastevote.functions.scores import vote_weight
from tastevote.operators.dataset import PAIR_KEYS, RATING_COLUMNS, filter_by_support
from tastevote.operators.frames import upsert_rows
from tastevote.operators.merging import (
    compute_catalog_changes,
    compute_cell_changes,
    get_invalid_events,
    compute_rank_changes,
    compute_rating_changes,
    with_change_types,
)
from tastevote.operators.ranking import recommend
from tastevote.operators.votes import CELL_KEY, count_votes, explode_vote_columns
from tastevote.plans.inputs import get_latest_valid_rows, read_current_ratings
from tastevote.sources.delimited import (
    MOVIE_FILE,
    parse_lines,
    read_lines,
    select_rejected_lines,
)
from tastevote.sources.store import Change, Snapshot, Upsert, open_snapshot, publish
from tastevote.sources.tables import read_path, read_table, table_path
from tastevote.workspace import materialize, scratch_scope


def upsert_rating_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the current ratings, upsert rating events, and return every user-movie pair with its change type."""
    ratings = read_current_ratings(spark, data_dir).select(*RATING_COLUMNS)
    stored = publish(spark, output_dir, {"ratings": Upsert(ratings, PAIR_KEYS)})
    return update_ratings(spark, stored.location, table_path(data_dir, "rating_events"))


def update_ratings(spark: SparkSession, store_dir: str, events_path: str) -> DataFrame:
    """Upsert events into the `ratings` table, writing only changed rows. Invalid events go to `rejected`."""
    stored = open_snapshot(spark, store_dir)
    with scratch_scope(spark):
        _, tables = _merge_events(stored, events_path)
        committed = stored.commit(tables)
    return with_change_types(
        committed.table("ratings"), committed.table("changed_ratings"), PAIR_KEYS
    )


def cooccurrence_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the movie co-occurrence table `votes`, which can score any user, along with its source `ratings`."""
    return _store_votes(spark, data_dir, output_dir).table("votes")


def refresh_cooccurrence_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the `votes` table, merge rating events into it, and return the changed cells."""
    stored = _store_votes(spark, data_dir, output_dir)
    return update_votes(spark, stored.location, table_path(data_dir, "rating_events"))


def update_votes(spark: SparkSession, store_dir: str, events_path: str) -> DataFrame:
    """Merge events into the `ratings` and `votes` tables, recounting only for users whose ratings changed."""
    stored = open_snapshot(spark, store_dir)
    with scratch_scope(spark):
        changed_ratings, tables = _merge_events(stored, events_path)
        cells = stored.table("votes").drop("weight")
        changes = materialize(
            compute_cell_changes(cells, stored.table("ratings"), changed_ratings)
        )
        updated_cells = changes.selectExpr(
            *CELL_KEY, "new_high AS n_high", "new_low AS n_low"
        )
        merged = upsert_rows(cells.hint("merge"), updated_cells, CELL_KEY)
        votes = merged.filter("n_high + n_low > 0").withColumn("weight", vote_weight())
        return stored.commit(
            {**tables, "votes": votes, "changed_votes": changes}
        ).table("changed_votes")


def refresh_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all recommendations, merge rating events, and return the added, removed and re-ranked entries."""
    with scratch_scope(spark):
        ratings = materialize(
            read_current_ratings(spark, data_dir).select(*RATING_COLUMNS)
        )
        stored = publish(
            spark,
            output_dir,
            {"ratings": Upsert(ratings, PAIR_KEYS), "lists": _lists(ratings)},
        )
    return update_lists(spark, stored.location, table_path(data_dir, "rating_events"))


def update_lists(spark: SparkSession, store_dir: str, events_path: str) -> DataFrame:
    """Merge events into the `ratings` table and update the recommendations in `lists`.

    A single new vote can affect any user's scores, so rankings are recomputed for all users. `changed_entries`
    holds the delta to apply to a downstream recommendation cache.
    """
    stored = open_snapshot(spark, store_dir)
    with scratch_scope(spark):
        changed_ratings, tables = _merge_events(stored, events_path)
        ratings = materialize(
            upsert_rows(stored.table("ratings"), changed_ratings, PAIR_KEYS)
        )
        changes = materialize(
            compute_rank_changes(stored.table("lists"), _lists(ratings))
        )
        merged = upsert_rows(
            stored.table("lists"),
            changes.selectExpr(*PAIR_KEYS, "new_rank AS rank"),
            PAIR_KEYS,
        )
        tables |= {
            "lists": merged.filter("rank IS NOT NULL"),
            "changed_entries": changes,
        }
        return stored.commit(tables).table("changed_entries")


def merge_catalog_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the catalog, upsert the incoming movie lines, and return every movie with its change type."""
    stored = publish(
        spark,
        output_dir,
        {"movies": Upsert(read_table(spark, data_dir, "movies"), ["movie_id"])},
    )
    return update_catalog(spark, stored.location, table_path(data_dir, "movie_lines"))


def update_catalog(
    spark: SparkSession, store_dir: str, delivery_path: str
) -> DataFrame:
    """Upsert catalog files into the `movies` table. A movie's latest valid line replaces its entire row."""
    stored = open_snapshot(spark, store_dir)
    with scratch_scope(spark):
        parsed = parse_lines(read_lines(spark, delivery_path, MOVIE_FILE), MOVIE_FILE)
        changes = materialize(
            compute_catalog_changes(
                stored.table("movies"), get_latest_valid_rows(parsed, "movie_id")
            )
        )
        upsert = Upsert(changes.drop("change_type"), ["movie_id"])
        committed = stored.commit(
            {
                "movies": upsert,
                "changed_movies": changes,
                "rejected": select_rejected_lines(parsed),
            }
        )
    return with_change_types(
        committed.table("movies"), committed.table("changed_movies"), ["movie_id"]
    )


def show_published(
    spark: SparkSession, location: str, table: str | None = None
) -> DataFrame:
    """Read a published table, or list all tables and their directories if `table` is not given."""
    stored = open_snapshot(spark, location)
    if table:
        return stored.table(table)
    listing = [
        (stored.version, name, folder)
        for name in stored.tables
        for folder in stored.folders(name)
    ]
    return spark.createDataFrame(listing, "version INT, table STRING, folder STRING")


def _merge_events(
    stored: Snapshot, events_path: str
) -> tuple[DataFrame, dict[str, Change]]:
    """Return the ratings changed by the events and the table updates to commit."""
    events = read_path(stored.spark, events_path, "rating_events")
    changes = materialize(compute_rating_changes(stored.table("ratings"), events))
    changed_ratings = changes.drop("change_type")
    return changed_ratings, {
        "ratings": Upsert(changed_ratings, PAIR_KEYS),
        "changed_ratings": changes,
        "rejected": get_invalid_events(events).distinct(),
    }


def _store_votes(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Snapshot:
    with scratch_scope(spark):
        ratings = materialize(
            read_current_ratings(spark, data_dir).select(*RATING_COLUMNS)
        )
        votes = explode_vote_columns(count_votes(ratings).columns).withColumn(
            "weight", vote_weight()
        )
        return publish(
            spark, output_dir, {"ratings": Upsert(ratings, PAIR_KEYS), "votes": votes}
        )


def _lists(ratings: DataFrame) -> DataFrame:
    supported_ratings = materialize(
        filter_by_support(ratings.select(*PAIR_KEYS, "liked"))
    )
    return recommend(count_votes(supported_ratings)).select(*PAIR_KEYS, "rank")
