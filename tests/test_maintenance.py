"""Incremental merges are idempotent and match a full rebuild."""

import pytest

from tastevote.plans import maintenance
from tastevote.plans.predictions import predict_likes
from tastevote.plans.sql import statement
from tastevote.sources.store import open_snapshot
from tests.awkward_data import table, write_tables
from tests.comparison import assert_matches_sql, run_sql
from tests.helpers import collect_tuples


@pytest.fixture(scope="module")
def merged_dir(awkward_dir, tmp_path_factory):
    """Return a data directory with the edge-case events already merged into the ratings table."""
    columns = "row_number() OVER () AS line_no, user_id, movie_id, rating, rated_at"
    ratings = run_sql(
        awkward_dir, f"SELECT {columns} FROM ({statement('upsert_rating_events')})"
    )
    tables = {"ratings": ratings, "rating_events": table("rating_events", [])}
    return write_tables(tmp_path_factory.mktemp("merged"), tables)


def test_rating_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = maintenance.upsert_rating_events(spark, awkward_dir, str(tmp_path))
    second_run = maintenance.update_ratings(
        spark, str(tmp_path), f"{awkward_dir}/rating_events.parquet"
    )
    assert collect_tuples(second_run.drop("change_type")) == collect_tuples(
        first_run.drop("change_type")
    )
    invalid_sql = "SELECT DISTINCT event_id FROM rating_events WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5"
    assert (
        open_snapshot(spark, str(tmp_path)).table("rejected").count()
        == len(run_sql(awkward_dir, invalid_sql))
        > 0
    )


def test_refreshed_votes_match_full_rebuild(spark, awkward_dir, merged_dir, tmp_path):
    assert not maintenance.refresh_cooccurrence_counts(
        spark, awkward_dir, str(tmp_path)
    ).isEmpty()
    assert maintenance.update_votes(
        spark, str(tmp_path), f"{awkward_dir}/rating_events.parquet"
    ).isEmpty()
    assert_matches_sql(
        open_snapshot(spark, str(tmp_path)).table("votes"),
        merged_dir,
        "cooccurrence_counts",
    )


def test_label_change_retracts_previous_votes(spark, tmp_path):
    tables = {
        "ratings": table("ratings", [(1, 7, 10, 5.0, 100)]),
        "rating_events": table("rating_events", [(1, 7, 10, 2.0, 100, None)]),
    }
    store_dir = str(tmp_path / "store")
    changes = maintenance.refresh_cooccurrence_counts(
        spark, write_tables(tmp_path / "data", tables), store_dir
    )
    assert collect_tuples(changes) == [(10, 0, 10, 0, 0, 0, 1), (10, 1, 10, 1, 0, 0, 0)]
    assert collect_tuples(
        open_snapshot(spark, store_dir).table("votes").drop("weight")
    ) == [(10, 0, 10, 0, 1)]


def test_scores_requests_from_stored_votes(spark, awkward_dir, tmp_path):
    maintenance.cooccurrence_counts(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        predict_likes(spark, awkward_dir, votes_dir=str(tmp_path)),
        awkward_dir,
        "predict_likes",
    )


def test_refreshed_recommendations_match_full_rebuild(
    spark, awkward_dir, merged_dir, tmp_path
):
    refreshed_dir = str(tmp_path / "refreshed")
    rebuilt_dir = str(tmp_path / "rebuilt")
    maintenance.refresh_recommendations(spark, awkward_dir, refreshed_dir)
    assert maintenance.update_lists(
        spark, refreshed_dir, f"{awkward_dir}/rating_events.parquet"
    ).isEmpty()
    maintenance.refresh_recommendations(spark, merged_dir, rebuilt_dir)
    recs = [
        collect_tuples(open_snapshot(spark, location).table("lists"))
        for location in (refreshed_dir, rebuilt_dir)
    ]
    assert recs[0] == recs[1]


def test_catalog_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = maintenance.merge_catalog_delivery(spark, awkward_dir, str(tmp_path))
    second_run = maintenance.update_catalog(
        spark, str(tmp_path), f"{awkward_dir}/movie_lines.parquet"
    )
    assert collect_tuples(second_run) == [
        (*movie[:-1], "unchanged") for movie in collect_tuples(first_run)
    ]
    assert open_snapshot(spark, str(tmp_path)).table("rejected").count() == 3
