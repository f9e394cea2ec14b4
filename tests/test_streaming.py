"""Tests that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import datetime as dt
import math
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tastevote.operators.votes import count_votes, explode_vote_columns
from tastevote.plans import streams
from tastevote.plans.catalog import jobs
from tastevote.plans.training import fit_model
from tastevote.sources.models import ModelError, load_model
from tastevote.sources.store import Snapshot, open_snapshot
from tastevote.streaming import online_model
from tastevote.streaming.runner import TriggerSettings
from tests import awkward_data
from tests.awkward_data import FEED_START, table, write_tables
from tests.comparison import assert_matches_sql, fetch_shared_rows
from tests.helpers import run_ahead, collect_tuples

FEEDS = (
    "rating_events",
    "score_requests",
    "login_requests",
    "survey_answers",
    "rating_lines",
)
JOBS = [name for name in jobs() if name.startswith("stream_")]
MODEL_JOBS = ("stream_score_requests", "stream_login_recommendations")
START_EPOCH_SECONDS = int(FEED_START.replace(tzinfo=dt.UTC).timestamp())


def write_landing_file(data_dir, name, arrow_table):
    landing_dir = Path(data_dir, f"{name}.parquet")
    landing_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, landing_dir / "_incoming")
    (landing_dir / "_incoming").rename(
        landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
    )


def write_landing_events(data_dir, *events):
    """Write rating events given as (event ID, stars, days since feed start, arrival delay in seconds)."""
    rows = [
        (
            event_id,
            1,
            10,
            stars,
            START_EPOCH_SECONDS + day * 86400 - delay,
            FEED_START + dt.timedelta(days=day),
        )
        for event_id, stars, day, delay in events
    ]
    write_landing_file(data_dir, "rating_events", table("rating_events", rows))


def wait_for_batch(spark, output_dir, batch_id):
    deadline = time.monotonic() + 120
    while open_snapshot(spark, output_dir).properties.get("batch_id") != batch_id:
        assert time.monotonic() < deadline
        time.sleep(0.2)


@pytest.fixture(scope="module")
def resumed_results(request, spark, awkward_dir, tmp_path_factory):
    tables = awkward_data.tables()
    root = tmp_path_factory.mktemp("feeds")
    model_dir = fit_model(spark, awkward_dir)

    def run_with_restart(name, n_batches):
        data_dir = write_tables(
            root / f"{name}-{n_batches}",
            {key: tables[key] for key in tables.keys() - FEEDS},
        )
        options = {"model_dir": model_dir} if name in MODEL_JOBS else {}
        for batch_ids in (range(n_batches // 2), range(n_batches // 2, n_batches)):
            for feed in FEEDS:
                batch_size = math.ceil(len(tables[feed]) / n_batches)
                for batch_id in batch_ids:
                    write_landing_file(
                        data_dir,
                        feed,
                        tables[feed].slice(batch_id * batch_size, batch_size),
                    )
            result = getattr(streams, name)(
                spark,
                data_dir,
                output_dir=f"{data_dir}/out",
                pace=TriggerSettings(1),
                **options,
            )
        return result, open_snapshot(spark, f"{data_dir}/out")

    with run_ahead(request, run_with_restart) as results:
        yield results


@pytest.mark.parametrize("n_batches", [3, pytest.param(20, marks=pytest.mark.slow)])
@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_batches_with_restart_match_reference_sql(
    resumed_results, awkward_dir, name, n_batches
):
    result, snapshot = resumed_results[name, n_batches].result()
    assert snapshot.properties["batch_id"] == n_batches - 1
    assert_matches_sql(result, awkward_dir, name)


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_interrupted_batch_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, published
):
    write_landing_events(tmp_path, (1, 4.0, 0, 0), (2, None, 0, 0), (3, 2.0, 1, 0))
    original_commit = Snapshot.commit
    output_dir = str(tmp_path / "out")

    def fail_on_commit(*args):
        if published:
            original_commit(*args)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(Snapshot, "commit", fail_on_commit)
        streams.stream_latest_ratings(spark, str(tmp_path), output_dir)
    write_landing_events(tmp_path, (1, 4.0, 0, 0), (2, None, 0, 0), (4, 5.0, 2, 10**6))
    ratings = streams.stream_latest_ratings(spark, str(tmp_path), output_dir)
    assert collect_tuples(ratings, "event_id", "rating", "n_events") == [(3, 2.0, 3)]
    assert collect_tuples(
        open_snapshot(spark, output_dir).table("rejected"), "event_id"
    ) == [(2,)]


def test_late_events_are_routed_to_side_table(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"movies": table("movies", [])})
    write_landing_events(
        data_dir,
        (1, 4.0, 1, 86400),
        (2, 4.0, 1, 86401),
        (2, 4.0, 1, 86401),
        (3, 9.0, 1, 86401),
    )
    top_movies = streams.stream_daily_top_movies(spark, data_dir, f"{data_dir}/out")
    assert collect_tuples(top_movies) == [(FEED_START.date(), 1, 10, "Movie 10", 1, 1)]
    assert collect_tuples(
        open_snapshot(spark, f"{data_dir}/out").table("late_events"), "event_id"
    ) == [(2,)]


@pytest.mark.parametrize(
    "pace", [TriggerSettings(), TriggerSettings(files_per_batch=1)]
)
def test_events_arriving_weeks_late_are_counted_and_deduplicated(spark, tmp_path, pace):
    duplicate_event = (1, 4.0, 0, 0)
    for events in (
        [duplicate_event, (2, None, 0, 0), (3, 2.0, 40, 0)],
        [(4, 5.0, 1, 0), duplicate_event],
    ):
        write_landing_events(tmp_path, *events)
        ratings = streams.stream_latest_ratings(
            spark, str(tmp_path), f"{tmp_path}/out", pace
        )
    assert collect_tuples(ratings, "event_id", "n_events") == [(3, 3)]
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "out/checkpoint/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_small_batch_reads_only_affected_day_partitions(spark, tmp_path):
    requests = [(day, 1, 10, FEED_START + dt.timedelta(days=day)) for day in (0, 20)]
    write_landing_file(tmp_path, "score_requests", table("score_requests", requests))
    write_landing_events(tmp_path, (1, 4.0, 0, 0))
    streams.stream_request_outcomes(spark, str(tmp_path), f"{tmp_path}/out")
    # Corrupt the first day's partition in both logs so that reading either would fail.
    first_day_files = list(
        tmp_path.glob(f"out/data/**/*={START_EPOCH_SECONDS // 86400}/*.parquet")
    )
    for path in first_day_files:
        path.write_bytes(b"unreadable")
    write_landing_events(tmp_path, (2, 1.0, 21, 0))
    outcomes = streams.stream_request_outcomes(spark, str(tmp_path), f"{tmp_path}/out")
    assert len(first_day_files) == 2 and collect_tuples(
        outcomes, "request_id", "event_id"
    ) == [(0, 1), (20, 2)]


def test_hot_movie_state_is_bounded_and_late_events_update_milestone(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"ratings": table("ratings", [(1, 0, 10, 4.0, START_EPOCH_SECONDS)])}
    )

    def ingest_and_get_milestones(*events):
        rows = [
            (event_id, user, 10, 4.0, START_EPOCH_SECONDS, FEED_START)
            for event_id, user in events
        ]
        write_landing_file(data_dir, "rating_events", table("rating_events", rows))
        return collect_tuples(
            streams.stream_support_milestones(
                spark, data_dir, f"{data_dir}/out", min_support=3
            )
        )

    assert ingest_and_get_milestones(*((100 + user, user) for user in range(2000))) == [
        ("movie", 10, 1, 2000, 102)
    ]
    # Send a rater from the ratings table, a rater evicted from `earliest`, a redelivered event, and a new rater.
    assert ingest_and_get_milestones((1, 0), (2, 1500), (107, 7), (9000, 2000)) == [
        ("movie", 10, 1, 2001, 101)
    ]
    movies = (
        open_snapshot(spark, f"{data_dir}/out")
        .table("support")
        .filter("kind = 'movie'")
    )
    assert collect_tuples(movies, "earliest.partner_id") == [([0, 1500, 1],)]


def test_large_backlog_is_evaluated_in_multiple_passes_and_updates_model(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(online_model, "MAX_PERIODS", 2)
    metrics = streams.stream_online_evaluation(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(metrics, awkward_dir, "stream_online_evaluation")
    snapshot = open_snapshot(spark, str(tmp_path))
    columns = "user_id, movie_id, rating, rated_at, liked"
    for day, expected_table in (
        (FEED_START.date(), "kept"),
        (dt.date(2026, 1, 1), "merged"),
    ):
        assert collect_tuples(
            online_model.get_model_ratings_before(snapshot, day)
        ) == sorted(fetch_shared_rows(awkward_dir, expected_table, columns))
    model = load_model(spark, str(tmp_path))
    latest_day = collect_tuples(metrics)[-1][0]
    assert collect_tuples(model.ratings.drop("source")) == collect_tuples(
        online_model.get_model_ratings_before(snapshot, latest_day)
    )
    assert collect_tuples(explode_vote_columns(model.vote_columns)) == collect_tuples(
        explode_vote_columns(count_votes(model.ratings).columns)
    )


def test_raw_files_are_ingested_incrementally(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    assert streams.watch_rating_folder(spark, str(landing_dir), output_dir).isEmpty()
    # Synthetic files, one of which contains a malformed line.
    for name, content in (
        ("b.tsv", b"1\t2\t5\t9\r\n\r\noops\r\n"),
        ("a.tsv", b"1\t3\t2\t9"),
    ):
        (landing_dir / name).write_bytes(content)
        counts = streams.watch_rating_folder(spark, str(landing_dir), output_dir)
    snapshot = open_snapshot(spark, output_dir)
    assert collect_tuples(counts) == [("a.tsv", 1, 0, 0, 0), ("b.tsv", 1, 1, 1, 1)]
    assert collect_tuples(snapshot.table("ratings")) == [
        (1, 2, 5.0, 9, 1),
        (1, 3, 2.0, 9, 0),
    ]
    assert collect_tuples(snapshot.table("rejected"), "file_name", "line") == [
        ("b.tsv", "oops\r")
    ]


@pytest.mark.parametrize("name", MODEL_JOBS)
def test_serving_requires_trained_model(spark, awkward_dir, tmp_path, name):
    with pytest.raises(ModelError, match="Run train_model first"):
        getattr(streams, name)(spark, awkward_dir, model_dir=str(tmp_path))


def test_job_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    write_landing_events(tmp_path, (1, 4.0, 0, 0))
    output_dir = str(tmp_path / "out")
    existing_query_ids = {query.id for query in spark.streams.active}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.stream_latest_ratings,
            spark,
            str(tmp_path),
            output_dir,
            TriggerSettings(interval="1 second"),
        )
        try:
            wait_for_batch(spark, output_dir, 0)
            write_landing_events(tmp_path, (2, 1.0, 1, 0))
            wait_for_batch(spark, output_dir, 1)
        finally:
            for query in spark.streams.active:
                if query.id not in existing_query_ids:
                    query.processAllAvailable()
                    query.stop()
        assert collect_tuples(future.result(), "event_id", "n_events") == [(2, 2)]
