"""Streaming jobs over the tables in a data folder.

New files may arrive in a folder-backed table at any time. Rerun a job with the same `output_dir` to process them
incrementally, or set a trigger interval in `pace` to keep the job running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastevote.operators.dataset import with_titles
from tastevote.operators.frames import aggregate
from tastevote.operators.ordering import get_top_n_per_group
from tastevote.operators.ranking import RankingConfig
from tastevote.plans.training import fit_model
from tastevote.settings import (
    RECOMMENDATION_COUNT,
    MIN_PROBABILITY,
    MIN_SUPPORT,
    SURVEY_LENGTH,
)
from tastevote.sources.delimited import RATING_FILE, stream_lines
from tastevote.sources.models import load_model
from tastevote.sources.tables import read_table, stream_table, table_path
from tastevote.streaming import ingestion, monitoring, online_model, serving
from tastevote.streaming.runner import DEFAULT_TRIGGER, TriggerSettings
from tastevote.workspace import resolve_output_folder


def watch_rating_folder(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None = None,
    pace: TriggerSettings = DEFAULT_TRIGGER,
) -> DataFrame:
    """Ingest raw rating files as they land in a folder, and return good, rejected and blank line counts per file."""
    lines = stream_lines(spark, input_path, RATING_FILE, pace.files_per_batch)
    snapshot = ingestion.ingest_rating_lines(
        lines, resolve_output_folder(spark, output_dir), pace
    )
    sum_exprs = {name: f"sum({name})" for name in ingestion.LINE_COUNT_EXPRS}
    return aggregate(snapshot.table("file_counts"), ["file_name"], **sum_exprs)


def stream_rating_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = DEFAULT_TRIGGER,
) -> DataFrame:
    """Ingest the `rating_lines` table incrementally, and return good, rejected and blank line counts per file."""
    return watch_rating_folder(
        spark, table_path(data_dir, "rating_lines"), output_dir, pace
    )


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain the latest rating for each user-movie pair from the event stream."""
    events = _read_event_stream(spark, data_dir, pace)
    return ingestion.track_latest_ratings(
        events, resolve_output_folder(spark, output_dir), pace
    ).table("ratings")


def stream_daily_top_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    length: int = SURVEY_LENGTH,
    max_delay_hours: int = 24,
    pace: TriggerSettings = DEFAULT_TRIGGER,
) -> DataFrame:
    """Track the most-rated movies per day to keep the survey current. Late events are excluded from the counts."""
    events = _read_event_stream(spark, data_dir, pace)
    snapshot = ingestion.track_daily_counts(
        events, resolve_output_folder(spark, output_dir), max_delay_hours, pace
    )
    top_movies = get_top_n_per_group(
        snapshot.table("daily_counts"),
        ["rating_day"],
        ["n_ratings DESC", "movie_id"],
        length,
    )
    top_movies_with_titles = with_titles(
        top_movies, read_table(spark, data_dir, "movies")
    )
    return top_movies_with_titles.select(
        "rating_day", "rank", "movie_id", "title", "n_ratings", "n_liked"
    )


def stream_survey_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = DEFAULT_TRIGGER,
) -> DataFrame:
    """Build each new user's profile incrementally from the stream of survey answers."""
    answers = stream_table(spark, data_dir, "survey_answers", pace.files_per_batch)
    return ingestion.track_survey_profiles(
        answers, resolve_output_folder(spark, output_dir), pace
    ).table("profiles")


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    pace: TriggerSettings = DEFAULT_TRIGGER,
) -> DataFrame:
    """Serve a stream of scoring requests from a saved model. Trains a model first if `model_dir` is omitted."""
    model = load_model(spark, model_dir or fit_model(spark, data_dir))
    requests = stream_table(spark, data_dir, "score_requests", pace.files_per_batch)
    return serving.serve_score_requests(
        model, requests, resolve_output_folder(spark, output_dir), pace
    ).table("answers")


def stream_login_recommendations(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    length: int = RECOMMENDATION_COUNT,
    min_probability: float = MIN_PROBABILITY,
    pace: TriggerSettings = DEFAULT_TRIGGER,
) -> DataFrame:
    """Return each login's recommendations, or why there are none. Trains a model first if `model_dir` is omitted."""
    model = load_model(spark, model_dir or fit_model(spark, data_dir))
    logins = stream_table(spark, data_dir, "login_requests", pace.files_per_batch)
    ranking_config = RankingConfig(length, min_probability, model.settings.smoothing)
    return serving.serve_login_recommendations(
        model, logins, resolve_output_folder(spark, output_dir), ranking_config, pace
    ).table("answers")


def stream_support_milestones(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: int = MIN_SUPPORT,
    pace: TriggerSettings = DEFAULT_TRIGGER,
) -> DataFrame:
    """Record the event at which each user and movie reaches the dataset's minimum support threshold."""
    ratings = read_table(spark, data_dir, "ratings")
    events = _read_event_stream(spark, data_dir, pace)
    snapshot = monitoring.track_support_milestones(
        ratings, events, resolve_output_folder(spark, output_dir), min_support, pace
    )
    return snapshot.table("milestones")


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    within_hours: int = 24,
    pace: TriggerSettings = DEFAULT_TRIGGER,
) -> DataFrame:
    """Collect live ground truth by matching each scoring request to the user's rating in the next `within_hours`."""
    requests = stream_table(spark, data_dir, "score_requests", pace.files_per_batch)
    events = _read_event_stream(spark, data_dir, pace)
    snapshot = monitoring.track_request_outcomes(
        requests, events, resolve_output_folder(spark, output_dir), within_hours, pace
    )
    return snapshot.table("outcomes")


def stream_online_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = DEFAULT_TRIGGER,
) -> DataFrame:
    """Evaluate the model on each day's new ratings before training on them (prequential evaluation)."""
    ratings = read_table(spark, data_dir, "ratings")
    events = _read_event_stream(spark, data_dir, pace)
    return online_model.track_online_quality(
        ratings, events, resolve_output_folder(spark, output_dir), pace
    ).table("metrics")


def _read_event_stream(
    spark: SparkSession, data_dir: str, pace: TriggerSettings
) -> DataFrame:
    return stream_table(spark, data_dir, "rating_events", pace.files_per_batch)
