"""Test reports and scoring variants on small synthetic tables against hand-calculated results."""

import datetime as dt
import math
from dataclasses import replace

import pytest

from tastevote.functions.attributes import GENRE_FLAGS
from tastevote.operators.metrics import calibration
from tastevote.operators.statistics import compute_monthly_trends
from tastevote.operators.tastes import compute_taste_drift
from tastevote.plans import evaluation, experiments, predictions, recommendations
from tastevote.settings import ModelSettings
from tests.awkward_data import FEED_START, table, write_tables
from tests.helpers import frame, collect_tuples

DAY_SECONDS = 86400
TRAIN_ON_ALL_SETTINGS = ModelSettings(
    min_user_ratings=1, min_movie_ratings=1, test_fraction=0
)
# Rows are (user, movie, stars, day). All users liked movie 10. Movie 20 has two old dislikes and one recent like.
TASTE_DRIFT_RATINGS = [
    *[(2, 10, 5, 0), (2, 20, 1, 0), (3, 10, 5, 0), (3, 20, 1, 0)],
    *[(4, 10, 5, 360), (4, 20, 5, 360), (1, 10, 5, 180)],
]
# Time-decay weights: 1/2 for user 1's like of movie 10; on movie 20, 1 for the like and 1/4 for each dislike.
DECAYED_LOG_ODDS = 0.5 * math.log((1 + 0.1) / (0.5 + 0.1))


def movie(movie_id, *genres):
    return (
        movie_id,
        f"Title {movie_id}",
        None,
        None,
        None,
        *(int(flag[6:] in genres) for flag in GENRE_FLAGS),
    )


def write_data_folder(folder, ratings):
    tables = {
        "ratings": [
            (line_no, *rating[:3], rating[3] * DAY_SECONDS)
            for line_no, rating in enumerate(ratings)
        ],
        "users": [
            (1, 25, "F", "cook", ""),
            (2, 29, " f", None, ""),
            (3, 999, "M", "cook", ""),
            (4, 31, "M", "", ""),
        ],
        "movies": [movie(movie_id) for movie_id in (10, 20, 30)],
        "movie_content": [(10, None, [1.0] * 32), (20, None, [2.0] * 32)],
        "score_requests": [(0, 1, 20, FEED_START)],
    }
    return write_tables(
        folder, {name: table(name, rows) for name, rows in tables.items()}
    )


def test_calibration(spark):
    scored_df = frame(
        spark,
        [(1, 1.0), (0, 0.9), (1, 0.25), (0, 0.2), (0, 0.0)],
        "liked INT, probability DOUBLE",
    )
    expected = [
        (0, 1, 0, 0, 0),
        (2, 2, 0.225, 0.5, (0.5625 + 0.04) / 2),
        (9, 2, 0.95, 0.5, 0.81 / 2),
    ]
    assert collect_tuples(calibration(scored_df)) == list(map(pytest.approx, expected))


def test_monthly_trends_change_is_null_after_missing_month(spark):
    def to_epoch_seconds(month, day):
        return int(dt.datetime(2024, month, day, tzinfo=dt.UTC).timestamp())

    rows = [
        (7, 1, to_epoch_seconds(1, 1)),
        (7, 0, to_epoch_seconds(2, 1) - 1),
        (7, 1, to_epoch_seconds(2, 1)),
        (7, 0, to_epoch_seconds(4, 9)),
    ]
    assert collect_tuples(
        compute_monthly_trends(
            frame(spark, rows, "movie_id BIGINT, liked INT, rated_at BIGINT")
        )
    ) == [
        (7, "2024-01", 2, 0.5, 2, 0.5, None),
        (7, "2024-02", 1, 1.0, 3, 2 / 3, 0.5),
        (7, "2024-04", 1, 0.0, 4, 0.5, None),
    ]


def test_taste_drift(spark):
    movies = table(
        "movies",
        [
            movie(1, "war"),
            movie(2, "war", "drama"),
            movie(3, "drama"),
            movie(4, "comedy"),
        ],
    )
    rows = [
        (1, movie_id, liked, movie_id, 0)
        for movie_id, liked in enumerate([1, 1, 1, 0, 1], start=1)
    ]
    ratings_df = frame(
        spark,
        rows,
        "user_id BIGINT, movie_id BIGINT, liked INT, rated_at BIGINT, line_no BIGINT",
    )
    # Early likes are war twice and drama once; late likes are drama and a movie missing from the movies table.
    drift_df = compute_taste_drift(
        ratings_df, spark.createDataFrame(movies), min_ratings=5
    )
    assert collect_tuples(drift_df) == [
        pytest.approx((1, 5, 1, 2 / 3, 1 / math.sqrt(5)))
    ]


def test_one_recent_like_outweighs_two_old_dislikes(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, TASTE_DRIFT_RATINGS)
    predictions_df = predictions.time_decayed_predictions(spark, data_dir)
    assert collect_tuples(predictions_df, "n_evidence", "log_odds", "prediction") == [
        pytest.approx((1, DECAYED_LOG_ODDS, 1))
    ]
    recommendations_df = recommendations.time_decayed_recommendations(
        spark, data_dir, settings=TRAIN_ON_ALL_SETTINGS
    )
    assert collect_tuples(recommendations_df.drop("probability")) == [
        pytest.approx((1, 1, 20, DECAYED_LOG_ODDS))
    ]


def test_only_short_half_lives_predict_latest_like(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, [*TASTE_DRIFT_RATINGS, (1, 20, 5, 361)])
    sweep_df = experiments.half_life_sweep(
        spark, data_dir, settings=replace(TRAIN_ON_ALL_SETTINGS, test_fraction=0.125)
    )
    assert collect_tuples(sweep_df, "half_life_days", "n_test", "accuracy") == [
        (30, 1, 1),
        (180, 1, 1),
        (36500, 1, 0),
    ]


def test_explanation_selects_movie_with_largest_positive_contribution(spark, tmp_path):
    # Movie 30 is supported by one co-rater via user 1's like of movie 10, and by two via their dislike of movie 20.
    ratings = [
        (1, 10, 5),
        (1, 20, 1),
        (2, 10, 5),
        (2, 20, 1),
        (2, 30, 5),
        (3, 10, 1),
        (3, 20, 1),
        (3, 30, 5),
    ]
    data_dir = write_data_folder(tmp_path, [(*rating, 0) for rating in ratings])
    explanations_df = recommendations.explain_recommendations(
        spark, data_dir, settings=TRAIN_ON_ALL_SETTINGS
    )
    assert collect_tuples(explanations_df) == [
        (1, 1, 30, 20, "Title 20", 0, pytest.approx(math.log(21)))
    ]


def test_segment_accuracy_equals_dislike_rate_without_training_data(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, TASTE_DRIFT_RATINGS)
    segment_metrics_df = evaluation.metrics_by_user_segment(
        spark, data_dir, replace(TRAIN_ON_ALL_SETTINGS, test_fraction=1)
    )
    assert collect_tuples(
        segment_metrics_df, "dimension", "segment", "n_test", "accuracy"
    ) == [
        *[("age", "20", 3, 1 / 3), ("age", "30", 2, 0), ("age", "unknown", 2, 0.5)],
        *[("gender", "f", 3, 1 / 3), ("gender", "m", 4, 0.25)],
        *[("occupation", "cook", 3, 1 / 3), ("occupation", "unknown", 4, 0.25)],
    ]


def test_content_score_outweighs_votes_when_share_is_at_least_half(spark, tmp_path):
    # This seed holds out user 1's like of movie 20. Its vote-based probability is 1/22, but its content matches their only other like.
    data_dir = write_data_folder(
        tmp_path, [*TASTE_DRIFT_RATINGS[:4], (1, 10, 5, 0), (1, 20, 5, 0)]
    )
    sweep_df = experiments.hybrid_share_sweep(
        spark,
        data_dir,
        settings=replace(TRAIN_ON_ALL_SETTINGS, test_fraction=0.1, seed=14),
    )
    assert collect_tuples(sweep_df, "content_share", "accuracy") == [
        (0, 0),
        (0.25, 0),
        (0.5, 1),
        (0.75, 1),
        (1, 1),
    ]
