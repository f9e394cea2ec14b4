"""Tests that maximum-coverage survey selection matches a greedy reference and that new users get the adopted survey."""

import pytest

from tastevote.operators.coverage import AudienceCoverage
from tastevote.plans.lookups import recommend_for_newcomer
from tastevote.plans.serving import adopt_survey, survey_movies
from tastevote.sources.models import Model, save_model
from tests.helpers import (
    SMALL_RATINGS,
    frame,
    make_labelled_ratings,
    random_ratings,
    collect_tuples,
)


def reference_greedy_coverage(ratings, count):
    raters = {
        movie: {user for user, rated_movie, _ in ratings if rated_movie == movie}
        for _, movie, _ in ratings
    }
    n_users, covered = len({user for user, _, _ in ratings}), set()
    for rank in range(1, min(count, len(raters)) + 1):
        best_movie = min(
            raters,
            key=lambda movie: (
                -len(raters[movie] - covered),
                -len(raters[movie]),
                movie,
            ),
        )
        movie_raters = raters.pop(best_movie)
        yield rank, best_movie, len(movie_raters), len(movie_raters - covered), len(
            covered := covered | movie_raters
        ) / n_users


@pytest.mark.parametrize(
    ("ratings", "count"),
    [
        (SMALL_RATINGS, 9),
        (random_ratings(3), 3),
        ([row for row in random_ratings(4, 200) if row[1] != 2**63 - 1], 5),
    ],
    ids=[
        "fewer movies than places",
        "everyone covered at once",
        "overlapping audiences",
    ],
)
def test_coverage_matches_greedy_reference(spark, ratings, count):
    audience = AudienceCoverage.of(make_labelled_ratings(spark, ratings))
    coverage = audience.reach(audience.widest_cover(count))
    assert collect_tuples(
        coverage, "rank", "movie_id", "n_ratings", "n_new", "coverage"
    ) == list(reference_greedy_coverage(ratings, count))


def test_new_user_recommendations_use_adopted_survey(spark, tmp_path):
    train_df = make_labelled_ratings(spark, SMALL_RATINGS).selectExpr(
        "*", "0L AS rated_at"
    )
    model = Model.from_training(
        train_df, frame(spark, [], "movie_id BIGINT, title STRING")
    )
    model_dir = save_model(model, str(tmp_path)).location
    baseline_recommendations = collect_tuples(
        recommend_for_newcomer(spark, model_dir, ["5", "0", "0"])
    )
    survey = adopt_survey(spark, model_dir, survey_length=3, required=[50])
    assert collect_tuples(survey, "rank", "movie_id", "coverage") == [
        (1, 50, 2 / 7),
        (2, 10, 6 / 7),
        (3, 70, 1),
    ]
    assert collect_tuples(survey_movies(spark, "", model_dir), "rank", "movie_id") == [
        (1, 50),
        (2, 10),
        (3, 70),
    ]
    assert (
        collect_tuples(recommend_for_newcomer(spark, model_dir, ["0", "5", "0"]))
        == baseline_recommendations
        != []
    )
