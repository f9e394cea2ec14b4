"""Tests for scoring and top-N ranking against worked examples and a naive reference implementation."""

import math
from collections import defaultdict
from fractions import Fraction

import pytest

from tastevote.functions.scores import format_percentage
from tastevote.operators.grid import TaskGrid
from tastevote.operators.ranking import (
    RankingConfig,
    rank_audiences_per_shard,
    rank_audiences,
    recommend,
)
from tastevote.operators.replay import score_folds, score_point_in_time
from tastevote.operators.scoring import list_evidence, score_likelihoods, score_pairs
from tastevote.operators.votes import (
    CELL_KEY,
    count_votes,
    explode_vote_columns,
    compute_vote_deltas,
    votes_from_cells,
)
from tests.helpers import (
    SMALL_RATINGS,
    frame,
    make_labelled_ratings,
    pairs,
    random_ratings,
    collect_tuples,
)


def group_labels_by_user(ratings):
    labels_by_user = defaultdict(dict)
    for user, movie, stars in ratings:
        labels_by_user[user][movie] = stars >= 4
    return dict(labels_by_user)


def reference_odds(labels_by_user, user, movie, smoothing=Fraction(1, 10)):
    """Return the exact odds of a like and the number of history movies that contribute votes."""
    odds, n_evidence = Fraction(1), 0
    for history_movie, label in labels_by_user.get(user, {}).items():
        neighbors = [
            labels
            for other, labels in labels_by_user.items()
            if other != user and labels.get(history_movie) == label
        ]
        votes = [labels[movie] for labels in neighbors if movie in labels]
        odds *= (votes.count(True) + smoothing) / (votes.count(False) + smoothing)
        n_evidence += bool(votes)
    return odds, n_evidence


def reference_candidates(ratings, min_probability):
    labels_by_user = group_labels_by_user(ratings)
    movies = {movie for _, movie, _ in ratings}
    unrated = [
        (user, movie)
        for user in labels_by_user
        for movie in movies - labels_by_user[user].keys()
    ]
    scored = [
        (reference_odds(labels_by_user, user, movie)[0], user, movie)
        for user, movie in unrated
    ]
    return [entry for entry in scored if entry[0] / (1 + entry[0]) >= min_probability]


def top_n_per_group(entries, n):
    """Rank (odds, group, item) tuples and return the top n per group as (group, rank, item)."""
    ranked_by_group = defaultdict(list)
    for _, group, item in sorted(entries, key=lambda entry: (-entry[0], entry[2])):
        ranked_by_group[group].append((group, len(ranked_by_group[group]) + 1, item))
    return sorted(entry for ranked in ranked_by_group.values() for entry in ranked[:n])


def assert_matches_reference(row, labels_by_user):
    odds, n_evidence = reference_odds(labels_by_user, row.user_id, row.movie_id)
    assert (row.n_evidence, row.prediction) == (
        n_evidence,
        n_evidence > 0 and odds >= 1,
    )
    assert row.log_odds == pytest.approx(math.log(odds), abs=1e-9)


@pytest.mark.parametrize(("smoothing", "column"), [(0.1, 1), (1.0, 2)])
def test_scores_match_worked_example(spark, smoothing, column):
    expected = {
        (1, 30): (1, 0.65625, 0.6),
        (1, 40): (0, 0.008197, 0.2),
        (1, 50): (1, 0.5, 0.5),  # an exact tie predicts a like
        (1, 60): (0, 0.5, 0.5),  # the only rater disagrees with the user
        (1, 70): (0, 0.5, 0.5),  # no shared history
        (1, 99): (0, 0.5, 0.5),
        (99, 10): (0, 0.5, 0.5),
        (None, None): (0, 0.5, 0.5),
        (6, 70): (0, 0.5, 0.5),  # the user is the only rater
        (1, 10): (1, 0.998466, 0.923077),  # the target is part of the history
    }
    scored = score_pairs(
        count_votes(make_labelled_ratings(spark, SMALL_RATINGS)),
        pairs(spark, expected),
        smoothing,
    ).collect()
    assert {
        (row.user_id, row.movie_id): (row.prediction, round(row.probability, 6))
        for row in scored
    } == {pair: (values[0], values[column]) for pair, values in expected.items()}


def test_evidence_matches_worked_example(spark):
    evidence = list_evidence(
        count_votes(make_labelled_ratings(spark, SMALL_RATINGS)),
        pairs(spark, [(1, 30), (1, 30), (1, 60)]),
    )
    assert collect_tuples(evidence) == [
        (1, 30, 10, 1, 3, 3, 2, 1),
        (1, 30, 20, 0, 3, 2, 1, 1),
        (1, 60, 10, 1, 1, 0, 0, 0),
    ]


def test_long_history_does_not_underflow(spark):
    ratings = [(user, movie, 5) for user in (1, 2, 3) for movie in range(1, 1201)]
    ratings += [(2, 0, 5), (3, 0, 1), (4, 1, 5), (4, 0, 1)]
    row = score_likelihoods(
        count_votes(make_labelled_ratings(spark, ratings)), pairs(spark, [(1, 0)]), 0.1
    ).first()
    assert math.exp(row.log_high) == 0 and math.isfinite(row.log_high)
    assert (row.probability, row.prediction) == (0.34375, 0)


@pytest.mark.parametrize(
    "source", ["counted", "counted for the targets", "stored cells"]
)
def test_scores_match_reference(spark, fine_grid, source):
    ratings = random_ratings(1)
    labels_by_user = group_labels_by_user(ratings)
    ratings_df = make_labelled_ratings(spark, ratings)
    targets_df = pairs(
        spark,
        [
            (user, movie)
            for user in labels_by_user
            for movie in (2**63 - 1, -(2**63), *range(0, 30, 2))
        ],
    )
    votes = count_votes(
        ratings_df, targets=targets_df if source == "counted for the targets" else None
    )
    if source == "stored cells":
        votes = votes_from_cells(explode_vote_columns(votes.columns), ratings_df)
    grid = votes.extent.grid
    assert grid.strips > 1 and grid.shards > 1
    scored = score_pairs(votes, targets_df).collect()
    assert len(scored) == targets_df.count()
    for row in scored:
        assert_matches_reference(row, labels_by_user)


def test_multilevel_shard_merge_and_fan_out_preserve_results(spark, set_conf):
    ratings = random_ratings(2)
    baseline_cells = collect_tuples(
        explode_vote_columns(count_votes(make_labelled_ratings(spark, ratings)).columns)
    )
    set_conf("spark.tastevote.valuesPerShard", 8)
    votes = count_votes(make_labelled_ratings(spark, ratings))
    assert votes.extent.grid.shards > 32
    assert collect_tuples(explode_vote_columns(votes.columns)) == baseline_cells
    assert collect_tuples(
        recommend(votes), "user_id", "rank", "movie_id"
    ) == top_n_per_group(reference_candidates(ratings, 0.53), 10)


def test_grid_scales_with_data_size_up_to_task_limit(spark):
    assert TaskGrid.sized(spark, 0, 0) == TaskGrid(1, 2)
    assert TaskGrid.sized(spark, 7.5, 2**38) == TaskGrid(8, 2**13)
    assert (
        TaskGrid.sized(spark, 7.5, 2**40)
        == TaskGrid.sized(spark, 7.5, 2**50)
        == TaskGrid(8, 2**14)
    )


@pytest.mark.parametrize("min_probability", [0.53, 0.5, 0.0])
def test_recommendations_match_reference(spark, fine_grid, min_probability):
    ratings = [*random_ratings(3), (77, 777, 5)]
    recommendations = recommend(
        count_votes(make_labelled_ratings(spark, ratings)),
        RankingConfig(12, min_probability),
    )
    assert collect_tuples(
        recommendations, "user_id", "rank", "movie_id"
    ) == top_n_per_group(reference_candidates(ratings, min_probability), 12)


def test_audiences_match_reference(spark, fine_grid):
    ratings = random_ratings(4)
    ratings += [
        (clone_id, movie, stars)
        for clone_id in range(100, 110)
        for user, movie, stars in ratings
        if user == 3
    ]
    candidates = [
        (odds, movie, user) for odds, user, movie in reference_candidates(ratings, 0.53)
    ]
    audiences = rank_audiences(
        count_votes(make_labelled_ratings(spark, ratings)), RankingConfig(3)
    )
    assert collect_tuples(audiences, "movie_id", "rank", "user_id", "n_candidates") == [
        (*entry, sum(movie == entry[0] for _, movie, _ in candidates))
        for entry in top_n_per_group(candidates, 3)
    ]


def test_each_shard_keeps_only_top_n_users_per_movie(spark, fine_grid, set_conf):
    set_conf("spark.tastevote.valuesPerShard", 1000)
    votes = count_votes(make_labelled_ratings(spark, random_ratings(4, n_users=200)))
    sizes = (
        rank_audiences_per_shard(votes, RankingConfig(2)).groupBy("movie_id").count()
    )
    assert max(n for _, n in collect_tuples(sizes)) == 2 * votes.extent.grid.shards


def test_scores_folds_beyond_single_pass_limit(spark):
    ratings = [
        (*rating, index % 70 + 1) for index, rating in enumerate(random_ratings(7))
    ]
    ratings_df = frame(
        spark, ratings, "user_id BIGINT, movie_id BIGINT, rating INT, fold INT"
    )
    scored = score_folds(
        ratings_df.selectExpr("*", "int(rating >= 4) AS liked"), 70
    ).collect()
    assert len(scored) == len(ratings)
    for row in scored:
        assert_matches_reference(
            row,
            group_labels_by_user(
                rating[:3] for rating in ratings if rating[3] != row.fold
            ),
        )


def test_recommends_for_profiles_not_in_model(spark):
    profiles = make_labelled_ratings(
        spark, [(1, 10, 5), (1, 20, 2), (100, 10, 5), (101, 12345, 5)]
    )
    recommendations = recommend(
        count_votes(make_labelled_ratings(spark, SMALL_RATINGS)), profiles=profiles
    )
    assert collect_tuples(
        recommendations.selectExpr(
            "user_id", "rank", "movie_id", "round(probability, 6)"
        )
    ) == [
        (1, 1, 30, 0.65625),
        (100, 1, 50, 0.916667),
        (100, 2, 30, 0.65625),
    ]


def test_applying_vote_deltas_matches_full_recompute(spark, fine_grid):
    old_df = make_labelled_ratings(spark, random_ratings(5))
    new_df = make_labelled_ratings(spark, random_ratings(6))
    cells = explode_vote_columns(count_votes(old_df).columns).unionByName(
        compute_vote_deltas(old_df, new_df)
    )
    summed = cells.groupBy(*CELL_KEY).sum("n_high", "n_low")
    assert [cell for cell in collect_tuples(summed) if any(cell[3:])] == collect_tuples(
        explode_vote_columns(count_votes(new_df).columns)
    )


def test_point_in_time_scores_match_per_period_models(spark, fine_grid):
    # Ratings arriving in period 40 are older than those from period 1, so they never overwrite them.
    batches = [(0, 0, 7), (1, 2, 8), (40, 1, 9), (63, 3, 10)]
    versions = [
        (*rating, since, recency)
        for since, recency, seed in batches
        for rating in random_ratings(seed, 20, 20)[::2]
    ]
    versions_df = frame(
        spark,
        versions,
        "user_id BIGINT, movie_id BIGINT, rating INT, since INT, age INT",
    )
    targets = [
        (user, movie, period)
        for user in range(18)
        for movie in range(8)
        for period in (0, 1, 39, 40, 63)
    ]
    targets_df = frame(spark, targets, "user_id BIGINT, movie_id BIGINT, period INT")
    scored = score_point_in_time(
        versions_df.selectExpr("*", "int(rating >= 4) AS liked"),
        ["age"],
        targets_df,
        64,
    ).collect()
    assert len(scored) == len(targets)
    oldest_first = sorted(versions, key=lambda version: version[4])
    for row in scored:
        assert_matches_reference(
            row,
            group_labels_by_user(
                version[:3] for version in oldest_first if version[3] <= row.period
            ),
        )


def test_percentages_round_half_to_even(spark):
    shares = frame(spark, [(0.65625,), (11 / 12,), (1.0,)], "share DOUBLE")
    assert collect_tuples(shares.select(format_percentage("share"))) == [
        ("100.00%",),
        ("65.62%",),
        ("91.67%",),
    ]


@pytest.mark.parametrize(
    "rules", [{"smoothing": 0}, {"length": 0}, {"min_probability": 1}]
)
def test_rejects_invalid_ranking_config(rules):
    with pytest.raises(ValueError, match=next(iter(rules))):
        RankingConfig(**rules)
