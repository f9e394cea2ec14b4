"""Approximate jobs match the exact results within their error bounds."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby, product

import numpy as np
import pytest

from tastevote.operators.lookalikes import generate_candidate_pairs, find_similar_users
from tastevote.plans.audience import like_minded_users, user_taste_clusters
from tastevote.plans.evaluation import metric_confidence_intervals
from tastevote.plans.exploration import approx_distinct_raters, approx_support_quantiles
from tastevote.plans.recommendations import approx_recommendations
from tastevote.plans.sql import statement
from tastevote.sources.store import open_snapshot
from tests.comparison import fetch_shared_rows, fetch_sql_rows
from tests.helpers import make_labelled_ratings, collect_tuples


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir):
    return (
        awkward_dir
        if request.param == "awkward"
        else f"{request.getfixturevalue('data_root')}/sf0.01"
    )


def assert_finds_similar_pairs(actual, ratings):
    opinions = defaultdict(set)
    for user, movie, rating in ratings:
        opinions[user].add((movie, rating >= 4))
    exact = set()
    for user, other in combinations(
        sorted(user for user in opinions if len(opinions[user]) >= 20), 2
    ):
        n_agree = len(opinions[user] & opinions[other])
        if (similarity := n_agree / len(opinions[user] | opinions[other])) >= 0.5:
            exact.add((user, other, n_agree, similarity))
    missed = exact - set(actual)
    assert exact and len(set(actual)) == len(actual) and set(actual) <= exact
    assert len(missed) <= len(exact) / 10 and all(pair[3] < 1 for pair in missed)


def test_like_minded_users(spark, data_dir):
    ratings = fetch_shared_rows(data_dir, "kept", "user_id, movie_id, rating")
    assert_finds_similar_pairs(
        collect_tuples(like_minded_users(spark, data_dir)), ratings
    )


def test_finds_similar_users_at_threshold_and_among_duplicate_profiles(spark):
    rng = random.Random(8)
    ratings = [(user, movie, 5) for user in range(-100, 0) for movie in range(20)]
    ratings += [(-101, movie, 5) for movie in range(25)] + [
        (-102, movie, 1) for movie in range(20)
    ]
    for pair_id in range(100):
        movies = [(movie, rng.randint(1, 5)) for movie in rng.sample(range(300), 40)]
        ratings += [(2 * pair_id, *rating) for rating in movies[:30]]
        ratings += [(2 * pair_id + 1, *rating) for rating in movies[10:]]
    assert_finds_similar_pairs(
        collect_tuples(find_similar_users(make_labelled_ratings(spark, ratings))),
        ratings,
    )


def test_skewed_bucket_is_split_across_tasks_and_emits_each_pair_once(spark, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(200).selectExpr(
        "id AS profile", "30L AS size", "array(id % 2, 10L, 11L) AS buckets"
    )
    pairs = (
        generate_candidate_pairs(skewed_df, 0.5, block_size=20)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(tuple(sorted(row[:2])) for row in pairs) == list(
        combinations(range(200), 2)
    )
    assert max(Counter(row.task for row in pairs).values()) < 0.3 * len(pairs)


def test_distinct_raters_are_within_five_percent(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""WITH {statement("shared/genres")}
        SELECT genre, coalesce(month, 'ALL') AS period, count(*), count(DISTINCT user_id)
        FROM (SELECT *, strftime(make_timestamp(rated_at * 1000000), '%Y-%m') AS month FROM ratings)
        JOIN genres USING (movie_id) WHERE rating BETWEEN 1 AND 5 GROUP BY genre, ROLLUP (month)""",
    )
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in sorted(exact)
    ]
    assert collect_tuples(approx_distinct_raters(spark, data_dir)) == expected


def test_support_quantiles_are_within_rank_error_bound(spark, data_dir):
    quantiles = collect_tuples(approx_support_quantiles(spark, data_dir))
    assert [row[:2] for row in quantiles] == list(
        product(["movie", "user"], [10, 25, 50, 75, 90, 99])
    )
    for kind, pct, n_ratings in quantiles:
        counts = sorted(
            Counter(fetch_shared_rows(data_dir, "kept", f"{kind}_id")).values()
        )
        rank = math.ceil(pct * len(counts) / 100)
        tolerance = math.ceil(len(counts) / 1000)
        assert n_ratings in counts[max(rank - 1 - tolerance, 0) : rank + tolerance]


def test_approx_recommendations_reach_ninety_percent_recall(spark, data_dir):
    query_prefix = f"WITH {statement('shared/training_lists')} SELECT user_id, movie_id"
    candidates = {
        row[:2]: row[2]
        for row in fetch_sql_rows(data_dir, f"{query_prefix}, log_odds FROM candidates")
    }
    exact = set(fetch_sql_rows(data_dir, f"{query_prefix} FROM lists"))
    actual = collect_tuples(approx_recommendations(spark, data_dir))
    assert all(
        log_odds == pytest.approx(candidates[user, movie], abs=2e-9)
        for user, movie, _, log_odds in actual
    )
    assert len(exact & {row[:2] for row in actual}) >= 0.9 * len(exact)
    for _, entries in groupby(
        sorted(actual, key=lambda row: (row[0], -row[3], row[1])), lambda row: row[0]
    ):
        ranks = [row[2] for row in entries]
        assert ranks == list(range(1, 11))[: len(ranks)]


def test_approx_recommendations_prune_most_movies(spark, data_root, caplog):
    caplog.set_level("INFO", "tastevote")
    approx_recommendations(spark, f"{data_root}/sf0.1")
    n_scored, n_movies = map(
        int, re.search(r"movies scored (\d+), of (\d+)", caplog.text).groups()
    )
    assert n_scored < n_movies / 5


def test_confidence_intervals_match_reference_bootstrap(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    count_exprs = ", ".join(
        f"count(*) FILTER (2 * liked + prediction = {cell})" for cell in range(4)
    )
    user_counts = np.array(
        fetch_sql_rows(
            data_dir,
            f"SELECT {count_exprs} FROM ({statement('holdout_predictions')}) GROUP BY user_id",
        )
    )
    rng = np.random.default_rng(1)
    tn, fp, fn, tp = np.array(
        [
            user_counts.sum(0),
            *(rng.choice(user_counts, len(user_counts)).sum(0) for _ in range(10_000)),
        ]
    ).T
    reference = {
        "accuracy": (tp + tn) / (tp + tn + fp + fn),
        "precision": tp / (tp + fp),
        "recall": tp / (tp + fn),
        "f1": 2 * tp / (2 * tp + fp + fn),
    }
    rows = collect_tuples(metric_confidence_intervals(spark, data_dir))
    assert [row[0] for row in rows] == sorted(reference)
    for metric, estimate, *interval in rows:
        low, high = np.quantile(reference[metric][1:], [0.025, 0.975])
        assert estimate == pytest.approx(reference[metric][0])
        assert interval == pytest.approx([low, high], abs=(high - low) / 10)


def test_taste_clusters_have_low_within_cluster_variance(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    feature_expr = "avg(CASE WHEN COLUMNS('^genre_') = 1 THEN 2 * liked - 1 ELSE 0 END)"
    users = fetch_sql_rows(
        data_dir,
        f"""WITH {statement("shared/kept")} SELECT user_id, count(*) AS n, {feature_expr}
        FROM kept JOIN movies USING (movie_id) GROUP BY user_id HAVING n >= 20 ORDER BY user_id""",
    )
    assignments = collect_tuples(user_taste_clusters(spark, data_dir, str(tmp_path)))
    assert [row[:2] for row in assignments] == [row[:2] for row in users]

    features = np.array([row[2:] for row in users])
    clusters = np.array([row[2] for row in assignments])
    assert set(clusters) == set(range(8))
    centroids = np.array(
        [features[clusters == cluster].mean(axis=0) for cluster in range(8)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert ((features - centroids[clusters]) ** 2).sum() <= 0.65 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    summaries = collect_tuples(open_snapshot(spark, str(tmp_path)).table("clusters"))
    np.testing.assert_allclose([row[2] for row in summaries], centroids, atol=1e-12)
