"""Pruned top-k search matches exhaustive scoring while computing only a fraction of the scores."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastevote.functions.arrays import SparseRows, find_sorted_indices
from tastevote.operators import ranking
from tastevote.operators.bundles import serialize_bundles, deserialize_bundles
from tastevote.operators.grid import TaskGrid
from tastevote.operators.pruning import CandidateMovies, TopKSearch
from tastevote.operators.ranking import RankingConfig, recommend
from tastevote.operators.votes import count_votes, votes_from_columns
from tastevote.workspace import materialize
from tests.helpers import make_labelled_ratings, random_ratings, collect_tuples


def search(
    term_matrix,
    histories,
    weights,
    count,
    min_score,
    capacity,
    seed_movies=None,
    strip=None,
):
    """Return each user's top-k movies and the search counters. `term_matrix` is history movies x target movies."""
    history_rows = SparseRows(pa.chunked_array([histories], pa.list_(pa.int64())))
    weights = None if weights is None else np.concatenate(weights)

    def build_candidates(movies):
        terms = term_matrix.T[movies]
        columns = SparseRows(
            pa.chunked_array([[np.flatnonzero(column) for column in terms]]),
            like=history_rows,
        )
        return CandidateMovies(
            columns,
            terms[terms != 0],
            np.append(
                find_sorted_indices(movies, history_rows.vocabulary.to_numpy()), -1
            ),
        )

    if seed_movies is not None:
        seed_search = TopKSearch(history_rows, weights, count, min_score)
        seed_search.raise_floors(build_candidates(seed_movies), capacity)
        min_score = seed_search.floors
    strip = np.arange(len(term_matrix)) if strip is None else strip
    top_k_search = TopKSearch(history_rows, weights, count, min_score)
    recs = [[] for _ in histories]
    for batch in top_k_search.run(build_candidates(strip), capacity):
        for user, movie, score in zip(*batch):
            recs[user].append((-score, strip[movie]))
    return [sorted(user_recs)[:count] for user_recs in recs], top_k_search.work


def reference_recommendations(term_matrix, history, weights, count, min_score):
    scores = sum(
        weight * term_matrix[movie] for movie, weight in zip(history, weights)
    ).round(9)
    unseen = [
        (-score, movie)
        for movie, score in enumerate(scores)
        if movie not in history and score >= min_score
    ]
    return sorted(unseen)[:count]


@settings(deadline=None, database=None, max_examples=300)
@given(
    seed=st.integers(0, 10**6),
    n_movies=st.sampled_from([1, 5, 70, 300]),
    density=st.sampled_from([0, 0.02, 1]),
    tied=st.booleans(),
    weighted=st.booleans(),
    count=st.sampled_from([1, 10, 64]),
    min_score=st.sampled_from([-np.inf, 0.0, 0.12]),
    capacity=st.sampled_from([500, 10**6]),
    n_favourites=st.sampled_from([0, 0, 40, 300]),
)
def test_pruned_search_matches_exhaustive_scoring(
    seed, n_movies, density, tied, weighted, count, min_score, capacity, n_favourites
):
    rng = np.random.default_rng(seed)
    shape = (n_movies, n_movies)
    term_matrix = (
        rng.choice(np.log([1 / 11, 11, 11, 11]), shape)
        if tied
        else rng.normal(rng.normal(size=n_movies), 1, shape)
    )
    term_matrix *= rng.random(shape) < density
    histories = [
        np.sort(rng.permutation(n_movies)[:length])
        for length in (1, 2, 3, 20, 40, 290, 300)
    ]
    weights = [
        rng.random(len(history)) ** 8 if weighted else np.ones(len(history))
        for history in histories
    ]
    seed_movies = (
        np.sort(rng.permutation(n_movies)[:n_favourites]) if n_favourites else None
    )
    recs, _ = search(
        term_matrix,
        histories,
        weights if weighted else None,
        count,
        min_score,
        capacity,
        seed_movies,
    )
    assert recs == [
        reference_recommendations(term_matrix, *profile, count, min_score)
        for profile in zip(histories, weights)
    ]


def test_pruning_skips_most_blocks_and_scores_few_pairs():
    rng = np.random.default_rng(1)
    term_matrix = rng.normal(rng.normal(size=1000), 0.3, (1000, 1000))
    histories = [np.sort(rng.permutation(1000)[:40]) for _ in range(200)]
    _, stats = search(term_matrix, histories, None, 10, 0.12, 10**7)
    assert (
        stats["pairs"] == 200 * 1000
        and stats["bounded"] < 0.15 * stats["pairs"]
        and stats["scored"] < 200 * 15
    )


def test_seeds_from_other_strips_raise_lower_bound_but_are_not_returned():
    term_matrix = np.tile(np.arange(1.0, 101), (100, 1))
    recs, stats = search(
        term_matrix,
        [np.array([0, 99])],
        None,
        3,
        0.0,
        10**6,
        np.arange(90, 100),
        np.arange(97),
    )
    assert recs[0][0] == (-2 * 97, 96) and stats["scored"] <= 2


@pytest.mark.parametrize("source", ["counted", "weighted", "stored"])
def test_seed_lower_bounds_do_not_change_recommendations(
    spark, set_conf, monkeypatch, source
):
    ratings = materialize(
        make_labelled_ratings(spark, random_ratings(8, 60, 150)).selectExpr(
            "*", "1 / (3 + movie_id % 2) AS w"
        )
    )
    set_conf("spark.tastevote.valuesPerStrip", 8000)
    votes = count_votes(
        ratings, weight="w" if source == "weighted" else None
    ).materialized()
    votes = votes_from_columns(votes.columns, ratings) if source == "stored" else votes
    expected = collect_tuples(recommend(votes, RankingConfig(150)).filter("rank <= 10"))
    monkeypatch.setattr(ranking, "_ENTRIES_WORTH_FLOORS", 0)
    set_conf("spark.tastevote.valuesPerShard", 1000)
    assert votes.extent.grid_for_entries(votes.extent.n_ratings).shards > 1
    assert (
        10 < ranking._select_seed_columns(votes.columns).count() < 100
        and collect_tuples(recommend(votes)) == expected
    )


def test_user_shard_assignment_is_independent_of_bundle_size(spark, set_conf):
    votes = count_votes(
        materialize(make_labelled_ratings(spark, random_ratings(3)))
    ).materialized()
    grid = TaskGrid(1, 3)

    def collect_shard_assignments():
        with_bounds = ranking._with_score_lower_bounds(
            votes.columns, votes.histories, grid.in_parts(spark), RankingConfig()
        )
        rows = grid.scatter_parts(with_bounds).toArrow()
        user_batches = (
            batch["user_id"].to_pylist() for batch in deserialize_bundles(rows)
        )
        return sorted(
            (user, shard)
            for users, shard in zip(user_batches, rows["shard"].to_pylist())
            for user in users
        ), len(rows)

    expected, n_large_bundles = collect_shard_assignments()
    set_conf("spark.tastevote.bytesPerChunk", 1)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    actual, n_small_bundles = collect_shard_assignments()
    assert expected == actual and n_large_bundles < n_small_bundles == len(actual) == 40


def test_bundle_serialization_is_compact_and_round_trips():
    rng = np.random.default_rng(2)
    movies = rng.integers(2**62, size=500)
    rows = pa.table(
        {
            "user_id": range(9000),
            "history_ids": [np.unique(rng.choice(movies, 40)) for _ in range(9000)],
        }
    )
    bundles = pa.concat_tables(pa.table(row) for row in serialize_bundles(rows, 7))
    assert pa.Table.from_batches(deserialize_bundles(bundles)).equals(rows)
    assert bundles["part"].to_pylist() == [7] * 3 and bundles.nbytes < rows.nbytes / 3
