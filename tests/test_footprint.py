"""Task memory usage and output size stay bounded regardless of input volume."""

import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
import pytest

from tastevote.operators import (
    columns,
    factorization,
    frames,
    grid,
    lookalikes,
    ranking,
    replay,
    scoring,
    votes,
)
from tastevote.plans import predictions
from tastevote.plans.recommendations import recommend_by_genre
from tastevote.streaming import monitoring
from tastevote.workspace import materialize
from tests.helpers import make_labelled_ratings, random_ratings, collect_tuples


def make_dense_column(n_cells):
    ids, liked = np.divmod(np.arange(n_cells), 2)
    return {
        "history_ids": ids,
        "history_liked": liked.astype(np.int8),
        "high": ids % 7 + 1.0,
        "low": ids % 3 - 1.0,
    }


def measure_peak_bytes(action):
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_packed_columns_are_compact_and_lossless():
    extreme_values = {
        "history_ids": np.array([-(2**63), 2**63 - 1]),
        "high": np.array([0.1, 2]),
        "low": np.array([2e9, 3e9]),
    }
    cells = [
        make_dense_column(5000),
        make_dense_column(2) | extreme_values,
        make_dense_column(0),
    ]
    packed = pa.concat_tables(
        pa.table(columns.packed_row(*entry)) for entry in enumerate(cells)
    )
    unpacked = pa.concat_tables(
        pa.table(columns.plain_row(*entry)) for entry in enumerate(cells)
    )
    assert (
        pa.concat_tables(columns.iter_column_chunks(packed))
        .select(unpacked.column_names)
        .equals(unpacked)
    )
    assert packed.nbytes < unpacked.nbytes / 8


def test_score_folds_scatters_each_rating_once_and_matches_separate_models(
    spark, monkeypatch
):
    ratings = make_labelled_ratings(spark, random_ratings(4)).selectExpr(
        "*", "nullif(pmod(hash(user_id, movie_id), 4), 0) AS fold"
    )
    ratings = materialize(ratings)
    scattered_counts = []

    def scatter_spy(histories, layout):
        scattered_counts.append(
            histories.selectExpr("sum(size(history_ids))").first()[0]
        )
        return votes.scatter_voters(histories, layout)

    monkeypatch.setattr(replay, "scatter_voters", scatter_spy)
    actual_df = replay.score_folds(ratings, 3).filter("fold = 2")
    expected_df = scoring.score_pairs(
        votes.count_votes(ratings.filter("fold IS DISTINCT FROM 2")),
        ratings.filter("fold = 2"),
    )
    assert collect_tuples(actual_df, *expected_df.columns) == collect_tuples(
        expected_df
    ) and scattered_counts == [ratings.count()]


def test_merge_columns_uses_less_memory_than_unpacked_strip():
    strip = pa.concat_tables(
        pa.table(columns.plain_row(movie, make_dense_column(8000)))
        for movie in range(400)
    )

    def merge():
        for _, cells in votes.merge_columns([strip] * 3):
            assert np.array_equal(cells["high"], 3 * make_dense_column(8000)["high"])

    assert measure_peak_bytes(merge) < strip.nbytes / 2


def test_ranking_allocates_one_terms_array_per_strip():
    strip = pa.concat_tables(
        pa.table(columns.plain_row(movie, make_dense_column(8000)))
        for movie in range(400)
    )
    assert (
        measure_peak_bytes(
            lambda: ranking._terms(strip, ranking.RankingConfig(smoothing=2.0))
        )
        < 1.5 * strip["high"].nbytes
    )


def test_arrow_batch_size_is_bounded_for_large_rows_without_session_config(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    df = session.range(0, 200, 1, 1).selectExpr(
        "sequence(id, id + 10000) AS history_ids"
    )

    def measure_batch_sizes(batches):
        return (pa.record_batch({"n": [batch.nbytes]}) for batch in batches)

    assert max(
        collect_tuples(grid._map_in_arrow(df, measure_batch_sizes, "n BIGINT"))
    ) < (1 << 21,)


def test_tasks_emit_only_top_evidence_candidates(spark):
    ratings = materialize(make_labelled_ratings(spark, random_ratings(5, n_movies=60)))
    vote_counts = votes.count_votes(ratings).materialized()
    evidence_df = materialize(scoring.list_evidence(vote_counts, ratings))
    for filter_args in [(1, 0.1, True), (3, 0.1, False)]:
        filtered_df = materialize(
            scoring.list_evidence(
                vote_counts, ratings, scoring.make_top_evidence_filter(*filter_args)
            )
        )
        assert filtered_df.count() < evidence_df.count() / 2
        expected = collect_tuples(scoring.strongest_evidence(evidence_df, *filter_args))
        assert (
            collect_tuples(scoring.strongest_evidence(filtered_df, *filter_args))
            == expected
        )


def test_candidate_pairs_exclude_users_sharing_only_popular_movies(spark):
    likes_expr = "concat(sequence(0L, 7L), sequence(100 * (id % 299 + 1), 100 * (id % 299 + 1) + 15)) AS likes"
    profiles = spark.range(300).selectExpr(
        "id AS profile", "25L AS size", likes_expr, "array(-1L) AS dislikes"
    )
    signatures = lookalikes._compute_minhash_signatures(
        profiles, 0.5, 0.98, lookalikes.BAND_WIDTH, 42
    )
    assert (
        lookalikes.generate_candidate_pairs(signatures.drop("parity"), 0.5).count()
        > 1000
    )
    assert collect_tuples(lookalikes.generate_candidate_pairs(signatures, 0.5)) == [
        (0, 299)
    ]


def test_genre_recommendations_are_sorted_once_in_bounded_partitions(
    spark, awkward_dir, monkeypatch, capsys
):
    monkeypatch.setattr(frames, "_ROWS_PER_SORT", 100)
    recommendations = recommend_by_genre(spark, awkward_dir)
    recommendations.explain()
    assert capsys.readouterr().out.count("Sort [user_id") == 1
    assert (
        max(
            n
            for _, n in recommendations.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
        < 300
    )


def test_weighted_ratings_are_counted_in_smaller_shards(spark, set_conf, monkeypatch):
    ratings = materialize(make_labelled_ratings(spark, random_ratings(6)))
    n_shards = []
    set_conf("spark.tastevote.valuesPerShard", ratings.count())
    monkeypatch.setattr(
        votes, "_tally", lambda histories, layout: n_shards.append(layout.shards)
    )
    votes.count_votes(ratings)
    votes.count_votes(ratings, weight="rating")
    assert n_shards == [1, 3]


def test_explain_predictions_prunes_evidence_before_sorting(
    spark, awkward_dir, monkeypatch
):
    n_sorted = []

    def strongest_evidence_spy(evidence, *args):
        n_sorted.append(evidence.count())
        return scoring.strongest_evidence(evidence, *args)

    monkeypatch.setattr(predictions, "strongest_evidence", strongest_evidence_spy)
    predictions.explain_predictions(spark, awkward_dir)
    assert 0 < n_sorted[0] < predictions.evidence_counts(spark, awkward_dir).count() / 2


def test_initial_support_is_sorted_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(frames, "_ROWS_PER_SORT", 500)
    ratings = spark.range(10_000).selectExpr(
        "id AS user_id", "id % 2 AS movie_id", "5D AS rating"
    )
    endpoints = materialize(
        monitoring._existing_pair_endpoints(ratings, 10_000).selectExpr(
            "*", "spark_partition_id() AS task"
        )
    )
    partition_sizes = [n for _, n in endpoints.groupBy("task").count().collect()]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 750


def test_merging_daily_sums_uses_under_two_bytes_per_cell():
    ids, tags = np.divmod(np.arange(28_000), 56)
    column = make_dense_column(len(ids)) | {
        "history_ids": ids,
        "history_liked": tags.astype(np.int8),
    }

    def merge():
        chunks = (pa.table(columns.plain_row(row % 200, column)) for row in range(400))
        for _, cells in votes.merge_columns(chunks, n_tags=56):
            assert np.array_equal(cells["history_ids"], ids) and np.array_equal(
                cells["history_liked"], tags
            )
            assert all(
                np.array_equal(cells[name], 2 * column[name])
                for name in ("high", "low")
            )

    assert measure_peak_bytes(merge) < 2 * 200 * len(ids)


def memory_limited_votes(spark, monkeypatch):
    """Return dense vote counts and patch tasks to fail if a strip exceeds a quarter of its unpacked size."""
    rows = [
        (user, movie, 1 + (user * movie + user) % 5)
        for user in range(8)
        for movie in range(400)
    ]
    vote_counts = votes.count_votes(
        materialize(make_labelled_ratings(spark, rows))
    ).materialized()
    max_bytes = (
        vote_counts.columns.toArrow().nbytes / vote_counts.extent.strips.count / 4
    )
    combine = grid.TaskGrid.combine

    def combine_with_limit(layout, movies, scattered, compute, *args, **kwargs):
        def compute_with_limit(strip, chunk):
            if strip.nbytes > max_bytes:
                raise ValueError(f"The strip takes {strip.nbytes} bytes")
            return compute(strip, chunk)

        return combine(layout, movies, scattered, compute_with_limit, *args, **kwargs)

    monkeypatch.setattr(grid.TaskGrid, "combine", combine_with_limit)
    return vote_counts


def test_scoring_keeps_strips_packed(spark, monkeypatch):
    vote_counts = memory_limited_votes(spark, monkeypatch)
    scored_df = scoring.score_pairs(
        vote_counts, vote_counts.ratings.filter("user_id = 1")
    )
    assert collect_tuples(scored_df, "n_evidence") == [(400,)] * 400


def test_iter_chunks_keeps_one_copy_of_current_chunk_in_memory():
    batches = (
        pa.record_batch({"id": pa.repeat(batch_id, 1 << 13)}) for batch_id in range(40)
    )
    baseline_bytes = pa.total_allocated_bytes()
    n_rows = 0
    for chunk in grid._iter_chunks(batches, 1 << 20):
        assert pa.total_allocated_bytes() - baseline_bytes < 1.25 * chunk.nbytes
        n_rows += len(chunk)
    assert n_rows == 40 << 13


@pytest.mark.parametrize("entries_worth_floors", [1, 1 << 21])
def test_recommend_keeps_strips_packed(spark, monkeypatch, entries_worth_floors):
    monkeypatch.setattr(ranking, "_ENTRIES_WORTH_FLOORS", entries_worth_floors)
    vote_counts = memory_limited_votes(spark, monkeypatch)
    new_user_ratings = make_labelled_ratings(spark, [(100, 1, 5), (101, 2, 5)])
    recommendations = collect_tuples(
        ranking.recommend(vote_counts, profiles=new_user_ratings)
    )
    monkeypatch.undo()
    unpruned_df = ranking.recommend(
        vote_counts, ranking.RankingConfig(length=400), new_user_ratings
    )
    assert len(recommendations) == 20 and recommendations == collect_tuples(
        unpruned_df.filter("rank <= 10")
    )


def test_search_does_not_allocate_strip_sized_arrays():
    strip = pa.concat_tables(
        pa.table(columns.plain_row(movie, make_dense_column(8000)))
        for movie in range(400)
    )
    users = pa.table({"history_ids": [[1, 2]], "history_liked": [np.ones(2, np.int8)]})
    search, candidates = ranking._init_search(
        strip, users, ranking.RankingConfig(smoothing=2.0)
    )
    assert (
        measure_peak_bytes(lambda: list(search.run(candidates, 1 << 23)))
        < candidates.terms.nbytes / 4
    )


def chunks_with_release_check(rows):
    """Yield three identical chunks, asserting that each is released before the next is requested."""
    for _ in range(3):
        pending = [pa.table(rows)]
        chunk_ref = weakref.ref(pending[0])
        yield pending.pop()
        assert chunk_ref() is None


def make_long_histories(n_users, **constants):
    """Build 100-movie user histories with odd movie IDs liked. Only the vote on movie 1 belongs to the strip."""
    ids = np.arange(100)
    arrays = {
        "history_ids": ids,
        "history_liked": np.int8(ids % 2),
        "history_strips": np.int8(ids != 1),
    }
    arrays |= {name: np.full(len(ids), value) for name, value in constants.items()}
    return {
        "strip": [0] * n_users,
        **{name: [values] * n_users for name, values in arrays.items()},
    }


def test_counting_and_merging_release_each_chunk_before_reading_next():
    vote_counts = dict(
        votes.tally_strip(
            chunks_with_release_check(make_long_histories(2)), votes._make_vote_terms
        )
    )
    assert list(vote_counts) == [1] and vote_counts[1]["high"].tolist() == [6] * 100
    merged = dict(
        votes.merge_columns(
            chunks_with_release_check(columns.plain_row(1, vote_counts[1]))
        )
    )
    assert merged[1]["high"].tolist() == [18] * 100


def test_weights_do_not_allocate_extra_chunk_sized_arrays():
    def measure_count_and_score(weight, **constants):
        queries = {"user_id": np.arange(10_000), "target_ids": [[1]] * 10_000}
        chunk = pa.table(make_long_histories(10_000, **constants) | queries)

        def run():
            strip = pa.table(
                columns.packed_row(
                    *next(votes.tally_strip([chunk], votes._make_vote_terms))
                )
            )
            assert {
                high
                for evidence in scoring._look_up(strip, chunk)
                for high in set(evidence.high)
            } == {9999 * weight}

        return measure_peak_bytes(run)

    assert measure_count_and_score(
        0.5, history_weights=0.5
    ) < 1.25 * measure_count_and_score(1)


def test_als_batch_size_is_bounded_without_session_config(spark, monkeypatch):
    session = spark.newSession()
    movie_terms = factorization._movie_terms
    session.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")

    def check_batch_size(batch):
        if batch.nbytes > 1 << 21:
            raise ValueError(f"A batch takes {batch.nbytes} bytes")
        return batch

    monkeypatch.setattr(
        factorization,
        "_movie_terms",
        lambda settings, batches: movie_terms(settings, map(check_batch_size, batches)),
    )
    n_users = 500 * spark.sparkContext.defaultParallelism
    rating_exprs = (
        "id DIV 100 AS user_id",
        "id % 100 AS movie_id",
        "1D + id % 3 AS rating",
    )
    settings = factorization.FactorSettings(iterations=1)
    assert (
        factorization.fit_als(
            session.range(100 * n_users).selectExpr(*rating_exprs), settings
        ).users.count()
        == n_users
    )


@pytest.mark.parametrize(
    ("sums_at_a_time", "n_batches"), [(1 << 19, 1), (30, 4), (1, 10)]
)
def test_movie_normal_equations_are_independent_of_batching(
    monkeypatch, sums_at_a_time, n_batches
):
    rand = np.random.default_rng(0).random
    settings = factorization.FactorSettings(rank=2)
    movie_ids = [[user + 2, user, user + 1] for user in range(10)]
    users = pa.record_batch(
        {
            "movie_id": movie_ids,
            "residual": list(rand((10, 3))),
            "vectors": list(rand((10, 6))),
        }
    )
    (expected,) = factorization._movie_terms(settings, [users])
    monkeypatch.setattr(factorization, "_SUMS_AT_A_TIME", sums_at_a_time)
    batches = list(factorization._movie_terms(settings, pa.table(users).to_batches(1)))
    totals = np.zeros((12, 6))
    for batch in batches:
        totals[batch["movie_id"].to_numpy()] += batch["sums"].to_pylist()
    assert len(batches) == n_batches and np.allclose(
        totals, expected["sums"].to_pylist(), rtol=0, atol=1e-14
    )


def test_scoring_releases_each_chunk_before_reading_next(spark, set_conf, monkeypatch):
    set_conf("spark.tastevote.bytesPerChunk", 1)
    monkeypatch.setattr(grid, "_map_in_arrow", lambda df, run, schema: run)
    layout, chunk_refs = grid.TaskGrid(1, 1), []

    def compute(strip, chunk):
        chunk_refs.append(weakref.ref(chunk))
        yield {"n": [len(strip) * len(chunk)]}

    def generate_batches():
        for movie_id in (1, None, None, None):
            yield pa.record_batch(
                {"held": [{"movie_id": movie_id}], "streamed": [{"id": 7}]}
            )
            assert all(chunk_ref() is None for chunk_ref in chunk_refs)

    run = layout.combine(
        spark.range(1).toDF("movie_id"),
        layout.scatter(spark.range(1), "id"),
        compute,
        "n BIGINT",
    )
    assert [batch["n"].to_pylist() for batch in run(generate_batches())] == [[1]] * 3


@pytest.mark.parametrize(
    ("since", "until", "changes"), [(0, 1, [6, -6]), (2, 1, [6, -6, 6])]
)
def test_counting_by_period_releases_each_chunk_before_reading_next(
    since, until, changes
):
    chunks = chunks_with_release_check(
        make_long_histories(2, since=np.int8(since), until=np.int8(until))
    )
    assert (
        dict(replay._aggregate_vote_deltas(chunks, 3))[1]["high"].tolist()
        == changes * 100
    )


def test_tally_strip_looks_up_raters_only_for_votes_in_strip():
    rows = make_long_histories(1000)
    allocated_bytes = []
    for name in ("history_ids", "history_liked", "history_strips"):
        rows[name][::3] = [rows[name][0][:0]] * 334
    chunk = pa.table(rows)
    baseline_bytes = pa.total_allocated_bytes()

    def vote_terms_spy(histories, matrix):
        allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
        return votes._make_vote_terms(histories, matrix)

    assert (
        dict(votes.tally_strip([chunk], vote_terms_spy))[1]["high"].tolist()
        == [666] * 100
    )
    assert allocated_bytes[0] < chunk.nbytes / 10


def test_history_encoding_does_not_copy_code_arrays():
    chunk = pa.table(make_long_histories(10_000))
    reference_matrix = votes.build_opinion_matrix(
        pa.table(columns.plain_row(1, make_dense_column(6)))
    )
    default_pool = pa.default_memory_pool()
    pa.set_memory_pool(tracking_pool := pa.proxy_memory_pool(default_pool))
    try:
        codes = votes.build_opinion_matrix(chunk, reference_matrix).codes
    finally:
        pa.set_memory_pool(default_pool)
    assert np.array_equal(
        codes, np.tile(2 * np.minimum(np.arange(100), 3) + np.arange(100) % 2, 10_000)
    )
    assert (
        tracking_pool.max_memory()
        + measure_peak_bytes(
            lambda: votes.build_opinion_matrix(chunk, reference_matrix)
        )
        < 1.25 * codes.nbytes
    )
