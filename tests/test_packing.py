"""Vote columns are bin-packed into strips by actual size without affecting the counts."""

import numpy as np

from tastevote.operators.grid import TaskGrid
from tastevote.operators.packing import estimated_cells, bin_pack_strips, stored_cells
from tastevote.operators.ranking import recommend
from tastevote.operators.votes import CELL_KEY, count_votes, explode_vote_columns
from tastevote.workspace import materialize
from tests.helpers import make_labelled_ratings, random_ratings, collect_tuples


def reference_vote_cells(ratings):
    history = ratings.selectExpr(
        "user_id", "movie_id AS history_movie_id", "liked AS history_liked"
    )
    votes = history.join(ratings, "user_id").selectExpr(
        *CELL_KEY, "liked", "1 - liked AS disliked"
    )
    return (
        votes.groupBy(*CELL_KEY)
        .sum("liked", "disliked")
        .toDF(*CELL_KEY, "n_high", "n_low")
    )


def test_large_sparse_catalog_packs_into_few_strips(spark):
    ratings = materialize(
        spark.range(360_000).selectExpr(
            "id DIV 12 AS user_id",
            "IF(id % 12 = 0, -1, (user_id * 2 + id % 12 * 7) % 60000) AS movie_id",
            "int(pmod(hash(id), 3) > 0) AS liked",
        )
    )
    votes = count_votes(ratings)
    assert votes.extent.n_movies > 60_000 and votes.extent.grid.strips <= 20
    votes = votes.materialized()
    checksum = ["count(*)", "bit_xor(xxhash64(*))"]
    expected = materialize(reference_vote_cells(ratings))
    assert (
        explode_vote_columns(votes.columns).selectExpr(*checksum).first()
        == expected.selectExpr(*checksum).first()
    )

    profiles = ratings.filter("user_id % 500 = 0")
    terms = (
        profiles.toDF("user_id", *CELL_KEY[:2])
        .join(expected, CELL_KEY[:2])
        .join(profiles, ["user_id", "movie_id"], "anti")
    )
    terms = terms.selectExpr(
        "user_id", "movie_id", "ln((n_high + 0.1D) / (n_low + 0.1D)) AS term"
    )
    scores = (
        terms.groupBy("user_id", "movie_id")
        .sum("term")
        .toDF("user_id", "movie_id", "score")
    )
    rank_expr = "row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS rank"
    expected_recs = scores.selectExpr("user_id", rank_expr, "movie_id").filter(
        "rank <= 10"
    )
    assert collect_tuples(
        recommend(votes, profiles=profiles), *expected_recs.columns
    ) == collect_tuples(expected_recs)


def test_size_estimates_are_within_factor_of_two(spark):
    ratings = materialize(
        make_labelled_ratings(
            spark, [row for row in random_ratings(5, 60, 400) if row[0] >= 0]
        )
    )
    true_sizes = dict(collect_tuples(stored_cells(count_votes(ratings).columns)))
    ratios = np.array(
        [
            n_cells / true_sizes[movie_id]
            for movie_id, n_cells in collect_tuples(estimated_cells(ratings))
        ]
    )
    assert len(ratios) == len(true_sizes) and 0.5 < ratios.min() and ratios.max() < 2


def test_strips_are_balanced_with_skewed_column_sizes(spark):
    sizes = spark.range(60_000).selectExpr(
        "id AS movie_id", "least(120000, 20000000 DIV (id + 1)) AS n_cells"
    )
    strips = bin_pack_strips(sizes, capacity=1 << 22)
    assignments = sizes.selectExpr(
        f"{TaskGrid.over(spark, strips, 0).strip_of()} AS strip", "n_cells"
    )
    loads = [
        load for _, load in collect_tuples(assignments.groupBy("strip").sum("n_cells"))
    ]
    assert 20 < len(loads) == strips.count < 40 and max(loads) < 1.02 * (1 << 22)


def test_empty_input_yields_minimum_strip_count(spark):
    assert (
        bin_pack_strips(
            spark.range(0).selectExpr("id AS movie_id", "id AS n_cells"), 10, at_least=2
        ).count
        == 2
    )
