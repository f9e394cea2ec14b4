"""Matrix factorization by alternating least squares (ALS), the standard baseline for the vote-based model.

User factors are solved from each user's history. Movie factors are solved from normal equations that are sums over
the movie's raters, partially aggregated in each task before the shuffle. Even a movie rated by every user is therefore
solved exactly without collecting its ratings in one task. Regularization is weighted by the number of ratings
(Zhou et al., 2008).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastevote.functions.arrays import flatten, owners
from tastevote.functions.vectors import dot, elementwise_sql
from tastevote.operators.dataset import PAIR_KEYS, cache_by_user, with_movie_details
from tastevote.operators.frames import aggregate, join_skewed_lookup
from tastevote.operators.grid import limit_arrow_batch_size
from tastevote.operators.nearest import nearest_by_vector
from tastevote.operators.splits import hash_split
from tastevote.settings import RECOMMENDATION_COUNT, MAX_RATING, MIN_RATING, SEED
from tastevote.workspace import map_concurrently, materialize

# Candidate decision thresholds for classifying a predicted rating as a like.
_CANDIDATE_THRESHOLDS = tuple(step / 20 for step in range(20, 101))
_SUMS_AT_A_TIME = 1 << 19


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters.

    `damping` shrinks the vectors of movies with few raters, which could otherwise rank highest due to noise.
    """

    rank: int = 6
    regularization: float = 0.07
    iterations: int = 8
    damping: float = 5.0
    seed: int = SEED


DEFAULT_FACTOR_SETTINGS = FactorSettings()


@dataclass(frozen=True)
class Factors:
    """A latent factor `vector` per user and per movie. Their dot product predicts the rating's offset from `mean`."""

    users: DataFrame
    movies: DataFrame
    mean: float
    settings: FactorSettings

    def with_vectors(self, pairs: DataFrame) -> DataFrame:
        """Add `user_vector` and `movie_vector`. Ids not seen in training get zero vectors."""
        vector_or_zeros = F.expr(
            f"coalesce(vector, array_repeat(0D, {self.settings.rank:d}))"
        )
        df = pairs.join(self.users, "user_id", "left").select(
            *pairs.columns, vector_or_zeros.alias("user_vector")
        )
        joined_df = with_movie_details(
            df, self.movies, weight=self.settings.rank // 4 + 1
        )
        return joined_df.select(*df.columns, vector_or_zeros.alias("movie_vector"))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `predicted_rating`, clipped to the range 1 to 5."""
        estimate = dot("user_vector", "movie_vector") + self.mean
        clipped = F.least(F.greatest(estimate, F.lit(MIN_RATING)), F.lit(MAX_RATING))
        return self.with_vectors(pairs).select(
            *pairs.columns, clipped.alias("predicted_rating")
        )

    def recommend(
        self, seen: DataFrame, length: int = RECOMMENDATION_COUNT
    ) -> DataFrame:
        """Return each user's top `length` movies not in `seen`, ranked by `score`, the unclipped predicted rating."""
        histories = aggregate(seen, ["user_id"], excluded_ids="collect_list(movie_id)")
        queries = materialize(
            self.users.join(histories, "user_id", "left").withColumnRenamed(
                "user_id", "query_id"
            )
        )
        return nearest_by_vector(queries, self.movies, length).selectExpr(
            "query_id AS user_id",
            "rank",
            "movie_id",
            f"score + {self.mean!r}D AS score",
        )


def fit_als(
    ratings: DataFrame, settings: FactorSettings = DEFAULT_FACTOR_SETTINGS
) -> Factors:
    """Fit ALS factors on a stored or materialized table with one row per user-movie pair."""
    return fit_als_candidates(ratings, [settings])[0]


def fit_als_candidates(
    ratings: DataFrame, candidates: Sequence[FactorSettings]
) -> list[Factors]:
    """Fit one model per candidate setting concurrently, preprocessing the ratings only once."""
    spark = ratings.sparkSession
    n_ratings, mean = ratings.selectExpr("count(*)", "avg(rating)").first()
    if not n_ratings:
        users, movies = (
            ratings.selectExpr(key, "array(rating) AS vector")
            for key in ("user_id", "movie_id")
        )
        return [
            Factors(users, movies, (MIN_RATING + MAX_RATING) / 2, settings)
            for settings in candidates
        ]

    limit_arrow_batch_size(spark)
    with cache_by_user(
        ratings.selectExpr(*PAIR_KEYS, f"rating - {mean!r}D AS residual")
    ) as residuals:
        movies = materialize(
            aggregate(
                residuals, ["movie_id"], n_raters="count(*)", offset="avg(residual)"
            )
        )
        n_movies = movies.count()

        def fit(settings: FactorSettings) -> Factors:
            return Factors(
                *_run_als_iterations(residuals, movies, n_movies, settings),
                mean,
                settings,
            )

        return map_concurrently(spark, fit, candidates)


def tune_hyperparameters(
    train: DataFrame,
    candidates: Sequence[FactorSettings],
    validation_fraction: float = 0.15,
    seed: int = SEED,
) -> tuple[FactorSettings, float]:
    """Return the settings and predicted-rating cutoff that classify likes best on a validation split of `train`."""
    validation_split = hash_split(train, validation_fraction, seed)

    def find_best_cutoff(factors: Factors) -> tuple[int, float]:
        trials = factors.predict(validation_split.test).withColumn(
            "cutoff", F.explode(F.lit(list(_CANDIDATE_THRESHOLDS)))
        )
        scores = aggregate(
            trials,
            ["cutoff"],
            n_right="count_if((predicted_rating >= cutoff) = (liked = 1))",
        )
        best = scores.orderBy(F.desc("n_right"), "cutoff").first()
        return (best.n_right, best.cutoff) if best else (0, factors.mean)

    results = map_concurrently(
        train.sparkSession,
        find_best_cutoff,
        fit_als_candidates(validation_split.train, candidates),
    )
    settings, (_, cutoff) = max(
        zip(candidates, results), key=lambda candidate: candidate[1][0]
    )
    return settings, cutoff


def _run_als_iterations(
    residuals: DataFrame, movies: DataFrame, n_movies: int, settings: FactorSettings
) -> list[DataFrame]:
    """Return the user and movie factors. Movie vectors are initialized from the mean residual plus seeded noise."""

    def build_histories(vectors: DataFrame) -> DataFrame:
        joined_df = join_skewed_lookup(
            residuals,
            vectors.select("movie_id", "vector"),
            "movie_id",
            "user_id",
            n_values,
        )
        users = aggregate(
            joined_df,
            ["user_id"],
            entries="collect_list(struct(movie_id, residual, vector))",
        )
        return users.selectExpr(
            "user_id",
            "entries.movie_id",
            "entries.residual",
            "flatten(entries.vector) AS vectors",
        )

    n_values = n_movies * settings.rank
    n_sums = (settings.rank + 1) * (settings.rank + 2) // 2
    init_sql = f"IF({{i}} = 0, offset, 0) + xxhash64(movie_id, {{i}}, {settings.seed:d}) / pow(2, 63) / 10"
    movies = movies.selectExpr(
        "*", f"{elementwise_sql(init_sql, settings.rank)} AS vector"
    )
    for _ in range(settings.iterations):
        partial_sums = build_histories(movies).mapInArrow(
            partial(_movie_terms, settings), "movie_id BIGINT, sums ARRAY<DOUBLE>"
        )
        equations = aggregate(
            partial_sums, ["movie_id"], sums=elementwise_sql("sum(sums[{i}])", n_sums)
        )
        schema = "movie_id BIGINT, n_raters DOUBLE, vector ARRAY<DOUBLE>"
        movies = materialize(
            equations.mapInArrow(partial(_solve_movie_factors, settings), schema)
        )
    users = build_histories(movies).mapInArrow(
        partial(_solve_user_factors, settings), "user_id BIGINT, vector ARRAY<DOUBLE>"
    )
    damping_sql = f"transform(vector, value -> value * n_raters / (n_raters + {settings.damping}D)) AS vector"
    return map_concurrently(
        residuals.sparkSession,
        materialize,
        [users, movies.selectExpr("movie_id", damping_sql)],
    )


def _solve_user_factors(
    settings: FactorSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for users in batches:
        yield pa.record_batch(
            {
                "user_id": users["user_id"],
                "vector": list(_compute_user_vectors(users, settings)),
            }
        )


def _movie_terms(
    settings: FactorSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Solve the user vectors and yield partial sums of the movies' normal equations, flushing when the buffer fills."""
    buffered_ids = np.empty(0, np.int64)
    buffered_sums = 0.0
    for users in batches:
        movie_ids, movie_idx = np.unique(
            flatten(users["movie_id"]), return_inverse=True
        )
        user_vectors = _compute_user_vectors(users, settings)[owners(users["movie_id"])]
        sums = _accumulate_normal_equations(
            movie_idx, user_vectors, flatten(users["residual"])
        )
        all_ids = np.union1d(buffered_ids, movie_ids)
        totals = np.zeros((len(all_ids), sums.shape[1]))
        totals[np.searchsorted(all_ids, buffered_ids)] = buffered_sums
        totals[np.searchsorted(all_ids, movie_ids)] += sums
        buffered_ids, buffered_sums = all_ids, totals
        if buffered_sums.size >= _SUMS_AT_A_TIME:
            yield pa.record_batch(
                {"movie_id": buffered_ids, "sums": list(buffered_sums)}
            )
            buffered_ids = buffered_ids[:0]
            buffered_sums = 0.0
    if len(buffered_ids):
        yield pa.record_batch({"movie_id": buffered_ids, "sums": list(buffered_sums)})


def _solve_movie_factors(
    settings: FactorSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for movies in batches:
        sums = flatten(movies["sums"]).reshape(len(movies), -1)
        factor_cols = {
            "n_raters": sums[:, -1],
            "vector": list(_solve_normal_equations(sums, settings)),
        }
        yield pa.record_batch({"movie_id": movies["movie_id"], **factor_cols})


def _compute_user_vectors(
    users: pa.RecordBatch, settings: FactorSettings
) -> np.ndarray:
    movie_vectors = flatten(users["vectors"]).reshape(-1, settings.rank)
    return _solve_normal_equations(
        _accumulate_normal_equations(
            owners(users["movie_id"]), movie_vectors, flatten(users["residual"])
        ),
        settings,
    )


def _accumulate_normal_equations(
    groups: np.ndarray, vectors: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Return each group's upper-triangular Gram matrix of [vector, residual], with the row count as the last entry."""
    columns = np.vstack([vectors.T, residuals])
    index_pairs = list(zip(*np.triu_indices(len(columns))))[:-1]
    return np.stack(
        [
            *(np.bincount(groups, columns[i] * columns[j]) for i, j in index_pairs),
            np.bincount(groups),
        ],
        axis=1,
    )


def _solve_normal_equations(sums: np.ndarray, settings: FactorSettings) -> np.ndarray:
    rank = settings.rank
    rows, columns = np.triu_indices(rank + 1)
    gram = np.empty((len(sums), rank + 1, rank + 1))
    gram[:, rows, columns] = gram[:, columns, rows] = sums
    ridge = settings.regularization * gram[:, rank:, rank:] * np.eye(rank)
    return np.linalg.solve(gram[:, :rank, :rank] + ridge, gram[:, :rank, rank:])[..., 0]
