"""Exact top-k rankings over all users and their unrated movies.

Each task searches its strip of movies for its users and emits only its local top k; a window then selects the global
top k. The full user-by-movie matrix is never materialized as rows. Short lists use `pruning`, which computes few exact
scores. Long lists, per-genre lists and audiences need most scores, so they use dense score blocks.

Large jobs first search only the *seed movies*: the best-liked ones, which top most lists. This gives each user a lower
bound close to their k-th best score. The bound is shuffled with the history, so every strip can prune from the start.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastevote.functions.arrays import (
    SparseRows,
    top_k_per_row,
    mask_scores,
    flatten,
    owners,
    find_sorted_indices,
    group_indices_by_value,
    split_rows,
)
from tastevote.functions.attributes import GENRES, genre_names
from tastevote.functions.scores import (
    format_percentage,
    probability,
    round_score,
    smoothed_proportion,
)
from tastevote.operators.bundles import (
    BUNDLE_SCHEMA,
    serialize_bundles,
    deserialize_bundles,
)
from tastevote.operators.columns import column_lengths, iter_column_chunks
from tastevote.operators.dataset import with_titles
from tastevote.operators.frames import aggregate, repartition_for_sort
from tastevote.operators.grid import (
    TaskGrid,
    ColumnBatch,
    make_chunker,
    combine_with_broadcast,
    get_strip_capacity,
)
from tastevote.operators.ordering import get_top_n_per_group
from tastevote.operators.pruning import CandidateMovies, TopKSearch
from tastevote.operators.votes import (
    Votes,
    collect_histories,
    build_opinion_matrix,
    explode_vote_columns,
)
from tastevote.settings import (
    RECOMMENDATION_COUNT,
    MIN_PROBABILITY,
    SCORE_DECIMALS,
    SMOOTHING,
    validate_smoothing,
)
from tastevote.workspace import materialize, materialize_wide

SCORES_PER_BLOCK = 1 << 17
LIKE_SHARE_SMOOTHING = 2.0

# A block must hold many more users than an audience, otherwise its local top k would filter out few rows.
_SCORES_PER_AUDIENCE_BLOCK = 1 << 21
_MAX_SMALL_HISTORY_ENTRIES = 50_000
_MAX_PRUNED_LIST_LENGTH = 64
_N_SEED_MOVIES = 128
# Computing score lower bounds takes extra Spark jobs, which pay off once the histories have this many entries.
_ENTRIES_WORTH_FLOORS = 1 << 21
_SCORE_SCHEMA = "user_id BIGINT, movie_id BIGINT, log_odds DOUBLE"
_MOVIE_RANK_ORDER = ["log_odds DESC", "movie_id"]


@dataclass(frozen=True)
class RankingConfig:
    """Maximum list length, smoothing, and the minimum score per entry, both as a probability and in log-odds."""

    length: int = RECOMMENDATION_COUNT
    min_probability: float = MIN_PROBABILITY
    smoothing: float = SMOOTHING
    min_score: float = -math.inf

    def __post_init__(self) -> None:
        validate_smoothing(self.smoothing)
        if self.length < 1:
            raise ValueError(f"length must be at least 1, got {self.length}")
        if not 0 <= self.min_probability < 1:
            raise ValueError(
                f"min_probability must lie in [0, 1), got {self.min_probability}"
            )

    @property
    def min_log_odds(self) -> float:
        odds = self.min_probability / (1 - self.min_probability)
        return max(math.log(odds) if odds else -math.inf, self.min_score)


DEFAULT_RANKING_CONFIG = RankingConfig()


@dataclass
class _ScoreBlock:
    """Log-odds matrix of users (rows, in ascending id order) by a strip of movies; -inf marks non-candidates."""

    user_ids: np.ndarray
    movies: pa.Table
    log_odds: np.ndarray

    def rows(self, users: np.ndarray, movies: np.ndarray) -> dict[str, np.ndarray]:
        return {
            "user_id": self.user_ids[users],
            "movie_id": self.movies["movie_id"].to_numpy()[movies],
            "log_odds": self.log_odds[users, movies],
        }


def recommend(
    votes: Votes,
    rules: RankingConfig = DEFAULT_RANKING_CONFIG,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top unseen movies as `user_id`, `movie_id`, `log_odds`, `rank` and `probability`.

    Covers all users in `votes`, or only those in `profiles` if given: labelled ratings used as each user's
    full history, whether or not the user is in the model. Ties go to the lower movie id.
    """

    def select_top_k(block: _ScoreBlock) -> Iterator[ColumnBatch]:
        yield block.rows(*top_k_per_row(block.log_odds, rules.length))

    if rules.length > _MAX_PRUNED_LIST_LENGTH:
        local_top_k = _map_score_blocks(
            votes, profiles, rules, select_top_k, _SCORE_SCHEMA
        )
    else:
        local_top_k = _score_pruned_candidates(
            votes, *_histories(votes, profiles), rules
        )
    recommendations = get_top_n_per_group(
        local_top_k, ["user_id"], _MOVIE_RANK_ORDER, rules.length
    )
    return recommendations.withColumn("probability", probability())


def format_for_display(lists: DataFrame, movies: DataFrame) -> DataFrame:
    """Add movie titles and a `confidence` column with the probability formatted as a percentage."""
    confidence = format_percentage("probability").alias("confidence")
    return with_titles(lists, movies).select(
        "user_id", "rank", "movie_id", "title", "probability", confidence
    )


def collect_recommendation_arrays(lists: DataFrame) -> DataFrame:
    """Aggregate recommendations to one row per user, with a `movie_ids` array in rank order."""
    return aggregate(
        lists,
        ["user_id"],
        movie_ids="sort_array(collect_list(struct(rank, movie_id))).movie_id",
    )


def recommend_per_genre(
    votes: Votes, movies: DataFrame, rules: RankingConfig
) -> DataFrame:
    """Like `recommend`, with a separate list for each `genre`."""

    def select_top_k(block: _ScoreBlock) -> Iterator[ColumnBatch]:
        genres = block.movies["genres"]
        for genre, entries in group_indices_by_value(flatten(genres)):
            genre_movies = owners(genres)[entries]
            users, top_idx = top_k_per_row(
                block.log_odds[:, genre_movies], rules.length
            )
            yield {
                **block.rows(users, genre_movies[top_idx]),
                "genre": pa.repeat(genre, len(users)),
            }

    columns = votes.columns.join(
        movies.select("movie_id", genre_names().alias("genres")), "movie_id"
    )
    local_top_k = _map_score_blocks(
        replace(votes, columns=columns),
        None,
        rules,
        select_top_k,
        f"{_SCORE_SCHEMA}, genre STRING",
    )
    # Each task's output is already limited to the top k, so sorting before the shuffle would drop almost no rows.
    n_users = votes.ratings.select(F.approx_count_distinct("user_id")).first()[0]
    local_top_k = repartition_for_sort(
        local_top_k,
        ["user_id"],
        n_users * len(GENRES) * rules.length * votes.extent.strips.count,
    )
    recommendations = get_top_n_per_group(
        local_top_k, ["user_id", "genre"], _MOVIE_RANK_ORDER, rules.length
    )
    return recommendations.withColumn("probability", probability())


def rank_audiences(votes: Votes, rules: RankingConfig) -> DataFrame:
    """Return each movie's top-scoring users among those who have not rated it; `n_candidates` counts all who qualify."""
    shard_audiences = materialize(rank_audiences_per_shard(votes, rules))
    candidate_counts = aggregate(
        shard_audiences, ["movie_id"], n_candidates="sum(n_candidates)"
    )
    audiences = get_top_n_per_group(
        shard_audiences.drop("n_candidates"),
        ["movie_id"],
        ["log_odds DESC", "user_id"],
        rules.length,
    )
    return audiences.join(candidate_counts, "movie_id").withColumn(
        "probability", probability()
    )


def rank_audiences_per_shard(votes: Votes, rules: RankingConfig) -> DataFrame:
    """Return the top users per movie and user shard. The first row of each group holds the shard's `n_candidates`."""

    def select_top_k(block: _ScoreBlock) -> Iterator[ColumnBatch]:
        movies, users = top_k_per_row(block.log_odds.T, rules.length)
        is_first = np.diff(movies, prepend=-1) != 0
        n_candidates = np.isfinite(block.log_odds).sum(axis=0)
        yield {
            **block.rows(users, movies),
            "n_candidates": n_candidates[movies] * is_first,
        }

    def merge_top_k(block_results: pa.Table) -> Iterator[ColumnBatch]:
        ordered = block_results.sort_by(
            [
                ("movie_id", "ascending"),
                ("log_odds", "descending"),
                ("user_id", "ascending"),
            ]
        )
        columns = {name: ordered[name].to_numpy() for name in ordered.column_names}
        group_starts = np.searchsorted(columns["movie_id"], columns["movie_id"])
        columns["n_candidates"] = np.bincount(
            group_starts, columns["n_candidates"], len(group_starts)
        ).astype(np.int64)
        in_top_k = np.arange(len(group_starts)) - group_starts < rules.length
        yield {name: values[in_top_k] for name, values in columns.items()}

    schema = f"{_SCORE_SCHEMA}, n_candidates BIGINT"
    return _map_score_blocks(
        votes,
        None,
        rules,
        select_top_k,
        schema,
        _SCORES_PER_AUDIENCE_BLOCK,
        merge_top_k,
    )


def recommend_follow_up_movies(
    votes: Votes, rules: RankingConfig = DEFAULT_RANKING_CONFIG
) -> DataFrame:
    """For each movie, return the top recommendations for a user whose only rating is a like of that movie."""
    candidates = (
        explode_vote_columns(votes.columns)
        .filter("history_liked = 1 AND history_movie_id != movie_id")
        .selectExpr(
            "history_movie_id AS movie_id",
            "movie_id AS related_movie_id",
            "n_high",
            "n_low",
        )
        .withColumn(
            "probability",
            round_score(
                smoothed_proportion("n_high", "n_high + n_low", rules.smoothing)
            ),
        )
        .filter(f"probability >= {rules.min_probability}D")
    )
    return get_top_n_per_group(
        candidates, ["movie_id"], ["probability DESC", "related_movie_id"], rules.length
    )


def _map_score_blocks(
    votes: Votes,
    profiles: DataFrame | None,
    rules: RankingConfig,
    select_fn: Callable[[_ScoreBlock], Iterable[ColumnBatch]],
    schema: str,
    block_size: int = SCORES_PER_BLOCK,
    merge_fn: Callable[[pa.Table], Iterable[ColumnBatch]] | None = None,
) -> DataFrame:
    capacity = get_strip_capacity(votes.columns.sparkSession)

    def score_strip(columns: pa.Table, users: pa.Table) -> Iterator[ColumnBatch]:
        for block in _iter_score_blocks(columns, users, rules, block_size, capacity):
            yield from select_fn(block)

    return _map_strips(
        votes, *_histories(votes, profiles), score_strip, schema, merge_fn
    )


def _histories(votes: Votes, profiles: DataFrame | None) -> tuple[DataFrame, int]:
    """Return the user histories to score and their total number of entries."""
    if profiles is None:
        return votes.histories, votes.extent.n_ratings
    return collect_histories(profiles), profiles.count()


def _map_strips(
    votes: Votes,
    histories: DataFrame,
    n_entries: int,
    compute_fn: Callable[[pa.Table, pa.Table], Iterable[ColumnBatch]],
    schema: str,
    merge_fn: Callable[[pa.Table], Iterable[ColumnBatch]] | None = None,
    packed: bool = False,
) -> DataFrame:
    if votes.is_stored and 0 < n_entries <= _MAX_SMALL_HISTORY_ENTRIES:
        # Broadcast small sets of histories to avoid shuffling the whole vote table.
        return combine_with_broadcast(
            votes.columns, histories.toArrow().combine_chunks(), compute_fn, schema
        )
    grid = votes.extent.grid_for_entries(n_entries)
    return grid.combine(
        votes.columns,
        grid.scatter(histories, "user_id"),
        compute_fn,
        schema,
        merge_fn,
        packed=packed,
    )


def _score_pruned_candidates(
    votes: Votes, histories: DataFrame, n_entries: int, rules: RankingConfig
) -> DataFrame:
    """Score the candidates that survive pruning, a superset of each user's top k."""
    spark = histories.sparkSession
    search = partial(_search_strip, rules=rules, capacity=get_strip_capacity(spark))
    if n_entries < _ENTRIES_WORTH_FLOORS:
        return _map_strips(
            votes, histories, n_entries, search, _SCORE_SCHEMA, packed=True
        )

    grid = votes.extent.grid_for_entries(n_entries)
    chunker = make_chunker(spark)
    columns = votes.columns if votes.is_stored else materialize_wide(votes.columns)

    def search_bundles(strip: pa.Table, bundles: pa.Table) -> Iterator[ColumnBatch]:
        for users in chunker(deserialize_bundles(bundles)):
            yield from search(strip, users)

    history_bundles = _with_score_lower_bounds(
        _select_seed_columns(columns), histories, grid.in_parts(spark), rules
    )
    return grid.combine(
        columns,
        grid.scatter_parts(history_bundles),
        search_bundles,
        _SCORE_SCHEMA,
        packed=True,
    )


def _select_seed_columns(columns: DataFrame) -> DataFrame:
    """Select the stored vote columns of the best-liked movies: as many as fit in one strip, and at least one."""
    # The maximum counts in a vote column are the movie's own like and dislike totals.
    like_share = smoothed_proportion(
        "array_max(high)", "array_max(high) + array_max(low)", LIKE_SHARE_SMOOTHING
    )
    movies = columns.select(
        "movie_id", F.size("high").alias("n_cells"), like_share.alias("like_share")
    )
    top_movies = movies.orderBy(F.desc("like_share"), "movie_id").take(_N_SEED_MOVIES)
    capacity = get_strip_capacity(columns.sparkSession)
    n_within_capacity = sum(
        n_cells <= capacity
        for n_cells in accumulate(movie.n_cells for movie in top_movies)
    )
    return columns.filter(
        F.col("movie_id").isin(
            [movie.movie_id for movie in top_movies[: max(n_within_capacity, 1)]]
        )
    )


def _with_score_lower_bounds(
    seed_columns: DataFrame, histories: DataFrame, parts: TaskGrid, rules: RankingConfig
) -> DataFrame:
    """Serialize the histories into bundles, adding each user's score lower bound (`floor`) from the seed movies."""
    capacity = get_strip_capacity(histories.sparkSession)
    history_column_names = histories.columns

    def add_lower_bounds(columns: pa.Table, users: pa.Table) -> Iterator[ColumnBatch]:
        search, candidates = _init_search(columns, users, rules)
        search.raise_floors(candidates, 2 * capacity)
        return serialize_bundles(
            users.select(history_column_names).append_column("floor", [search.floors]),
            users["shard"][0].as_py(),
        )

    return parts.combine(
        seed_columns,
        parts.scatter(histories, "user_id"),
        add_lower_bounds,
        BUNDLE_SCHEMA,
        packed=True,
    )


def _search_strip(
    columns: pa.Table, users: pa.Table, rules: RankingConfig, capacity: int
) -> Iterator[ColumnBatch]:
    movie_ids = columns["movie_id"].to_numpy()
    user_ids = users["user_id"].to_numpy()
    search, candidates = _init_search(columns, users, rules)
    for user_idx, movie_idx, log_odds in search.run(candidates, 2 * capacity):
        yield {
            "user_id": user_ids[user_idx],
            "movie_id": movie_ids[movie_idx],
            "log_odds": log_odds,
        }


def _init_search(
    columns: pa.Table, users: pa.Table, rules: RankingConfig
) -> tuple[TopKSearch, CandidateMovies]:
    histories = build_opinion_matrix(users)
    code_to_movie_idx = find_sorted_indices(
        columns["movie_id"].to_numpy(), histories.vocabulary.to_numpy()
    )
    code_to_movie_idx = np.append(code_to_movie_idx, -1).repeat(histories.n_tags)
    min_score = (
        users["floor"].to_numpy()
        if "floor" in users.column_names
        else rules.min_log_odds
    )
    search = TopKSearch(histories, _get_history_weights(users), rules.length, min_score)
    opinions = SparseRows.stacked(
        [
            build_opinion_matrix(chunk, like=histories)
            for chunk in iter_column_chunks(columns)
        ]
    )
    return search, CandidateMovies(opinions, _terms(columns, rules), code_to_movie_idx)


def _iter_score_blocks(
    strip: pa.Table,
    users: pa.Table,
    rules: RankingConfig,
    block_size: int,
    capacity: int,
) -> Iterator[_ScoreBlock]:
    histories = build_opinion_matrix(users)
    weights = _get_history_weights(users)
    user_ids = users["user_id"].to_numpy()
    seen_ids = flatten(users["history_ids"])
    # A strip of sparse columns can be too wide to densify all at once.
    for movie_idx in split_rows(np.arange(len(strip)), histories.n_codes, capacity):
        columns = strip.slice(movie_idx[0], len(movie_idx))
        terms_by_opinion = build_opinion_matrix(
            columns, like=histories
        ).dense_transpose(_terms(columns, rules))
        for rows in split_rows(np.argsort(user_ids), len(columns), block_size):
            log_odds = histories.multiply(rows, terms_by_opinion, weights).round(
                SCORE_DECIMALS
            )
            log_odds[log_odds < rules.min_log_odds] = -np.inf
            entries, row_idx = histories.entries(rows)
            mask_scores(
                log_odds, columns["movie_id"].to_numpy(), row_idx, seen_ids[entries]
            )
            yield _ScoreBlock(user_ids[rows], columns, log_odds)


def _terms(columns: pa.Table, rules: RankingConfig) -> np.ndarray:
    terms = np.empty(column_lengths(columns).sum())
    offset = 0
    for chunk in iter_column_chunks(columns):
        odds = (flatten(chunk["high"]) + rules.smoothing) / (
            flatten(chunk["low"]) + rules.smoothing
        )
        np.log(odds, out=terms[offset : offset + len(odds)])
        offset += len(odds)
    return terms


def _get_history_weights(users: pa.Table) -> np.ndarray | None:
    return (
        flatten(users["history_weights"])
        if "history_weights" in users.column_names
        else None
    )
