"""Score against a sequence of similar models, such as one per day or per fold, in a single pass.

Recomputing the vote counts for every *period* in the sequence would repeat nearly all the work. Instead, each rating
has a validity interval of periods, the vote columns store the count deltas between consecutive periods, and a
cumulative sum reconstructs the counts for any period. These columns are long, so they stay packed throughout.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastevote.functions.arrays import SparseRows, flatten, owners
from tastevote.operators.columns import PACKED_SCHEMA, Cells, Terms
from tastevote.operators.dataset import PAIR_KEYS
from tastevote.operators.frames import aggregate, union_all
from tastevote.operators.grid import ColumnBatch, pack_columns
from tastevote.operators.ordering import get_latest_per_key
from tastevote.operators.scoring import iter_requests_by_movie, with_prediction
from tastevote.operators.votes import (
    VoteTableStats,
    TermsFunction,
    compute_vote_contributions,
    merge_columns,
    build_opinion_matrix,
    scatter_voters,
    tally_strip,
    collect_voter_histories,
)
from tastevote.settings import SMOOTHING, validate_smoothing
from tastevote.workspace import materialize

# A column entry's one-byte tag encodes both its label and its period, as label * n_periods + period.
MAX_PERIODS = 64

# Each interval stores three values in a shard: its rating, start and end.
_VALUES_PER_INTERVAL = 3
_SCORE_SCHEMA = (
    "user_id BIGINT, movie_id BIGINT, period INT, n_evidence DOUBLE, log_odds DOUBLE"
)


def score_point_in_time(
    ratings: DataFrame,
    recency_columns: Sequence[str],
    questions: DataFrame,
    n_periods: int,
    smoothing: float = SMOOTHING,
    background: DataFrame | None = None,
) -> DataFrame:
    """Like `score_pairs`, but score each row of `questions` as of its `period`, from 0 to `n_periods` - 1.

    The labelled `ratings` may contain duplicate pairs. Each rating is visible from period `since`, and a pair's latest
    visible rating by `recency_columns` is used. `background` holds vote columns for additional users with no requests.
    """
    recency_key = f"struct({', '.join(recency_columns)})"
    window = "OVER (PARTITION BY user_id, movie_id ORDER BY since)"
    intervals = (
        get_latest_per_key(
            ratings.filter(f"since < {n_periods}"),
            [*PAIR_KEYS, "since"],
            recency_columns,
        )
        .selectExpr("*", f"{recency_key} = max({recency_key}) {window} AS takes_over")
        .filter("takes_over")
        .selectExpr("*", f"liked IS DISTINCT FROM lag(liked) {window} AS changes_label")
        .filter("changes_label")
        .selectExpr(
            *PAIR_KEYS,
            "liked",
            "since",
            f"lead(since, 1, {n_periods}) {window} AS until",
        )
    )
    return _score_intervals(
        materialize(intervals), questions, n_periods, smoothing, background
    )


def score_folds(
    ratings: DataFrame, n_folds: int, smoothing: float = SMOOTHING
) -> DataFrame:
    """Score each rating that has a `fold`, from 1 to `n_folds`, using all ratings outside that fold.

    Ratings with a null fold are used for training only. `ratings` should be a stored or materialized table.
    """

    def score_fold_batch(fold_offset: int) -> DataFrame:
        n_periods = min(n_folds - fold_offset, MAX_PERIODS)
        period = f"fold - {fold_offset + 1}"
        period_ratings = ratings.selectExpr(
            "*", f"IF({period} BETWEEN 0 AND {n_periods - 1}, {period}, NULL) AS period"
        )
        since = f"IF(period < {n_periods - 1}, period + 1, 0) AS since"
        until = f"IF(period IS NULL OR (period = 0 AND {n_periods} > 1), {n_periods}, period) AS until"
        intervals = period_ratings.selectExpr(*PAIR_KEYS, "liked", since, until).filter(
            "since != until"
        )
        return _score_intervals(
            intervals, period_ratings.filter("period IS NOT NULL"), n_periods, smoothing
        ).drop("period")

    return union_all(map(score_fold_batch, range(0, n_folds, MAX_PERIODS)))


def _score_intervals(
    intervals: DataFrame,
    questions: DataFrame,
    n_periods: int,
    smoothing: float,
    background: DataFrame | None = None,
) -> DataFrame:
    """Score `questions` against labelled ratings that are valid for the periods in [`since`, `until`).

    An interval with `since` > `until` wraps around from the last period to the first.
    """
    validate_smoothing(smoothing)
    if not 1 <= n_periods <= MAX_PERIODS:
        raise ValueError(f"One pass takes 1 to {MAX_PERIODS} periods, got {n_periods}")
    stats = VoteTableStats.of(intervals, questions, background)
    grid = stats.grid_for_entries(_VALUES_PER_INTERVAL * stats.n_ratings)
    histories = collect_voter_histories(
        intervals, stats, since="tinyint(since)", until="tinyint(until)"
    )
    aggregate_fn = partial(_aggregate_vote_deltas, n_periods=n_periods)
    merge_fn = partial(merge_columns, n_tags=2 * n_periods)
    deltas = grid.reduce(
        scatter_voters(histories, grid), aggregate_fn, merge_fn, PACKED_SCHEMA
    )
    if background is not None:
        first_period_tags = F.expr(
            f"transform(history_liked, label -> tinyint(label * {n_periods}))"
        )
        background_deltas = stats.answerable(background).withColumn(
            "history_liked", first_period_tags
        )
        deltas = grid.merge(
            deltas.unionByName(pack_columns(background_deltas)), merge_fn, PACKED_SCHEMA
        )

    # Route each request only to the strip that contains its movie.
    routed_requests = stats.answerable(questions).selectExpr(
        *PAIR_KEYS, "period", f"{grid.strip_of()} AS strip"
    )
    grouped_requests = aggregate(
        routed_requests.repartition("user_id"),
        ["user_id", "strip"],
        targets="collect_set(struct(movie_id, period))",
    ).selectExpr(
        "user_id",
        "targets.movie_id AS target_ids",
        "targets.period AS target_periods",
        "array(strip) AS strips",
    )
    query_users = grid.scatter(
        grouped_requests.join(histories, "user_id"), "user_id", "strips"
    ).drop("strips", "history_strips")
    scores = grid.combine(
        deltas,
        query_users,
        partial(_score, n_periods=n_periods, smoothing=smoothing),
        _SCORE_SCHEMA,
    )
    return with_prediction(
        questions.join(scores, [*PAIR_KEYS, "period"], "left").fillna(
            0.0, ["n_evidence", "log_odds"]
        )
    )


def _split_wrapped_intervals(histories: pa.Table, n_periods: int) -> pa.Table:
    """Split each history entry whose interval wraps around into two non-wrapping entries."""
    is_wrapped = flatten(histories["since"]) > flatten(histories["until"])
    if not is_wrapped.any():
        return histories
    columns = dict(zip(histories.column_names, histories.columns))
    wrapped_idx = np.flatnonzero(is_wrapped)
    list_columns = columns.keys() & {
        "history_ids",
        "history_liked",
        "history_strips",
        "since",
        "until",
    }
    entries = {
        name: flatten(columns[name]).repeat(1 + is_wrapped) for name in list_columns
    }
    split_idx = wrapped_idx + np.arange(len(wrapped_idx))
    entries["since"][split_idx], entries["until"][split_idx + 1] = 0, n_periods
    offsets = np.append(0, np.cumsum(pc.list_value_length(columns["since"]).to_numpy()))
    offsets += np.searchsorted(wrapped_idx, offsets)
    return pa.table(
        columns
        | {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in entries.items()
        }
    )


def _aggregate_vote_deltas(
    chunks: Iterable[pa.Table], n_periods: int
) -> Iterator[tuple[int, Cells]]:
    # Use map: a generator expression would keep each chunk in memory while the next one is loaded.
    histories = map(partial(_split_wrapped_intervals, n_periods=n_periods), chunks)
    return tally_strip(
        histories, partial(_make_delta_terms, n_periods=n_periods), 2 * n_periods
    )


def _make_delta_terms(
    histories: pa.Table, matrix: SparseRows, n_periods: int
) -> TermsFunction:
    """Return a function that adds a vote when two of a user's ratings become valid and retracts it when either expires."""
    contributions = compute_vote_contributions(histories)
    base_codes = matrix.codes + flatten(histories["history_liked"]) * (n_periods - 1)
    since = flatten(histories["since"])
    until = flatten(histories["until"])

    def compute_terms(entries: np.ndarray, votes: np.ndarray) -> Terms:
        start = np.maximum(since[entries], since[votes])
        stop = np.minimum(until[entries], until[votes])
        overlaps = start < stop
        codes = base_codes[entries]
        retracted = np.flatnonzero(overlaps & (stop < n_periods))
        increments = {
            name: values[votes] * overlaps for name, values in contributions.items()
        }
        terms = {
            name: np.concatenate([values, -values[retracted]])
            for name, values in increments.items()
        }
        return np.concatenate([codes + start, (codes + stop)[retracted]]), terms

    return compute_terms


def _score(
    changes: pa.Table, askers: pa.Table, n_periods: int, smoothing: float
) -> Iterator[ColumnBatch]:
    askers = _split_wrapped_intervals(askers, n_periods)
    histories = build_opinion_matrix(askers)
    own_contributions = compute_vote_contributions(askers)
    history_ids, since, until = (
        flatten(askers[name]) for name in ("history_ids", "since", "until")
    )
    user_ids = askers["user_id"].to_numpy()
    request_users = owners(askers["target_ids"])
    periods = flatten(askers["target_periods"])

    for movie_id, deltas, movie_requests in iter_requests_by_movie(
        changes, askers, histories, 2 * n_periods
    ):
        counts = {
            name: values.reshape(-1, n_periods).cumsum(axis=1).ravel()
            for name, values in deltas.items()
        }
        for requests, entries, request_idx in histories.entries_in_blocks(
            movie_requests, request_users
        ):
            period = periods[requests][request_idx]
            valid_idx = np.flatnonzero(
                (since[entries] <= period) & (period < until[entries])
            )
            entries, request_idx = entries[valid_idx], request_idx[valid_idx]
            codes = histories.codes[entries] * n_periods + period[valid_idx]
            target_idx = np.flatnonzero(history_ids[entries] == movie_id)
            sum_by_request = partial(np.bincount, minlength=len(requests))
            high, low = (
                counts[name][codes]
                - sum_by_request(
                    request_idx[target_idx],
                    own_contributions[name][entries[target_idx]],
                )[request_idx]
                for name in ("high", "low")
            )
            yield {
                "user_id": user_ids[request_users[requests]],
                "movie_id": np.full(len(requests), movie_id),
                "period": periods[requests],
                "n_evidence": sum_by_request(request_idx, high + low > 0),
                "log_odds": sum_by_request(
                    request_idx, np.log((high + smoothing) / (low + smoothing))
                ),
            }
