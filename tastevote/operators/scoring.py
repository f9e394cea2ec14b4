"""Predict whether a user will like a movie.

Each movie j in the user's history has *neighbours*: the other users who gave j the same label and also rated
the target. If h of them liked the target and l did not, j multiplies the odds of a like by (h + a) / (l + a),
where a is the smoothing. There is no class prior. The product is computed in log space to avoid underflow on
long histories. A user never counts as their own neighbour, but a target they have rated stays in their history.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastevote.functions.arrays import (
    SparseRows,
    flatten,
    is_in,
    owners,
    group_indices_by_value,
)
from tastevote.functions.dates import SECONDS_PER_DAY
from tastevote.functions.scores import (
    predict_label,
    probability,
    round_score,
    vote_weight,
)
from tastevote.operators.columns import iter_column_chunks
from tastevote.operators.dataset import PAIR_KEYS
from tastevote.operators.frames import aggregate, salted_left_join
from tastevote.operators.grid import ColumnBatch
from tastevote.operators.ordering import get_top_n_per_group
from tastevote.operators.votes import (
    Votes,
    make_contribution_getter,
    flatten_column_counts,
    build_opinion_matrix,
)
from tastevote.settings import (
    EVALUATION_SMOOTHING,
    SCORE_DECIMALS,
    SMOOTHING,
    validate_smoothing,
)

_EVIDENCE_SCHEMA = (
    "user_id BIGINT, movie_id BIGINT, history_movie_id BIGINT, history_liked INT, "
    "n_shared BIGINT, n_agree BIGINT, n_high BIGINT, n_low BIGINT"
)
# Weights are rounded before ranking, so a slightly lower weight can still tie.
_TIE_TOLERANCE = 10.0 ** (2 - SCORE_DECIMALS)


@dataclass
class Evidence:
    """The evidence on one target movie for the users in `user_ids`.

    The other arrays have one entry per user and history movie; `asker` holds indices into `user_ids`.
    """

    movie_id: int
    user_ids: np.ndarray
    asker: np.ndarray
    history_ids: np.ndarray
    history_liked: np.ndarray
    history_weights: np.ndarray | float
    high: np.ndarray
    low: np.ndarray
    n_agree: np.ndarray
    n_disagree: np.ndarray


# Computes each history movie's contribution to a sum.
EvidenceTerm = Callable[[Evidence], np.ndarray]


@dataclass(frozen=True)
class ScoringVariant:
    """A scoring configuration: a smoothing value and optional filters on each user's history."""

    smoothing: float = SMOOTHING
    without_target: bool = False
    only_movies: Sequence[int] | None = None

    def __post_init__(self) -> None:
        validate_smoothing(self.smoothing)

    def n_evidence(self, evidence: Evidence) -> np.ndarray:
        """Return a mask of the history movies that have neighbours and pass this variant's filters."""
        mask = evidence.n_agree > 0
        if self.without_target:
            mask &= evidence.history_ids != evidence.movie_id
        if self.only_movies is not None:
            mask &= np.isin(evidence.history_ids, self.only_movies)
        return mask

    def log_odds(self, evidence: Evidence) -> np.ndarray:
        """Return each history movie's log-odds term, scaled by its rating's weight when votes are weighted."""
        odds = (evidence.high + self.smoothing) / (evidence.low + self.smoothing)
        return self.n_evidence(evidence) * evidence.history_weights * np.log(odds)


def score_pairs(
    votes: Votes, pairs: DataFrame, smoothing: float = SMOOTHING
) -> DataFrame:
    """Add `n_evidence`, `log_odds`, `probability` and `prediction` to user-movie pairs.

    All rows are preserved. Null and unknown ids have no evidence, so they get probability 0.5 and a predicted dislike.
    """
    variant = ScoringVariant(smoothing)
    return with_prediction(
        sum_evidence(
            votes,
            pairs,
            {"n_evidence": variant.n_evidence, "log_odds": variant.log_odds},
        )
    )


def score_variants(
    votes: Votes,
    pairs: DataFrame,
    key_column: str,
    variants: Mapping[object, ScoringVariant],
) -> DataFrame:
    """Like `score_pairs`, but return one row per pair and variant, with the variant's key in `key_column`."""
    terms, structs = {}, []
    for index, (key, variant) in enumerate(variants.items()):
        terms |= {f"_n{index}": variant.n_evidence, f"_odds{index}": variant.log_odds}
        sums = F.expr(f"_n{index} AS n_evidence"), F.expr(f"_odds{index} AS log_odds")
        structs.append(F.struct(F.lit(key).alias(key_column), *sums))
    return with_prediction(
        sum_evidence(votes, pairs, terms).select(
            *pairs.columns, F.inline(F.array(*structs))
        )
    )


def score_likelihoods(
    votes: Votes, pairs: DataFrame, smoothing: float = EVALUATION_SMOOTHING
) -> DataFrame:
    """Like `score_pairs`, but also add the log-likelihoods of a like (`log_high`) and a dislike (`log_low`)."""
    has_neighbours = ScoringVariant(smoothing).n_evidence

    def compute_log_likelihood(evidence: Evidence, count: np.ndarray) -> np.ndarray:
        likelihood = (count + smoothing) / (
            evidence.high + evidence.low + 2 * smoothing
        )
        return has_neighbours(evidence) * np.log(likelihood)

    terms = {
        "n_evidence": has_neighbours,
        "log_high": lambda evidence: compute_log_likelihood(evidence, evidence.high),
        "log_low": lambda evidence: compute_log_likelihood(evidence, evidence.low),
    }
    return with_prediction(
        sum_evidence(votes, pairs, terms).selectExpr(
            "*", "log_high - log_low AS log_odds"
        )
    )


def with_prediction(sums: DataFrame) -> DataFrame:
    """Round summed `log_odds` once, and derive `probability` and `prediction` from the rounded value."""
    score_columns = {
        "n_evidence": F.expr("CAST(n_evidence AS BIGINT)"),
        "log_odds": round_score("log_odds"),
    }
    prediction_columns = {
        "probability": round_score(probability()),
        "prediction": predict_label(),
    }
    return sums.withColumns(score_columns).withColumns(prediction_columns)


def sum_evidence(
    votes: Votes, pairs: DataFrame, terms: Mapping[str, EvidenceTerm]
) -> DataFrame:
    """Add one column per term to `pairs`: its sum over the user's history, or 0 if there is no history.

    Requests can be heavily skewed towards one pair or null keys, so the join is salted by `request_id` when present.
    """

    def sum_terms(evidence: Evidence) -> ColumnBatch:
        n_users = len(evidence.user_ids)
        sums = {
            name: np.bincount(evidence.asker, term(evidence), n_users)
            for name, term in terms.items()
        }
        return {
            "user_id": evidence.user_ids,
            "movie_id": np.full(n_users, evidence.movie_id),
            **sums,
        }

    schema = ", ".join(
        ["user_id BIGINT, movie_id BIGINT", *(f"{name} DOUBLE" for name in terms)]
    )
    sums = _map_evidence(votes, pairs, sum_terms, schema)
    if "request_id" in pairs.columns:
        return salted_left_join(pairs, sums, PAIR_KEYS, "request_id").fillna(
            0.0, list(terms)
        )
    return pairs.join(sums, PAIR_KEYS, "left").fillna(0.0, list(terms))


def list_evidence(
    votes: Votes, pairs: DataFrame, filter_fn: EvidenceTerm | None = None
) -> DataFrame:
    """Return one row per distinct pair and history movie that another user co-rated with the target.

    `n_shared` counts those users, `n_agree` the neighbours among them, and `n_high` and `n_low` the
    neighbours who liked and disliked the target. If `filter_fn` is given, only the entries it selects are returned.
    """

    def build_batch(evidence: Evidence) -> ColumnBatch:
        n_shared = evidence.n_agree + evidence.n_disagree
        selected = np.flatnonzero(
            n_shared * filter_fn(evidence) if filter_fn else n_shared
        )
        counts = {
            "n_shared": n_shared,
            "n_agree": evidence.n_agree,
            "n_high": evidence.high,
            "n_low": evidence.low,
        }
        return {
            "user_id": evidence.user_ids[evidence.asker[selected]],
            "movie_id": np.full(len(selected), evidence.movie_id),
            "history_movie_id": evidence.history_ids[selected],
            "history_liked": evidence.history_liked[selected].astype(np.int32),
            **{
                name: values[selected].astype(np.int64)
                for name, values in counts.items()
            },
        }

    return _map_evidence(votes, pairs, build_batch, _EVIDENCE_SCHEMA)


def make_top_evidence_filter(
    count: int, smoothing: float = SMOOTHING, only_in_favour: bool = False
) -> EvidenceTerm:
    """Return a pre-filter for the entries `strongest_evidence` could select with the same arguments, to avoid sorting the rest."""

    def is_candidate(evidence: Evidence) -> np.ndarray:
        high = np.trunc(evidence.high)
        low = np.trunc(evidence.low)
        eligible = high > low if only_in_favour else evidence.n_agree > 0
        abs_weights = np.where(
            eligible, np.abs(np.log((high + smoothing) / (low + smoothing))), -1.0
        )
        remaining = abs_weights.copy()
        thresholds = np.full(len(evidence.user_ids), np.inf)
        for _ in range(min(count, np.bincount(evidence.asker).max(initial=0))):
            thresholds.fill(-1.0)
            np.maximum.at(thresholds, evidence.asker, remaining)
            max_idx = np.flatnonzero(remaining == thresholds[evidence.asker])
            remaining[max_idx[np.diff(evidence.asker[max_idx], prepend=-1) != 0]] = -1.0
        return eligible & (abs_weights >= thresholds[evidence.asker] - _TIE_TOLERANCE)

    validate_smoothing(smoothing)
    return is_candidate


def strongest_evidence(
    evidence: DataFrame,
    count: int,
    smoothing: float = SMOOTHING,
    only_in_favour: bool = False,
) -> DataFrame:
    """Return each pair's top `count` rows of `list_evidence` by absolute log-odds term, with that `weight` and a `rank`."""
    weighted = evidence.filter(
        "n_high > n_low" if only_in_favour else "n_agree > 0"
    ).withColumn("weight", round_score(vote_weight(smoothing=smoothing)))
    return get_top_n_per_group(
        weighted, PAIR_KEYS, ["abs(weight) DESC", "history_movie_id"], count
    )


def with_decay_weights(ratings: DataFrame, half_life_days: float) -> DataFrame:
    """Add an exponential decay `weight` that is 1 for the latest rating and halves every `half_life_days` before it."""
    if not half_life_days > 0:
        raise ValueError(f"half_life_days must be positive, got {half_life_days}")
    max_rated_at = ratings.selectExpr("coalesce(max(rated_at), 0)").first()[0]
    age_in_days = f"({max_rated_at} - rated_at) / {SECONDS_PER_DAY}D"
    return ratings.withColumn(
        "weight", F.expr(f"pow(0.5D, {age_in_days} / {half_life_days}D)")
    )


def _map_evidence(
    votes: Votes,
    pairs: DataFrame,
    map_fn: Callable[[Evidence], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Route each query user's history to the strips containing their targets, and apply `map_fn` to the evidence there."""
    grid = votes.extent.grid_for_questions(pairs)
    requests = aggregate(
        votes.extent.answerable(pairs),
        ["user_id"],
        target_ids="collect_set(movie_id)",
        strips=f"collect_set({grid.strip_of()})",
    )
    query_users = grid.scatter(
        requests.join(votes.histories, "user_id"), "user_id", "strips"
    ).drop("strips")

    def process_chunk(columns: pa.Table, chunk: pa.Table) -> Iterable[ColumnBatch]:
        return map(map_fn, _look_up(columns, chunk))

    return grid.combine(votes.columns, query_users, process_chunk, schema, packed=True)


def iter_requests_by_movie(
    strip: pa.Table, query_users: pa.Table, histories: SparseRows, n_tags: int = 2
) -> Iterator[tuple]:
    """For each requested movie in the strip, yield its id, its counts by code, and its positions in `target_ids`."""
    targets = query_users["target_ids"]
    requests_by_movie = dict(
        group_indices_by_value(flatten(targets), is_in(targets, strip["movie_id"]))
    )
    for columns in iter_column_chunks(strip):
        matrix, counts = build_opinion_matrix(
            columns, histories, n_tags
        ), flatten_column_counts(columns)
        for row, movie_id in enumerate(columns["movie_id"].to_pylist()):
            if movie_id in requests_by_movie:
                movie_counts = {
                    name: matrix.dense_row(row, values)
                    for name, values in counts.items()
                }
                yield movie_id, movie_counts, requests_by_movie.pop(movie_id)


def _look_up(columns: pa.Table, query_users: pa.Table) -> Iterator[Evidence]:
    histories = build_opinion_matrix(query_users)
    get_contributions = make_contribution_getter(query_users)
    user_ids = query_users["user_id"].to_numpy()
    request_users = owners(query_users["target_ids"])
    history_ids = flatten(query_users["history_ids"])
    weights = (
        flatten(query_users["history_weights"])
        if "history_weights" in query_users.column_names
        else None
    )

    for movie_id, movie_counts, movie_requests in iter_requests_by_movie(
        columns, query_users, histories
    ):
        n_voters = _get_voter_counts(movie_counts)
        for requests, entries, request_idx in histories.entries_in_blocks(
            movie_requests, request_users
        ):
            codes = histories.codes[entries].astype(np.intp)
            entry_movie_ids = history_ids[entries]
            target_idx = np.flatnonzero(entry_movie_ids == movie_id)
            neighbour_counts = {}
            own_contributions = get_contributions(entries[target_idx])
            for name, counts in movie_counts.items():
                own_vote = np.bincount(
                    request_idx[target_idx], own_contributions[name], len(requests)
                )
                neighbour_counts[name] = counts[codes] - own_vote[request_idx]
            yield Evidence(
                movie_id=movie_id,
                user_ids=user_ids[request_users[requests]],
                asker=request_idx,
                history_ids=entry_movie_ids,
                history_liked=codes & 1,
                history_weights=1.0 if weights is None else weights[entries],
                high=neighbour_counts["high"],
                low=neighbour_counts["low"],
                n_agree=_get_voter_counts(neighbour_counts),
                n_disagree=n_voters[codes ^ 1],
            )


def _get_voter_counts(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    return counts["voters"] if "voters" in counts else counts["high"] + counts["low"]
