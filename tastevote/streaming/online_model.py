"""Update a saved model from the event stream, with daily prequential (test-then-train) evaluation."""

from __future__ import annotations

import datetime
from dataclasses import asdict
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastevote.operators.dataset import (
    PAIR_KEYS,
    RATING_COLUMNS,
    get_latest_ratings,
    filter_valid_ratings,
)
from tastevote.operators.frames import union_all
from tastevote.operators.metrics import METRICS, compute_classification_metrics
from tastevote.operators.ordering import get_latest_per_key
from tastevote.operators.replay import MAX_PERIODS, score_point_in_time
from tastevote.operators.votes import count_votes, update_vote_columns
from tastevote.settings import DEFAULT_SETTINGS
from tastevote.sources.models import read_model, build_vote_rewrite, build_vote_append
from tastevote.sources.store import Append, Snapshot, Upsert, open_snapshot
from tastevote.streaming.ingestion import deduplicate_events
from tastevote.streaming.runner import DEFAULT_TRIGGER, TriggerSettings, run_streams
from tastevote.workspace import (
    map_concurrently,
    materialize,
    materialize_wide,
    scratch_scope,
)

_RECENCY_COLUMNS = ["rated_at", "is_event", "serial"]
_MODEL_RATING_EXPRS = [*RATING_COLUMNS, "'model' AS source"]


def track_online_quality(
    ratings: DataFrame,
    events: DataFrame,
    location: str,
    pace: TriggerSettings = DEFAULT_TRIGGER,
) -> Snapshot:
    """Upsert daily prediction quality into `metrics`, scoring each day's events using only data that arrived earlier.

    `location` also holds a model, without titles, that the serving jobs can load. It is initialized from `ratings`,
    and each day is merged into it once an event from a later day arrives. Late events reopen their day and all later
    days, whose metrics are then recomputed. A batch looks up only the users with an event on an open day and the votes
    on those events' movies. Stored votes change only when a day is merged.
    """
    initial_state = open_snapshot(ratings.sparkSession, location)
    if "history" not in initial_state.tables:
        with scratch_scope(initial_state.spark):
            _save_initial_model(
                initial_state,
                materialize(
                    _to_history_rows(
                        get_latest_ratings(ratings), "line_no", "date(NULL)"
                    )
                ),
            )
    arrivals = _to_history_rows(
        deduplicate_events(filter_valid_ratings(events)),
        "event_id",
        "CAST(arrived_at AS DATE)",
    )
    return run_streams({"arrivals": arrivals}, _evaluate_and_update, location, pace)


def get_model_ratings_before(state: Snapshot, day: datetime.date) -> DataFrame:
    """Return the ratings in the `track_online_quality` model with all days before `day` merged in."""
    return _get_latest_ratings_before(state.table("history"), day).select(
        *RATING_COLUMNS
    )


def _save_initial_model(start: Snapshot, rows: DataFrame) -> None:
    tables = {
        "history": Append(rows, sorted_by="user_id"),
        "ratings": Upsert(
            rows.selectExpr(*_MODEL_RATING_EXPRS), PAIR_KEYS, sorted_by="user_id"
        ),
        "titles": rows.selectExpr("movie_id", "'' AS title").limit(0),
        "votes": build_vote_append(count_votes(rows)),
    }
    start.commit(tables, {"settings": asdict(DEFAULT_SETTINGS)})


def _evaluate_and_update(state: Snapshot, arrivals: DataFrame) -> dict:
    model = read_model(state)
    days = _get_days_to_evaluate(state, arrivals)
    visits = arrivals.select("arrival_day", "user_id").distinct()
    open_days = state.spark.sql("SELECT explode(?) AS arrival_day", [days])
    open_day_visits = state.table_or_empty(
        "visits", like=visits, touched_by=open_days
    ).unionByName(visits)
    active_users = materialize(open_day_visits.select("user_id").distinct())
    user_history = state.lookup("history", "user_id", active_users).unionByName(
        arrivals
    )
    history, model_ratings = map_concurrently(
        state.spark, materialize, [user_history, model.ratings_of(active_users)]
    )
    test_events = history.filter(F.col("arrival_day") >= days[0])
    background_votes = materialize_wide(
        update_vote_columns(
            model.columns_of(test_events),
            model_ratings,
            model_ratings.limit(0),
            targets=test_events,
        )
    )

    metrics = union_all(
        _compute_daily_metrics(history, background_votes, day_chunk)
        for day_chunk in batched(days, MAX_PERIODS)
    )
    changes = {
        "history": Append(arrivals),
        "visits": Append(visits, "unix_date(arrival_day)"),
        "metrics": Upsert(metrics, ["arrival_day"]),
    }
    if len(days) > 1:
        updated_ratings = materialize(_get_latest_ratings_before(history, days[-1]))
        changes["ratings"] = Upsert(
            updated_ratings.filter(F.col("arrival_day") >= days[0]).selectExpr(
                *_MODEL_RATING_EXPRS
            ),
            PAIR_KEYS,
        )
        changes["votes"] = build_vote_rewrite(model_ratings, updated_ratings)
    return changes


def _get_days_to_evaluate(state: Snapshot, arrivals: DataFrame) -> list[datetime.date]:
    """Return the batch's days, evaluated days after the earliest of them, and the latest (still unmerged) day."""

    def collect_days(df: DataFrame) -> set[datetime.date]:
        return {
            row.arrival_day for row in df.select("arrival_day").distinct().collect()
        }

    evaluated_days = collect_days(state.table_or_empty("metrics", like=arrivals))
    # If no events have arrived yet, a placeholder day produces empty tables with the correct schema.
    open_days = collect_days(arrivals) | set(sorted(evaluated_days)[-1:]) or {
        datetime.date.max
    }
    return sorted(day for day in open_days | evaluated_days if day >= min(open_days))


def _get_latest_ratings_before(history: DataFrame, day: datetime.date) -> DataFrame:
    return get_latest_per_key(
        history.filter(F.col("arrival_day").isNull() | (F.col("arrival_day") < day)),
        PAIR_KEYS,
        _RECENCY_COLUMNS,
    )


def _to_history_rows(
    ratings: DataFrame, serial_sql: str, arrival_day_sql: str
) -> DataFrame:
    return ratings.selectExpr(
        *RATING_COLUMNS,
        f"{serial_sql} AS serial",
        f"{arrival_day_sql} AS arrival_day",
        "arrival_day IS NOT NULL AS is_event",
    )


def _compute_daily_metrics(
    history: DataFrame, background_votes: DataFrame, days: tuple[datetime.date, ...]
) -> DataFrame:
    """Compute metrics for each day in one pass. `days` must include every day in its range that has events."""
    day_index = F.coalesce(
        F.array_position(F.lit(list(days)), F.col("arrival_day")), F.lit(0)
    ).cast("int")
    indexed_history = history.filter(
        f"arrival_day IS NULL OR arrival_day <= DATE '{days[-1]}'"
    ).withColumn("since", day_index)
    test_pairs = indexed_history.filter("since > 0").selectExpr(
        *PAIR_KEYS, "liked", "arrival_day", "since - 1 AS period"
    )
    scored = score_point_in_time(
        indexed_history,
        _RECENCY_COLUMNS,
        test_pairs,
        len(days),
        background=background_votes,
    )
    return compute_classification_metrics(scored, ["arrival_day"]).select(
        "arrival_day", "n_test", *METRICS
    )
