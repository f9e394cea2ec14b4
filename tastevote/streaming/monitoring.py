"""Streaming jobs that track user and movie support milestones and scoring request outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastevote.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR, unix_seconds
from tastevote.operators.dataset import PAIR_KEYS, get_rated_pairs, filter_valid_ratings
from tastevote.operators.frames import aggregate, repartition_for_sort, union_with_label
from tastevote.operators.ordering import get_top_n_per_group
from tastevote.operators.outcomes import match_next_rating
from tastevote.settings import MIN_SUPPORT
from tastevote.sources.store import (
    Append,
    Snapshot,
    Upsert,
    open_snapshot,
    sized_partition_expr,
)
from tastevote.streaming.runner import DEFAULT_TRIGGER, TriggerSettings, run_streams
from tastevote.workspace import materialize

_ENTITY_KEY = ["kind", "entity_id"]
_STACK_ENDPOINTS_SQL = "stack(2, 'user', user_id, movie_id, 'movie', movie_id, user_id) AS (kind, entity_id, partner_id)"
_DAY_PARTITION_SQL = f"at DIV {SECONDS_PER_DAY}"
_SUPPORT_PAGE_ROWS = 100


def track_support_milestones(
    ratings: DataFrame,
    events: DataFrame,
    location: str,
    min_support: int = MIN_SUPPORT,
    trigger: TriggerSettings = DEFAULT_TRIGGER,
) -> Snapshot:
    """Upsert into `milestones` the event at which each user and movie reaches `min_support` rated pairs.

    The first run initializes the state from the pairs in `ratings`. A milestone is updated if an event
    with a lower id arrives late.

    Streaming deduplication identifies new pairs. `support` has one row per user or movie, holding a count and at most
    its `min_support` earliest partners. A batch looks up only the rows for the users and movies in its events, so
    the cost per entity is constant, even for a movie with millions of ratings.
    """
    initial_state = open_snapshot(ratings.sparkSession, location)
    if "support" not in initial_state.tables:
        n_ratings = ratings.count()
        initial_support = _select_earliest_partners(
            _existing_pair_endpoints(ratings, n_ratings), min_support
        ).selectExpr("*", "0L AS n_added")
        initial_state.commit(
            {"support": build_support_upsert(initial_support, n_ratings)}
        )

    def process_batch(state: Snapshot, arrivals: DataFrame) -> dict:
        endpoints = arrivals.selectExpr(_STACK_ENDPOINTS_SQL, "event_id", "is_first")
        stored_support = state.lookup("support", "entity_id", endpoints).join(
            endpoints.select(*_ENTITY_KEY).distinct(), _ENTITY_KEY, "left_semi"
        )
        support = materialize(
            _update_support(materialize(stored_support), endpoints, min_support)
        )
        milestones = support.filter(f"size(earliest) = {min_support:d}").selectExpr(
            *_ENTITY_KEY,
            "n_stored",
            "n_stored + n_added AS n_final",
            "element_at(earliest, -1).event_id AS event_id",
        )
        return {
            "support": Upsert(support, _ENTITY_KEY),
            "milestones": Upsert(milestones, _ENTITY_KEY, sorted_by="entity_id"),
        }

    valid_events = filter_valid_ratings(events).select(*PAIR_KEYS, "event_id")
    arrivals = union_with_label(
        {False: valid_events, True: valid_events.dropDuplicates(PAIR_KEYS)}, "is_first"
    )
    return run_streams({"arrivals": arrivals}, process_batch, location, trigger)


def build_support_upsert(support: DataFrame, n_ratings: int) -> Upsert:
    """Build the initial upsert for the `support` table, with partitions sized for up to `n_ratings` ratings."""
    partition_expr = sized_partition_expr(support.sparkSession, "entity_id", n_ratings)
    return Upsert(support, _ENTITY_KEY, partition_expr, "entity_id", _SUPPORT_PAGE_ROWS)


def track_request_outcomes(
    requests: DataFrame,
    events: DataFrame,
    location: str,
    within_hours: int = 24,
    trigger: TriggerSettings = DEFAULT_TRIGGER,
) -> Snapshot:
    """Upsert into `outcomes` the first rating after each scoring request, or nulls if there is no match yet.

    Both streams are stored partitioned by day. A batch rematches only the requests it can affect and reads only
    the partitions in their time window. Unlike a watermarked stream-stream join, this drops no rows when one stream lags.
    """
    window_seconds = within_hours * SECONDS_PER_HOUR

    def get_days_in_window(
        df: DataFrame, seconds_before: int, seconds_after: int
    ) -> DataFrame:
        days_sql = f"sequence((at - {seconds_before}) DIV {SECONDS_PER_DAY}, (at + {seconds_after}) DIV {SECONDS_PER_DAY})"
        return df.selectExpr(f"explode({days_sql}) AS day").selectExpr(
            f"day * {SECONDS_PER_DAY} AS at"
        )

    def process_batch(state: Snapshot, requests: DataFrame, events: DataFrame) -> dict:
        stored_requests = state.table_or_empty(
            "requests",
            like=requests,
            touched_by=get_days_in_window(events, window_seconds, 0),
        )
        affected_requests = materialize(
            requests.unionByName(
                stored_requests.join(
                    events.select(*PAIR_KEYS).distinct(), PAIR_KEYS, "left_semi"
                )
            )
        )
        stored_events = state.table_or_empty(
            "events",
            like=events,
            touched_by=get_days_in_window(affected_requests, 0, window_seconds),
        )
        outcomes = match_next_rating(
            affected_requests, events.unionByName(stored_events), window_seconds
        )
        return {
            "requests": Append(requests, _DAY_PARTITION_SQL),
            "events": Append(events, _DAY_PARTITION_SQL),
            "outcomes": Upsert(outcomes, ["request_id"], sorted_by="request_id"),
        }

    streams = {
        "requests": requests.select(
            "request_id", *PAIR_KEYS, unix_seconds("requested_at").alias("at")
        ),
        "events": filter_valid_ratings(events).select(
            "event_id", *PAIR_KEYS, "rating", unix_seconds("arrived_at").alias("at")
        ),
    }
    return run_streams(streams, process_batch, location, trigger)


def _existing_pair_endpoints(ratings: DataFrame, n_ratings: int) -> DataFrame:
    """Return a user row and a movie row for each rated pair, in partitions small enough for a task to sort."""
    repartitioned = repartition_for_sort(ratings, PAIR_KEYS, 2 * n_ratings)
    return get_rated_pairs(repartitioned).selectExpr(
        _STACK_ENDPOINTS_SQL, "bigint(NULL) AS event_id"
    )


def _select_earliest_partners(partners: DataFrame, min_support: int) -> DataFrame:
    """Collect each entity's `earliest` partners by `event_id`. Those with no event sort first and count toward `n_stored`."""
    earliest_partners = get_top_n_per_group(
        partners, _ENTITY_KEY, ["event_id NULLS FIRST", "partner_id"], min_support
    )
    earliest_sql = "sort_array(collect_list(struct(event_id, partner_id)))"
    return aggregate(
        earliest_partners,
        _ENTITY_KEY,
        n_stored="count_if(event_id IS NULL)",
        earliest=earliest_sql,
    )


def _update_support(
    stored_support: DataFrame, endpoints: DataFrame, min_support: int
) -> DataFrame:
    """Merge new events into the `support` rows of entities that started below `min_support`.

    A partner evicted from `earliest` can re-enter only with an event id lower than all of its previous ones.
    """
    stored_partners = stored_support.selectExpr(
        *_ENTITY_KEY, "n_added AS n_before", "inline(earliest)", "false AS is_first"
    )
    partners = aggregate(
        stored_partners.unionByName(endpoints.selectExpr("*", "0L AS n_before")),
        [*_ENTITY_KEY, "partner_id"],
        event_id="IF(count(event_id) = count(*), min(event_id), NULL)",
        is_first="bool_or(is_first)",
        n_before="max(n_before)",
    )
    totals = aggregate(
        partners,
        _ENTITY_KEY,
        n_added="max(n_before) + count_if(is_first AND event_id IS NOT NULL)",
    )
    return (
        _select_earliest_partners(partners, min_support)
        .filter(f"n_stored < {min_support:d}")
        .join(totals, _ENTITY_KEY)
    )
