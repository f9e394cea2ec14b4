"""Incrementally update tables from streams of rating files, rating events and survey answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastevote.functions.dates import SECONDS_PER_HOUR, unix_seconds, utc_day
from tastevote.functions.ratings import liked
from tastevote.operators.dataset import PAIR_KEYS, filter_valid_ratings
from tastevote.operators.frames import aggregate, upsert_rows
from tastevote.operators.merging import get_invalid_events
from tastevote.operators.visitors import (
    validate_answers,
    deduplicate_answers,
    build_survey_profiles,
)
from tastevote.sources.delimited import (
    RATING_FILE,
    select_valid_rows,
    parse_lines,
    select_rejected_lines,
)
from tastevote.sources.store import Append, Snapshot, Upsert
from tastevote.streaming.runner import DEFAULT_TRIGGER, TriggerSettings, run_streams

LINE_COUNT_EXPRS = {
    "n_good": "count_if(status = 'good')",
    "n_rejected": "count_if(status = 'rejected')",
    "n_blank": "count_if(status = 'blank')",
    "n_liked": "count_if(status = 'good' AND liked = 1)",
}


def ingest_rating_lines(
    lines: DataFrame, location: str, trigger: TriggerSettings = DEFAULT_TRIGGER
) -> Snapshot:
    """Append valid lines to `ratings`, malformed lines to `rejected`, and per-batch counts to `file_counts`."""

    def process_batch(state: Snapshot, parsed: DataFrame) -> dict:
        return {
            "ratings": Append(select_valid_rows(parsed).drop("line_id")),
            "rejected": Append(select_rejected_lines(parsed)),
            "file_counts": Append(aggregate(parsed, ["file_name"], **LINE_COUNT_EXPRS)),
        }

    parsed = parse_lines(lines, RATING_FILE).withColumn("liked", liked())
    return run_streams({"parsed": parsed}, process_batch, location, trigger)


def track_latest_ratings(
    events: DataFrame, location: str, trigger: TriggerSettings = DEFAULT_TRIGGER
) -> Snapshot:
    """Upsert the latest valid event per user-movie pair into `ratings`, and invalid events into `rejected`."""

    def process_batch(state: Snapshot, changed: DataFrame, invalid: DataFrame) -> dict:
        return {
            "ratings": Upsert(changed, PAIR_KEYS, sorted_by="user_id"),
            "rejected": _build_side_output_upsert(invalid),
        }

    latest_sql = "max(struct(rated_at, event_id, rating, liked))"
    changed = aggregate(
        deduplicate_events(filter_valid_ratings(events)),
        PAIR_KEYS,
        latest=latest_sql,
        n_events="count(*)",
    )
    streams = {
        "changed": changed.select(
            *PAIR_KEYS,
            "latest.rating",
            "latest.rated_at",
            "latest.liked",
            "latest.event_id",
            "n_events",
        ),
        "invalid": get_invalid_events(events),
    }
    return run_streams(streams, process_batch, location, trigger)


def track_daily_counts(
    events: DataFrame,
    location: str,
    max_delay_hours: int = 24,
    trigger: TriggerSettings = DEFAULT_TRIGGER,
) -> Snapshot:
    """Maintain rating counts per day and movie in `daily_counts`, and route late events to `late_events`.

    Lateness is based on each event's own arrival delay. A watermark would make it depend on processing order.
    """

    def process_batch(state: Snapshot, changed: DataFrame, late: DataFrame) -> dict:
        counts_upsert = Upsert(
            changed, ["rating_day", "movie_id"], "unix_date(rating_day)"
        )
        return {
            "daily_counts": counts_upsert,
            "late_events": _build_side_output_upsert(late),
        }

    valid_events = filter_valid_ratings(events)
    is_late = (
        unix_seconds("arrived_at") - F.col("rated_at")
        > max_delay_hours * SECONDS_PER_HOUR
    )
    on_time_events = deduplicate_events(valid_events.filter(~is_late)).withColumn(
        "rating_day", utc_day("rated_at")
    )
    streams = {
        "changed": aggregate(
            on_time_events,
            ["rating_day", "movie_id"],
            n_ratings="count(*)",
            n_liked="sum(liked)",
        ),
        "late": valid_events.filter(is_late),
    }
    return run_streams(streams, process_batch, location, trigger)


def track_survey_profiles(
    answers: DataFrame, location: str, trigger: TriggerSettings = DEFAULT_TRIGGER
) -> Snapshot:
    """Upsert each respondent's answer state into `questions` and their profile into `profiles`.

    Each micro-batch looks up only the respondents it contains.
    """

    def process_batch(state: Snapshot, changed: DataFrame) -> dict:
        profiles = build_survey_profiles(
            upsert_rows(
                state.lookup_or_empty("questions", "user_id", changed),
                changed,
                PAIR_KEYS,
            )
        )
        return {
            "questions": Upsert(changed, PAIR_KEYS, sorted_by="user_id"),
            "profiles": Upsert(profiles, ["user_id"], sorted_by="user_id"),
        }

    changed = deduplicate_answers(
        validate_answers(answers.dropDuplicates(["answer_id"]))
    )
    return run_streams({"changed": changed}, process_batch, location, trigger)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate a stream of rating events by `event_id` to drop redeliveries."""
    return events.dropDuplicates(["event_id"])


def _build_side_output_upsert(events: DataFrame) -> Upsert:
    """Build an upsert keyed by `event_id`. It is idempotent on redelivery, so side outputs need no streaming state."""
    return Upsert(events.distinct(), ["event_id"])
