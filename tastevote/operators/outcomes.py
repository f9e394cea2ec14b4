"""Match scoring requests to the next rating event with a forward as-of join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastevote.functions.dates import SECONDS_PER_HOUR
from tastevote.functions.ratings import liked
from tastevote.operators.dataset import PAIR_KEYS
from tastevote.operators.frames import aggregate


def match_next_rating(
    requests: DataFrame, events: DataFrame, within_seconds: int
) -> DataFrame:
    """For each `request_id`, return the `event_id`, `rating` and `liked` of the user-movie pair's next event, or nulls.

    Both inputs need a Unix timestamp column `at`. Requests and events are unioned and sorted rather than joined,
    which avoids row explosion for pairs with many of both. Windows are partitioned by hour, and only the first
    event of each hour is propagated to earlier hours, so a hot pair is also spread across tasks.
    """
    candidates = events.selectExpr(
        *PAIR_KEYS, "at", "struct(at, event_id, rating) AS event"
    )
    timeline = (
        requests.select("request_id", *PAIR_KEYS, "at")
        .unionByName(candidates, allowMissingColumns=True)
        .selectExpr("*", f"at DIV {SECONDS_PER_HOUR} AS hour")
    )
    next_in_later_hours = (
        "min(event) OVER (PARTITION BY user_id, movie_id ORDER BY hour DESC "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    next_in_same_hour = (
        "min(event) OVER (PARTITION BY user_id, movie_id, hour ORDER BY at DESC)"
    )
    first_event_per_hour = aggregate(timeline, [*PAIR_KEYS, "hour"], event="min(event)")
    return (
        timeline.join(
            first_event_per_hour.selectExpr(
                *PAIR_KEYS, "hour", f"{next_in_later_hours} AS later"
            ),
            [*PAIR_KEYS, "hour"],
            "left",
        )
        .selectExpr("request_id", "at", f"coalesce({next_in_same_hour}, later) AS next")
        .filter("request_id IS NOT NULL")
        .selectExpr(
            "request_id", f"IF(next.at <= at + {within_seconds:d}, next, NULL) AS next"
        )
        .select("request_id", "next.event_id", "next.rating")
        .withColumn("liked", F.when(F.expr("event_id IS NOT NULL"), liked()))
    )
