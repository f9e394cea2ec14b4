"""Date and time expressions in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def utc_day(unix_seconds: str) -> Column:
    """Convert a Unix timestamp to a UTC date."""
    return F.expr(
        f"date_from_unix_date(try_cast(floor({unix_seconds} / {SECONDS_PER_DAY}) AS INT))"
    )


def utc_month(unix_seconds: str) -> Column:
    """Format a Unix timestamp as a UTC month, e.g. '2024-03'."""
    return F.date_format(utc_day(unix_seconds), "yyyy-MM")


def unix_seconds(timestamp: str) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to decimal Unix seconds with microsecond precision."""
    return F.expr(
        f"CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(20, 6))"
    )
