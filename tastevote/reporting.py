"""Logging helpers for job metrics and summaries. All output goes to the 'tastevote' logger."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

log = logging.getLogger("tastevote")


def report(title: str, metrics: Mapping[str, Any]) -> None:
    """Log named metrics on one line, formatting floats to four decimal places."""
    formatted = (
        f"{name} {value:{'.4f' if isinstance(value, float) else ''}}"
        for name, value in metrics.items()
    )
    log.info("%s: %s", title, ", ".join(formatted) or "none")


def log_status_counts(title: str, df: DataFrame, status_col: str) -> None:
    """Log the row counts of a persisted report, grouped by the low-cardinality column `status_col`."""
    if log.isEnabledFor(logging.INFO):
        report(title, dict(sorted(df.groupBy(status_col).count().collect())))


def log_rows(title: str, df: DataFrame, limit: int = 20) -> None:
    """Log the first `limit` rows of a persisted report, one per line."""
    if log.isEnabledFor(logging.INFO):
        for row in df.take(limit):
            report(title, row.asDict())
