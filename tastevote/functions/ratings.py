"""Column expressions for validating, binarizing and formatting star ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastevote.settings import LIKE_THRESHOLD, MAX_RATING, MIN_RATING


def is_valid_rating(rating: str = "rating") -> Column:
    """Return true for ratings from 1 to 5 and false otherwise, including for null and NaN."""
    return F.expr(
        f"{rating} IS NOT NULL AND {rating} >= {MIN_RATING}D AND {rating} <= {MAX_RATING}D"
    )


def liked(rating: str = "rating", threshold: float = LIKE_THRESHOLD) -> Column:
    """Return 1 for a rating of at least `threshold`, else 0. Spark sorts NaN above all numbers, hence the guard."""
    return F.expr(f"IF({rating} >= {threshold}D AND NOT isnan({rating}), 1, 0)")


def format_rating(rating: str = "rating") -> Column:
    """Format a rating as it appears in rating files, with no decimal point for whole numbers."""
    int_rating_sql = f"try_cast({rating} AS INT)"
    return F.expr(
        f"IF({int_rating_sql} = {rating}, CAST({int_rating_sql} AS STRING), CAST({rating} AS STRING))"
    )
