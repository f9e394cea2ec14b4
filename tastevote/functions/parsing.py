"""Strict parsers for file fields and user input. Each returns null for invalid text.

Spark's built-in casts are too lenient here: they read '4f' and 'nan' as numbers. The patterns end in `\\z`,
because `$` would also match before a trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastevote.settings import MAX_RATING, MIN_RATING

_INTEGER_INPUT_PATTERN = r"^\s*([+-]?[0-9]+)\s*\z"
_NUMBER_INPUT_PATTERN = (
    r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"
)


def _parse_number_sql(text: str, pattern: str, sql_type: str) -> str:
    return rf"CASE WHEN trim({text}) RLIKE r'^{pattern}\z' THEN try_cast(trim({text}) AS {sql_type}) END"


def long_field(text: str) -> Column:
    """Parse an id or Unix timestamp of up to 18 digits, which always fits in a BIGINT."""
    return F.expr(_parse_number_sql(text, "[0-9]{1,18}", "BIGINT"))


def age_field(text: str) -> Column:
    """Parse an age of up to three digits."""
    return F.expr(_parse_number_sql(text, "[0-9]{1,3}", "INT"))


def flag_field(text: str) -> Column:
    """Parse a 0/1 flag."""
    return F.expr(_parse_number_sql(text, "[01]", "INT"))


def rating_field(text: str) -> Column:
    """Parse a rating from 1 to 5 in plain decimal notation."""
    rating_sql = _parse_number_sql(text, r"[0-9]+(\.[0-9]+)?", "DOUBLE")
    return F.expr(
        f"CASE WHEN {rating_sql} BETWEEN {MIN_RATING}D AND {MAX_RATING}D THEN {rating_sql} END"
    )


def text_field(text: str) -> Column:
    """Return the text unchanged, or null if it is empty."""
    return F.expr(f"nullif({text}, '')")


def is_integer_input(text: str) -> Column:
    """Check whether user input is an integer of any size, allowing a sign and surrounding whitespace."""
    return F.expr(f"coalesce({text} RLIKE r'{_INTEGER_INPUT_PATTERN}', false)")


def parse_integer_input(text: str) -> Column:
    """Parse user input as a BIGINT, returning null on overflow."""
    return F.expr(
        f"try_cast(regexp_extract({text}, r'{_INTEGER_INPUT_PATTERN}') AS BIGINT)"
    )


def parse_number_input(text: str) -> Column:
    """Parse user input as a DOUBLE, allowing a sign, an exponent and surrounding whitespace."""
    return F.expr(
        f"try_cast(regexp_extract({text}, r'{_NUMBER_INPUT_PATTERN}') AS DOUBLE)"
    )
