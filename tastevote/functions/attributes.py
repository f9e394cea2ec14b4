"""Column expressions that normalize movie and user attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Listed in the same order as the genre flag columns in a catalog file.
GENRES = (
    "unknown",
    "action",
    "adventure",
    "animation",
    "children",
    "comedy",
    "crime",
    "documentary",
    "drama",
    "fantasy",
    "film_noir",
    "horror",
    "musical",
    "mystery",
    "romance",
    "sci_fi",
    "thriller",
    "war",
    "western",
)
GENRE_FLAGS = tuple(f"genre_{genre}" for genre in GENRES)

_MAX_AGE = 120


def genre_names() -> Column:
    """Return an array of the genres whose flag is 1 in a catalog row."""
    genre_exprs = ", ".join(
        f"IF({flag} = 1, '{genre}', NULL)" for genre, flag in zip(GENRES, GENRE_FLAGS)
    )
    return F.expr(f"array_compact(array({genre_exprs}))")


def display_title(title: str = "title", movie_id: str = "movie_id") -> Column:
    """Return the title, falling back to 'Movie <id>' if it is null."""
    return F.expr(f"coalesce({title}, concat('Movie ', {movie_id}))")


def words(text: str) -> Column:
    """Tokenize text into an array of lowercase letter sequences."""
    return F.expr(rf"regexp_extract_all(lower({text}), r'\p{{L}}+', 0)")


def normalize_category(text: str) -> Column:
    """Trim and lowercase a free-text category, mapping null or blank values to 'unknown'."""
    return F.expr(f"coalesce(nullif(lower(trim({text})), ''), 'unknown')")


def age_decade(age: str = "age") -> Column:
    """Bucket an age by decade, e.g. '20', mapping null or out-of-range values to 'unknown'."""
    return F.expr(
        f"IF({age} BETWEEN 1 AND {_MAX_AGE}, CAST({age} DIV 10 * 10 AS STRING), 'unknown')"
    )
