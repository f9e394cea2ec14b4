"""Vector operations on columns that hold short arrays of doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dot_sql(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, term) -> total + term)"


def _norm_sql(vector: str) -> str:
    return f"sqrt(aggregate({vector}, 0D, (total, value) -> total + value * value))"


def dot(left: str, right: str) -> Column:
    """Return the dot product of two vectors."""
    return F.expr(_dot_sql(left, right))


def norm(vector: str) -> Column:
    """Return the L2 norm of a vector."""
    return F.expr(_norm_sql(vector))


def cosine(left: str, right: str) -> Column:
    """Return the cosine similarity of two vectors, or null if either is null or zero."""
    return F.expr(
        f"try_divide({_dot_sql(left, right)}, {_norm_sql(left)} * {_norm_sql(right)})"
    )


def elementwise_sql(template: str, size: int) -> str:
    """Build SQL for an array of `size` elements, substituting each index for `{i}` in `template`.

    Aggregating a vector this way uses one scalar per element, which Spark partially aggregates before the shuffle.
    """
    return f"array({', '.join(template.format(i=index) for index in range(size))})"
