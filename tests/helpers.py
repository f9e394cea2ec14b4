"""Test helpers for building small inputs and running jobs concurrently."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastevote.operators.dataset import filter_valid_ratings

# A worked example covering a like, a dislike, an exact tie and several cases with no evidence.
SMALL_RATINGS = [
    *[(1, 10, 5), (1, 20, 2)],
    *[(2, 10, 4), (2, 20, 1), (2, 30, 5), (2, 40, 2)],
    *[(3, 10, 5), (3, 20, 5), (3, 30, 4), (3, 50, 5)],
    *[(4, 10, 4), (4, 20, 2), (4, 30, 1)],
    *[(5, 10, 1), (5, 60, 5), (6, 70, 4), (7, 20, 3), (7, 50, 2)],
]


def frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_labelled_ratings(spark: SparkSession, ratings) -> DataFrame:
    return filter_valid_ratings(
        frame(spark, ratings, "user_id BIGINT, movie_id BIGINT, rating DOUBLE")
    )


def pairs(spark: SparkSession, rows) -> DataFrame:
    return frame(spark, rows, "user_id BIGINT, movie_id BIGINT")


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def corrupt_files(files: Iterable[Path]) -> int:
    """Overwrite files with invalid bytes so that reading them fails, and return the file count."""
    return len([path.write_bytes(b"unreadable") for path in files])


def random_ratings(seed: int, n_users: int = 40, n_movies: int = 24) -> list[tuple]:
    """Generate ratings with extreme ids, one user who rated every movie and one movie rated by every user."""
    rng = random.Random(seed)
    users = [-(2**63), 2**63 - 1, *range(n_users - 2)]
    movies = [2**63 - 1, -(2**63), *range(n_movies - 2)]
    rated_pairs = {
        (user, movie)
        for user in users
        for movie in rng.sample(movies, rng.randint(1, n_movies // 2))
    }
    rated_pairs |= {(users[0], movie) for movie in movies} | {
        (user, movies[0]) for user in users
    }
    return [(*pair, rng.randint(2, 5)) for pair in sorted(rated_pairs)]


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, compute: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit `compute` to a thread pool with the parameters of each selected test that uses the calling fixture.

    Jobs on tiny inputs are dominated by Spark's scheduling overhead, so running them concurrently is much faster.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = dict.fromkeys(tuple(item.callspec.params.values()) for item in test_items)
    pool = ThreadPoolExecutor(4)
    try:
        yield {case: pool.submit(compute, *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
