"""Build and update the vote table, a movie-to-movie co-occurrence matrix of likes and dislikes.

For a history movie j, a label on it and a target movie m, `high` counts the users with that label on j who
liked m, and `low` those who disliked m. The counts do not depend on the user being scored, so one table serves
every user, and its size is bounded by the catalogue rather than by the number of ratings.

The table is stored as one sparse *column* per target movie: parallel arrays `history_ids`, `history_liked`,
`high` and `low`. A user's *history* has the same layout. Both hold at most two entries per movie.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastevote.functions.arrays import SparseRows, flatten, group_indices_by_value
from tastevote.operators.columns import (
    Cells,
    ColumnAccumulator,
    Terms,
    iter_column_chunks,
)
from tastevote.operators.frames import aggregate, broadcast_if_small, union_all
from tastevote.operators.grid import TaskGrid, StripPartitioner, get_strip_capacity
from tastevote.operators.packing import estimated_cells, bin_pack_strips, stored_cells
from tastevote.workspace import map_concurrently, materialize_wide

CELL_KEY = ["history_movie_id", "history_liked", "movie_id"]
VOTE_COLUMN_SCHEMA = (
    "movie_id BIGINT, history_ids ARRAY<BIGINT>, history_liked ARRAY<TINYINT>, "
    "high ARRAY<DOUBLE>, low ARRAY<DOUBLE>"
)

# Maps the flat indices of history entries, and of each entry's user's vote on a target movie, to the terms to sum.
TermsFunction = Callable[[np.ndarray, np.ndarray], Terms]

# Up to this limit, adding a strip is cheaper than adding a shard, as histories are smaller than vote columns.
_PREFERRED_STRIPS = 8
_MIN_STRIPS = 2
_MIN_STRIP_WIDTH = 128
_SMALL_SHARD_COUNT = 4
_NO_STRIP = -1
# Weights do not compress, so one weighted rating takes as much shard space as this many unweighted ratings.
_VALUES_PER_WEIGHTED_RATING = 3


@dataclass(frozen=True)
class VoteTableStats:
    """Size statistics for a vote table and its associated ratings. `targets` are the movies that get a vote column.

    The columns are computed from `ratings`, read from `stored`, or are the sum of both.
    """

    n_ratings: int
    n_movies: int
    n_targets: int
    targets: DataFrame
    ratings: DataFrame | None = None
    stored: DataFrame | None = None

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        targets: DataFrame | None = None,
        stored: DataFrame | None = None,
    ) -> VoteTableStats:
        """Compute stats for `ratings` and any `stored` columns. All their movies are targets unless `targets` is given."""
        cell_counts = ratings.selectExpr("movie_id", "0L AS n_cells")
        cell_counts = (
            cell_counts
            if stored is None
            else cell_counts.unionByName(stored_cells(stored))
        )
        movies = aggregate(
            cell_counts, ["movie_id"], n="count(*)", n_cells="max(n_cells)"
        )
        if targets is None:
            movies = movies.selectExpr("*", "true AS is_target")
        else:
            movies = movies.join(
                targets.selectExpr("movie_id", "true AS is_target").distinct(),
                "movie_id",
                "left",
            )
        totals = movies.selectExpr(
            "coalesce(sum(n), 0)", _movie_count_sql("n_cells"), "count(is_target)"
        ).first()
        return cls(
            *totals, movies.filter("is_target").select("movie_id"), ratings, stored
        )

    @cached_property
    def strips(self) -> StripPartitioner:
        """Partition the targets into strips that fit in memory. Bin-pack by size unless a dense table needs only a few."""
        spark = self.targets.sparkSession
        preferred_strips = min(
            _PREFERRED_STRIPS,
            spark.sparkContext.defaultParallelism,
            self.n_targets / _MIN_STRIP_WIDTH,
        )
        min_strips = math.ceil(max(preferred_strips, _MIN_STRIPS))
        capacity = get_strip_capacity(spark)
        if (
            n_dense_strips := math.ceil(2 * self.n_movies * self.n_targets / capacity)
        ) <= _PREFERRED_STRIPS:
            return StripPartitioner(max(n_dense_strips, min_strips))
        sources = (estimated_cells, self.ratings), (stored_cells, self.stored)
        column_sizes = self.answerable(
            union_all(count_cells(df) for count_cells, df in sources if df is not None)
        )
        column_sizes = aggregate(
            column_sizes,
            ["movie_id"],
            n_cells=f"least(sum(n_cells), {2 * self.n_movies})",
        )
        return bin_pack_strips(column_sizes, capacity, min_strips)

    @cached_property
    def grid(self) -> TaskGrid:
        """The task grid for joining all histories with the vote columns. It stays fixed if the cluster is resized."""
        return self.grid_for_entries(self.n_ratings)

    def grid_for_entries(self, n_history_entries: int) -> TaskGrid:
        """Return a task grid sized for the given total number of history entries."""
        return TaskGrid.over(self.targets.sparkSession, self.strips, n_history_entries)

    def grid_for_questions(self, questions: DataFrame) -> TaskGrid:
        """Size a grid for the queried users' histories. Votes are replicated per shard, so few users get few shards."""
        if self.grid.shards <= _SMALL_SHARD_COUNT:
            return self.grid
        return self.grid_for_entries(
            min(self.n_ratings, questions.count() * self.n_movies)
        )

    def answerable(self, questions: DataFrame) -> DataFrame:
        """Filter `questions` to target movies. This bounds the distinct queries per user, whatever ids are requested."""
        return questions.join(
            broadcast_if_small(self.targets, self.n_targets), "movie_id", "left_semi"
        )


@dataclass(frozen=True)
class Votes:
    """The vote columns for a set of ratings, together with the raters' histories."""

    ratings: DataFrame
    histories: DataFrame
    columns: DataFrame
    extent: VoteTableStats
    is_stored: bool = False

    def materialized(self) -> Votes:
        """Materialize the histories, columns and targets, for callers that score more than once."""
        dfs = [self.histories, self.columns, self.extent.targets]
        histories, columns, targets = map_concurrently(
            self.ratings.sparkSession, materialize_wide, dfs
        )
        return Votes(
            self.ratings, histories, columns, replace(self.extent, targets=targets)
        )


def count_votes(
    ratings: DataFrame, weight: str | None = None, targets: DataFrame | None = None
) -> Votes:
    """Count the votes in labelled ratings, which must be unique per user-movie pair.

    If `weight` names a column, each vote is weighted by it. If `targets` is given, only those movies get a
    vote column, which saves most of the work when few movies are queried. The ratings are scanned more than
    once, so they should be a stored or materialized table.
    """
    return count_votes_with_stats(VoteTableStats.of(ratings, targets), ratings, weight)


def count_votes_with_stats(
    extent: VoteTableStats, ratings: DataFrame, weight: str | None = None
) -> Votes:
    """Like `count_votes`, but with precomputed stats."""
    weight_fields = {"history_weights": weight} if weight else {}
    histories = collect_voter_histories(ratings, extent, **weight_fields)
    grid = (
        extent.grid_for_entries(_VALUES_PER_WEIGHTED_RATING * extent.n_ratings)
        if weight
        else extent.grid
    )
    return Votes(
        ratings, histories.drop("history_strips"), _tally(histories, grid), extent
    )


def votes_from_columns(
    columns: DataFrame, ratings: DataFrame, is_selection: bool = False
) -> Votes:
    """Build `Votes` from all or a subset of the stored columns, to score users whose full histories are `ratings`."""
    n_movies_sql = (
        _movie_count_sql("size(history_liked)") if is_selection else "count(*)"
    )
    actions = [ratings.count, columns.selectExpr(n_movies_sql, "count(*)").first]
    n_ratings, movie_counts = map_concurrently(
        ratings.sparkSession, lambda action: action(), actions
    )
    extent = VoteTableStats(
        n_ratings, *movie_counts, columns.select("movie_id"), stored=columns
    )
    return Votes(ratings, collect_histories(ratings), columns, extent, is_stored=True)


def transpose_votes(
    votes: Votes, history_columns: DataFrame, n_history_movies: int
) -> Votes:
    """Restrict stored `votes` to the entries for some history movies, using only those movies' `history_columns`.

    Co-occurrence counts are symmetric: users who rated movies A and B are counted in the columns of both. The
    transposed columns of a history's movies therefore hold everything it contributes to any movie's score.
    """
    cells = history_columns.selectExpr(
        "movie_id AS own_id",
        "inline(arrays_zip(history_ids, history_liked, high, low))",
    )
    unpivot_sql = "stack(2, 1Y, high, 0Y, low) AS (own_liked, n)"
    transposed = cells.selectExpr(
        "history_ids AS movie_id", "history_liked AS liked", "own_id", unpivot_sql
    ).filter("n > 0")
    # A target that never co-occurs with the history movies is still a candidate, so it gets an empty column.
    cells_by_movie = transposed.unionByName(
        votes.extent.targets, allowMissingColumns=True
    ).repartition("movie_id")
    cell_totals = aggregate(
        cells_by_movie,
        ["movie_id", "own_id", "own_liked"],
        high="sum(n * liked)",
        low="sum(n - n * liked)",
    )
    entries_sql = (
        "collect_list(IF(own_id IS NULL, NULL, struct(own_id, own_liked, high, low)))"
    )
    columns = aggregate(cell_totals, ["movie_id"], entries=entries_sql).selectExpr(
        "movie_id",
        "entries.own_id AS history_ids",
        "entries.own_liked AS history_liked",
        "entries.high",
        "entries.low",
    )
    return replace(
        votes,
        columns=columns,
        extent=replace(votes.extent, n_movies=n_history_movies, stored=columns),
    )


def compute_vote_deltas(old_ratings: DataFrame, new_ratings: DataFrame) -> DataFrame:
    """Return the nonzero cell deltas from replacing some users' full histories, `old_ratings`, with `new_ratings`."""
    deltas = _compute_column_deltas(
        old_ratings, new_ratings, VoteTableStats.of(new_ratings)
    )
    return explode_vote_columns(deltas).filter("n_high != 0 OR n_low != 0")


def update_vote_columns(
    columns: DataFrame,
    old_ratings: DataFrame,
    new_ratings: DataFrame,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Incrementally update stored vote columns from some users' old and new full histories, counting only those users.

    `columns` must cover every movie in the histories or, if `targets` is given, every such movie in `targets`.
    """
    combined_ratings = union_all(
        df.select("user_id", "movie_id", "liked") for df in (old_ratings, new_ratings)
    )
    actions = [
        lambda: _compute_column_deltas(
            old_ratings, new_ratings, VoteTableStats.of(combined_ratings, targets)
        ),
        lambda: VoteTableStats.of(combined_ratings, targets, stored=columns),
    ]
    deltas, extent = map_concurrently(
        columns.sparkSession, lambda action: action(), actions
    )
    return extent.grid.merge(
        columns.unionByName(deltas), merge_columns, VOTE_COLUMN_SCHEMA
    ).filter("size(history_ids) > 0")


def explode_vote_columns(columns: DataFrame) -> DataFrame:
    """Explode unweighted vote columns into one row per cell."""
    cells = columns.selectExpr(
        "movie_id", "inline(arrays_zip(history_ids, history_liked, high, low))"
    )
    return cells.selectExpr(
        "history_ids AS history_movie_id",
        "CAST(history_liked AS INT) AS history_liked",
        "movie_id",
        "CAST(high AS BIGINT) AS n_high",
        "CAST(low AS BIGINT) AS n_low",
    )


def votes_from_cells(cells: DataFrame, ratings: DataFrame) -> Votes:
    """Build `Votes` from a stored vote table without recounting. `ratings` must be the ones it was built from."""
    entries_sql = "collect_list(struct(history_movie_id, history_liked, n_high, n_low))"
    columns = aggregate(cells, ["movie_id"], entries=entries_sql).selectExpr(
        "movie_id",
        "entries.history_movie_id AS history_ids",
        "CAST(entries.history_liked AS ARRAY<TINYINT>) AS history_liked",
        "CAST(entries.n_high AS ARRAY<DOUBLE>) AS high",
        "CAST(entries.n_low AS ARRAY<DOUBLE>) AS low",
    )
    return Votes(
        ratings, collect_histories(ratings), columns, VoteTableStats.of(ratings)
    )


def collect_histories(ratings: DataFrame, **extra_fields: str) -> DataFrame:
    """Collect each user's movies, labels and any `extra_fields` SQL expressions into arrays sorted by movie id.

    `ratings` must already be deduplicated. This bounds the array length by the number of movies, even if the
    raw data is heavily skewed toward one user.
    """
    fields = {
        "history_ids": "movie_id",
        "history_liked": "CAST(liked AS TINYINT)",
        **extra_fields,
    }
    fields_sql = ", ".join(f"{sql} AS {name}" for name, sql in fields.items())
    # A downstream join would otherwise push this filter into its own branch only, which prevents shuffle reuse.
    ratings = ratings.filter("user_id IS NOT NULL")
    histories = aggregate(
        ratings, ["user_id"], entries=f"sort_array(collect_list(struct({fields_sql})))"
    )
    return histories.selectExpr(
        "user_id", *(f"entries.{name} AS {name}" for name in fields)
    )


def collect_voter_histories(
    ratings: DataFrame, extent: VoteTableStats, **extra_fields: str
) -> DataFrame:
    """Like `collect_histories`, plus `history_strips`: the strip of each entry's movie, or `_NO_STRIP` for non-targets."""
    strip_sql = extent.grid.strip_of()
    if extent.n_targets < extent.n_movies:
        targets = broadcast_if_small(
            extent.targets.selectExpr("movie_id", "true AS is_target"), extent.n_targets
        )
        ratings = ratings.join(targets, "movie_id", "left")
        strip_sql = f"IF(is_target, {strip_sql}, {_NO_STRIP})"
    if extent.grid.strips <= np.iinfo(np.int8).max:
        strip_sql = f"tinyint({strip_sql})"
    return collect_histories(ratings, history_strips=strip_sql, **extra_fields)


def scatter_voters(histories: DataFrame, grid: TaskGrid) -> DataFrame:
    """Replicate each history from `collect_voter_histories` to the strips in which it has a vote."""
    return grid.scatter(
        histories,
        "user_id",
        f"array_remove(array_distinct(history_strips), {_NO_STRIP})",
    )


def build_opinion_matrix(
    rows: pa.Table, like: SparseRows | None = None, n_tags: int = 2
) -> SparseRows:
    """Convert histories or vote columns to a sparse matrix indexed by (movie, label)."""
    return SparseRows(rows["history_ids"], rows["history_liked"], n_tags, like)


def compute_vote_contributions(histories: pa.Table) -> dict[str, np.ndarray]:
    """Return each history entry's contribution to the counts in its movie's vote column."""
    return make_contribution_getter(histories)(slice(None))


def make_contribution_getter(
    histories: pa.Table,
) -> Callable[[np.ndarray | slice], dict[str, np.ndarray]]:
    """Return a function that computes the vote contributions at the given flat indices.

    With weights, computing them for a whole chunk at once takes about as much memory as the chunk itself.
    """
    labels = flatten(histories["history_liked"])
    all_weights = (
        flatten(histories["history_weights"])
        if "history_weights" in histories.column_names
        else None
    )

    def get_contributions(indices: np.ndarray | slice) -> dict[str, np.ndarray]:
        liked = labels[indices]
        if all_weights is None:
            return {"high": liked, "low": 1 - liked}
        weights = all_weights[indices]
        return {
            "high": liked * weights,
            "low": (1 - liked) * weights,
            "voters": np.ones_like(liked),
        }

    return get_contributions


def flatten_column_counts(columns: pa.Table) -> dict[str, np.ndarray]:
    """Return the flattened count arrays of the vote columns, keyed by field name."""
    return {
        name: flatten(columns[name])
        for name in ("high", "low", "voters")
        if name in columns.column_names
    }


def merge_columns(
    chunks: Iterable[pa.Table], n_tags: int = 2
) -> Iterator[tuple[int, Cells]]:
    """Sum the partial vote columns of each movie. The input columns may be packed."""
    accumulator = ColumnAccumulator(n_tags)

    def add_chunk(chunk: pa.Table) -> None:
        for columns in iter_column_chunks(chunk):
            matrix, counts = accumulator.coded(columns), flatten_column_counts(columns)
            for movie_id, row_indices in group_indices_by_value(
                columns["movie_id"].to_numpy()
            ):
                entry_indices, _ = matrix.entries(row_indices)
                terms = {name: values[entry_indices] for name, values in counts.items()}
                accumulator.add(movie_id, [(matrix.codes[entry_indices], terms)])

    _consume_chunks(chunks, add_chunk)
    return accumulator.drain()


def tally_strip(
    chunks: Iterable[pa.Table],
    terms_in: Callable[[pa.Table, SparseRows], TermsFunction],
    n_tags: int = 2,
) -> Iterator[tuple[int, Cells]]:
    """Compute one strip's columns from its chunks of histories. Each column sums over the histories of its raters."""
    accumulator = ColumnAccumulator(n_tags)

    def add_chunk(histories: pa.Table) -> None:
        matrix = accumulator.coded(histories)
        get_terms = terms_in(histories, matrix)
        in_strip = flatten(histories["history_strips"]) == histories["strip"][0].as_py()
        for movie_id, vote_indices in group_indices_by_value(
            flatten(histories["history_ids"]), in_strip
        ):
            blocks = matrix.entries_in_blocks(
                np.arange(len(vote_indices)), matrix.rows_of(vote_indices)
            )
            accumulator.add(
                movie_id,
                (
                    get_terms(entries, vote_indices[block][offsets])
                    for block, entries, offsets in blocks
                ),
            )

    _consume_chunks(chunks, add_chunk)
    return accumulator.drain()


def _consume_chunks(
    chunks: Iterable[pa.Table], add_chunk: Callable[[pa.Table], None]
) -> None:
    """Call `add_chunk` on each chunk, releasing its memory before the next one is read."""
    for chunk in chunks:
        add_chunk(chunk)
        del chunk
        pa.default_memory_pool().release_unused()


def _movie_count_sql(n_cells: str) -> str:
    """Return a SQL aggregate that estimates the movie count from a table with one row per movie.

    A subset of stored columns can reference many more movies than it has rows.
    """
    return f"greatest(count(*), ceil(max({n_cells}) / 2))"


def _compute_column_deltas(
    old_ratings: DataFrame, new_ratings: DataFrame, extent: VoteTableStats
) -> DataFrame:
    retractions = collect_voter_histories(old_ratings, extent, history_weights="-1Y")
    additions = collect_voter_histories(new_ratings, extent, history_weights="1Y")
    return _tally(retractions.unionByName(additions), extent.grid).drop("voters")


def _tally(histories: DataFrame, grid: TaskGrid) -> DataFrame:
    # A weighted sum does not show whether a cell has any votes, so weighted columns also store a voter count.
    schema = VOTE_COLUMN_SCHEMA + (
        ", voters ARRAY<DOUBLE>" if "history_weights" in histories.columns else ""
    )
    tally_fn = partial(tally_strip, terms_in=_make_vote_terms)
    return grid.reduce(scatter_voters(histories, grid), tally_fn, merge_columns, schema)


def _make_vote_terms(histories: pa.Table, matrix: SparseRows) -> TermsFunction:
    get_contributions = make_contribution_getter(histories)

    def get_terms(entry_indices: np.ndarray, votes: np.ndarray) -> Terms:
        return matrix.codes[entry_indices], get_contributions(votes)

    return get_terms
