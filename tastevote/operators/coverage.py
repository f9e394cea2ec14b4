"""Select survey movies by greedy maximum coverage of users.

The most-rated movies have heavily overlapping audiences, so a new user who has not seen one has often seen none.
Greedily selecting the movie that covers the most uncovered users achieves at least 63% of the optimal coverage
(Nemhauser, Wolsey and Fisher, 1978).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastevote.operators.frames import aggregate
from tastevote.operators.visitors import get_most_rated_movies, rater_counts
from tastevote.workspace import map_concurrently, materialize


@dataclass(frozen=True)
class AudienceCoverage:
    """Coverage queries over `users` (each user's rated `movie_ids`) and `movies` (each movie's `n_ratings`).

    Each query is a single scan that shuffles only per-movie counts, so a movie's raters never need to be co-located.
    """

    users: DataFrame
    movies: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame) -> AudienceCoverage:
        """Build from ratings that are deduplicated by user and movie."""
        users = aggregate(
            ratings, ["user_id"], movie_ids="collect_list(movie_id)"
        ).drop("user_id")
        return cls(
            *map_concurrently(
                ratings.sparkSession, materialize, [users, rater_counts(ratings)]
            )
        )

    def most_rated(self, count: int) -> list[int]:
        """Return the ids of up to `count` movies with the most raters. Ties are broken by lowest id."""
        return [
            row.movie_id
            for row in sorted(get_most_rated_movies(self.movies, count).collect())
        ]

    def widest_cover(self, count: int, required: Sequence[int] = ()) -> list[int]:
        """Start from the `required` movies and greedily add movies by marginal coverage, up to `count` in total.

        Movies that cover no new users can still be selected. Ties are broken by most raters, then by lowest id.
        """
        selected_ids = list(dict.fromkeys(required))
        while len(selected_ids) < count:
            uncovered = self.users.filter(
                ~F.arrays_overlap("movie_ids", _id_array_literal(selected_ids))
            )
            gains = aggregate(
                uncovered.selectExpr("explode(movie_ids) AS movie_id"),
                ["movie_id"],
                gain="count(*)",
            )
            candidates = self.movies.filter(
                ~F.array_contains(_id_array_literal(selected_ids), F.col("movie_id"))
            )
            sort_keys = F.desc_nulls_last("gain"), F.desc("n_ratings"), "movie_id"
            if (
                best := candidates.join(gains, "movie_id", "left")
                .orderBy(*sort_keys)
                .first()
            ) is None:
                break
            selected_ids.append(best.movie_id)
        return selected_ids

    def reach(self, selected_ids: Sequence[int]) -> DataFrame:
        """Return each movie's `rank`, `movie_id`, `n_ratings`, newly covered users `n_new` and running `coverage`."""
        ranks = F.transform(
            _id_array_literal(selected_ids),
            lambda movie_id, i: F.when(F.array_contains("movie_ids", movie_id), i + 1),
        )
        gains = aggregate(
            self.users.select(F.array_min(ranks).alias("rank")),
            ["rank"],
            n_new="count(*)",
        )
        selected_df = self.users.sparkSession.range(1).select(
            F.posexplode(_id_array_literal(selected_ids))
        )
        return (
            selected_df.selectExpr("pos + 1 AS rank", "col AS movie_id")
            .join(self.movies, "movie_id", "left")
            .join(gains, "rank", "left")
            .fillna(0)
            .selectExpr(
                "*",
                f"try_divide(sum(n_new) OVER (ORDER BY rank), {self.users.count()}) AS coverage",
            )
        )


def _id_array_literal(ids: Sequence[int]) -> Column:
    return F.array(*map(F.lit, ids)).cast("array<bigint>")
