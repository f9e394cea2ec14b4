"""Save and load the vote-based model: its ratings, aggregated votes, titles and settings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tastevote.operators.dataset import LABEL_COLUMNS, PAIR_KEYS, RATING_COLUMNS
from tastevote.operators.frames import aggregate, union_all
from tastevote.operators.visitors import get_most_rated_movies, rater_counts
from tastevote.operators.votes import (
    Votes,
    count_votes,
    transpose_votes,
    update_vote_columns,
    votes_from_columns,
)
from tastevote.settings import DEFAULT_SETTINGS, SURVEY_LENGTH, ModelSettings
from tastevote.sources.store import (
    Append,
    Change,
    Rewrite,
    Snapshot,
    hash_partition_expr,
    open_snapshot,
    publish,
    sized_partition_expr,
)
from tastevote.workspace import map_concurrently, materialize

_MIN_VOTE_PARTITIONS = 16
_VOTE_PARTITIONS_PER_STRIP = 2
# Transposing a vote column costs several times as much as reading it, so it only pays off for a small share of movies.
_MIRRORED_SHARE = 0.1
_EXPECTED_SCHEMAS = {
    "ratings": {
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
        "rated_at": "bigint",
        "liked": "int",
        "source": "string",
    },
    "titles": {"movie_id": "bigint", "title": "string"},
    "votes": {
        "movie_id": "bigint",
        "history_ids": "array<bigint>",
        "history_liked": "array<tinyint>",
        "high": "array<double>",
        "low": "array<double>",
    },
}


class ModelError(RuntimeError):
    """Raised when a model is missing, incomplete or fails validation."""


@dataclass(frozen=True)
class Model:
    """A vote-based model. The `source` of its `ratings` is 'model' for training rows and 'survey' for survey rows."""

    ratings: DataFrame
    titles: DataFrame
    settings: ModelSettings

    @classmethod
    def from_training(
        cls,
        train: DataFrame,
        movies: DataFrame,
        settings: ModelSettings = DEFAULT_SETTINGS,
    ) -> Model:
        titles = movies.select("movie_id", "title").join(
            train.select("movie_id").distinct(), "movie_id", "left_semi"
        )
        return cls(
            train.selectExpr(*RATING_COLUMNS, "'model' AS source"), titles, settings
        )

    @property
    def users(self) -> DataFrame:
        """The distinct user IDs in the model's ratings."""
        return self.ratings.select("user_id").distinct()

    @property
    def training_ratings(self) -> DataFrame:
        """The ratings used for training, excluding survey ratings from new users."""
        return self.ratings.filter("source = 'model'")

    @property
    def rater_counts(self) -> DataFrame:
        """The training rating count per movie. Survey ratings are excluded so that they never change the survey."""
        return rater_counts(self.training_ratings)

    def survey(self, length: int = SURVEY_LENGTH) -> DataFrame:
        """Return the movies to include in the survey for new users."""
        return get_most_rated_movies(self.rater_counts, length)

    def ratings_of(self, users: DataFrame) -> DataFrame:
        """Return the ratings whose `user_id` is in `users`."""
        return self.ratings.join(
            users.select("user_id").distinct(), "user_id", "left_semi"
        )

    def titled_ratings(self) -> DataFrame:
        """Return all ratings joined with their unmodified catalogue titles."""
        return self.ratings.join(self.titles, "movie_id", "left").select(
            *RATING_COLUMNS, "title", "source"
        )


@dataclass(frozen=True)
class SavedModel(Model):
    """A persisted model that serves queries from its precomputed `vote_columns`.

    Ratings are sorted by user and votes are partitioned by movie, so queries can skip most unrelated data.
    """

    vote_columns: DataFrame
    snapshot: Snapshot = field(repr=False)

    @property
    def rater_counts(self) -> DataFrame:
        is_stored = "rater_counts" in self.snapshot.tables
        return (
            self.snapshot.table("rater_counts") if is_stored else super().rater_counts
        )

    @property
    def calibration(self) -> DataFrame:
        """The step function that maps the model's scores to calibrated probabilities."""
        if "calibration" not in self.snapshot.tables:
            raise ModelError(
                f"The model at {self.snapshot.location} is not calibrated. Run calibrate_saved_model."
            )
        return self.snapshot.table("calibration")

    def survey(self, length: int = SURVEY_LENGTH) -> DataFrame:
        """Return the first `length` movies of the stored survey, falling back to the most-rated movies."""
        if "survey" not in self.snapshot.tables:
            return super().survey(length)
        return (
            self.snapshot.table("survey")
            .filter(f"rank <= {length:d}")
            .select("rank", "movie_id", "n_ratings")
        )

    def ratings_of(self, users: DataFrame) -> DataFrame:
        """Look up the ratings whose `user_id` is in `users`."""
        return self.snapshot.lookup("ratings", "user_id", users)

    def columns_of(self, movies: DataFrame) -> DataFrame:
        """Look up the vote columns whose `movie_id` is in `movies`."""
        return self.snapshot.lookup("votes", "movie_id", movies)

    def votes_for(self, profiles: DataFrame) -> Votes:
        """Return the votes needed to generate recommendations for `profiles`.

        `profiles` must hold each user's complete rating history and be stored or materialized. If it covers only a
        small share of the movies, only the vote columns of those movies are read.
        """
        tasks = [
            lambda: votes_from_columns(self.vote_columns, profiles),
            profiles.select("movie_id").distinct().count,
        ]
        votes, n_rated_movies = map_concurrently(
            profiles.sparkSession, lambda task: task(), tasks
        )
        if n_rated_movies > _MIRRORED_SHARE * votes.extent.n_targets:
            return votes
        return transpose_votes(votes, self.columns_of(profiles), n_rated_movies)

    def votes_on(self, pairs: DataFrame) -> Votes:
        """Return the votes and rating histories needed to score user-movie pairs. Histories are read only once."""
        tasks = [
            lambda: self.columns_of(pairs),
            lambda: materialize(self.ratings_of(pairs).select(*LABEL_COLUMNS)),
        ]
        vote_columns, ratings = map_concurrently(
            pairs.sparkSession, lambda task: task(), tasks
        )
        return votes_from_columns(vote_columns, ratings, is_selection=True)

    def votes_on_test(self, test: DataFrame) -> Votes:
        """Like `votes_on` for a held-out test set, but raise `ModelError` if it overlaps the model's ratings."""
        votes = self.votes_on(test)
        if not votes.ratings.join(test, PAIR_KEYS, "left_semi").isEmpty():
            raise ModelError(
                "The model was trained on rows of this test side, so the data has changed. Train again."
            )
        return votes


def save_model(
    model: Model, model_dir: str | None, reports: Mapping[str, Change] | None = None
) -> Snapshot:
    """Count a model's votes and publish the model, votes and any `reports`, replacing the model at `model_dir`."""
    spark = model.ratings.sparkSession
    _validate_schema("ratings", model.ratings, "The model")
    _validate_schema("titles", model.titles, "The model")
    votes, _ = map_concurrently(
        spark, lambda task: task(model.ratings), [count_votes, _validate_unique_pairs]
    )
    tables = {
        "votes": build_vote_append(votes),
        "ratings": Append(
            model.ratings,
            sized_partition_expr(spark, "user_id", votes.extent.n_ratings),
            "user_id",
        ),
        "titles": model.titles,
        "rater_counts": model.rater_counts,
    }
    return publish(
        spark,
        model_dir,
        {**tables, **(reports or {})},
        {"settings": asdict(model.settings)},
    )


def load_model(spark: SparkSession, model_dir: str) -> SavedModel:
    """Load and validate the latest model published at `model_dir`."""
    return read_model(open_snapshot(spark, model_dir))


def read_model(snapshot: Snapshot) -> SavedModel:
    """Read the model from a snapshot, validating its required tables, their schemas and that settings exist."""
    error_prefix = f"The model at {snapshot.location}"
    if snapshot.version == 0:
        raise ModelError(
            f"No model has been saved at {snapshot.location}. Run train_model first."
        )
    if "settings" not in snapshot.properties:
        raise ModelError(f"{error_prefix} is incomplete: its settings are missing.")

    def read_validated_table(name: str) -> DataFrame:
        try:
            df = snapshot.table(name)
        except (FileNotFoundError, AnalysisException) as error:
            raise ModelError(
                f"{error_prefix} is incomplete: its {name} are missing."
            ) from error
        _validate_schema(name, df, error_prefix)
        return df

    ratings, titles, votes = map(read_validated_table, _EXPECTED_SCHEMAS)
    return SavedModel(
        ratings,
        titles,
        ModelSettings(**snapshot.properties["settings"]),
        votes,
        snapshot,
    )


def add_survey_ratings(
    snapshot: Snapshot,
    ratings: DataFrame,
    reports: Mapping[str, DataFrame] | None = None,
) -> Snapshot:
    """Append labelled survey ratings to a saved model and publish a new version.

    Votes are recounted only for the affected users, and only the partitions holding their movies are rewritten.
    """
    new_ratings = ratings.selectExpr(
        *PAIR_KEYS,
        "rating",
        "CAST(NULL AS BIGINT) AS rated_at",
        "liked",
        "'survey' AS source",
    )
    _validate_schema("ratings", new_ratings, "The addition")
    model = read_model(snapshot)
    existing_ratings = materialize(model.ratings_of(new_ratings))
    _validate_unique_pairs(existing_ratings.unionByName(new_ratings))
    vote_rewrite = build_vote_rewrite(
        existing_ratings, existing_ratings.unionByName(new_ratings)
    )
    return snapshot.commit(
        {"ratings": Append(new_ratings), "votes": vote_rewrite, **(reports or {})}
    )


def erase_users(snapshot: Snapshot, keep: DataFrame) -> Snapshot:
    """Erase the users whose `user_id` is not in `keep` from a saved model and publish a new version.

    One atomic commit deletes their rows from every table with a `user_id` column and subtracts their votes, so an
    interrupted or repeated run never subtracts a vote twice. `erased_counts` records the number of deleted ratings
    per affected movie in `n_erased`.
    """
    model = read_model(snapshot)
    tables = {
        name: snapshot.table(name)
        for name, entry in snapshot.tables.items()
        if "schema" in entry
    }
    user_tables = {name: df for name, df in tables.items() if "user_id" in df.columns}
    all_users = (
        union_all(df.select("user_id") for df in user_tables.values())
        .dropna()
        .distinct()
    )
    erased_users = materialize(
        all_users.join(keep.select("user_id"), "user_id", "left_anti")
    )
    erased_ratings = materialize(model.ratings_of(erased_users))

    def drop_erased_users(df: DataFrame) -> DataFrame:
        return df.join(erased_users, "user_id", "left_anti").select(*df.columns)

    count_deltas = rater_counts(erased_ratings.filter("source = 'model'")).selectExpr(
        "movie_id", "-n_ratings AS n_ratings"
    )
    counts = aggregate(
        model.rater_counts.unionByName(count_deltas),
        ["movie_id"],
        n_ratings="sum(n_ratings)",
    )
    counts = counts.filter("n_ratings > 0")
    changes = {
        **{
            name: Rewrite(
                df.join(erased_users, "user_id", "left_semi"), drop_erased_users
            )
            for name, df in user_tables.items()
        },
        "votes": build_vote_rewrite(erased_ratings, erased_ratings.limit(0)),
        **({"rater_counts": counts} if "rater_counts" in tables else {}),
        "titles": model.titles.join(counts, "movie_id", "left_semi"),
        "erased_counts": aggregate(erased_ratings, ["movie_id"], n_erased="count(*)"),
    }
    return snapshot.commit(changes)


def build_vote_append(votes: Votes) -> Append:
    """Build the `Append` that stores votes hash-partitioned by movie.

    Each partition is a fraction of the size of a strip, and each Parquet page holds one vote column.
    """
    n_partitions = max(
        _VOTE_PARTITIONS_PER_STRIP * votes.extent.strips.count, _MIN_VOTE_PARTITIONS
    )
    return Append(
        votes.columns,
        hash_partition_expr("movie_id", n_partitions),
        "movie_id",
        page_rows=1,
    )


def build_vote_rewrite(old_ratings: DataFrame, new_ratings: DataFrame) -> Rewrite:
    """Build the `Rewrite` that updates stored votes when `old_ratings` are replaced by `new_ratings`.

    Both must hold the affected users' complete rating histories and be stored or materialized.
    """
    affected_movies = old_ratings.select("movie_id").union(
        new_ratings.select("movie_id")
    )
    return Rewrite(
        affected_movies,
        lambda vote_columns: update_vote_columns(
            vote_columns, old_ratings, new_ratings
        ),
    )


def _validate_schema(name: str, df: DataFrame, error_prefix: str) -> None:
    if dict(df.dtypes) != _EXPECTED_SCHEMAS[name]:
        raise ModelError(
            f"{error_prefix} has {name} with columns {dict(df.dtypes)}; expected {_EXPECTED_SCHEMAS[name]}."
        )


def _validate_unique_pairs(ratings: DataFrame) -> None:
    if duplicate := ratings.groupBy(*PAIR_KEYS).count().filter("count > 1").first():
        raise ModelError(
            f"A model holds a pair once, but user {duplicate[0]} rates movie {duplicate[1]} more often."
        )
