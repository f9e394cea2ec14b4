"""Input readers and train/test split helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tastevote.operators.dataset import (
    LABEL_COLUMNS,
    RATING_COLUMNS,
    RatingData,
    get_latest_ratings,
    get_supported_ratings,
)
from tastevote.operators.frames import union_with_label
from tastevote.operators.ordering import get_latest_per_key
from tastevote.operators.scoring import score_pairs
from tastevote.operators.splits import TrainTestSplit, hash_split, temporal_split
from tastevote.operators.visitors import validate_answers
from tastevote.operators.votes import Votes, count_votes
from tastevote.settings import (
    DEFAULT_SETTINGS,
    LIKE_THRESHOLD,
    SMOOTHING,
    ModelSettings,
)
from tastevote.sources.delimited import (
    LAYOUTS,
    select_valid_rows,
    read_and_parse_files,
    select_rejected_lines,
)
from tastevote.sources.models import (
    Model,
    SavedModel,
    load_model,
    read_model,
    save_model,
)
from tastevote.sources.store import open_snapshot
from tastevote.sources.tables import read_path, read_table, table_path
from tastevote.workspace import map_concurrently, materialize


def read_rating_data(spark: SparkSession, data_dir: str) -> RatingData:
    """Read ratings, users and movies from typed tables."""
    return RatingData(
        *(read_table(spark, data_dir, name) for name in ("ratings", "users", "movies"))
    )


def read_rating_files(
    spark: SparkSession, ratings_path: str, users_path: str, movies_path: str
) -> tuple[RatingData, DataFrame]:
    """Parse raw rating, user and movie files, and return the data along with the rejected lines.

    A later line supersedes an earlier one with the same key.
    """
    paths = dict(zip(LAYOUTS, [ratings_path, users_path, movies_path]))
    parsed_dfs = map_concurrently(
        spark,
        lambda name: read_and_parse_files(spark, paths[name], LAYOUTS[name]),
        paths,
    )
    parsed = dict(zip(paths, parsed_dfs))
    data = RatingData(
        ratings=select_valid_rows(parsed["ratings"]).withColumnRenamed(
            "line_id", "line_no"
        ),
        users=get_latest_valid_rows(parsed["users"], "user_id"),
        movies=get_latest_valid_rows(parsed["movies"], "movie_id"),
    )
    return data, union_with_label(
        {name: select_rejected_lines(lines) for name, lines in parsed.items()}, "source"
    )


def get_raw_input_paths(data_dir: str) -> list[str]:
    """Return the paths of the raw rating, user and movie lines in `data_dir`."""
    return [table_path(data_dir, layout.line_table) for layout in LAYOUTS.values()]


def get_latest_valid_rows(parsed: DataFrame, key: str) -> DataFrame:
    """Return the latest valid row for each `key`, with typed columns."""
    return get_latest_per_key(select_valid_rows(parsed), [key], ["line_id"]).drop(
        "line_id"
    )


def read_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest rating for each user-movie pair, without filtering to known users and movies."""
    return get_latest_ratings(read_table(spark, data_dir, "ratings"))


def read_all_votes(
    spark: SparkSession, data_dir: str, targets: DataFrame | None = None
) -> Votes:
    """Count votes from all current ratings, with no filtering or holdout, for all movies or those in `targets`."""
    return count_votes(
        materialize(read_current_ratings(spark, data_dir).select(*LABEL_COLUMNS)),
        targets=targets,
    )


def read_answers(
    spark: SparkSession, answers_path: str, like_threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Read, deduplicate and validate survey answers."""
    answers = read_path(spark, answers_path, "survey_answers").drop("answered_at")
    return validate_answers(answers.distinct(), like_threshold)


def split_dataset(
    data: RatingData, settings: ModelSettings, columns: Sequence[str] = LABEL_COLUMNS
) -> TrainTestSplit:
    """Build the dataset and hash-split it into training and test sets. Only label columns are kept by default."""
    return hash_split(
        get_supported_ratings(data, settings, columns),
        settings.test_fraction,
        settings.seed,
    )


def read_split(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings,
    columns: Sequence[str] = LABEL_COLUMNS,
) -> TrainTestSplit:
    """Read the dataset in `data_dir` and split it into training and test sets."""
    return split_dataset(read_rating_data(spark, data_dir), settings, columns)


def load_model_and_split(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    train_if_missing: bool = False,
) -> tuple[SavedModel, TrainTestSplit]:
    """Load a saved model and split the dataset in `data_dir` using its settings.

    A new model is trained if `model_dir` is not given, or if it holds no model and `train_if_missing` is set.
    """
    data = read_rating_data(spark, data_dir)
    if model_dir and not (
        train_if_missing and open_snapshot(spark, model_dir).version == 0
    ):
        model = load_model(spark, model_dir)
        return model, split_dataset(data, model.settings)
    split = split_dataset(data, DEFAULT_SETTINGS, RATING_COLUMNS)
    return (
        read_model(
            save_model(Model.from_training(split.train, data.movies), model_dir)
        ),
        split,
    )


def read_temporal_split(
    spark: SparkSession, data_dir: str, settings: ModelSettings
) -> TrainTestSplit:
    """Read the dataset in `data_dir` and hold out the most recent ratings as the test set."""
    ratings = get_supported_ratings(
        read_rating_data(spark, data_dir),
        settings,
        [*LABEL_COLUMNS, "rated_at", "line_no"],
    )
    return temporal_split(ratings, settings.test_fraction)


def score_test_set(split: TrainTestSplit, smoothing: float = SMOOTHING) -> DataFrame:
    """Score every test row using only the training set."""
    return score_pairs(count_votes(split.train), split.test, smoothing)
