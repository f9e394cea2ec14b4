"""Recommender defaults and the settings that are saved with a model."""

from __future__ import annotations

from dataclasses import dataclass

MIN_RATING = 1.0
MAX_RATING = 5.0
LIKE_THRESHOLD = 4.0
MIN_SUPPORT = 20
SMOOTHING = 0.1
EVALUATION_SMOOTHING = 1.0
MIN_PROBABILITY = 0.53
RECOMMENDATION_COUNT = 10
SURVEY_LENGTH = 5
TEST_FRACTION = 0.2
SEED = 42
HALF_LIFE_DAYS = 180.0

# Exact score ties are common. Rounding prevents floating-point summation order from breaking them.
SCORE_DECIMALS = 9


@dataclass(frozen=True)
class ModelSettings:
    """Parameters needed to reproduce a model's dataset, train/test split and scores."""

    like_threshold: float = LIKE_THRESHOLD
    min_user_ratings: int = MIN_SUPPORT
    min_movie_ratings: int = MIN_SUPPORT
    smoothing: float = SMOOTHING
    seed: int = SEED
    test_fraction: float = TEST_FRACTION

    def __post_init__(self) -> None:
        validate_smoothing(self.smoothing)
        if not 0 <= self.test_fraction <= 1:
            raise ValueError(
                f"test_fraction must lie between 0 and 1, got {self.test_fraction}"
            )


def validate_smoothing(smoothing: float) -> None:
    """Raise ValueError unless `smoothing` is positive. Without it, unanimous votes would have infinite log-odds."""
    if not smoothing > 0:
        raise ValueError(f"smoothing must be positive, got {smoothing}")


DEFAULT_SETTINGS = ModelSettings()
