"""Column expressions that convert vote counts to weights, probabilities and predictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastevote.settings import SCORE_DECIMALS, SMOOTHING, validate_smoothing


def round_score(score: Column | str) -> Column:
    """Round a score to the precision used for comparisons."""
    return F.round(score, SCORE_DECIMALS)


def smoothed_proportion(count: str, total: str, smoothing: float = SMOOTHING) -> Column:
    """Return the Laplace-smoothed proportion for a binary outcome."""
    validate_smoothing(smoothing)
    return F.expr(f"({count} + {smoothing}D) / ({total} + {2 * smoothing}D)")


def vote_weight(
    n_likes: str = "n_high", n_dislikes: str = "n_low", smoothing: float = SMOOTHING
) -> Column:
    """Return one history movie's log-odds contribution, given its co-raters' likes and dislikes of the target."""
    validate_smoothing(smoothing)
    return F.expr(f"ln(({n_likes} + {smoothing}D) / ({n_dislikes} + {smoothing}D))")


def probability(log_odds: str = "log_odds") -> Column:
    """Convert log-odds to a like probability. With no evidence the log-odds are 0, which gives 0.5."""
    return F.expr(f"1D / (1D + exp(-{log_odds}))")


def predict_label(log_odds: str = "log_odds", n_evidence: str = "n_evidence") -> Column:
    """Return 1 for a predicted like, else 0. A tie predicts 1 and no evidence predicts 0, though both score 0."""
    return F.expr(f"IF({n_evidence} > 0 AND {log_odds} >= 0, 1, 0)")


def hybrid_score(
    content_weight: str, log_odds: str = "log_odds", similarity: str = "similarity"
) -> Column:
    """Return the weighted mean of the like probability and the cosine similarity rescaled to [0, 1].

    A null similarity is treated as 0 before rescaling.
    """
    weight = F.expr(content_weight)
    scaled_similarity = F.expr(f"(1 + coalesce({similarity}, 0)) / 2")
    return round_score(
        (1 - weight) * probability(log_odds) + weight * scaled_similarity
    )


def format_percentage(fraction: str) -> Column:
    """Format a fraction as a percentage, e.g. '91.67%'."""
    return F.expr(f"format_string('%.2f%%', bround({fraction} * 100, 2))")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")
