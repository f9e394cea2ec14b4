"""Mix sources using weights that change during training. Implemented entirely in Spark SQL.

A source's schedule lists its weight at evenly spaced points from the start of training (0) to the end (1), with
linear interpolation between them. The area under the schedule determines how many words the source contributes,
and the normalized schedule's CDF gives the fraction of those words consumed by each point. A document is positioned
where the cumulative demand for its source reaches the document's midpoint.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastevote.llm.text import word_count
from tastevote.operators.frames import aggregate
from tastevote.operators.ordering import RANGE_BUCKET_COLUMN, with_hash_range_buckets
from tastevote.settings import SEED
from tastevote.workspace import materialize

# Null-safe join key for the source. Sorts by code point, with the null source last.
SOURCE_KEY = "coalesce(concat('0', source), '1') AS source_key"


@dataclass(frozen=True)
class MixBudget:
    """Word budget for a mix: `scale` times the corpus size, with each source capped at `max_epochs` times its size."""

    scale: float = 1.5
    max_epochs: float = 2.0

    def __post_init__(self) -> None:
        if not (0 < self.scale < math.inf and 0 < self.max_epochs < math.inf):
            raise ValueError("The scale and the number of epochs must be positive.")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign `schedules` to sources round-robin, in code point order with the null source last."""
    schedule_array = F.lit(
        [[float(weight) for weight in schedule] for schedule in schedules]
    )
    schedule_index = F.expr(
        f"(row_number() OVER (ORDER BY source NULLS LAST) - 1) % {len(schedules)}"
    )
    return (
        docs.select("source")
        .distinct()
        .withColumn("weights", schedule_array[schedule_index])
    )


def assign_positions(
    docs: DataFrame,
    schedules: DataFrame,
    budget: MixBudget = MixBudget(),
    size: Column | None = None,
    seed: int = SEED,
    draw: Column | None = None,
) -> DataFrame:
    """Add each document's `size`, its source's `source_size` and `target`, and its `positions` in training.

    `schedules` has `source` and `weights` columns. Sizes are word counts unless `size` is given. Each source is read
    in seeded random order, or ordered by the 64-bit hash `draw`, and repeated for more epochs if needed. A document
    gets one position between 0 and 1 each time it is sampled. Documents are never truncated, so a source misses its
    target by at most half a document.

    A null source is treated as its own source. Texts that are null or have no words, and sources without a schedule,
    are never sampled. Duplicate rows and rows without an id are counted separately; rows with the same source, id and
    size are interchangeable. Empty input returns empty output. Negative or missing weights raise an error. Existing
    columns with the same names as the four added columns are overwritten.
    """
    size = F.coalesce(word_count() if size is None else size, F.lit(0)).cast("long")
    custom_hash = F.lit(draw).cast("long").alias("draw")
    sized_docs = docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        F.expr(SOURCE_KEY),
        size.alias("size"),
        custom_hash,
    )
    hashed_docs = sized_docs.withColumn(
        "draw", F.expr(f"coalesce(draw, xxhash64({seed:d}L, doc_id, size))")
    )
    bucketed_docs = with_hash_range_buckets(hashed_docs, "draw")

    # Compute cumulative sums per hash range bucket, so each task holds only a small part of a source.
    keys = ["source_key", RANGE_BUCKET_COLUMN]
    bucket_sizes = materialize(aggregate(bucketed_docs, keys, slice_size="sum(size)"))
    targets = _allocate_targets(
        aggregate(bucket_sizes, ["source_key"], source_size="sum(slice_size)"),
        schedules,
        budget,
    )
    offset_sql = f"sum(slice_size) OVER (PARTITION BY source_key ORDER BY {RANGE_BUCKET_COLUMN}) - slice_size AS slice_start"
    offsets = materialize(
        bucket_sizes.selectExpr(*keys, offset_sql).join(targets, "source_key")
    )

    cumsum_sql = f"sum(size) OVER (PARTITION BY source_key, {RANGE_BUCKET_COLUMN} ORDER BY draw, doc_id ROWS UNBOUNDED PRECEDING)"
    with_midpoints = bucketed_docs.join(offsets, keys).selectExpr(
        "*", f"slice_start + {cumsum_sql} - size / 2 AS middle"
    )
    epochs_sql = f"sequence(0, {math.ceil(budget.max_epochs) - 1})"
    midpoints_sql = f"filter(transform({epochs_sql}, epoch -> epoch * source_size + middle), due -> size > 0 AND due < target)"
    positions = F.expr(
        f"transform({midpoints_sql}, due -> {_inverse_cdf_sql('due / target')})"
    )
    row = F.col("row")
    for name in ("size", "source_size", "target"):
        row = row.withField(name, F.col(name))
    return with_midpoints.select(
        row.withField("positions", positions).alias("row")
    ).select("row.*")


def sort_in_training_order(
    positioned_docs: DataFrame, keep_unused: bool = False
) -> DataFrame:
    """Explode `positions` into rows with a zero-based `epoch`, range-sorted by `position`, then `doc_id`.

    With `keep_unused`, unsampled documents are included at the end, with a null epoch and position.
    Existing `epoch` and `position` columns are overwritten.
    """
    explode = F.posexplode_outer if keep_unused else F.posexplode
    exploded = positioned_docs.drop("epoch", "position").select(
        "*", explode("positions").alias("epoch", "position")
    )
    return exploded.orderBy(F.asc_nulls_last("position"), "doc_id")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Compute each schedule's mean `weight` and its linear `segments`, normalized to a total area of 1."""
    is_valid_sql = (
        "size(weights) > 0 AND forall(weights, w -> w >= 0 AND w < double('inf'))"
    )
    validated_sql = f"IF({is_valid_sql}, CAST(weights AS ARRAY<DOUBLE>), raise_error('Weights must be numbers from 0 up.'))"
    area_template = "aggregate({}, 0D, (area, side) -> area + (side.first + side.last) / 2) / size(sides)"
    segment_sql = f"""named_struct(
        'moment', i / size(sides),
        'due', try_divide({area_template.format('slice(sides, 1, i)')}, weight),
        'rate', try_divide(own.first, weight),
        'slope', try_divide((own.last - own.first) * size(sides), weight))"""
    endpoints_sql = "named_struct('first', weights[i - 1], 'last', coalesce(get(weights, i), weights[0]))"
    return (
        aggregate(
            schedules.selectExpr(SOURCE_KEY, "weights"),
            ["source_key"],
            weights=f"max({validated_sql})",
        )
        .selectExpr(
            "*",
            f"transform(sequence(1, greatest(size(weights) - 1, 1)), i -> {endpoints_sql}) AS sides",
        )
        .selectExpr("*", f"{area_template.format('sides')} AS weight")
        .selectExpr(
            "source_key",
            "weight",
            f"transform(sides, (own, i) -> {segment_sql}) AS segments",
        )
    )


def _allocate_targets(
    source_sizes: DataFrame, schedules: DataFrame, budget: MixBudget
) -> DataFrame:
    """Allocate the budget by weight and redistribute any excess over a source's cap. Returns one row per source.

    Uses water-filling: sources reach their caps in order of cap per unit weight. Assuming that the first k sources are
    capped gives a candidate level (words per unit weight) for the rest, and the true level is the maximum over all k.
    """
    window_prefix = (
        "ORDER BY try_divide(cap, weight) NULLS LAST, source_key ROWS BETWEEN"
    )
    capped_words_sql = (
        f"sum(cap) OVER ({window_prefix} UNBOUNDED PRECEDING AND CURRENT ROW) - cap"
    )
    uncapped_weight_sql = f"sum(weight) OVER () - sum(weight) OVER ({window_prefix} UNBOUNDED PRECEDING AND CURRENT ROW) + weight"
    budget_sql = f"double({budget.scale!r}) * sum(source_size) OVER ()"
    return (
        source_sizes.join(_integrate_schedules(schedules), "source_key", "left")
        .selectExpr("*", f"double({budget.max_epochs!r}) * source_size AS cap")
        .selectExpr(
            "*",
            f"IF(weight > 0, try_divide({budget_sql} - ({capped_words_sql}), {uncapped_weight_sql}), 0) AS level",
        )
        .selectExpr(
            "*", "least(cap, coalesce(weight, 0) * max(level) OVER ()) AS target"
        )
        .select("source_key", "source_size", "target", "segments")
    )


def _inverse_cdf_sql(fraction_sql: str) -> str:
    """Return SQL for the position where a source reaches a fraction of its target, solving its segment's quadratic."""
    remaining_sql = f"({fraction_sql} - s.due)"
    elapsed_sql = f"try_divide(2 * {remaining_sql}, s.rate + sqrt(greatest(s.rate * s.rate + 2 * s.slope * {remaining_sql}, 0)))"
    return f"element_at(transform(filter(segments, s -> s.due < {fraction_sql}), s -> s.moment + coalesce({elapsed_sql}, 0)), -1)"
