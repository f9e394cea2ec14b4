"""Order-dependent operations that avoid moving a whole table, or all rows of a hot key, into a single task."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tastevote.operators.frames import aggregate, get_salt_bucket_count

RANGE_BUCKET_COLUMN = "_slice"

_HISTOGRAM_BITS = 12
_MAX_ROWS_TO_SORT = 20_000


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the latest row according to `order_by`."""
    descending_order = [f"{column} DESC" for column in order_by]
    return get_top_n_per_group(rows, keys, descending_order, 1, name="_recency").drop(
        "_recency"
    )


def get_top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first `count` rows of each group, with a 1-based row number in column `name`.

    Spark also applies the limit before the shuffle, so a hot key shuffles only `count` rows per task.
    """
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return rows.selectExpr("*", f"{row_number_sql} AS {name}").filter(
        f"{name} <= {count:d}"
    )


def with_range_buckets(rows: DataFrame, sort_expr: str) -> DataFrame:
    """Add `RANGE_BUCKET_COLUMN`, splitting rows into similarly sized ranges of the numeric SQL expression `sort_expr`.

    Boundaries are computed once from approximate quantiles, so a row keeps its bucket when it is recomputed.
    """
    with_position = rows.selectExpr("*", f"double({sort_expr}) AS _position")
    n_buckets = get_salt_bucket_count(rows)
    quantiles = with_position.approxQuantile(
        "_position", [i / n_buckets for i in range(n_buckets)], 0.25 / n_buckets
    )
    splits = [-math.inf, *sorted(set(quantiles or [0.0])), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol="_position", outputCol=RANGE_BUCKET_COLUMN
    ).transform(with_position)
    return bucketed.selectExpr(
        *rows.columns, f"int({RANGE_BUCKET_COLUMN}) AS {RANGE_BUCKET_COLUMN}"
    )


def with_hash_range_buckets(rows: DataFrame, hash_expr: str) -> DataFrame:
    """Add `RANGE_BUCKET_COLUMN` from the top bits of a 64-bit hash. Hashes are uniform, so buckets are balanced."""
    bits = (get_salt_bucket_count(rows) - 1).bit_length()
    return rows.selectExpr(
        "*", f"int(shiftright({hash_expr}, {64 - bits})) AS {RANGE_BUCKET_COLUMN}"
    )


def with_running_sums(
    rows: DataFrame,
    order_by: str,
    sums: Mapping[str, str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add running sums, including the current row, partitioned by the non-null keys `partition_by`.

    `rows` must come from `with_range_buckets`, bucketed in the direction of `order_by`. Each bucket is summed
    separately and offset by the totals of the preceding buckets, so a task sees one bucket or one row per bucket.
    """
    return _add_running_sums(
        rows,
        _compute_bucket_offsets(rows, sums, partition_by),
        order_by,
        sums,
        partition_by,
    )


def with_row_numbers(
    rows: DataFrame, order_by: str, **partition_keys: Sequence[str]
) -> DataFrame:
    """Add 1-based row numbers, ordered by a numeric column that has no ties.

    Each keyword names an output column and gives its partition keys: `position=[]` numbers the
    whole table, and `ordinal=["user_id"]` numbers each user's rows.
    """
    numbered = bucketed = with_range_buckets(rows, order_by)
    for name, keys in partition_keys.items():
        sums = {name: "1"}
        numbered = _add_running_sums(
            numbered,
            _compute_bucket_offsets(bucketed, sums, keys),
            order_by,
            sums,
            keys,
        )
    return numbered.drop(RANGE_BUCKET_COLUMN)


def find_nth_sort_key(
    rows: DataFrame, order_by: Sequence[str], position_fn: Callable[[int], int]
) -> Row | None:
    """Return the sort key at the 1-based position `position_fn(row_count)`, or None if it is out of range.

    Avoids a global sort: each scan builds a histogram of at most 4,097 buckets and narrows the search range
    by a factor of a few thousand. The leading columns of `order_by` must be integers that together are
    nearly unique.
    """
    candidates = rows.select(*order_by)
    position = None
    for column in order_by:
        shift = 64 - _HISTOGRAM_BITS
        while True:
            buckets = _collect_histogram(candidates, column, shift)
            if position is None:
                total = sum(bucket.n for bucket in buckets)
                position = position_fn(total)
                if not 1 <= position <= total:
                    return None
            for bucket in buckets:
                if position <= bucket.n:
                    break
                position -= bucket.n
            candidates = candidates.filter(
                f"{column} BETWEEN {bucket.low} AND {bucket.high}"
            )
            if bucket.n <= _MAX_ROWS_TO_SORT:
                return candidates.orderBy(*order_by).offset(position - 1).first()
            if bucket.low == bucket.high:
                break
            shift = max(0, (bucket.high - bucket.low).bit_length() - _HISTOGRAM_BITS)
    return candidates.first()


def is_at_or_before(cutoff_key: Row | None) -> Column:
    """Return a predicate matching rows that sort at or before `cutoff_key`, or no rows if it is None."""
    condition = F.lit(cutoff_key is not None)
    for name, value in reversed(cutoff_key.asDict().items() if cutoff_key else ()):
        column = F.col(name)
        condition = (column < value) | ((column == value) & condition)
    return condition


def _compute_bucket_offsets(
    rows: DataFrame, sums: Mapping[str, str], partition_by: Sequence[str]
) -> DataFrame:
    keys = [*partition_by, RANGE_BUCKET_COLUMN]
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    window_spec = f"{partition_clause} ORDER BY {RANGE_BUCKET_COLUMN} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    totals = aggregate(
        rows, keys, **{name: f"sum({expr})" for name, expr in sums.items()}
    )
    return totals.selectExpr(
        *keys,
        *(
            f"coalesce(sum({name}) OVER ({window_spec}), 0) AS _before_{name}"
            for name in sums
        ),
    )


def _add_running_sums(
    rows: DataFrame,
    offsets: DataFrame,
    order_by: str,
    sums: Mapping[str, str],
    partition_by: Sequence[str],
) -> DataFrame:
    keys = [*partition_by, RANGE_BUCKET_COLUMN]
    window_spec = (
        f"PARTITION BY {', '.join(keys)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    )
    sum_exprs = (
        f"_before_{name} + sum({expr}) OVER ({window_spec}) AS {name}"
        for name, expr in sums.items()
    )
    return rows.join(offsets, keys, "left").selectExpr(*rows.columns, *sum_exprs)


def _collect_histogram(rows: DataFrame, column: str, shift: int) -> list[Row]:
    bucketed = rows.selectExpr(
        column, f"shiftright(CAST({column} AS BIGINT), {shift}) AS bucket"
    )
    buckets = aggregate(
        bucketed, ["bucket"], n="count(*)", low=f"min({column})", high=f"max({column})"
    )
    return sorted(buckets.collect())
