"""General-purpose DataFrame helpers for aggregation, unions, partitioning and joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastevote.workspace import materialize

# monotonically_increasing_id() stores the zero-based row index within a partition in its low bits.
ROW_COUNTER_BITS = 33
ROW_INDEX_IN_PARTITION = (
    f"(monotonically_increasing_id() & {(1 << ROW_COUNTER_BITS) - 1})"
)

_MAX_BROADCAST_ROWS = 500_000
_ROWS_PER_PARTITION = 10_000_000
_ROWS_PER_SORT = 1_000_000


def aggregate(rows: DataFrame, by: Sequence[str], **agg_exprs: str) -> DataFrame:
    """Group by the given columns and compute the named SQL aggregates."""
    return rows.groupBy(*by).agg(
        *(F.expr(f"{sql} AS `{name}`") for name, sql in agg_exprs.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[object, DataFrame], label: str) -> DataFrame:
    """Union the DataFrames, prepending a column named by `label` that holds each one's mapping key."""
    return union_all(df.select(F.lit(key).alias(label), "*") for key, df in dfs.items())


def upsert_rows(
    stored: DataFrame, changed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert the `changed` rows into `stored`, matching on `keys`."""
    return changed.unionByName(
        stored.join(changed.select(*keys), list(keys), "left_anti")
    )


def combinations(spark: SparkSession, **values: Sequence) -> DataFrame:
    """Return the Cartesian product of small lists of literals, e.g. the groups a report must always include."""
    df = spark.sql("SELECT 1 AS seed")
    for name, column_values in values.items():
        df = df.withColumn(name, F.explode(F.lit(list(column_values))))
    return df.drop("seed")


def fill_missing_groups(counts: DataFrame, **groups: Sequence) -> DataFrame:
    """Return `counts` for every combination of `groups`, filling missing combinations with zeros."""
    return (
        combinations(counts.sparkSession, **groups)
        .join(counts, list(groups), "left")
        .fillna(0)
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(stored: DataFrame) -> int:
    """Estimate a partition count for a stored table. Needed when caching, where Spark does not adapt the count."""
    return max(
        stored.sparkSession.sparkContext.defaultParallelism,
        stored.count() // _ROWS_PER_PARTITION,
    )


def repartition_for_sort(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition about `n_rows` rows by `keys`, using enough partitions to bound each task's sort."""
    return rows.repartition(
        max(
            rows.sparkSession.sparkContext.defaultParallelism,
            n_rows // _ROWS_PER_SORT + 1,
        ),
        *keys,
    )


def get_salt_bucket_count(rows: DataFrame) -> int:
    """Return the number of salt buckets needed to spread a hot key about evenly over all shuffle partitions."""
    return 4 * get_shuffle_partitions(rows)


def can_broadcast(rows: DataFrame, n_rows: int) -> bool:
    """Return whether a narrow table of `n_rows` rows is within the session's broadcast limit."""
    return n_rows <= int(
        rows.sparkSession.conf.get(
            "spark.tastevote.maxBroadcastRows", str(_MAX_BROADCAST_ROWS)
        )
    )


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if `n_rows`, an upper bound on its size, is within the limit.

    Spark cannot tell that an aggregate of a huge table is small until it has begun to shuffle the other side
    of the join. Larger tables get no hint and fall back to a shuffle join.
    """
    return rows.hint("broadcast") if can_broadcast(rows, n_rows) else rows


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: str | Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join `lookup` to rows that may be heavily skewed on the join column(s) `key`, including on null.

    The salt is derived from the column `spread_by`, and lookup rows are replicated only for the salts in use.
    """
    keys = [key] if isinstance(key, str) else list(key)
    salted_df = rows.selectExpr(
        "*", f"pmod(xxhash64({spread_by}), {get_salt_bucket_count(rows)}) AS _salt"
    )
    salted_lookup = salted_df.select(*keys, "_salt").distinct().join(lookup, keys)
    return salted_df.join(salted_lookup, [*keys, "_salt"], "left").drop("_salt")


def join_skewed_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    n_rows: int | None = None,
) -> DataFrame:
    """Left-join a narrow `lookup` to skewed rows, using a broadcast join if it is small and a salted join otherwise.

    `n_rows` is an upper bound on the lookup's size. If omitted, the lookup is materialized and counted.
    """
    if n_rows is None:
        lookup = materialize(lookup)
        n_rows = lookup.count()
    if can_broadcast(lookup, n_rows):
        return rows.join(lookup.hint("broadcast"), key, "left")
    return salted_left_join(rows, lookup, key, spread_by)


def semi_join_skewed(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, n_rows: int
) -> DataFrame:
    """Semi-join skewed rows to a `lookup` of at most `n_rows` rows, using a broadcast or salted join."""
    lookup_keys = lookup.select(key)
    if can_broadcast(lookup_keys, n_rows):
        return rows.join(lookup_keys.hint("broadcast"), key, "left_semi")
    match_flags = lookup_keys.distinct().selectExpr(key, "true AS _matched")
    return (
        salted_left_join(rows, match_flags, key, spread_by)
        .filter("_matched")
        .drop("_matched")
    )
