"""Sort full documents into the training order of a mix, shuffling each text once per sample. Uses only Spark SQL.

Positions are computed without the text column, and the training timeline is split into equal-width partitions. Each
source is read in hash order, so a partition covers one hash range per source and epoch. The lookup table of these
ranges scales with the number of sources and partitions, not documents, and routes each text directly to its
partitions. There the text is matched with its exact position, and each partition is sorted independently.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastevote.llm.mixing import (
    SOURCE_KEY,
    MixBudget,
    assign_positions,
    sort_in_training_order,
)
from tastevote.llm.text import word_count
from tastevote.operators.frames import (
    aggregate,
    broadcast_if_small,
    get_shuffle_partitions,
)
from tastevote.settings import SEED
from tastevote.workspace import materialize

_DOCUMENT_KEYS = ["draw", "doc_id", "source_key"]
_MIN_WORDS_PER_PARTITION = 2_000_000
_PARTITIONS_PER_CELL = 8


def mix_documents(
    docs: DataFrame,
    schedules: DataFrame,
    budget: MixBudget = MixBudget(),
    seed: int = SEED,
) -> DataFrame:
    """Return a row of `docs` for each time `assign_positions` samples it, range-sorted by position, then `doc_id`.

    Each source is ordered by a seeded hash of the id and full text. All columns pass through unchanged, regardless of
    their names. A null source is treated as its own source, texts that are null or have no words are never sampled,
    and empty input returns empty output. Rows with the same source, id and text are counted separately. No hash can
    distinguish them, so if any exist, the texts are carried through the cumulative sums, which costs a second shuffle.
    """
    sort_hash = F.xxhash64(F.lit(seed).cast("long"), "doc_id", "text").alias("draw")
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        sort_hash,
        "doc_id",
        "source",
        F.expr(SOURCE_KEY),
        word_count().alias("size"),
    )

    def with_positions(df: DataFrame) -> DataFrame:
        return assign_positions(
            df, schedules, budget, F.col("size"), draw=F.col("draw")
        )

    doc_sizes = materialize(keyed_docs.drop("row"))
    key_counts = aggregate(doc_sizes, _DOCUMENT_KEYS, n="count(*)", size="sum(size)")
    has_duplicates, n_words = key_counts.selectExpr(
        "max(n) > 1", "coalesce(sum(size), 0)"
    ).first()
    if has_duplicates:
        return sort_in_training_order(with_positions(keyed_docs)).select("row.*")

    n_partitions = _choose_num_partitions(docs, budget.scale * n_words)
    samples = with_positions(doc_sizes).select(
        *_DOCUMENT_KEYS, F.posexplode("positions").alias("epoch", "position")
    )
    samples = materialize(
        samples.selectExpr(
            "*", f"least(int(position * {n_partitions}), {n_partitions - 1}) AS part"
        )
    )
    combined = _assign_partitions(keyed_docs, samples, n_partitions).unionByName(
        samples, allowMissingColumns=True
    )
    position_sql = f"max(position) OVER (PARTITION BY {', '.join(_DOCUMENT_KEYS)}, epoch, part) AS position"
    return (
        combined.repartitionById(n_partitions, "part")
        .selectExpr("row", "doc_id", position_sql)
        .filter("row IS NOT NULL AND position IS NOT NULL")
        .sortWithinPartitions("position", "doc_id")
        .select("row.*")
    )


def _choose_num_partitions(docs: DataFrame, n_words: float) -> int:
    """Return the shuffle partition count. As in a regular sort, small inputs get fewer if AQE coalescing is enabled."""
    spark = docs.sparkSession
    n_partitions = get_shuffle_partitions(docs)
    if (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower()
        != "true"
    ):
        return n_partitions
    return min(
        max(
            math.ceil(n_words / _MIN_WORDS_PER_PARTITION),
            spark.sparkContext.defaultParallelism,
        ),
        n_partitions,
    )


def _assign_partitions(
    keyed_docs: DataFrame, samples: DataFrame, n_partitions: int
) -> DataFrame:
    """Join each document to every `epoch` and `part` whose hash range contains it.

    Ranges are bucketed by `cell`, the leading bits of the hash, so each row is checked against only a few. Bucketing
    also spreads a large source across many tasks when the range table is too large to broadcast.
    """
    bucket_sql = f"shiftright(draw, {64 - max((n_partitions // _PARTITIONS_PER_CELL).bit_length(), 1)}) AS cell"
    join_keys = ["source_key", "cell"]
    hash_ranges = aggregate(
        samples.selectExpr("*", bucket_sql),
        [*join_keys, "epoch", "part"],
        low="min(draw)",
        high="max(draw)",
    )
    hash_ranges = materialize(hash_ranges)
    joined = keyed_docs.selectExpr("*", bucket_sql).join(
        broadcast_if_small(hash_ranges, hash_ranges.count()), join_keys
    )
    return joined.filter("draw BETWEEN low AND high").select(
        "row", *_DOCUMENT_KEYS, "epoch", "part"
    )
