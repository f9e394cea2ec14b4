"""A bitmap index of the users who liked and disliked each movie, and a top-k nearest-neighbour search over it.

Users are numbered in id order and partitioned into *buckets*. The index has one row per movie and bucket, with one
bitmap per label, so even a movie that everyone rated is spread across all buckets in rows of a few kilobytes.

Each task loads one bucket and streams the query users through it. Summing the bitmaps that match a query user's
ratings into bit-sliced counters (one bitmap per binary digit) counts agreements for 64 users per operation. The top k
are then selected from the bit slices (Rinfret, O'Neil and O'Neil, 2001). User pairs are only materialized as rows for
each bucket's top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastevote.functions.arrays import flatten, owners, find_sorted_indices, split_rows
from tastevote.operators.dataset import LABEL_COLUMNS, PAIR_KEYS
from tastevote.operators.frames import aggregate, join_skewed_lookup
from tastevote.operators.grid import TaskGrid, ColumnBatch, get_strip_capacity
from tastevote.operators.ordering import get_top_n_per_group, with_row_numbers
from tastevote.operators.votes import (
    VoteTableStats,
    collect_histories,
    build_opinion_matrix,
)
from tastevote.workspace import map_concurrently, materialize

_WORD_BITS = 64
# Number of bits in a bitmap built by Spark's bitmap_construct_agg.
_MAX_BUCKET_USERS = 32_768
_MIN_BUCKETS = 4
_WORDS_PER_BATCH = 1 << 14
_TOP_RATERS_SCHEMA = "user_id BIGINT, movie_id BIGINT, user_no BIGINT, n_shared BIGINT, n_agree BIGINT, witness_liked INT"


@dataclass(frozen=True)
class RaterIndex:
    """Bitmap index of raters by movie and user bucket.

    `bitmaps` holds the `likers` and `dislikers` of each `movie_id` for every `bucket` in which it has a rater.
    `users` holds each user's history and zero-based `user_no`. Bit `b` of a bucket is user `bucket * bucket_users + b`.
    """

    bitmaps: DataFrame
    users: DataFrame
    n_users: int
    bucket_users: int
    extent: VoteTableStats


def build_rater_index(ratings: DataFrame) -> RaterIndex:
    """Build the index from stored or materialized labelled ratings with unique user-movie pairs.

    Buckets are sized so that the bitmaps of the whole catalogue fit in one task. Small user sets are also split.
    """
    spark, ratings = ratings.sparkSession, ratings.select(*LABEL_COLUMNS)
    jobs = [
        lambda: VoteTableStats.of(ratings),
        lambda: materialize(collect_histories(ratings)),
    ]
    stats, histories = map_concurrently(spark, lambda job: job(), jobs)
    n_users = histories.count()
    n_words = min(
        get_strip_capacity(spark) // max(2 * stats.n_movies, 1),
        math.ceil(n_users / _MIN_BUCKETS / _WORD_BITS),
    )
    bucket_users = min(_WORD_BITS * max(n_words, 1), _MAX_BUCKET_USERS)
    numbered = with_row_numbers(histories, "user_id", ordinal=[]).selectExpr(
        *histories.columns, "ordinal - 1 AS user_no"
    )
    users = materialize(numbered)

    def build_bitmap_expr(label: int) -> str:
        return f"substring(bitmap_construct_agg(bit) FILTER (WHERE liked = {label}), 1, {bucket_users // 8})"

    # Repartition by bucket first; otherwise every task would allocate a partial bitmap for every movie and bucket.
    rating_bits = (
        users.selectExpr("*", f"int(user_no DIV {bucket_users}) AS bucket")
        .repartitionById(n_users // bucket_users + 1, "bucket")
        .selectExpr(
            "bucket",
            f"user_no % {bucket_users} AS bit",
            "inline(arrays_zip(history_ids, history_liked))",
        )
        .toDF("bucket", "bit", "movie_id", "liked")
    )
    bitmaps = aggregate(
        rating_bits,
        ["bucket", "movie_id"],
        dislikers=build_bitmap_expr(0),
        likers=build_bitmap_expr(1),
    )
    return RaterIndex(bitmaps, users, n_users, bucket_users, stats)


def find_nearest_raters(index: RaterIndex, pairs: DataFrame, count: int) -> DataFrame:
    """For each distinct pair, return the `count` other raters of the movie who agree with the user on the most movies.

    Each row has the neighbour's `rank` and id (`witness_id`), the number of co-rated movies (`n_shared`), the number
    of those with matching labels (`n_agree`), and the neighbour's label for the movie (`witness_liked`). Ties are
    broken by lowest id. Raters with no agreements are excluded, as are pairs with a null or unknown id.
    """
    requests = aggregate(
        index.extent.answerable(pairs), ["user_id"], target_ids="collect_set(movie_id)"
    )
    query_users = materialize(requests.join(index.users, "user_id"))
    n_operations = query_users.selectExpr(
        "coalesce(sum(bigint(size(history_ids)) * size(target_ids)), 0)"
    ).first()[0]
    grid = TaskGrid.sized(
        pairs.sparkSession, math.ceil(index.n_users / index.bucket_users), n_operations
    )
    search = partial(_search_bucket, count=count, bucket_users=index.bucket_users)
    candidates = grid.combine(
        index.bitmaps,
        grid.scatter(query_users, "user_id"),
        search,
        _TOP_RATERS_SCHEMA,
        strips="array(bucket)",
    )
    top_raters = get_top_n_per_group(
        candidates, PAIR_KEYS, ["n_agree DESC", "user_no"], count
    )
    # The join key can be skewed: one very active user may be a nearest neighbour of every other user.
    id_lookup = index.users.selectExpr("user_no", "user_id AS witness_id")
    neighbours = join_skewed_lookup(
        top_raters, id_lookup, "user_no", "user_id", index.n_users
    )
    return neighbours.select(
        *PAIR_KEYS, "rank", "witness_id", "n_shared", "n_agree", "witness_liked"
    )


def sum_bitmaps(
    bitmaps: np.ndarray, indices: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Count how often each bit is set in each group of bitmaps. Return bit slices, least significant first.

    Groups are ranges of `indices` given by `starts` and `lengths`, sorted by descending length. Each slice consumes two
    carries at a time and emits one, so the amortized cost is one addition per bitmap regardless of the number of slices.
    """
    bit_slices = np.zeros(
        (int(lengths[0]).bit_length(), len(starts), bitmaps.shape[1]), np.uint64
    )
    pending: dict[int, np.ndarray] = {}
    for offset, n_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths[0]))
    ):
        level = 0
        carry = bitmaps.take(indices[starts[:n_active] + offset], axis=0)
        while level in pending:
            level, carry = level + 1, _carry_save_add(
                bit_slices[level], pending.pop(level), carry
            )
        pending[level] = carry
    carry = np.zeros_like(bitmaps[:0])
    for level, bit_slice in enumerate(bit_slices):
        carry = (
            _carry_save_add(bit_slice, pending[level], carry)
            if level in pending
            else _carry_save_add(bit_slice, carry, carry[:0])
        )
    return bit_slices


def find_top_k_counts(
    bit_slices: np.ndarray, eligible: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and bit indices of each row's `count` largest non-zero `eligible` counters. Lower bits win ties."""
    selected = np.zeros_like(eligible)
    tied = eligible & np.bitwise_or.reduce(bit_slices)
    for bit_slice in bit_slices[::-1]:
        greater = tied & bit_slice
        within_limit = (
            np.bitwise_count(selected | greater).sum(axis=1, keepdims=True) <= count
        )
        selected = np.where(within_limit, selected | greater, selected)
        tied = np.where(within_limit, tied ^ greater, greater)

    rows, results = np.arange(len(eligible)), []
    candidates = np.hstack([selected, tied])
    for _ in range(count):
        word_idx = (candidates != 0).argmax(axis=1)
        word = candidates[rows, word_idx]
        candidates[rows, word_idx] = word & (word - 1)
        bits = word_idx % eligible.shape[1] * _WORD_BITS + np.bitwise_count(
            ~word & (word - 1)
        )
        results.append((rows[word != 0], bits[word != 0]))
    return tuple(map(np.concatenate, zip(*results)))


def _carry_save_add(
    bit_slice: np.ndarray, longer: np.ndarray, shorter: np.ndarray
) -> np.ndarray:
    """Add two bitmap arrays to the leading rows of `bit_slice` in place and return the carries. Overwrites `longer`."""
    rows = bit_slice[: len(longer)]
    n_overlap = len(shorter)
    carry = rows & longer
    rows ^= longer
    carry[:n_overlap] |= np.bitwise_and(
        rows[:n_overlap], shorter, out=longer[:n_overlap]
    )
    rows[:n_overlap] ^= shorter
    return carry


def _search_bucket(
    movies: pa.Table, askers: pa.Table, count: int, bucket_users: int
) -> Iterator[ColumnBatch]:
    # A movie's dislikers and likers are adjacent rows. The last two are all zeros, for movies with no rater in this bucket.
    buffers = [
        bitmap
        for label_bitmaps in zip(
            movies["dislikers"].to_pylist(), movies["likers"].to_pylist()
        )
        for bitmap in label_bitmaps
    ]
    bitmaps = np.frombuffer(
        b"".join([*buffers, bytes(bucket_users // 4)]), "<u8"
    ).reshape(len(buffers) + 2, -1)
    movie_ids = movies["movie_id"].to_numpy()
    first_user_no = movies["bucket"][0].as_py() * bucket_users

    def is_set(rows: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return bitmaps.view(np.uint8)[rows, bits >> 3] >> (bits & 7) & 1

    histories = build_opinion_matrix(askers)
    target_ids = flatten(askers["target_ids"])
    history_rows = 2 * find_sorted_indices(
        movie_ids, flatten(askers["history_ids"])
    ) + flatten(askers["history_liked"])
    target_rows = 2 * find_sorted_indices(movie_ids, target_ids)
    request_users = owners(askers["target_ids"])
    user_ids = askers["user_id"].to_numpy()
    user_bits = askers["user_no"].to_numpy() - first_user_no
    matched_requests = np.flatnonzero(target_rows >= 0)
    sorted_requests = matched_requests[
        np.argsort(-histories.lengths[request_users[matched_requests]], kind="stable")
    ]

    for requests in split_rows(sorted_requests, bitmaps.shape[1], _WORDS_PER_BATCH):
        # A user's requests are contiguous, so they share one set of agreement counts.
        user_idx = request_users[requests]
        is_first = np.diff(user_idx, prepend=-1) != 0
        bit_slices = sum_bitmaps(
            bitmaps,
            history_rows,
            histories.starts[user_idx[is_first]],
            histories.lengths[user_idx[is_first]],
        )
        raters = bitmaps[target_rows[requests]] | bitmaps[target_rows[requests] + 1]
        in_bucket = np.flatnonzero(
            (user_bits[user_idx] >= 0) & (user_bits[user_idx] < bucket_users)
        )
        word_idx, bit = np.divmod(user_bits[user_idx[in_bucket]], _WORD_BITS)
        raters[in_bucket, word_idx] &= ~(np.uint64(1) << bit.astype(np.uint64))
        request_idx, neighbours = find_top_k_counts(
            bit_slices[:, np.cumsum(is_first) - 1], raters, count
        )

        for block, entries, pair_idx in histories.entries_in_blocks(
            np.arange(len(request_idx)), user_idx[request_idx]
        ):
            block_requests, block_neighbours = (
                requests[request_idx[block]],
                neighbours[block],
            )
            n_agree, n_disagree = (
                np.bincount(
                    pair_idx, is_set(rows, block_neighbours[pair_idx]), len(block)
                ).astype(np.int64)
                for rows in (history_rows[entries], history_rows[entries] ^ 1)
            )
            yield {
                "user_id": user_ids[request_users[block_requests]],
                "movie_id": target_ids[block_requests],
                "user_no": first_user_no + block_neighbours,
                "n_shared": n_agree + n_disagree,
                "n_agree": n_agree,
                "witness_liked": is_set(
                    target_rows[block_requests] + 1, block_neighbours
                ).astype(np.int32),
            }
