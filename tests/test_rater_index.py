"""The bitmap index encodes the ratings, and its nearest raters match a brute-force search over all users."""

import numpy as np
import pytest

from tastevote.operators.rater_index import (
    sum_bitmaps,
    find_nearest_raters,
    find_top_k_counts,
    build_rater_index,
)
from tastevote.plans.predictions import strongest_witnesses
from tastevote.plans.training import fit_model
from tests.comparison import assert_matches_sql
from tests.helpers import make_labelled_ratings, pairs, random_ratings, collect_tuples


def reference_witnesses(ratings, query_pairs, count):
    labels_by_user = {}
    for user, movie, rating in ratings:
        labels_by_user.setdefault(user, {})[movie] = int(rating >= 4)
    for user, movie in set(query_pairs):
        labels = labels_by_user.get(user, {})
        raters = [
            (
                other,
                len(labels.keys() & other_labels.keys()),
                len(labels.items() & other_labels.items()),
                other_labels[movie],
            )
            for other, other_labels in labels_by_user.items()
            if other != user and movie in other_labels
        ]
        nearest = sorted(
            (rater for rater in raters if rater[2]),
            key=lambda rater: (-rater[2], rater[0]),
        )[:count]
        yield from (
            (user, movie, rank, *rater) for rank, rater in enumerate(nearest, 1)
        )


@pytest.mark.parametrize("density", [0.002, 0.3, 1])
def test_bit_sliced_sum_and_top_k_match_numpy(density):
    rng = np.random.default_rng(1)
    lengths = np.array([70, 64, 9, 1])
    bits = rng.random((50, 192)) < density
    eligible = rng.random((4, 192)) < 0.5
    starts = np.cumsum(lengths) - lengths
    indices = rng.integers(50, size=lengths.sum())
    bitmaps, mask = (
        np.packbits(flags, axis=1, bitorder="little").view("<u8")
        for flags in (bits, eligible)
    )
    counts = np.add.reduceat(bits[indices].astype(int), starts) * eligible
    expected = [
        (row, bit)
        for row, row_counts in enumerate(counts)
        for bit in np.argsort(-row_counts, kind="stable")[:5]
        if row_counts[bit]
    ]
    assert sorted(
        zip(*find_top_k_counts(sum_bitmaps(bitmaps, indices, starts, lengths), mask, 5))
    ) == sorted(expected)


def test_hot_movie_is_distributed_across_buckets(spark, set_conf):
    set_conf("spark.tastevote.valuesPerStrip", 50)
    ratings = make_labelled_ratings(spark, random_ratings(1, n_users=300))
    index = build_rater_index(ratings)
    user_ids = dict(collect_tuples(index.users, "user_no", "user_id"))
    rows = index.bitmaps.collect()
    assert (
        index.bucket_users == 64 and sum(row.movie_id == 2**63 - 1 for row in rows) == 5
    )
    assert collect_tuples(ratings, "user_id", "movie_id", "liked") == sorted(
        (user_ids[64 * row.bucket + bit], row.movie_id, liked)
        for row in rows
        for liked, bitmap in enumerate([row.dislikers, row.likers])
        for bit in range(64)
        if int.from_bytes(bitmap, "little") >> bit & 1
    )


@pytest.mark.parametrize(("capacity", "count"), [(50, 5), (1 << 22, 5), (100, 400)])
def test_nearest_raters_match_brute_force(spark, set_conf, capacity, count):
    set_conf("spark.tastevote.valuesPerStrip", capacity)
    set_conf("spark.tastevote.valuesPerShard", 3000)
    set_conf("spark.tastevote.maxBroadcastRows", capacity)
    ratings = [*random_ratings(2, n_users=300), (900, 901, 5), (902, 901, 1)]
    users = [None, 899, 900, -(2**63), 2**63 - 1, *range(0, 298, 7)]
    movies = [None, 99, 901, 2**63 - 1, *range(12)]
    query_pairs = [(user, movie) for user in users for movie in movies] + [(7, 3)] * 50
    actual = find_nearest_raters(
        build_rater_index(make_labelled_ratings(spark, ratings)),
        pairs(spark, query_pairs),
        count,
    )
    assert collect_tuples(actual) == sorted(
        reference_witnesses(ratings, query_pairs, count)
    )


def test_nearest_raters_from_saved_model_match_sql(spark, awkward_dir):
    actual = strongest_witnesses(spark, awkward_dir, fit_model(spark, awkward_dir))
    assert_matches_sql(actual, awkward_dir, "strongest_witnesses")


def test_sum_bitmaps_uses_few_operations_per_bitmap():
    operations = []

    class CountingArray(np.ndarray):
        def __array_ufunc__(self, ufunc, method, *inputs, out=(None,)):
            operations.append(ufunc)
            out_array = None if out[0] is None else np.asarray(out[0])
            return ufunc(*map(np.asarray, inputs), out=out_array).view(CountingArray)

    bitmaps = np.ones((1, 1), np.uint64).view(CountingArray)
    bit_slices = sum_bitmaps(
        bitmaps, np.zeros(1000, int), np.array([0]), np.array([1000])
    )
    assert (
        sum(int(bit) << position for position, bit in enumerate(bit_slices.ravel()))
        == 1000
    )
    assert 1000 < len(operations) < 6 * 1000
