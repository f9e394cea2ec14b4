"""Find users with similar ratings using MinHash locality-sensitive hashing (LSH), avoiding an all-pairs comparison."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastevote.functions.arrays import SparseRows
from tastevote.operators.frames import (
    aggregate,
    join_skewed_lookup,
    salted_left_join,
    get_shuffle_partitions,
)
from tastevote.settings import MIN_SUPPORT, SEED
from tastevote.workspace import materialize

BAND_WIDTH = 4
PROFILES_PER_BLOCK = 256

_PARITY_WORDS = 8


def find_similar_users(
    ratings: DataFrame,
    min_similarity: float = 0.5,
    min_ratings: int = MIN_SUPPORT,
    recall: float = 0.98,
    band_width: int = BAND_WIDTH,
    seed: int = SEED,
) -> DataFrame:
    """Find pairs of active users whose (movie, label) sets have a Jaccard similarity of at least `min_similarity`.

    MinHash LSH generates candidate pairs, which are then verified exactly. A pair at the threshold is found with
    probability `recall`, and more similar pairs with higher probability. Users with identical sets are deduplicated
    into one profile, so duplicates do not inflate the buckets; they are expanded back into user pairs at the end.

    Whether a pair is found does not depend on the other users in the table. A larger `band_width`, the number of
    hashes per band, yields fewer false positives, but each additional hash requires twice as many bands.
    """
    if not (0 < min_similarity < 1 and 0 < recall < 1):
        raise ValueError("min_similarity and recall must lie strictly between 0 and 1")
    users = materialize(
        aggregate(
            ratings,
            ["user_id"],
            size="count(*)",
            likes="sort_array(collect_list(movie_id) FILTER (WHERE liked = 1))",
            dislikes="sort_array(collect_list(movie_id) FILTER (WHERE liked = 0))",
        )
        .filter(f"size >= {min_ratings:d}")
        .selectExpr(
            "*",
            "sha2(concat(array_join(likes, ','), '/', array_join(dislikes, ',')), 256) AS fingerprint",
        )
    )
    profile_columns = ["fingerprint", "size", "likes", "dislikes"]
    profiles = materialize(
        aggregate(users, profile_columns, profile="min(user_id)", n_users="count(*)")
    )
    exact_matches = profiles.filter("n_users > 1").selectExpr(
        "fingerprint",
        "fingerprint AS other_fingerprint",
        "size AS n_agree",
        "1D AS similarity",
    )
    candidates = generate_candidate_pairs(
        _compute_minhash_signatures(profiles, min_similarity, recall, band_width, seed),
        min_similarity,
    )
    matches = (
        _verify_candidates(candidates, profiles)
        .filter(f"similarity >= {min_similarity}D")
        .unionByName(exact_matches)
    )

    user_fingerprints = users.select("fingerprint", "user_id")
    # Repartition by user before expanding to pairs, so that a profile shared by many users does not cause skew.
    matched_users = (
        materialize(matches)
        .join(user_fingerprints, "fingerprint")
        .repartition(get_shuffle_partitions(users), "user_id")
    )
    return (
        salted_left_join(
            matched_users,
            _prefix_other_columns(user_fingerprints),
            "other_fingerprint",
            spread_by="user_id",
        )
        .filter("fingerprint != other_fingerprint OR user_id < other_user_id")
        .selectExpr(
            "least(user_id, other_user_id) AS user_id",
            "greatest(user_id, other_user_id) AS other_user_id",
            "n_agree",
            "similarity",
        )
    )


def generate_candidate_pairs(
    signatures: DataFrame, min_similarity: float, block_size: int = PROFILES_PER_BLOCK
) -> DataFrame:
    """Return the distinct pairs of profiles that have a similar `size` and share at least one of their `buckets`.

    Large buckets are split into blocks, and each pair of blocks is joined separately. If a `parity` bitmap is
    present, pairs that it proves too dissimilar are filtered out within that join, so they are never shuffled.
    """
    bucket_members = signatures.selectExpr("*", "posexplode(buckets) AS (band, bucket)")
    shared_buckets = aggregate(
        bucket_members,
        ["bucket"],
        n="count(*)",
        n_blocks=f"ceil(count(*) / {block_size:d})",
    ).filter("n > 1")
    # Join the remaining columns only after dropping singleton buckets, so that most rows stay narrow.
    block_members = materialize(
        join_skewed_lookup(
            bucket_members.select("profile", "bucket"),
            shared_buckets,
            "bucket",
            "profile",
        )
        .filter("n > 1")
        .join(signatures.drop("buckets"), "profile")
        .selectExpr("*", "pmod(hash(profile), n_blocks) AS block")
    )
    # Each token in only one of the two profiles flips one bit, so the Hamming distance is a lower bound
    # on the size of their symmetric difference.
    hamming_distance = " + ".join(
        f"bit_count(a.parity[{word}] ^ b.parity[{word}])"
        for word in range(_PARITY_WORDS)
    )
    max_distance = (
        f"ceil((a.size + b.size) * {(1 - min_similarity) / (1 + min_similarity)}D)"
    )
    left = block_members.selectExpr(
        "*", "block AS low", "explode(sequence(block, n_blocks - 1)) AS high"
    )
    right = block_members.selectExpr(
        "*", "explode(sequence(0, block)) AS low", "block AS high"
    )
    return (
        left.alias("a")
        .join(right.alias("b").hint("merge"), ["bucket", "low", "high"])
        .filter("low < high OR a.profile < b.profile")
        .filter(
            f"least(a.size, b.size) / greatest(a.size, b.size) >= {min_similarity}D"
        )
        .filter(
            f"{hamming_distance} <= {max_distance}"
            if "parity" in signatures.columns
            else "true"
        )
        .selectExpr(
            "least(a.profile, b.profile) AS profile",
            "greatest(a.profile, b.profile) AS other_profile",
        )
        .distinct()
    )


def _compute_minhash_signatures(
    profiles: DataFrame,
    min_similarity: float,
    recall: float,
    band_width: int,
    seed: int,
) -> DataFrame:
    n_bands = math.ceil(math.log(1 - recall) / math.log(1 - min_similarity**band_width))
    hash_seeds = np.random.default_rng(seed).integers(
        0, 2**64, (n_bands, band_width), dtype=np.uint64
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = SparseRows(batch["tokens"])
            buckets = np.stack(
                [_hash_band(tokens, band_seeds) for band_seeds in hash_seeds], axis=1
            )
            signature_batch = batch.select(["profile", "size"]).append_column(
                "buckets", pa.array(list(buckets))
            )
            yield signature_batch.append_column(
                "parity", pa.array(list(_compute_parity_bitmap(tokens)))
            )

    tokens_expr = "concat(transform(likes, id -> xxhash64(id, 1)), transform(dislikes, id -> xxhash64(id, 0)))"
    return materialize(
        profiles.repartition(get_shuffle_partitions(profiles), "profile")
        .selectExpr("profile", "size", f"{tokens_expr} AS tokens")
        .mapInArrow(
            compute_signatures,
            "profile BIGINT, size BIGINT, buckets ARRAY<BIGINT>, parity ARRAY<BIGINT>",
        )
    )


def _hash_band(tokens: SparseRows, seeds: np.ndarray) -> np.ndarray:
    """Combine each row's MinHash values, one per seed, into a single band hash."""
    vocabulary = tokens.vocabulary.to_numpy().view(np.uint64)
    signature = np.zeros(len(tokens.starts), dtype=np.uint64)
    for seed in seeds:
        signature = _splitmix64(
            signature
            ^ np.minimum.reduceat(
                _splitmix64(vocabulary ^ seed)[tokens.codes], tokens.starts
            )
        )
    return signature.view(np.int64)


def _compute_parity_bitmap(tokens: SparseRows) -> np.ndarray:
    """Build a bitmap for each row by flipping one bit per token."""
    word_indices, bit_offsets = np.divmod(
        tokens.vocabulary.to_numpy() % (64 * _PARITY_WORDS), 64
    )
    row_indices = np.repeat(np.arange(len(tokens.lengths)), tokens.lengths)
    parity = np.zeros((len(tokens.lengths), _PARITY_WORDS), np.int64)
    np.bitwise_xor.at(
        parity,
        (row_indices, word_indices[tokens.codes]),
        (1 << bit_offsets)[tokens.codes],
    )
    return parity


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a well-mixed permutation of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _verify_candidates(candidates: DataFrame, profiles: DataFrame) -> DataFrame:
    n_agree_expr = "size(array_intersect(likes, other_likes)) + size(array_intersect(dislikes, other_dislikes))"
    return (
        candidates.join(profiles, "profile")
        .join(_prefix_other_columns(profiles), "other_profile")
        # explode() blocks predicate pushdown, which would recompute the intersections in the similarity filter.
        .selectExpr("*", f"explode(array(CAST({n_agree_expr} AS BIGINT))) AS n_agree")
        .selectExpr(
            "fingerprint",
            "other_fingerprint",
            "n_agree",
            "n_agree / (size + other_size - n_agree) AS similarity",
        )
    )


def _prefix_other_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))
