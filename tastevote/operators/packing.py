"""Bin-pack vote columns into grid strips by their actual cell counts.

In a large catalogue, most movies share raters with few others. Sizing strips for fully dense columns would leave them
nearly empty, and require so many that replicating the histories to them would cost more than the computation itself.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
from pyspark.sql import DataFrame

from tastevote.operators.frames import aggregate
from tastevote.operators.grid import StripPartitioner, hash_slot_sql

_N_DRAWS = 24
_MAX_SLOTS = 1 << 16
_SLOTS_PER_STRIP = 16


def estimated_cells(ratings: DataFrame) -> DataFrame:
    """Estimate the cell count (`n_cells`) of each movie's vote column, in time linear in the number of ratings.

    Uses a MinHash sketch to count the distinct opinions, i.e. (`movie_id`, `liked`) pairs, among a movie's raters,
    with a relative error of about 20% (Cohen, 1998). The estimate is capped at the total length of their histories.
    """
    minhash_exprs = {
        f"lowest_{seed}": f"min(xxhash64({seed}, movie_id, liked))"
        for seed in range(_N_DRAWS)
    }
    ratings_by_user = ratings.select("user_id", "movie_id", "liked").repartition(
        "user_id"
    )
    user_sketches = aggregate(
        ratings_by_user,
        ["user_id"],
        movie_ids="collect_list(movie_id)",
        **minhash_exprs,
    )
    rater_sketches = user_sketches.selectExpr(
        "explode(movie_ids) AS movie_id", "size(movie_ids) AS n", *minhash_exprs
    )
    movie_sketches = aggregate(
        rater_sketches,
        ["movie_id"],
        at_most="sum(n)",
        **{name: f"min({name})" for name in minhash_exprs},
    )
    exponential_sum_sql = " + ".join(
        f"-ln(0.5D - {name} / pow(2, 64))" for name in minhash_exprs
    )
    return movie_sketches.selectExpr(
        "movie_id",
        f"least(at_most, ceil(try_divide({_N_DRAWS - 1}, {exponential_sum_sql}))) AS n_cells",
    )


def stored_cells(columns: DataFrame) -> DataFrame:
    """Return the exact cell count (`n_cells`) of each existing vote column."""
    return columns.selectExpr("movie_id", "bigint(size(history_liked)) AS n_cells")


def bin_pack_strips(
    cell_counts: DataFrame, capacity: int, at_least: int = 1
) -> StripPartitioner:
    """Partition movies into the fewest balanced strips that hold their total `n_cells` at `capacity` cells each.

    Movies are hashed into a bounded number of slots, regardless of catalogue size. Slots are assigned greedily, largest
    first, to the least-loaded strip, so no strip exceeds the mean load by more than one slot.
    """
    loads = np.zeros(_MAX_SLOTS, np.int64)
    slot_loads = aggregate(
        cell_counts.selectExpr(f"{hash_slot_sql(_MAX_SLOTS)} AS slot", "n_cells"),
        ["slot"],
        load="sum(n_cells)",
    )
    occupied_slots = slot_loads.toArrow()
    loads[occupied_slots["slot"].to_numpy()] = occupied_slots["load"].to_numpy()

    n_strips = max(math.ceil(loads.sum() / capacity), at_least)
    n_slots = 1 << (_SLOTS_PER_STRIP * n_strips - 1).bit_length()
    if n_slots > _MAX_SLOTS:
        return StripPartitioner(n_strips)
    loads = loads.reshape(-1, n_slots).sum(axis=0)
    slot_to_strip = [0] * n_slots
    strip_heap = [(0, strip) for strip in range(n_strips)]
    for slot in np.argsort(-loads, kind="stable"):
        load, slot_to_strip[slot] = strip_heap[0]
        heapq.heapreplace(strip_heap, (load + loads[slot], slot_to_strip[slot]))
    return StripPartitioner(n_strips, tuple(slot_to_strip))
