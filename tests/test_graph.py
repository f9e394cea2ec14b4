"""Iterative jobs match simple single-machine reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from tastevote.operators.graph import components, compute_k_core
from tastevote.plans.exploration import (
    core_numbers,
    rating_graph_components,
    true_k_core,
)
from tastevote.plans.rivals import rating_bias_baseline
from tests.comparison import fetch_shared_rows
from tests.helpers import pairs, collect_tuples


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else f"{data_root}/sf0.001"


def ends(row):
    return ("user", row[0]), ("movie", row[1])


def count_degrees(edges):
    return Counter(node for edge in edges for node in ends(edge))


def reference_k_core(edges, k):
    while True:
        degrees = count_degrees(edges)
        remaining = [
            edge for edge in edges if all(degrees[node] >= k for node in ends(edge))
        ]
        if len(remaining) == len(edges):
            return edges
        edges = remaining


def reference_components(edges):
    component_by_node = {node: {node} for node in count_degrees(edges)}
    for user, movie in map(ends, edges):
        if component_by_node[user] is not component_by_node[movie]:
            merged = component_by_node[user] | component_by_node[movie]
            component_by_node.update(dict.fromkeys(merged, merged))
    for node, members in component_by_node.items():
        movies = [entity for kind, entity in members if kind == "movie"]
        yield *node, min(movies), len(members) - len(movies), len(movies)


def test_k_core_matches_reference(spark, data_dir):
    expected = reference_k_core(
        fetch_shared_rows(data_dir, "listed", "user_id, movie_id, rating"), 20
    )
    assert expected and collect_tuples(true_k_core(spark, data_dir)) == sorted(expected)


def test_k_core_handles_cascading_removals(spark):
    core_edges = [(1, 1), (1, 2), (2, 1), (2, 2)]
    chain_edges = [(user, movie) for user in range(3, 15) for movie in (user - 1, user)]
    assert (
        collect_tuples(compute_k_core(pairs(spark, core_edges + chain_edges), 2, 2))
        == core_edges
    )


def test_core_numbers_match_reference_for_every_k(spark, data_dir):
    edges = remaining = fetch_shared_rows(data_dir, "kept", "user_id, movie_id")
    cores, k = {}, 0
    while remaining := reference_k_core(remaining, k := k + 1):
        cores.update(dict.fromkeys(count_degrees(remaining), k))
    assert collect_tuples(core_numbers(spark, data_dir)) == sorted(
        (*node, n, cores[node]) for node, n in count_degrees(edges).items()
    )


def test_connected_components_match_reference(spark, data_dir):
    expected = reference_components(
        fetch_shared_rows(data_dir, "kept", "user_id, movie_id")
    )
    assert collect_tuples(rating_graph_components(spark, data_dir)) == sorted(expected)


def test_connected_components_of_long_chains(spark):
    chains = [list(range(300)), random.Random(5).sample(range(-1000, -700), 300)]
    edges = [
        (chain[step], movie)
        for chain in chains
        for step in range(299)
        for movie in chain[step : step + 2]
    ]
    assert collect_tuples(components(pairs(spark, edges))) == sorted(
        reference_components(edges)
    )


def test_biases_match_reference_after_ten_iterations(spark, data_dir):
    rows = fetch_shared_rows(data_dir, "kept", "user_id, movie_id, rating")
    mean = sum(row[2] for row in rows) / len(rows)
    counts = count_degrees(rows)
    bias = defaultdict(float)
    for side in [1, 0] * 10:
        residual_sums = defaultdict(float)
        for row in rows:
            residual_sums[ends(row)[side]] += row[2] - mean - bias[ends(row)[1 - side]]
        bias.update(
            {node: total / (counts[node] + 10) for node, total in residual_sums.items()}
        )
    biases_df = rating_bias_baseline(spark, data_dir)
    assert collect_tuples(biases_df) == [
        (*node, counts[node], pytest.approx(bias[node], abs=1e-9))
        for node in sorted(counts)
    ]
    assert biases_df.filter("bias != round(bias, 9)").isEmpty()
