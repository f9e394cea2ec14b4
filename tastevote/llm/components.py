"""Connected components of document graphs, including skewed graphs in which one node has most of the edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastevote.operators.frames import aggregate, salted_left_join
from tastevote.workspace import materialize

COMPONENT_SCHEMA = "doc_id BIGINT, component_id BIGINT"
EDGES_PER_TASK = 1 << 20


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `doc_id` in a two-column edge list to its `component_id`, the lowest id in its component.

    Component roots are omitted. Each iteration contracts every partition's edges into stars, then hooks each node to
    its lowest neighbour and applies pointer jumping across partitions, until the whole graph consists of stars.
    """
    while True:
        edges = materialize(edges)
        partitioned_edges = edges.repartition(edges.count() // links_per_task + 1)
        stars = materialize(
            partitioned_edges.mapInArrow(_contract_partition, COMPONENT_SCHEMA)
        )
        endpoints = stars.selectExpr(
            "stack(2, doc_id, true, component_id, false) AS (node, is_leaf)"
        )
        if (
            aggregate(endpoints, ["node"], tangled="bool_or(is_leaf) AND count(*) > 1")
            .filter("tangled")
            .count()
            == 0
        ):
            return stars
        edges = _hook_and_jump(stars)


def label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each zero-based node with the lowest node in its component, given undirected edges (`src`, `dst`)."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [np.stack(batch.columns) for batch in batches]:
        ids, (src, dst) = np.unique(
            np.concatenate(edge_arrays, axis=1), return_inverse=True
        )
        root_ids = ids[label_components(src, dst, len(ids))]
        yield pa.record_batch(
            {"doc_id": ids[root_ids < ids], "component_id": root_ids[root_ids < ids]}
        )


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    """Hook each node's lower neighbours to its parent (the lowest of them), and point the node at its grandparent."""
    parents = materialize(aggregate(edges, ["doc_id"], parent="min(component_id)"))
    hooked_edges = salted_left_join(edges, parents, "doc_id", "component_id").filter(
        "component_id != parent"
    )
    grandparents = parents.selectExpr("doc_id AS parent", "parent AS grandparent")
    shortcut_edges = salted_left_join(
        parents, grandparents, "parent", "doc_id"
    ).selectExpr("doc_id", "coalesce(grandparent, parent)")
    return (
        shortcut_edges.union(hooked_edges.select("component_id", "parent"))
        .toDF("doc_id", "component_id")
        .distinct()
    )
