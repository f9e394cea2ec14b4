"""Shingle sets, bottom-k sketches, and pairwise comparison of a bounded group of texts within a task."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastevote.llm.text import iter_chunks
from tastevote.llm.words import combine_hashes, split_on_whitespace, window_hashes

SKETCH_SCHEMA = "n_shingles BIGINT, set_digest BINARY, sketch ARRAY<BIGINT>"


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for near-duplicate detection.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `min_percent`.
    A sketch holds the `sketch_size` lowest hashes of a set. The sketch filter's false negative rate is at most
    `miss_rate` for pairs exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 64
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.sketch_size) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "Sizes must be positive, and min_percent must lie between 1 and 100."
            )

    def min_hits(self) -> list[int]:
        """Return the minimum number of union sketch values that must be in both sets, indexed by sketch size.

        A partially filled sketch holds the entire union, so the threshold applies directly. A full sketch is a random
        sample of the union, so the threshold is relaxed using a binomial tail bound.
        """
        size = self.sketch_size
        threshold = self.min_percent / 100
        pmf = (
            math.comb(size, hits) * threshold**hits * (1 - threshold) ** (size - hits)
            for hits in range(size + 1)
        )
        binomial_cutoff = max(
            sum(tail <= self.miss_rate for tail in accumulate(pmf)), 1
        )
        return [
            min(-(-n_values * self.min_percent // 100), binomial_cutoff)
            for n_values in range(size + 1)
        ]


def compute_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct 64-bit shingle hashes. A non-empty text under `width` words is one shingle."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = window_hashes(hashes, width).view(np.int64)
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start >= width:
            ordered = np.sort(shingles[start : stop - width + 1])
            yield np.concatenate(
                [ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]]
            )
        else:
            yield (
                combine_hashes(*hashes[start:stop, None]).view(np.int64)
                if stop > start
                else shingles[:0]
            )


def sketch_texts(texts: pa.Array, similarity: SimilaritySettings) -> dict:
    """Return the size, 128-bit digest and bottom-k sketch of each text's shingle set."""
    sets = list(compute_shingle_sets(texts, similarity.shingle_words))
    return {
        "n_shingles": list(map(len, sets)),
        "set_digest": [hashlib.sha256(values).digest()[:16] for values in sets],
        "sketch": pa.array(
            [values[: similarity.sketch_size] for values in sets], pa.list_(pa.int64())
        ),
    }


def find_group_edges(group: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    """Return edges that merge any of a group's connected components that have a similar pair of texts between them.

    Candidate pairs are filtered by their union sketch, then verified on the full shingle sets. Pairs that are already
    connected are skipped, so a group of near-identical texts takes a single pass.
    """
    chunks = iter_chunks(group.to_batches())
    sets = [
        values
        for chunk in chunks
        for values in compute_shingle_sets(chunk["text"], similarity.shingle_words)
    ]
    sizes = np.array(list(map(len, sets)))
    initial_labels = group["component_id"].to_numpy()
    sketches = _SketchTable(sets, similarity.sketch_size)
    min_hits = np.array(similarity.min_hits())
    labels = initial_labels.copy()
    for row, shingles in enumerate(sets):
        candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
        if not len(candidates):
            continue
        candidates, hits, union_sizes = sketches.compare(row, candidates)
        candidates = candidates[hits >= min_hits[union_sizes]]
        if not len(candidates):
            continue
        values = np.concatenate([sets[candidate] for candidate in candidates])
        is_shared = (
            shingles.take(np.searchsorted(shingles, values), mode="clip") == values
        )
        n_shared = np.add.reduceat(
            is_shared, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        is_similar = 100 * n_shared >= similarity.min_percent * (
            sizes[row] + sizes[candidates] - n_shared
        )
        labels_to_merge = labels[[row, *candidates[is_similar]]]
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    edges = np.unique(
        np.stack([initial_labels, labels])[:, initial_labels != labels], axis=1
    )
    return pa.table({"doc_id": edges[0], "component_id": edges[1]})


class _SketchTable:
    """Dictionary-encoded sketches, stored as the rows of a zero-padded matrix."""

    def __init__(self, sets: list[np.ndarray], size: int) -> None:
        self.lengths = np.array([min(len(values), size) for values in sets])
        unique_hashes, codes = np.unique(
            np.concatenate([values[:size] for values in sets]), return_inverse=True
        )
        self.codes = np.zeros((len(sets), size), np.int64)
        self.codes[np.arange(size) < self.lengths[:, None]] = codes + 1
        self.places = np.full(len(unique_hashes) + 1, -1, np.int32)

    def compare(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the `candidates` that overlap `row`, with each union sketch's number of shared values and its size."""
        row_codes = self.codes[row, : self.lengths[row]]
        size = self.codes.shape[1]
        self.places[row_codes] = np.arange(len(row_codes))
        positions = self.places[self.codes[candidates]]
        self.places[row_codes] = -1
        has_overlap = positions.max(axis=1) >= 0
        candidates = candidates[has_overlap]
        positions = positions[has_overlap]
        n_shared = np.cumsum(positions >= 0, axis=1)
        rank_in_union = positions + np.arange(size) - (n_shared - 1)
        hits = ((positions >= 0) & (rank_in_union < size)).sum(axis=1)
        return (
            candidates,
            hits,
            np.minimum(
                len(row_codes) + self.lengths[candidates] - n_shared[:, -1], size
            ),
        )
