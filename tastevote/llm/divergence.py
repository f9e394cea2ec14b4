"""Audit how term distributions differ between the sources of each language.

A *group* is a (language, source) pair. It assigns each term in its language's vocabulary a smoothed probability p, in
parts per billion. The divergence between two probabilities is f = floor((p - q)^2 / (p + q)). All computations use
exact integer arithmetic.

The divergence between two groups is the sum of f over the whole vocabulary, where most terms have one of a few counts.
To exploit this, the vocabulary is hash-partitioned into blocks, each block is sorted so that terms with equal counts
are adjacent, and each group's probabilities in a block are run-length encoded. Merging the run boundaries of two
groups gives segments on which f is constant. No rows are generated for terms missing from a group, or for each
combination of group pair and term.

Null texts, languages and sources are treated as empty strings, duplicate rows are counted each time, and texts are
never truncated. All other columns are ignored, and empty input produces empty results.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastevote.llm.text import iter_chunks, whole_text
from tastevote.llm.words import split_by_word_bytes
from tastevote.operators.frames import aggregate, join_skewed_lookup
from tastevote.operators.ordering import get_top_n_per_group
from tastevote.workspace import materialize

GROUP_KEYS = ["lang", "source"]

_PROBABILITY_SCALE = 1_000_000_000
_TERM_BYTES = string.ascii_letters.encode() + bytes(range(0x80, 0x100))
_CHUNK_BYTES = 1 << 20
_MAX_BUFFERED_COUNTS = 1 << 19
_COUNTS_SCHEMA = "lang STRING, source STRING, term STRING, n BIGINT, n_docs BIGINT"
_RUNS_SCHEMA = "ends ARRAY<INT>, shares ARRAY<INT>"


@dataclass(frozen=True)
class AuditSettings:
    """Vocabulary, smoothing and task size settings for the source audit.

    A language's vocabulary contains the terms that occur in at least `min_docs` of its documents, and `smoothing` is
    added to every count. Each task compares two tiles of at most `tile_sources` sources on a block of about
    `block_terms` terms. These two sizes do not affect the results.
    """

    min_docs: int = 10
    smoothing: int = 2
    block_terms: int = 1 << 12
    tile_sources: int = 64

    def __post_init__(self) -> None:
        if min(self.min_docs, self.smoothing, self.block_terms, self.tile_sources) < 1:
            raise ValueError(f"All audit settings must be positive, got {self}.")


@dataclass(frozen=True)
class SourceProfiles:
    """The term distribution of each group over its language's vocabulary.

    `groups` has one row per group, with the probability `p_absent` of an unseen term and its language's `n_blocks`.
    `cells` has one row per group and vocabulary term that occurs in it, with the group probability `p`, the language
    probability `q`, the term's `block`, and its `usage` sort key. Sorting by `usage` clusters terms with the same top
    source and makes terms with identical per-source counts adjacent. `blocks` holds the `n_terms` of each block.
    """

    groups: DataFrame
    cells: DataFrame
    blocks: DataFrame
    settings: AuditSettings


class RunLengthVector(NamedTuple):
    """A run-length encoded probability vector, where `shares[i]` repeats up to position `ends[i]` (exclusive)."""

    ends: np.ndarray
    shares: np.ndarray

    @classmethod
    def encode(
        cls,
        positions: np.ndarray,
        probabilities: np.ndarray,
        fill_value: int,
        length: int,
    ) -> RunLengthVector:
        """Encode `probabilities` at ascending `positions`, with `fill_value` elsewhere, without densifying."""
        ends = np.append(np.stack([positions, positions + 1], axis=1), length)
        values = np.append(
            np.stack([np.full_like(probabilities, fill_value), probabilities], axis=1),
            fill_value,
        )
        is_nonempty = np.diff(ends, prepend=0) > 0
        ends = ends[is_nonempty]
        values = values[is_nonempty]
        is_run_end = np.diff(values, append=-1) != 0
        return cls(ends[is_run_end], values[is_run_end])

    def divergence(self, other: RunLengthVector) -> int:
        """Return the sum of the per-term divergence f over all positions."""
        # A shared boundary appears twice, which only adds a zero-length segment.
        ends = np.sort(np.concatenate([self.ends, other.ends]), kind="stable")
        p, q = (
            vector.shares[np.searchsorted(vector.ends, ends)].astype(np.int64)
            for vector in (self, other)
        )
        return int((p - q) ** 2 // (p + q) @ np.diff(ends, prepend=0))


def profile_sources(
    docs: DataFrame, settings: AuditSettings = AuditSettings()
) -> SourceProfiles:
    """Count the terms in `text` by `lang` and `source` in a single scan.

    A term is a sequence of ASCII letters and non-ASCII characters. Only A to Z are lowercased.
    """
    term_window = "OVER (PARTITION BY lang, term)"
    lang_window = "OVER (PARTITION BY lang)"
    usage_exprs = {
        "leader": "max_by(hash(source), n)",
        "n_sources": "count(*)",
        "total": "sum(n)",
        "peak": "max(n)",
        "pattern": "bit_xor(hash(source, n))",
    }
    vocab_counts = materialize(
        _count_terms(docs)
        .selectExpr(
            "* EXCEPT (n_docs)",
            f"struct({', '.join(f'{sql} {term_window} AS {name}' for name, sql in usage_exprs.items())}) AS usage",
            f"source = min(source) {term_window} AND term IS NOT NULL AS is_first_use",
            f"sum(n_docs) {term_window} >= {settings.min_docs:d} OR term IS NULL AS is_kept",
        )
        .filter("is_kept")
    )
    groups = materialize(
        aggregate(
            vocab_counts,
            GROUP_KEYS,
            total="sum(n)",
            n_first_uses="count_if(is_first_use)",
        )
        .selectExpr(
            *GROUP_KEYS,
            "total",
            f"sum(total) {lang_window} AS lang_total",
            f"sum(n_first_uses) {lang_window} AS n_terms",
        )
        .selectExpr(
            "*",
            f"greatest(n_terms - 1, 0) DIV {settings.block_terms:d} + 1 AS n_blocks",
        )
        .selectExpr(
            "*", f"{_smoothed_probability_sql('0', 'total', settings)} AS p_absent"
        )
    )
    term_counts, group_totals = (
        df.selectExpr("*", "struct(lang, source) AS group")
        for df in (vocab_counts, groups)
    )
    term_counts = join_skewed_lookup(
        term_counts.filter("term IS NOT NULL"),
        group_totals.drop(*GROUP_KEYS),
        "group",
        "term",
        groups.count(),
    )
    cells = term_counts.selectExpr(
        *GROUP_KEYS,
        "term",
        "usage",
        "is_first_use",
        "pmod(xxhash64(term), n_blocks) AS block",
        f"{_smoothed_probability_sql('n', 'total', settings)} AS p",
        f"{_smoothed_probability_sql('usage.total', 'lang_total', settings)} AS q",
    )
    blocks = aggregate(
        cells.filter("is_first_use"), ["lang", "block"], n_terms="count(*)"
    )
    return SourceProfiles(groups, cells.drop("is_first_use"), blocks, settings)


def run_length_columns(profiles: SourceProfiles) -> DataFrame:
    """Return one row per group and vocabulary block, with the `ends` and `shares` of its `RunLengthVector`."""

    @F.arrow_udf(_RUNS_SCHEMA)
    def encode_runs(
        positions: pa.Array,
        probabilities: pa.Array,
        fill_values: pa.Array,
        lengths: pa.Array,
    ) -> pa.Array:
        rows = zip(
            _iter_vectors(positions),
            _iter_vectors(probabilities),
            fill_values.to_pylist(),
            lengths.to_pylist(),
        )
        encoded = zip(*(RunLengthVector.encode(*row) for row in rows))
        return pa.StructArray.from_arrays(
            [pa.array(field, pa.list_(pa.int32())) for field in encoded],
            RunLengthVector._fields,
        )

    keys = [*GROUP_KEYS, "block"]
    position_sql = (
        "dense_rank() OVER (PARTITION BY lang, block ORDER BY usage, term) - 1"
    )
    indexed_cells = profiles.cells.selectExpr(*keys, "p", f"{position_sql} AS position")
    sparse_vectors = aggregate(
        indexed_cells, keys, cells="sort_array(collect_list(struct(position, p)))"
    )
    group_blocks = (
        profiles.groups.selectExpr(
            *GROUP_KEYS, "p_absent", "explode(sequence(0, n_blocks - 1)) AS block"
        )
        .join(profiles.blocks, ["lang", "block"], "left")
        .join(sparse_vectors.hint("merge"), keys, "left")
    )
    udf_args = [
        "coalesce(cells.position, array())",
        "coalesce(cells.p, array())",
        "p_absent",
        "coalesce(n_terms, 0)",
    ]
    return group_blocks.select(
        *keys, encode_runs(*map(F.expr, udf_args)).alias("runs")
    ).select(*keys, "runs.*")


def compute_source_divergences(profiles: SourceProfiles) -> DataFrame:
    """Return the `divergence` between each group and each `other_source` in its language.

    The divergence is 0 if the vocabulary is empty. `rank` orders each group's rows by descending divergence, with ties
    broken by the UTF-8 bytes of the source name.
    """
    source_index_sql = "row_number() OVER (PARTITION BY lang ORDER BY source) - 1"
    tiles = profiles.groups.selectExpr(
        *GROUP_KEYS,
        f"({source_index_sql}) DIV {profiles.settings.tile_sources:d} AS tile",
    )
    tiles = tiles.selectExpr("*", "max(tile) OVER (PARTITION BY lang) AS last_tile")
    tile_pairs = (
        run_length_columns(profiles)
        .join(tiles, GROUP_KEYS)
        .selectExpr("*", "explode(sequence(0, last_tile)) AS partner")
        .selectExpr(
            "* EXCEPT (partner, last_tile)",
            "least(tile, partner) AS low",
            "greatest(tile, partner) AS high",
        )
    )
    schema = "lang STRING, one STRING, other STRING, divergence BIGINT"
    block_divergences = tile_pairs.groupBy("lang", "block", "low", "high").applyInArrow(
        _compare_tiles, schema
    )
    symmetric_pairs = block_divergences.selectExpr(
        "lang",
        "stack(2, one, other, other, one) AS (source, other_source)",
        "divergence",
    )
    rank_sql = "row_number() OVER (PARTITION BY lang, source ORDER BY divergence DESC, other_source)"
    pairs = aggregate(
        symmetric_pairs, [*GROUP_KEYS, "other_source"], divergence="sum(divergence)"
    )
    return pairs.selectExpr("*", f"{rank_sql} AS rank")


def get_distinctive_terms(profiles: SourceProfiles, count: int = 10) -> DataFrame:
    """Return each group's top `count` terms by `divergence`, among those overrepresented relative to its language.

    `rank` starts at 1, with ties broken by the term's UTF-8 bytes.
    """
    overrepresented = profiles.cells.filter("p > q").selectExpr(
        *GROUP_KEYS, "term", "(p - q) * (p - q) DIV (p + q) AS divergence"
    )
    return get_top_n_per_group(
        overrepresented, GROUP_KEYS, ["divergence DESC", "term"], count
    )


def _smoothed_probability_sql(count: str, total: str, settings: AuditSettings) -> str:
    """Build SQL for a smoothed probability. Uses DECIMAL, as the product overflows BIGINT near 10^10 occurrences."""
    smoothed_count = f"CAST({count} + {settings.smoothing:d} AS DECIMAL(20, 0))"
    return f"1 + {smoothed_count} * {_PROBABILITY_SCALE} DIV greatest({total} + {settings.smoothing:d} * n_terms, 1)"


def _count_terms(docs: DataFrame) -> DataFrame:
    """Return `n` and `n_docs` per group and term, plus a null-term sentinel row so that every group is present."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            buffer.append(_count_chunk(chunk))
            if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
                yield from _merge_counts(buffer)
                buffer = []
        yield from _merge_counts(buffer) if buffer else ()

    partial_counts = docs.select(*map(whole_text, [*GROUP_KEYS, "text"])).mapInArrow(
        count_partition, _COUNTS_SCHEMA
    )
    # Counts are already pre-aggregated map-side, and this single shuffle also co-locates all sources of a term.
    return aggregate(
        partial_counts.repartition("lang", "term"),
        [*GROUP_KEYS, "term"],
        n="sum(n)",
        n_docs="sum(n_docs)",
    )


def _count_chunk(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = split_by_word_bytes(pc.ascii_lower(docs["text"]), _TERM_BYTES)
    encoded_words = words.strings().dictionary_encode()
    term_ids = encoded_words.indices.to_numpy()
    stride = len(encoded_words.dictionary) + 1
    lang_ids, source_ids = (
        docs[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in GROUP_KEYS
    )
    _, first_rows, group_ids = np.unique(
        lang_ids * len(docs) + source_ids, return_index=True, return_inverse=True
    )

    doc_term_keys, term_freqs = np.unique(
        words.owners * stride + term_ids, return_counts=True
    )
    # The last term ID in each group is reserved for the null-term sentinel.
    keys = np.concatenate(
        [
            group_ids[doc_term_keys // stride] * stride + doc_term_keys % stride,
            group_ids * stride + stride - 1,
        ]
    )
    unique_keys, inverse, n_docs = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    counts = {
        **{
            name: docs[name].take(first_rows[unique_keys // stride])
            for name in GROUP_KEYS
        },
        "term": encoded_words.dictionary.take(
            pa.array(unique_keys % stride, mask=unique_keys % stride == stride - 1)
        ).cast(pa.string()),
        "n": np.bincount(
            inverse[: len(doc_term_keys)], term_freqs, len(unique_keys)
        ).astype(np.int64),
        "n_docs": n_docs,
    }
    return pa.record_batch(counts)


def _merge_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    grouped = pa.Table.from_batches(counts).group_by(
        [*GROUP_KEYS, "term"], use_threads=False
    )
    sums = grouped.aggregate([("n", "sum"), ("n_docs", "sum")]).rename_columns(
        {"n_sum": "n", "n_docs_sum": "n_docs"}
    )
    return sums.select(counts[0].schema.names).to_batches()


def _compare_tiles(columns: pa.Table) -> pa.Table:
    """Compute pairwise source divergences for one block, either across two tiles or within a single tile."""
    vectors = list(
        map(
            RunLengthVector,
            _iter_vectors(columns["ends"]),
            _iter_vectors(columns["shares"]),
        )
    )
    tiles = columns["tile"].to_numpy()
    low = columns["low"][0].as_py()
    high = columns["high"][0].as_py()
    tile_rows = np.flatnonzero(tiles == low), np.flatnonzero(tiles == high)
    pairs = np.array(
        list(combinations(tile_rows[0], 2) if low == high else product(*tile_rows)),
        np.intp,
    ).reshape(-1, 2)
    results = {
        "lang": columns["lang"].take(pairs[:, 0]),
        "one": columns["source"].take(pairs[:, 0]),
        "other": columns["source"].take(pairs[:, 1]),
        "divergence": pa.array(
            [vectors[left].divergence(vectors[right]) for left, right in pairs],
            pa.int64(),
        ),
    }
    return pa.table(results)


def _iter_vectors(lists: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    return (entry.values.to_numpy() for entry in lists)
