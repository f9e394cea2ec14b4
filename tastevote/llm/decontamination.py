"""Find documents that quote or paraphrase benchmark items.

Each corpus passage is embedded once in a latent semantic space and queried by cosine similarity against an IVF index
of the benchmark passages. The candidates are exactly the retrieved pairs above a threshold, with no top-k limit.
The text windows around each candidate are then verified at the word level, by computing their longest common
subsequence (LCS) with the item and by searching them for the item's answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastevote.filesystem import FileSystem
from tastevote.functions.arrays import group_indices_by_value
from tastevote.llm.binary_files import SharedDirectory
from tastevote.llm.cell_index import IvfIndex
from tastevote.llm.latent_space import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    LatentSpaceSettings,
    fit_latent_space,
    hashes_to_term_ids,
    words_to_term_ids,
)
from tastevote.llm.text import iter_chunks, text_hash, whole_text
from tastevote.llm.words import split_normalized
from tastevote.operators.frames import aggregate, broadcast_if_small
from tastevote.operators.ordering import with_hash_range_buckets, with_running_sums
from tastevote.workspace import materialize, new_folder_path

_EVIDENCE_SCHEMA = "item_id BIGINT, overlap DOUBLE, answer_found BOOLEAN, cosine DOUBLE, near_word BIGINT"
_EVIDENCE_TYPES = {
    "item_id": "i8",
    "overlap": "f8",
    "answer_found": "bool",
    "cosine": "f8",
    "near_word": "i8",
}
# Passages overlap so that, at any quote offset, some corpus passage shares most of its words with an item passage.
_CORPUS_STRIDE, _ITEM_STRIDE = 8, 4
_WINDOW_MARGIN = 32
_CHUNK_BYTES = 1 << 20
_PASSAGES_PER_BATCH = 1 << 15
_MAX_BLOCKS_IN_MEMORY = 40


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for classifying a text window as a leak.

    A window is the item's length plus a margin on each side of 32 words and a quarter of the item's length. Its
    *overlap* is the fraction of the item's words in the longest common subsequence. It is a leak if the overlap
    reaches `min_overlap`, if it reaches `min_overlap_with_answer` and the answer is present, or if the window contains
    `min_quote_words` consecutive words of the item. Matches of fewer than `min_words` words are treated as
    coincidental, unless the whole item appears verbatim and its explicit answer appears elsewhere in the window.
    Longer items without an explicit answer use their last `answer_words` words as the answer. The benchmark is
    searched in blocks of `block_bytes`, plus at most one item.

    Only windows overlapping a passage with a cosine similarity of at least `min_cosine` to the item are verified. The
    index assigns each benchmark passage to `n_lists` cells; more lists improve recall at the cost of search time.
    """

    min_cosine: float = 0.55
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_quote_words: int = 13
    min_words: int = 8
    answer_words: int = 5
    block_bytes: int = 1 << 18
    n_lists: int = 32


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakThresholds = LeakThresholds(),
    space_settings: LatentSpaceSettings = LatentSpaceSettings(),
) -> DataFrame:
    """Return one row per document and leaked `item_id`, with the evidence from the best-matching passage.

    `benchmark` has `item_id`, `text` and an optional `answer` column. Texts are compared in full, ignoring case,
    whitespace and punctuation. Null or empty texts on either side produce no matches, nor does an empty table. IDs
    are only passed through, so they may be null; duplicate rows produce duplicate results. Ties go to the first
    passage, and thresholds are inclusive. Other columns are ignored.

    The corpus is scanned twice regardless of benchmark size: once to store its terms for the SVD and once to search
    it. Very long texts are searched in batches of passages. Tasks write the benchmark embeddings to the shared
    directory and read them back, so it must be accessible to PyArrow.
    """
    texts = docs.select("doc_id", text_hash(), whole_text())
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash BIGINT, {_EVIDENCE_SCHEMA}"

    spark = docs.sparkSession
    blocks = _assign_benchmark_blocks(benchmark, rules.block_bytes)
    if blocks.isEmpty():
        return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>))")
    space = fit_latent_space(
        docs, blocks.selectExpr("concat_ws(' ', text, answer) AS text"), space_settings
    )
    path = new_folder_path(spark, "benchmark")
    shared_dir = SharedDirectory.at(spark, path)

    def write_block(items: pa.Table) -> pa.Table:
        embedded = _embed_items(items.sort_by("draw"), space, rules.n_lists)
        file_name, stream = shared_dir.create(".arrow")
        with stream, pa.ipc.new_file(stream, embedded.schema) as writer:
            writer.write_batch(embedded)
        return pa.table({"file": [file_name]})

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def load_block(file_name: str) -> _BenchmarkBlock:
            with shared_dir.open(file_name) as file:
                return _BenchmarkBlock(pa.ipc.open_file(file).get_batch(0), rules)

        def iter_blocks() -> Iterator[_BenchmarkBlock]:
            yield from cached_blocks
            yield from map(load_block, block_files[_MAX_BLOCKS_IN_MEMORY:])

        cached_blocks = list(map(load_block, block_files[:_MAX_BLOCKS_IN_MEMORY]))
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            if leaks := _search_texts(chunk["text"], space, iter_blocks):
                row_indices, evidence_rows = zip(*leaks)
                doc_keys = chunk.select(["doc_id", "text_hash"]).take(list(row_indices))
                evidence = pa.array(evidence_rows, pa.struct(_EVIDENCE_TYPES)).flatten()
                yield pa.record_batch(
                    [*doc_keys.columns, *evidence],
                    [*doc_keys.column_names, *_EVIDENCE_TYPES],
                )

    try:
        block_files = [
            name
            for (name,) in blocks.groupBy("block")
            .applyInArrow(write_block, "file STRING")
            .collect()
        ]
        return materialize(texts.mapInArrow(search_partition, schema))
    finally:
        FileSystem(spark, path).remove(path)


def flag_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add `contaminated`, `n_leaked_items`, `overlap` and `cosine` columns to `docs` based on `leaks`.

    `overlap` and `cosine` are the maxima over a document's leaks, or 0 if it has none. Existing columns with these
    four names are overwritten.
    """
    keyed_leaks = leaks.withColumn("document", F.struct("doc_id", "text_hash"))
    max_exprs = {name: f"max({name})" for name in ("overlap", "cosine")}
    leak_stats = aggregate(
        keyed_leaks, ["document"], n="count(DISTINCT struct(item_id))", **max_exprs
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), F.struct("doc_id", text_hash()).alias("document")
    )
    flagged_row = (
        F.col("row")
        .withField("contaminated", F.col("n").isNotNull())
        .withField("n_leaked_items", F.coalesce("n", F.lit(0)))
        .withField("overlap", F.coalesce("overlap", F.lit(0.0)))
        .withField("cosine", F.coalesce("cosine", F.lit(0.0)))
    )
    joined = keyed_docs.join(
        broadcast_if_small(leak_stats, leaks.count()), "document", "left"
    )
    return joined.select(flagged_row.alias("row")).select("row.*")


def common_subsequence_length(
    position_masks: dict[int, int], n_words: int, words: list[int]
) -> int:
    """Return the LCS length, using the bit-parallel algorithm of Crochemore et al. (2001).

    `words` is compared with a sequence of `n_words` words, encoded in `position_masks` as a bitmask of each word's
    positions.
    """
    row = full_mask = (1 << n_words) - 1
    for mask in filter(None, map(position_masks.get, words)):
        matched = row & mask
        row = (row + matched) | (row - matched)
    return n_words - (row & full_mask).bit_count()


def _assign_benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> DataFrame:
    answer = (
        whole_text("answer")
        if "answer" in benchmark.columns
        else F.lit("").alias("answer")
    )
    items = (
        benchmark.select(F.col("item_id").cast("long"), whole_text(), answer)
        .filter("text != ''")
        .distinct()
    )
    bucketed = with_hash_range_buckets(
        items.selectExpr("*", "xxhash64(item_id, text, answer) AS draw"), "draw"
    )
    cumulative = with_running_sums(
        bucketed, "draw", {"n_bytes": "octet_length(text) + octet_length(answer)"}
    )
    return materialize(
        cumulative.selectExpr(
            *items.columns, "draw", f"(n_bytes - 1) DIV {block_bytes:d} AS block"
        )
    )


def _embed_items(items: pa.Table, space: LatentSpace, n_lists: int) -> pa.RecordBatch:
    """Return the word hashes of each item's text and answer, along with its indexed passage embeddings."""
    words, answers = (
        split_normalized(items[name].combine_chunks()) for name in ("text", "answer")
    )
    combined_words = split_normalized(
        pc.binary_join_element_wise(
            items["text"], items["answer"], " "
        ).combine_chunks()
    )
    passages = Passages.cut(
        combined_words,
        words_to_term_ids(combined_words, space.vocabulary),
        _ITEM_STRIDE,
    )
    index = IvfIndex.build(space.embed(passages.terms), n_lists)
    offsets = np.searchsorted(passages.texts, np.arange(len(items) + 1))
    columns = {
        "item_id": items["item_id"].combine_chunks(),
        "words": pa.LargeListArray.from_arrays(words.bounds, words.hashes()),
        "answer": pa.LargeListArray.from_arrays(answers.bounds, answers.hashes()),
        "n_passages": np.diff(offsets),
        "vectors": pa.LargeListArray.from_arrays(
            offsets * index.vectors.shape[1], index.vectors.ravel()
        ),
        "cells": pa.LargeListArray.from_arrays(
            offsets * index.cells.shape[1], index.cells.ravel()
        ),
    }
    return pa.record_batch(columns, metadata={"centres": index.centres.tobytes().hex()})


class _BenchmarkItem:
    """A benchmark item stored as word hashes and preprocessed for exact verification."""

    def __init__(
        self,
        item_id: int | None,
        words: list[int],
        answer: list[int],
        rules: LeakThresholds,
    ) -> None:
        self.item_id = item_id
        self.words = words
        self.rules = rules
        self.answer = answer or words[-rules.answer_words :]
        self.is_short_question = bool(answer) and 0 < len(words) < rules.min_words
        self.min_common = (
            len(words) if self.is_short_question else max(rules.min_words, 1)
        )
        self.width = len(words) + 2 * (_WINDOW_MARGIN + len(words) // 4)
        self.letters = {
            word: chr(code_point)
            for code_point, word in enumerate({*words, *answer}, 1)
        }
        self.places: dict[int, int] = {}
        for position, word in enumerate(words):
            self.places[word] = self.places.get(word, 0) | 1 << position

    def starts_near(
        self, text_indices: np.ndarray, word_offsets: np.ndarray
    ) -> Iterator[tuple[slice, int, int]]:
        """Group sorted passages with contiguous windows, yielding each group's slice and min and max window start."""
        min_starts = np.maximum(word_offsets - self.width + 1, 0)
        max_starts = word_offsets + PASSAGE_WORDS - 1
        breaks = (
            np.flatnonzero(
                (text_indices[1:] != text_indices[:-1])
                | (min_starts[1:] > max_starts[:-1] + 1)
            )
            + 1
        )
        for start, stop in pairwise([0, *breaks.tolist(), len(text_indices)]):
            yield slice(start, stop), int(min_starts[start]), int(max_starts[stop - 1])

    def best_window(
        self, text: np.ndarray, min_start: int, max_start: int, best: tuple
    ) -> tuple:
        """Return `(overlap, answer_found, -start)` for the best window starting in `[min_start, max_start]`.

        Returns `best` if no window beats it. Uses branch and bound: a window never scores higher than a span that
        contains it, so most windows are pruned in bulk.
        """
        result = self.check(text[min_start : max_start + self.width].tolist())
        if not result or (*result, -min_start) <= best:
            return best
        if min_start == max_start:
            return *result, -min_start
        mid = (min_start + max_start) // 2
        return self.best_window(
            text, mid + 1, max_start, self.best_window(text, min_start, mid, best)
        )

    def check(self, window: list[int]) -> tuple[float, bool] | None:
        """Return `(overlap, answer_found)` if `window` leaks this item, otherwise None."""
        rules = self.rules
        lcs_length = common_subsequence_length(self.places, len(self.words), window)
        if lcs_length < self.min_common:
            return None
        overlap = lcs_length / len(self.words)
        encoded_window = self._spell(window)
        if self.is_short_question:
            return (
                (overlap, True) if self._is_asked_and_answered(encoded_window) else None
            )
        answer_found = self._spell(self.answer) in encoded_window
        meets_threshold = overlap >= rules.min_overlap or (
            answer_found and overlap >= rules.min_overlap_with_answer
        )
        return (
            (overlap, answer_found)
            if meets_threshold or self._is_quoted(encoded_window, lcs_length)
            else None
        )

    def _is_asked_and_answered(self, encoded_window: str) -> bool:
        question = self._spell(self.words)
        answer = self._spell(self.answer)
        return (
            answer in encoded_window.partition(question)[2]
            or answer in encoded_window.rpartition(question)[0]
        )

    def _is_quoted(self, encoded_window: str, lcs_length: int) -> bool:
        encoded_item = self._spell(self.words)
        size = self.rules.min_quote_words
        return lcs_length >= size and any(
            encoded_item[start : start + size] in encoded_window
            for start in range(len(encoded_item) - size + 1)
        )

    def _spell(self, words: list[int]) -> str:
        """Encode each word as one character, so that substring search can match sequences of the item's words."""
        return "".join(map(self.letters.get, words, repeat("\0")))


class _BenchmarkBlock:
    """A block of benchmark items with an index of their passage embeddings."""

    def __init__(self, items: pa.RecordBatch, rules: LeakThresholds) -> None:
        self._items, self._rules = items, rules
        self._owners = np.repeat(np.arange(len(items)), items["n_passages"].to_numpy())
        flattened = (items[name].flatten().to_numpy() for name in ("vectors", "cells"))
        vectors, cells = (values.reshape(len(self._owners), -1) for values in flattened)
        centroids = np.frombuffer(
            bytes.fromhex(items.schema.metadata[b"centres"].decode()), np.float32
        )
        self._index = IvfIndex(vectors, centroids.reshape(-1, vectors.shape[1]), cells)
        self._prepared: dict[int, _BenchmarkItem] = {}

    def item(self, item_index: int) -> _BenchmarkItem:
        """Return the item at `item_index`, preprocessing and caching it on first access."""
        if item_index not in self._prepared:
            fields = (
                self._items[name][item_index].as_py()
                for name in ("item_id", "words", "answer")
            )
            self._prepared[item_index] = _BenchmarkItem(*fields, self._rules)
        return self._prepared[item_index]

    def candidates(
        self, vectors: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each candidate item's index, the sorted indices of `vectors` near its passages, and their cosines."""
        query_indices, neighbor_indices, cosines = self._index.search(
            vectors, self._rules.min_cosine
        )
        for item_index, pair_indices in group_indices_by_value(
            self._owners[neighbor_indices]
        ):
            yield item_index, query_indices[pair_indices], cosines[pair_indices]


def _search_texts(
    texts: pa.Array,
    space: LatentSpace,
    iter_blocks: Callable[[], Iterable[_BenchmarkBlock]],
) -> list[tuple]:
    """Return the text index and evidence for each leak. Each passage is embedded once and reused across blocks.

    Verification compares full word hashes, because different words can map to the same term ID in the latent space.
    """
    words = split_normalized(texts)
    hashes = words.hashes()
    passages = Passages.cut(
        words, hashes_to_term_ids(hashes, space.vocabulary), _CORPUS_STRIDE
    )
    best_windows, leaks = {}, {}

    def verify_candidates(
        item_key: tuple,
        item: _BenchmarkItem,
        passage_indices: np.ndarray,
        cosines: np.ndarray,
    ) -> None:
        rows = passages.texts[passage_indices]
        word_offsets = passages.first_words[passage_indices]
        for group, min_start, max_start in item.starts_near(rows, word_offsets):
            row = int(rows[group.start])
            previous_best = best_windows.get((row, item_key), ())
            best = item.best_window(
                hashes[words.bounds[row] : words.bounds[row + 1]],
                min_start,
                max_start,
                previous_best,
            )
            if best > previous_best:
                nearest = group.start + cosines[group].argmax()
                best_windows[row, item_key] = best
                leaks[row, item_key] = (
                    item.item_id,
                    *best[:2],
                    float(cosines[nearest]),
                    int(word_offsets[nearest]),
                )

    for offset in range(0, len(passages.terms), _PASSAGES_PER_BATCH):
        vectors = space.embed(passages.terms[offset : offset + _PASSAGES_PER_BATCH])
        for block_index, block in enumerate(iter_blocks()):
            for item_index, query_indices, cosines in block.candidates(vectors):
                verify_candidates(
                    (block_index, item_index),
                    block.item(item_index),
                    offset + query_indices,
                    cosines,
                )
    return [(row, evidence) for (row, _), evidence in leaks.items()]
