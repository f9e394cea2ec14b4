"""Group near-duplicate documents using bottom-k MinHash sketches.

1. Sketch each text with a single hash function, and deduplicate identical shingle sets to one representative.
2. Build an inverted index of the sketch values to find sketches that overlap enough to be similar.
3. Compare each document with the most central document in its posting lists. This resolves even a very large group
   of near duplicates in linear time.
4. Posting lists are never truncated. Those that still span several components are pruned with an exact bound on the
   full sets (Xiao et al., 2008), which removes boilerplate and near misses. The remaining candidates are compared in
   tiles of bounded size.

Comparisons first estimate the similarity from the union sketch, and then verify it on the full sets. They return
only the edges that merge components, never all pairs.
"""

from __future__ import annotations

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastevote.llm.components import COMPONENT_SCHEMA, connected_components
from tastevote.llm.sketches import (
    SKETCH_SCHEMA,
    SimilaritySettings,
    find_group_edges,
    compute_shingle_sets,
    sketch_texts,
)
from tastevote.llm.text import text_hash, whole_text, with_text_metrics
from tastevote.operators.frames import (
    aggregate,
    can_broadcast,
    broadcast_if_small,
    get_salt_bucket_count,
    salted_left_join,
)
from tastevote.operators.ordering import get_top_n_per_group
from tastevote.workspace import materialize_and_clean_up, materialize

DOCS_PER_BLOCK = 256

# Each document uses one unit of block capacity, plus one per 2,000 shingles.
_DOC_COST_SQL = "1 + n_shingles / 2000"


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    docs_per_block: int = DOCS_PER_BLOCK,
) -> DataFrame:
    """Return each `doc_id` with its `n_shingles`, `component_id` (lowest id in its connected component) and `kept` flag.

    The full text is tokenized on ASCII whitespace, with A-Z lowercased. The similarity threshold is inclusive. Texts
    that are null or have no words never match. Rows with the same id count as one document, using the text with the
    lowest `text_hash`. Rows without an id are excluded, other columns are ignored, and empty input returns no
    groups.
    """

    def build_groups() -> DataFrame:
        texts = docs.filter("doc_id IS NOT NULL").select(
            F.col("doc_id").cast("long"), text_hash(), "text"
        )
        all_sketches = with_text_metrics(
            texts, partial(sketch_texts, similarity=similarity), SKETCH_SCHEMA
        ).drop("text")
        sketches = materialize(
            get_top_n_per_group(all_sketches, ["doc_id"], ["text_hash"], 1).drop("rank")
        )
        representatives = materialize(
            get_top_n_per_group(
                sketches.filter("n_shingles > 0"), ["set_digest"], ["doc_id"], 1
            )
        )
        labelled = _with_component_ids(
            representatives,
            _cluster_similar_docs(representatives, texts, similarity, docs_per_block),
        )
        members = salted_left_join(
            sketches,
            labelled.select("set_digest", "component_id"),
            "set_digest",
            "doc_id",
        )
        component_id = F.coalesce("component_id", "doc_id")
        is_kept = (component_id == F.col("doc_id")).alias("kept")
        return members.select(
            "doc_id",
            "text_hash",
            "n_shingles",
            component_id.alias("component_id"),
            is_kept,
        )

    return materialize_and_clean_up(docs.sparkSession, build_groups)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups`, plus every row without an id. Preserves all columns.

    If the dropped and duplicate ids are small enough to broadcast, only the texts with duplicate ids are shuffled.
    Otherwise, all texts are shuffled once.
    """
    dropped_ids = (
        find_near_duplicate_groups(docs, similarity).filter("NOT kept").select("doc_id")
    )
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_hash())
    rows_with_id = rows.filter("doc_id IS NOT NULL")
    duplicate_ids = materialize(
        aggregate(rows_with_id, ["doc_id"], n="count(*)")
        .filter("n > 1")
        .select("doc_id")
    )
    if can_broadcast(docs, dropped_ids.count() + duplicate_ids.count()):
        dropped_ids = dropped_ids.hint("broadcast")
        duplicate_ids = duplicate_ids.hint("broadcast")
        passthrough_rows = rows.join(duplicate_ids, "doc_id", "left_anti").join(
            dropped_ids, "doc_id", "left_anti"
        )
        rows_to_dedup = rows.join(duplicate_ids, "doc_id", "left_semi")
    else:
        passthrough_rows = rows.filter("doc_id IS NULL")
        rows_to_dedup = rows_with_id
    deduped_rows = get_top_n_per_group(
        rows_to_dedup, ["doc_id"], ["text_hash"], 1
    ).join(dropped_ids, "doc_id", "left_anti")
    return passthrough_rows.select("row.*").unionByName(deduped_rows.select("row.*"))


def _cluster_similar_docs(
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    docs_per_block: int,
) -> DataFrame:
    """Return the component id of each distinct shingle set that is connected to one with a lower id."""
    postings = materialize(
        _build_inverted_index(
            sketches, "sketch", F.lit(similarity.min_hits())[F.size("sketch")]
        )
    )
    candidates = materialize(_with_centers(postings))
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id"), candidates.count()),
        "doc_id",
        "left_semi",
    )
    texts = materialize(
        get_top_n_per_group(candidate_texts, ["doc_id"], ["text_hash"], 1).select(
            "doc_id", whole_text()
        )
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        groups = tiles.join(texts.hint("merge"), "doc_id").groupBy("tile")
        return groups.applyInArrow(
            lambda group: find_group_edges(group, similarity), COMPONENT_SCHEMA
        )

    components = connected_components(
        find_edges(_assign_tiles_by_center(candidates, docs_per_block))
    )
    unresolved_docs = materialize(
        _find_unresolved_docs(postings, _with_component_ids(candidates, components))
    )
    candidate_postings = materialize(
        _filter_candidate_postings(
            _build_prefix_index(unresolved_docs, texts, similarity), "size_class"
        )
    )
    if not candidate_postings.count():
        return components
    return connected_components(
        components.union(
            find_edges(_tiles_of_block_pairs(candidate_postings, docs_per_block))
        )
    )


def _with_component_ids(docs: DataFrame, components: DataFrame) -> DataFrame:
    return docs.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def _build_inverted_index(
    docs: DataFrame, array_col: str, min_overlap: Column
) -> DataFrame:
    """Return one posting for each `value` in `array_col` under which a document must be indexed.

    Uses prefix filtering: two arrays with h values in common share one that is not among the h - 1 most frequent of
    either. Those values are omitted, along with values unique to one document, which removes most boilerplate. `place`
    is a value's rank by descending frequency, and `centrality` is the mean length of a document's posting lists.
    """
    occurrences = docs.select("doc_id", F.explode(array_col).alias("value"))
    singletons = aggregate(
        occurrences, ["value"], n="count(*)", doc_id="min(doc_id)"
    ).filter("n = 1")
    docs_with_counts = docs.join(
        aggregate(singletons, ["doc_id"], n_unshared="count(*)").hint("merge"),
        "doc_id",
        "left",
    )
    candidates = materialize(
        docs_with_counts.filter(
            F.size(array_col) - F.zeroifnull("n_unshared") >= min_overlap
        ).select(
            "doc_id",
            "n_shingles",
            min_overlap.alias("min_common"),
            F.size(array_col).alias("n_values"),
            array_col,
        )
    )
    salt_sql = f"pmod(hash(doc_id), {get_salt_bucket_count(docs)}) AS salt"
    postings = candidates.selectExpr(
        f"* EXCEPT ({array_col})", salt_sql, f"explode({array_col}) AS value"
    )
    salted_counts = aggregate(postings, ["value", "salt"], n="count(*)")
    list_lengths = salted_counts.selectExpr(
        "value", "salt", "sum(n) OVER (PARTITION BY value) AS length"
    ).filter("length > 1")
    return (
        postings.join(list_lengths.hint("merge"), ["value", "salt"])
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY doc_id ORDER BY length DESC, value) AS place",
            "sum(length) OVER (PARTITION BY doc_id) / n_values AS centrality",
        )
        .filter("place >= min_common")
        .select("value", "doc_id", "n_shingles", "place", "centrality")
    )


def _with_centers(postings: DataFrame) -> DataFrame:
    """Return each indexed document with its `centre`, the most central document in any of its posting lists."""
    list_centers = aggregate(
        postings,
        ["value"],
        leader="min(struct(-centrality AS distance, n_shingles, doc_id))",
    )
    candidate_centers = salted_left_join(postings, list_centers, "value", "doc_id")
    return aggregate(
        candidate_centers, ["doc_id", "n_shingles"], centre="min(leader).doc_id"
    )


def _assign_tiles_by_center(candidates: DataFrame, docs_per_block: int) -> DataFrame:
    """Assign each document to a tile that also contains its center."""
    members = _assign_blocks(
        candidates.filter("doc_id != centre"), ["centre"], docs_per_block / 4
    )
    tiles = members.selectExpr(
        "block AS tile", "explode(array(doc_id, centre)) AS doc_id"
    ).distinct()
    return tiles.selectExpr("*", "doc_id AS component_id")


def _find_unresolved_docs(postings: DataFrame, docs: DataFrame) -> DataFrame:
    """Return documents that share a posting list with another component, with their own component's `size_class`."""
    labelled = postings.select("value", "doc_id").join(
        docs.select("doc_id", "component_id"), "doc_id"
    )
    mixed_lists = aggregate(
        labelled, ["value"], mixed="min(component_id) < max(component_id)"
    ).filter("mixed")
    unresolved_ids = (
        salted_left_join(postings, mixed_lists, "value", "doc_id")
        .filter("mixed")
        .select("doc_id")
        .distinct()
    )
    size_classes = aggregate(docs, ["component_id"], size_class="int(log2(count(*)))")
    return salted_left_join(docs, size_classes, "component_id", "doc_id").join(
        unresolved_ids, "doc_id"
    )


def _build_prefix_index(
    docs: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build an inverted index of full shingle sets. A posting's `room` is the size of the largest set it can match.

    The overlap of two sets is at most the `place` of their rarest shared shingle.
    """
    min_percent = similarity.min_percent

    def compute_shingles(chunk: pa.Array) -> dict:
        return {"shingles": list(compute_shingle_sets(chunk, similarity.shingle_words))}

    doc_texts = texts.join(docs.select("doc_id", "n_shingles"), "doc_id")
    shingle_sets = with_text_metrics(
        doc_texts, compute_shingles, "shingles ARRAY<BIGINT>"
    )
    postings = _build_inverted_index(
        shingle_sets, "shingles", F.expr(f"({min_percent} * n_shingles + 99) DIV 100")
    )
    max_match_size_sql = (
        f"place * {100 + min_percent}L DIV {min_percent} - n_shingles AS room"
    )
    return materialize(
        postings.selectExpr("value", "doc_id", max_match_size_sql).join(docs, "doc_id")
    )


def _filter_candidate_postings(postings: DataFrame, part: str) -> DataFrame:
    """Keep postings that could match another component. `partners` lists the `part` values that may contain a match."""
    bounds = {
        "low": "min(component_id)",
        "high": "max(component_id)",
        "size": "min(n_shingles)",
        "room": "max(room)",
    }
    summary_sql = f"collect_list(struct({part} AS part, {', '.join(bounds)}))"
    part_bounds = aggregate(postings, ["value", part], **bounds)
    mixed_lists = (
        aggregate(
            part_bounds, ["value"], parts=summary_sql, mixed="min(low) < max(high)"
        )
        .filter("mixed")
        .drop("mixed")
    )
    can_match_sql = "p -> (p.low != component_id OR p.high != component_id) AND p.size <= room AND n_shingles <= p.room"
    candidate_parts = F.expr(f"filter(parts, {can_match_sql}).part")
    joined = salted_left_join(postings, mixed_lists, "value", "doc_id").withColumn(
        "partners", candidate_parts
    )
    return joined.filter("size(partners) > 0").drop("parts")


def _tiles_of_block_pairs(postings: DataFrame, docs_per_block: int) -> DataFrame:
    """Create one tile per block pair, containing only the documents that may have a match in the other block."""
    group_keys = ["centre", "size_class"]
    blocks = _assign_blocks(
        postings.select("doc_id", "n_shingles", *group_keys).distinct(),
        group_keys,
        docs_per_block,
    )
    block_postings = _filter_candidate_postings(
        materialize(postings.join(blocks.select("doc_id", "block"), "doc_id")), "block"
    )
    candidate_blocks = aggregate(
        block_postings,
        ["doc_id", "component_id", "block"],
        others="flatten(collect_set(partners))",
    )
    tiles_sql = "transform(array_distinct(others), other -> xxhash64(least(block, other), greatest(block, other)))"
    return candidate_blocks.selectExpr(
        "doc_id", "component_id", f"explode({tiles_sql}) AS tile"
    )


def _assign_blocks(
    docs: DataFrame, group_keys: list[str], capacity: float
) -> DataFrame:
    """Add a `block` id, with about `capacity` documents per block. Large groups are split, and small ones share a block."""
    n_blocks = math.ceil(
        (docs.selectExpr(f"sum({_DOC_COST_SQL})").first()[0] or 1) / capacity
    )
    split_counts = aggregate(
        docs, group_keys, n_pieces=f"ceil(2 * sum({_DOC_COST_SQL}) / {capacity})"
    )
    block_sql = f"pmod(xxhash64({', '.join(group_keys)}, pmod(hash(doc_id), n_pieces)), {n_blocks}) AS block"
    return salted_left_join(docs, split_counts, group_keys, "doc_id").selectExpr(
        "*", block_sql
    )
