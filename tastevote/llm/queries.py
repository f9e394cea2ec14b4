"""Corpus jobs, each of which applies one operator to a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastevote.llm.decontamination import find_leaks, flag_leaks
from tastevote.llm.divergence import (
    GROUP_KEYS,
    AuditSettings,
    get_distinctive_terms,
    profile_sources,
    compute_source_divergences,
)
from tastevote.llm.language_id import identify_languages, train_language_model
from tastevote.llm.line_dedup import MinRunLength, remove_repeated_lines
from tastevote.llm.mixing import (
    MixBudget,
    assign_positions,
    sort_in_training_order,
    assign_schedules_round_robin,
)
from tastevote.llm.near_dedup import find_near_duplicate_groups
from tastevote.llm.quality_classifier import (
    FtrlSettings,
    score_quality,
    train_quality_model,
)
from tastevote.llm.quality_rules import apply_quality_rules
from tastevote.llm.sketches import SimilaritySettings
from tastevote.llm.text import in_fold, word_count
from tastevote.llm.token_records import read_token_records, write_token_records
from tastevote.llm.vector_codes import (
    QuantizerSettings,
    compress_vectors,
    train_quantizer,
)
from tastevote.llm.vector_search import find_nearest_neighbours
from tastevote.llm.warc import read_archive, write_archive
from tastevote.operators.frames import aggregate, join_skewed_lookup
from tastevote.sources.store import Snapshot
from tastevote.sources.tables import table_path
from tastevote.workspace import materialize

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING, answer STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}

# Source weights at the start, middle and end of training. The three schedules are decreasing, increasing and
# slightly increasing, with means of 3, 1 and 2.
CURRICULUM = ((4.0, 3.0, 2.0), (0.5, 0.75, 2.0), (1.5, 2.25, 2.0))
EOS_TOKEN_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS`. Columns missing from the files are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary under the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def compute_sequence_digests(records: Snapshot) -> DataFrame:
    """Read token records and return each sequence's start offset, length and CRC-32."""
    return read_token_records(records).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def dedup_lines(
    spark: SparkSession, data_dir: str, min_run: MinRunLength = MinRunLength()
) -> DataFrame:
    """Remove previously seen runs of lines from each document and report what was removed."""
    return remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        min_run,
    )


def mix_sources(
    spark: SparkSession, data_dir: str, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Return each document's sampled word count and training positions under the curriculum, ordered by first use."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    scheduled = assign_positions(
        sizes, assign_schedules_round_robin(sizes, CURRICULUM), budget, F.col("size")
    )
    first_uses = sort_in_training_order(scheduled, keep_unused=True).filter(
        "coalesce(epoch, 0) = 0"
    )
    taken_expr = "size * size(positions) AS taken"
    return first_uses.selectExpr(
        "doc_id", "size", "source_size", "target", taken_expr, "source", "positions"
    )


def classify_quality(
    spark: SparkSession, data_dir: str, settings: FtrlSettings = FtrlSettings()
) -> DataFrame:
    """Train a quality model with one fifth of the labels held out, then score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    weights = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out), settings
    )
    return score_quality(
        docs.select("doc_id", held_out.alias("held_out"), "text"), weights
    ).drop("text")


def check_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and compression statistics, and whether it passes the quality rules."""
    return apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to seekable WARC files, then read them back and return each record's metadata."""
    records = read_archive(
        write_archive(read_corpus_table(spark, data_dir, "pages"), output_dir),
        payloads=False,
    )
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that quote or paraphrase a benchmark item."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_leaks(
        docs, find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    ).drop("text")


def encode_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize all documents into binary records, then read them back and return each sequence's digest."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return compute_sequence_digests(
        write_token_records(
            docs, tokenizer_file or default_tokenizer_file(), EOS_TOKEN_ID, output_dir
        )
    )


def detect_languages(
    spark: SparkSession, data_dir: str, slot_bits: int = 16
) -> DataFrame:
    """Train a language identifier with one quarter of the documents held out, then apply it to every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = train_language_model(docs.filter(~held_out), slot_bits)
    return identify_languages(
        docs.select("doc_id", held_out.alias("held_out"), "text"), model
    ).drop("text")


def group_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    similarity: SimilaritySettings = SimilaritySettings(shingle_words=4),
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), similarity
    ).drop("text_hash")


def compress_embeddings(
    spark: SparkSession,
    data_dir: str,
    settings: QuantizerSettings = QuantizerSettings(),
) -> DataFrame:
    """Quantize each valid vector and return its hex code, its squared error and the total error for its label."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    quantizer = train_quantizer(vectors, settings)
    # Wrap the label in a struct to make the join key null-safe.
    encoded = compress_vectors(vectors, quantizer).selectExpr(
        "vec_id", "code", "error", "struct(label) AS kind"
    )
    encoded = materialize(encoded)
    label_errors = aggregate(
        encoded,
        ["kind"],
        label_error="IF(count(error) = count(*), try_sum(error), NULL)",
    )
    return join_skewed_lookup(encoded, label_errors, "kind", "vec_id").selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{quantizer.sha256}' AS codebooks_sha256",
    )


def audit_sources(
    spark: SparkSession, data_dir: str, settings: AuditSettings = AuditSettings()
) -> DataFrame:
    """For each language and source, return its divergence from every other source and its ten most distinctive terms."""
    profiles = profile_sources(
        read_corpus_table(spark, data_dir, "documents"), settings
    )
    metrics = ["divergence AS value", "rank"]
    pairs = compute_source_divergences(profiles).selectExpr(
        *GROUP_KEYS, "'pair' AS part", "other_source AS item", *metrics
    )
    return pairs.unionByName(
        get_distinctive_terms(profiles).selectExpr(
            *GROUP_KEYS, "'term' AS part", "term AS item", *metrics
        )
    )


def search_embeddings(
    spark: SparkSession, data_dir: str, query_step: int = 20, count: int = 20
) -> DataFrame:
    """Return the top `count` neighbours by inner product for each vector whose id is a multiple of `query_step`."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % query_step == 0), vectors, count
    )
