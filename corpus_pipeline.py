"""Corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents into ordered token files.

Each stage takes a SparkSession, the previous stage's output and the data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastevote.llm.decontamination import find_leaks, flag_leaks
from tastevote.llm.mixed_corpus import mix_documents
from tastevote.llm.mixing import assign_schedules_round_robin
from tastevote.llm.near_dedup import drop_near_duplicates
from tastevote.llm.quality_classifier import score_quality, train_quality_model
from tastevote.llm.queries import (
    CURRICULUM,
    EOS_TOKEN_ID,
    default_tokenizer_file,
    read_corpus_table,
    compute_sequence_digests,
)
from tastevote.llm.text import in_fold
from tastevote.llm.token_records import write_token_records
from tastevote.workspace import materialize, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null and empty texts are scored normally, and duplicate rows are kept or dropped together. If there are no labels,
    all rows are kept. A score equal to the threshold passes.
    """
    weights = train_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~in_fold(0, 5))
    )
    return _unpack_columns(
        score_quality(_pack_columns(docs), weights).filter("predicted = 1"), docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id among documents with at least 80% five-word shingle similarity.

    Rows with the same id are deduplicated to one. Rows with a null id or no words never match and are kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text quotes or paraphrases a benchmark item, regardless of id.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. An overlap equal to its threshold
    counts as a leak.
    """
    leaks = find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return _unpack_columns(
        flag_leaks(_pack_columns(docs), leaks).filter("NOT contaminated"), docs
    )


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents selected for the source mix, one row per occurrence, in training order.

    A null source is treated as a separate source, duplicate rows count individually, and texts with no words are
    excluded. Ties in position are broken by id.
    """
    return mix_documents(docs, assign_schedules_round_robin(docs, CURRICULUM))


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one token record per row in storage order, then read the records back and return their digests.

    Null and empty texts produce only the EOS token. Duplicate rows are all written.
    """
    return compute_sequence_digests(
        write_token_records(
            docs, default_tokenizer_file(), EOS_TOKEN_ID, output_dir, order_by=None
        )
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_by_curriculum),
    ("token_records", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each intermediate result as Parquet.

    Token files are published to `output_dir`, which defaults to the shared directory. Every stage processes full
    texts, passes extra columns through regardless of their names, and returns empty output for empty input.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *transform_stages, (_, write_stage) = STAGES
    with scratch_scope(spark):
        for _, stage in transform_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return write_stage(spark, docs, sf_dir, output_dir)


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Nest the passthrough columns in a struct to avoid name collisions with columns that an operator adds."""
    passthrough_struct = F.struct("*").dropFields("text")
    return docs.select("doc_id", "text", passthrough_struct.alias("others"))


def _unpack_columns(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    return packed_df.select(
        *(
            name if name == "text" else F.col("others")[name].alias(name)
            for name in original_df.columns
        )
    )
