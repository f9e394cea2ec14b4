"""End-to-end tests that the token files reflect every pipeline stage, using a synthetic corpus with known cases."""

from collections import Counter

import pytest

import corpus_pipeline
from tastevote.llm.queries import SCHEMAS
from tastevote.workspace import materialize
from tests.helpers import frame, collect_tuples
from tests.llm.corpus import (
    TextGenerator,
    assert_extra_columns_preserved,
    edge_case_texts,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("tokenizer_file")

CLEAN = range(100)
JUNK = range(100, 140)
COPIES = range(140, 150)
LEAKS = range(150, 155)
BLANK = range(155, 158)


def write_tables(spark, output_dir, **tables):
    for name, rows in tables.items():
        frame(spark, rows, SCHEMAS[name]).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture
def corpus_dir(spark, tmp_path):
    generator = TextGenerator(11)
    item, texts = generator.text(30), [
        edge_case_texts()[-1],
        *(generator.text(200) for _ in CLEAN[1:]),
    ]
    texts += ["### ".join(generator.words(80)) for _ in JUNK]
    texts += [generator.edited(texts[doc_id - 130], doc_id % 2) for doc_id in COPIES]
    texts += [f"{generator.text(90)} {item} {generator.text(90)}" for _ in LEAKS]
    texts += edge_case_texts()[: len(BLANK)]
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], None)
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[1], (None, generator.text(200), None, "b", None)]
    labels = [
        (doc_id, int(doc_id not in JUNK), None) for doc_id in range(0, len(texts), 2)
    ]
    return write_tables(
        spark, tmp_path, documents=rows, labels=labels, benchmark=[(1, item, None)]
    )


def test_every_stage_takes_effect(spark, corpus_dir, set_conf):
    docs, ids_per_stage = (
        with_conflicting_columns(spark.read.parquet(f"{corpus_dir}/documents.parquet")),
        [],
    )
    *filter_stages, (_, mix_stage), (_, write_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs, input_dtypes = materialize(stage(spark, docs, corpus_dir)), docs.dtypes
        assert docs.dtypes == input_dtypes
        ids_per_stage.append(
            Counter(doc_id for (doc_id,) in collect_tuples(docs, "doc_id"))
        )
    retained_ids = [None, *CLEAN, *BLANK]
    assert ids_per_stage == [
        Counter([*retained_ids, *LEAKS, *COPIES, 1]),
        Counter([*retained_ids, *LEAKS]),
        Counter(retained_ids),
    ]

    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    mixed = mix_stage(spark, docs, corpus_dir)
    ordered_ids = [row.doc_id for row in mixed.collect()]
    assert (
        mixed.dtypes == docs.dtypes
        and set(ordered_ids) == {None, *CLEAN}
        and max(Counter(ordered_ids).values()) == 2
    )
    assert_extra_columns_preserved(mixed)
    sequences = write_stage(spark, materialize(mixed), corpus_dir)
    assert [
        doc_id for _, doc_id in collect_tuples(sequences, "start", "doc_id")
    ] == ordered_ids


def test_run_publishes_contiguous_token_stream(spark, data_root, tmp_path):
    sequences = collect_tuples(
        corpus_pipeline.run(spark, f"{data_root}/sf0.001", str(tmp_path)),
        "start",
        "n_tokens",
        "doc_id",
    )
    assert [row[0] for row in sequences] == [
        0,
        *(start + length for start, length, _ in sequences[:-1]),
    ]
    assert set(Counter(row[2] for row in sequences).values()) == {1, 2} and any(
        (tmp_path / "records").iterdir()
    )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    ).isEmpty()
