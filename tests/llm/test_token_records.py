"""Test that token files store the reference tokenizer's exact IDs in order and that corruption is detected."""

import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from tastevote.llm.queries import encode_documents
from tastevote.llm.token_records import (
    frame_record,
    read_record,
    read_shuffled,
    read_token_records,
    write_token_records,
)
from tastevote.llm.tokenization import TokenEncoder
from tests.helpers import frame, collect_tuples
from tests.llm.corpus import (
    DOCS_SCHEMA,
    TextGenerator,
    documents,
    edge_case_texts,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!'aZ1é  \x85\x1c…×😀中",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@cache
def both_encoders(path):
    return TokenEncoder(Path(path).read_text(), 2), Tokenizer.from_file(path)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(
    max_examples=300,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
        | st.text(),
        min_size=1,
        max_size=5,
    )
)
@example(texts=["\n\n", "."])
@example(texts=["\n\n", "", "a"])
@example(texts=["", "a  ", "é"])
def test_token_ids_match_reference_tokenizer(tokenizer_file, name, texts):
    encoder, tokenizer = both_encoders(str(Path(tokenizer_file).with_name(name)))
    ids = [
        np.frombuffer(packed, encoder.dtype).tolist()
        for packed in encoder.encode(pa.array(texts))
    ]
    assert ids == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]


def reference_digests(tokenizer_file, texts):
    tokenizer = both_encoders(tokenizer_file)[1]
    start = 0
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        yield doc_id, start, len(ids), zlib.crc32(ids)
        start += len(ids)


def test_files_contain_all_documents_in_id_order(
    spark, tokenizer_file, tmp_path, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    text_gen = TextGenerator(8, "bb")
    texts = edge_case_texts() + [text_gen.text(count) for count in range(100)]
    documents(spark, texts).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    sequences = encode_documents(spark, str(tmp_path), f"{tmp_path}/out")
    assert collect_tuples(sequences) == list(reference_digests(tokenizer_file, texts))
    assert len(list((tmp_path / "out/records").iterdir())) > 1


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_trailing_whitespace_tokens_do_not_depend_on_next_row(
    spark, tokenizer_file, tmp_path, set_conf, n_partitions
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", n_partitions)
    texts = [
        TextGenerator(count).text(count) + ["\n\n", " \n", "\n\n\n", "  "][count % 4]
        for count in range(40)
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_tuples(encode_documents(spark, str(tmp_path))) == list(
        reference_digests(tokenizer_file, texts)
    )


def test_file_order_is_preserved_when_part_numbers_exceed_zero_padding(
    spark, tokenizer_file, tmp_path
):
    part_numbers = [
        ("00002", "000"),
        ("10001", "000"),
        ("99999", "999"),
        ("99999", "1000"),
        ("100000", "000"),
    ]
    for doc_id, (task, counter) in enumerate(part_numbers):
        pq.write_table(
            pa.table({"doc_id": [doc_id], "text": ["a"]}),
            tmp_path / f"part-{task}-c123-c{counter}.parquet",
        )
    records = write_token_records(
        spark.read.parquet(str(tmp_path)), tokenizer_file, 2, order_by=None
    )
    assert collect_tuples(read_token_records(records), "doc_id", "start") == [
        (i, 2 * i) for i in range(len(part_numbers))
    ]


def test_shuffled_reads_permute_the_records(spark, tokenizer_file, tmp_path):
    docs = documents(spark, [f"text {doc_id}" for doc_id in range(50)])
    records = write_token_records(docs, tokenizer_file, 70_000, str(tmp_path))
    shuffled, same_seed, other_seed = (
        read_shuffled(records, seed).collect() for seed in (1, 1, 2)
    )
    assert shuffled == same_seed != other_seed and sorted(shuffled) == collect_tuples(
        read_token_records(records).drop("start")
    )
    assert all(np.frombuffer(row.ids, "<u4")[-1] == 70_000 for row in shuffled)

    # Deliberately truncate the file to drop its last record.
    last_entry = records.table("index").orderBy("file", "offset").tail(1)[0]
    path = tmp_path / "records" / last_entry.file
    path.write_bytes(path.read_bytes()[: last_entry.offset])
    with pytest.raises(PySparkException, match="does not hold"):
        read_token_records(records).collect()


def test_detects_corrupted_or_truncated_records():
    record = frame_record(b"payload")
    assert read_record(pa.BufferReader(record)) == b"payload" and record[:8] == (
        7
    ).to_bytes(8, "little")
    assert record[-4:] != zlib.crc32(b"payload").to_bytes(4, "little")
    bit_flipped = [
        record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :]
        for i in range(len(record))
    ]
    for corrupted in bit_flipped + [record[:i] for i in range(1, len(record))]:
        with pytest.raises(ValueError, match="damaged"):
            read_record(pa.BufferReader(corrupted))


def test_edge_case_rows(spark, tokenizer_file):
    docs = with_conflicting_columns(
        frame(
            spark,
            [(3, "a b"), (3, "a b"), (None, "a"), (-(2**63), None), (0, "")],
            DOCS_SCHEMA,
        )
    )
    sequences = read_token_records(write_token_records(docs, tokenizer_file, 2))
    expected = [(0, None, 2), (2, -(2**63), 1), (3, 0, 1), (4, 3, 3), (7, 3, 3)]
    assert collect_tuples(sequences, "start", "doc_id", "n_tokens") == expected


def test_empty_table(spark, tokenizer_file):
    assert read_token_records(
        write_token_records(documents(spark, []), tokenizer_file, 2)
    ).isEmpty()
