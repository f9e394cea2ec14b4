"""Line deduplication by winnowing removes exactly the same lines as a brute-force search over all runs."""

import random

import pytest

from tastevote.llm.line_dedup import (
    MinRunLength,
    compute_fingerprints,
    remove_repeated_lines,
)
from tests.helpers import frame, collect_tuples
from tests.llm.corpus import (
    DOCS_SCHEMA,
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
    edge_case_texts,
    with_conflicting_columns,
)


def reference_line_dedup(texts, min_run):
    """Deduplicate lines by comparing every run of every length against all earlier runs."""
    seen, results = set(), []
    for text in texts:
        lines, to_remove = text.split("\n"), set()
        non_blank = [line_no for line_no, line in enumerate(lines) if line.strip()]
        for start in range(len(non_blank)):
            for stop in range(start + 1, len(non_blank) + 1):
                run = tuple(lines[line_no].strip() for line_no in non_blank[start:stop])
                if run in seen and (
                    len(run) >= min_run.lines or sum(map(len, run)) >= min_run.chars
                ):
                    to_remove.update(range(non_blank[start], non_blank[stop - 1] + 1))
                seen.add(run)
        results.append(
            (
                "\n".join(
                    line
                    for line_no, line in enumerate(lines)
                    if line_no not in to_remove
                ),
                len(to_remove),
            )
        )
    return results


@pytest.mark.parametrize(
    "min_run", [MinRunLength(1, 99), MinRunLength(3, 12), MinRunLength(5, 20)]
)
def test_matches_brute_force(spark, no_broadcasts, min_run):
    rng = random.Random(min_run.lines)
    lines = ["", " ", "a", "a\r", "b", "cc", "ddd", "eeeeee", "f" * 9, "é" * 25]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 25))) for _ in range(80)]
    result = remove_repeated_lines(documents(spark, texts), min_run)
    assert [
        row[1:] for row in collect_tuples(result, "doc_id", "text", "n_removed_lines")
    ] == reference_line_dedup(texts, min_run)


def test_removes_duplicate_passage_and_keeps_short_common_line(spark):
    generator = TextGenerator(1)
    passage = generator.text(60)
    unique_lines = [generator.text(40) for _ in range(400)]
    texts = [
        f"Home | About\n{unique_lines[2 * i]}\n{passage}\n{unique_lines[2 * i + 1]}"
        for i in range(200)
    ]
    first, *rest = (
        remove_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert first.text == texts[0] and first.removed_runs == []
    assert [row.text for row in rest] == [
        text.replace(f"{passage}\n", "") for text in texts[1:]
    ]
    assert {tuple(run) for row in rest for run in row.removed_runs} == {(2, 2, 0)}


def test_fingerprints_are_sparse_and_cover_every_window(spark):
    text = "\n".join(map(str, range(3000)))
    line_numbers = [
        row[0]
        for row in collect_tuples(
            compute_fingerprints(documents(spark, [text]), MinRunLength(7, 999)),
            "line_no",
        )
    ]
    assert len(line_numbers) == pytest.approx(3000 * 2 / 8, rel=0.1)
    assert (
        max(
            current - previous
            for previous, current in zip([-1, *line_numbers], [*line_numbers, 3000])
        )
        <= 7
    )


def test_edge_case_rows(spark):
    texts, run = edge_case_texts(), "a\nb\nc"
    rows = [
        *enumerate(texts),
        (50, f"new\n{texts[-1]}"),
        (60, run),
        (60, run),
        (60, "z"),
        (None, run),
        (61, run),
    ]
    result = remove_repeated_lines(
        with_conflicting_columns(frame(spark, rows, DOCS_SCHEMA))
    )
    expected = [
        (None, run),
        *enumerate(texts),
        (50, "new"),
        (60, run),
        (60, run),
        (60, "z"),
        (61, ""),
    ]
    assert collect_tuples(result, "doc_id", "text") == expected
    assert_extra_columns_preserved(result)


def test_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
