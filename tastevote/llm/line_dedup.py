"""Remove runs of lines that occur earlier in the corpus, using winnowing (Schleimer et al., 2003).

A window is the shortest run starting at a line that meets the minimum length, and its fingerprint is the line with
the lowest hash. Identical runs contain identical windows, so every repeated run is guaranteed to contain a
duplicate fingerprint. Only those positions are extended and compared. Implemented entirely in Spark SQL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastevote.llm.text import text_hash
from tastevote.operators.frames import aggregate, salted_left_join
from tastevote.workspace import materialize_and_clean_up, materialize

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_DOCUMENT_WINDOW = "PARTITION BY doc_id, text_hash"


@dataclass(frozen=True)
class MinRunLength:
    """Minimum run length: `lines` non-blank lines or `chars` characters. Shorter runs repeat by chance."""

    lines: int = 3
    chars: int = 150

    def __post_init__(self) -> None:
        if min(self.lines, self.chars) < 1:
            raise ValueError("A run needs at least one line and one character.")

    @property
    def reach(self) -> int:
        """The maximum number of lines to extend a match by. At least 1, so that the runs of a longer match overlap."""
        return max(self.lines - 1, 1)

    def reached_by(self, run_sql: str) -> str:
        """Return a SQL predicate that checks whether an array of consecutive lines meets the minimum length."""
        return f"(size({run_sql}) >= {self.lines} OR element_at({run_sql}, -1).end - {run_sql}[0].start >= {self.chars})"


def remove_repeated_lines(
    docs: DataFrame, min_run: MinRunLength = MinRunLength()
) -> DataFrame:
    """Remove the runs found by `find_repeated_runs` from `text`, and add `n_removed_lines` and `removed_runs`.

    Every row is kept, even if all its lines are removed. Null and empty texts, and rows without an id, are unchanged.
    Existing columns with the same names as the two added columns are overwritten.
    """
    runs = materialize_and_clean_up(
        docs.sparkSession, lambda: find_repeated_runs(docs, min_run)
    )
    runs_by_doc = aggregate(
        runs,
        _DOCUMENT_KEYS,
        runs="sort_array(collect_list(struct(first_line, last_line, source_doc_id)))",
    )
    # Force a sort-merge join: the runs grow with the corpus, but compress so well that Spark could broadcast them.
    joined = docs.select(F.struct("*").alias("row"), "doc_id", text_hash()).join(
        runs_by_doc.hint("merge"), _DOCUMENT_KEYS, "left"
    )
    # The outer transform only binds the split text to a variable, so that it is split once rather than once per run.
    remaining_text_sql = r"""transform(array(split(row.text, '\n')), lines -> array_join(flatten(zip_with(
        array_prepend(runs.last_line, -1), array_append(runs.first_line, size(lines)),
        (previous, next) -> slice(lines, previous + 2, next - previous - 1))), '\n'))[0]"""
    n_removed_sql = "aggregate(runs, 0L, (total, run) -> total + run.last_line - run.first_line + 1)"
    updated_row = (
        F.col("row")
        .withField("text", F.expr(f"IF(runs IS NULL, row.text, {remaining_text_sql})"))
        .withField("n_removed_lines", F.expr(f"coalesce({n_removed_sql}, 0)"))
        .withField("removed_runs", F.expr("coalesce(runs, array())"))
    )
    return joined.select(updated_row.alias("row")).select("row.*")


def find_repeated_runs(
    docs: DataFrame, min_run: MinRunLength = MinRunLength()
) -> DataFrame:
    """Return the line ranges covered by runs that occur earlier, in the same document or another one.

    Each range has a zero-based `first_line` and `last_line`, and the lowest `source_doc_id` that it duplicates.
    Occurrences are ordered by `doc_id`, then line number, so the first occurrence of a line is never included. Lines
    are compared by a 64-bit hash of their full trimmed text, and blank lines are skipped.

    Duplicate rows count as one document. Different texts with the same id are ordered by `text_hash`. Rows without
    an id or text are ignored, and empty input returns no runs.
    """
    runs = materialize(
        _extend_matches(
            _filter_repeated_fingerprints(
                materialize(compute_fingerprints(docs, min_run))
            ),
            min_run,
        )
    )
    location_sql = "struct(doc_id, text_hash, first_line)"
    first_occurrences = materialize(
        aggregate(
            runs, ["run_hash"], earliest=f"min({location_sql})", n="count(*)"
        ).filter("n > 1")
    )
    duplicates = salted_left_join(
        runs, first_occurrences, "run_hash", "doc_id, first_line"
    ).filter(f"{location_sql} > earliest")
    return _merge_overlapping(duplicates)


def compute_fingerprints(
    docs: DataFrame, min_run: MinRunLength = MinRunLength()
) -> DataFrame:
    """Return the lines with the minimum hash in some window. Each is at index `n_before` of its surrounding `context`."""
    max_extension = min_run.reach
    window_spec = f"{_DOCUMENT_WINDOW} ORDER BY line_no"
    lines = _hash_lines(docs).selectExpr(
        "*",
        f"sum(chars) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS end",
        f"least(row_number() OVER ({window_spec}) - 1, {max_extension}) AS n_before",
    )
    context_spec = f"{window_spec} ROWS BETWEEN {max_extension} PRECEDING AND {max_extension} FOLLOWING"
    context_sql = f"collect_list(struct(hash, line_no, end - chars AS start, end)) OVER ({context_spec})"
    winnow_window_sql = f"filter(slice(context, n_before + 1, {min_run.lines}), l -> l.start < end - chars + {min_run.chars})"
    return (
        lines.selectExpr("*", f"{context_sql} AS context")
        .selectExpr("*", f"{winnow_window_sql} AS window")
        .selectExpr(
            "*",
            f"IF({min_run.reached_by('window')}, array_min(window).line_no, NULL) AS minimum",
        )
        .selectExpr(
            "*",
            f"collect_list(minimum) OVER ({window_spec} ROWS {max_extension} PRECEDING) AS minima",
        )
        .filter("array_contains(minima, line_no)")
        .selectExpr(
            *_DOCUMENT_KEYS, "line_no", "hash AS fingerprint", "context", "n_before"
        )
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    trimmed = F.btrim("line", F.lit(" \t\v\f\r"))
    return (
        docs.filter("doc_id IS NOT NULL")
        .select("doc_id", text_hash(), "text")
        .select(
            *_DOCUMENT_KEYS,
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .select(
            *_DOCUMENT_KEYS,
            "line_no",
            F.xxhash64(trimmed).alias("hash"),
            F.length(trimmed).alias("chars"),
        )
        .filter("chars > 0")
        .repartition(*_DOCUMENT_KEYS)
        .distinct()
    )


def _filter_repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Keep the rows whose fingerprint occurs more than once."""
    duplicate_counts = materialize(
        aggregate(fingerprints, ["fingerprint"], n="count(*)").filter("n > 1")
    )
    return salted_left_join(
        fingerprints, duplicate_counts, "fingerprint", "doc_id, line_no"
    ).filter("n > 1")


def _extend_matches(fingerprints: DataFrame, min_run: MinRunLength) -> DataFrame:
    """Extend each fingerprint backward and forward into the surrounding runs that meet the minimum length.

    Matching runs share a `run_hash`, so a fingerprint's occurrences are compared by grouping rather than pairwise.
    Extension can stop at `min_run.reach`, because a longer match is a chain of overlapping runs of that size.
    """
    max_forward_sql = f"least({min_run.reach} - backward, size(context) - n_before - 1)"
    return (
        fingerprints.selectExpr("*", "explode(sequence(0, n_before)) AS backward")
        .selectExpr("*", f"explode(sequence(0, {max_forward_sql})) AS forward")
        .selectExpr(
            *_DOCUMENT_KEYS,
            "slice(context, n_before - backward + 1, backward + forward + 1) AS run",
        )
        .filter(min_run.reached_by("run"))
        .selectExpr(
            *_DOCUMENT_KEYS,
            "xxhash64(run.hash) AS run_hash",
            "run[0].line_no AS first_line",
            "element_at(run, -1).line_no AS last_line",
        )
    )


def _merge_overlapping(runs: DataFrame) -> DataFrame:
    window_spec = f"{_DOCUMENT_WINDOW} ORDER BY first_line, last_line"
    previous_end_sql = f"max(last_line) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    range_starts = runs.selectExpr(
        "*", f"IF(first_line <= {previous_end_sql} + 1, NULL, first_line) AS opens"
    )
    ranges = range_starts.withColumn(
        "first_line", F.expr(f"max(opens) OVER ({window_spec})")
    )
    group_keys = [*_DOCUMENT_KEYS, "first_line"]
    return aggregate(
        ranges,
        group_keys,
        last_line="max(last_line)",
        source_doc_id="min(earliest.doc_id)",
    )
