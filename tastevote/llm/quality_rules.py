"""Filter out repetitive and incompressible text based on its Zstandard compression ratio.

The compression ratio of prose lies within a length-dependent band. Spam and looping generator output fall below the
band, and encoded binary data falls above it. Fixed-size chunks are also checked, because the two kinds of content can
cancel out in the document-level ratio.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastevote.llm.text import with_text_metrics
from tastevote.llm.words import (
    TokenizedTexts,
    combine_hashes,
    index_within_groups,
    split_on_whitespace,
    window_hashes,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_SYMBOLS = b"#*$%&|<>"
_SPACES_AND_CONTINUATIONS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT, "
    "compression_ratio DOUBLE, n_chunks BIGINT, n_odd_chunks BIGINT, compression_verdict STRING"
)


@dataclass(frozen=True)
class CompressionBands:
    """Accepted ranges for the ratio of compressed to original size, interpolated between the listed lengths."""

    # (length in bytes, min ratio, max ratio) for alphabetic prose at level 3, including the frame header.
    limits: tuple[tuple[int, float, float], ...] = (
        (1, 0.70, 12.0),
        (16, 0.70, 1.80),
        (64, 0.55, 1.20),
        (256, 0.38, 0.92),
        (1024, 0.31, 0.73),
        (4096, 0.26, 0.67),
        (16384, 0.22, 0.63),
        (65536, 0.18, 0.60),
    )
    level: int = 3
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3

    def band(self, n_bytes: int) -> tuple[float, float]:
        """Return the minimum and maximum accepted ratio for a text of `n_bytes` bytes."""
        lengths, min_ratios, max_ratios = zip(*self.limits)
        log_size = np.log(n_bytes)
        log_lengths = np.log(lengths)
        return np.interp(log_size, log_lengths, min_ratios), np.interp(
            log_size, log_lengths, max_ratios
        )


def apply_quality_rules(
    docs: DataFrame, bands: CompressionBands = CompressionBands()
) -> DataFrame:
    """Add word statistics, compression statistics and a `kept` flag for each text.

    The word statistics are `n_words`; `word_chars`, the number of code points in words; `n_symbols`, the number of
    `#*$%&|<>` characters; `n_dup_lines`, the number of non-blank lines that duplicate an earlier line; and
    `n_repeat_words`, the number of words in 8-grams that occur more than once. `base_failed` is true if a text has
    fewer than 20 words or more than 30% repeated words. Any other text is kept if its `compression_verdict` is "ok"
    rather than "repetitive" or "incompressible".

    Rows are evaluated independently on their full text, so ids, ties and duplicate rows have no effect, and empty
    input gives empty output. Null and empty texts get zero counts, a null ratio and the verdict "empty". Limits are
    inclusive, and texts longer than the largest listed length use that length's band. Existing columns with the same
    names as the output columns are overwritten.
    """

    def compute_metrics(texts: pa.Array) -> dict:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return _compute_word_stats(
            encoded, split_on_whitespace(texts)
        ) | _compute_compression_stats(encoded, bands)

    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (F.col("compression_verdict") == "ok"),
    }
    return with_text_metrics(docs, compute_metrics, _METRICS_SCHEMA).withColumns(flags)


def _compute_word_stats(texts: list[bytes], words: TokenizedTexts) -> dict:
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    counts = {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, _SPACES_AND_CONTINUATIONS)) for text in texts
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
        ],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_repeated_words(words),
    }
    return {name: np.asarray(values, np.int64) for name, values in counts.items()}


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    text_indices = words.owners
    starts = np.flatnonzero(
        index_within_groups(words.counts) + REPEAT_WINDOW <= words.counts[text_indices]
    )
    keys = combine_hashes(
        text_indices.view(np.uint64), window_hashes(words.hashes(), REPEAT_WINDOW)
    )[starts]
    order = np.argsort(keys)
    equal_to_next = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(keys), bool)
    is_repeated[order[equal_to_next]] = is_repeated[order[equal_to_next + 1]] = True
    starts = starts[is_repeated]
    newly_covered = np.minimum(np.diff(starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW)
    return np.bincount(text_indices[starts], newly_covered, len(words.counts))


def _compute_compression_stats(texts: list[bytes], bands: CompressionBands) -> dict:
    compress = zstandard.ZstdCompressor(level=bands.level).compress
    size = bands.chunk_bytes
    chunk_band = bands.band(bands.chunk_bytes)

    def evaluate_text(text: bytes) -> tuple:
        if not text:
            return None, 0, 0, "empty"
        ratio = len(compress(text)) / len(text)
        verdict = _classify_compression_ratio(ratio, *bands.band(len(text)))
        # Align the last chunk with the end of the text so that all chunks have the same size and share one band.
        starts = (
            [*range(0, len(text) - size, size), len(text) - size]
            if len(text) > size
            else []
        )
        chunk_verdicts = [
            _classify_compression_ratio(
                len(compress(text[i : i + size])) / size, *chunk_band
            )
            for i in starts
        ]
        n_outliers = len(chunk_verdicts) - chunk_verdicts.count("ok")
        if verdict == "ok" and n_outliers > bands.max_odd_chunk_share * len(
            chunk_verdicts
        ):
            verdict = max(("repetitive", "incompressible"), key=chunk_verdicts.count)
        return ratio, len(chunk_verdicts), n_outliers, verdict

    fields = {
        "compression_ratio": "double",
        "n_chunks": "int64",
        "n_odd_chunks": "int64",
        "compression_verdict": "utf8",
    }
    return dict(
        zip(fields, pa.array(map(evaluate_text, texts), pa.struct(fields)).flatten())
    )


def _classify_compression_ratio(
    ratio: float, min_ratio: float, max_ratio: float
) -> str:
    return (
        "repetitive"
        if ratio < min_ratio
        else "incompressible" if ratio > max_ratio else "ok"
    )
