"""Synthetic test corpora: generated prose, low-quality text and edge-case rows."""

from __future__ import annotations

import random
import re
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import frame

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
SYLLABLES = {
    "aa": "ta ke mi no ru sa be li do gu pa ve".split(),
    "bb": "sch ung ört eit ach ßer ich zwe pfl än".split(),
    "cc": "жи ло ва ки ст пр ем ую да щё".split(),
}
# Output and intermediate column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *"row size score kept n rank text_hash source_key draw runs line blob digest payload key file".split(),
    *"position positions epoch target overlap contaminated predicted sketch component_id others _salt _slice".split(),
    "a.b",
    "two words",
)


class TextGenerator:
    """Generates text in a synthetic language whose word frequencies follow Zipf's law."""

    def __init__(self, seed: int, lang: str = "aa") -> None:
        vocabulary_rng = random.Random(lang)
        candidate_words = (
            "".join(
                vocabulary_rng.choices(SYLLABLES[lang], k=vocabulary_rng.randint(1, 4))
            )
            for _ in range(6000)
        )
        self.vocabulary = list(dict.fromkeys(candidate_words))
        self.weights = list(
            accumulate(1 / (rank + 4) for rank in range(len(self.vocabulary)))
        )
        self.rng = random.Random(seed)

    def words(self, count: int) -> list[str]:
        return self.rng.choices(self.vocabulary, cum_weights=self.weights, k=count)

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, n_changes: int) -> str:
        words = text.split()
        for index in self.rng.sample(range(len(words)), n_changes):
            words[index] = self.rng.choice(self.vocabulary)
        return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_texts() -> list[str | None]:
    """Return null, blank and very long texts, and texts with unusual whitespace."""
    generator = TextGenerator(99)
    return [
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "12 34 !?",
        "no break em\x1cfile\x85next line \x00 nul 😀 Ünï İ",
        "x" * 200_000,
        "\n".join(generator.text(6) for _ in range(20_000)),
    ]


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build a documents DataFrame from `texts`, with sequential ids starting at 0."""
    return frame(spark, list(enumerate(texts)), DOCS_SCHEMA)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_extra_columns_preserved(result: DataFrame, *replaced_columns: str) -> None:
    rows = [row.asDict() for row in result.drop("text").collect()]
    assert rows and len(set(result.columns)) == len(result.columns)
    assert all(
        row[name] == "extra"
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name not in replaced_columns
    )
