"""Small synthetic corpora, and the edge-case rows that every operator must handle."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sa",
    "vor",
    "é",
    "qui",
    "ño",
    "bel",
    "dra",
    "ß",
    "op",
    "wen",
]
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    " two  words ",
    "École école",
    "no break and wide　spaces ",
    "日本語のテキスト 🙂🙂",
    "zero\x00byte \x00",
]


class TextGenerator:
    """Generates text from a synthetic vocabulary with Zipf-like word frequencies."""

    def __init__(self, seed: int = 0) -> None:
        self.random = random.Random(seed)
        self.vocabulary = [
            "".join(self.random.choices(_SYLLABLES, k=self.random.randint(1, 4)))
            for _ in range(3000)
        ]
        self._weights = [1 / (rank + 3) for rank in range(len(self.vocabulary))]

    def text(self, n_words: int) -> str:
        return " ".join(self.random.choices(self.vocabulary, self._weights, k=n_words))

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split(" ")
        for _ in range(n_edits):
            pos = self.random.randrange(len(words))
            words[pos : pos + self.random.randint(0, 1)] = [
                self.random.choice(self.vocabulary)
            ]
        return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0d]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns to ``df`` whose names collide with an operator's internal columns."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in ("row", "a.b", *names))
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    rows = map(tuple, df.select(*columns).collect() if columns else df.collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
