"""Small corpora for tests. All words, insults and conversations in these tests are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickvol.frames import create_local_df

SYLLABLES = [
    "an",
    "ble",
    "er",
    "é",
    "ing",
    "ko",
    "mi",
    "ou",
    "sch",
    "Ta",
    "ü",
    "ve",
    "語",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\0\0 \0",
    "😀" * 30,
    "a\xa0b\u2003c\x1cd\x0be",
    "İ ẞ Σ",
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "of",
    "key",
    "doc_key",
    "text_key",
    "start",
    "Size",
    "score",
    "node",
    "a.b",
]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, word_count: int) -> str:
    return " ".join(words(rng, word_count))


def split_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame with id, text and any ``extra_schema`` columns."""
    return create_local_df(
        spark, rows, f"doc_id long, text string{extra_schema}"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.select(
        "*", *(lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, *names])
    )


def assert_conflicting_columns_preserved(
    df: DataFrame, replaced: Sequence[str] = ()
) -> None:
    first_row = df.first().asDict()
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert all(
        first_row[name] == name for name in CONFLICTING_COLUMNS if name not in replaced
    )


def sorted_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
