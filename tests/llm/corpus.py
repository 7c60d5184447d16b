"""Small synthetic text corpora for tests."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import frame

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SYLLABLES = "ba ce di fo gu ha je ki lo mu né pö ra si tu".split()


def words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, count: int = 60) -> str:
    """Generate `count` random words as sentences of up to ten words, one sentence per line."""
    tokens = words(Random(seed), count)
    return "\n".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return frame(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE\xa0école 😀 a\0b a\0 a \u2028 \x1c \x85",
    "w" * 8 + " " + "w" * 9 + " " + "w" * 100_000 + " " + "w" * 100_001,
    prose(99, 90_000),
]
