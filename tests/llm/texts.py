"""Synthetic text data and helpers for the tests."""

import random
from collections.abc import Iterable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.frames import records

_SYLLABLES = "ba ke li mo nu pra sto vé zü chi dor fen gal hum jas".split()
_FUNCTION_WORDS = "the of and to in is".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\x0b\x0c ",
    "one",
    "Two Words",
    "nul\x00inside and no\u00a0break\u2028here \x1c\x85",
    "😀 ÉCOLE İstanbul ΣΟΦΟΣ e\u0301 你好，世界 ǅ K",
    "x" * 5000,
    "line\r\nline\r\n\r\nline\n",
    "<|endoftext|> it's 3.14, isn't it?",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row runs deleted kept failed rank shard spans count preference _salt".split()
)


def generate_prose(num_words: int, seed: object) -> str:
    """Generate prose-like text that shares no long substring with text from other seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        (
            rng.choice(_FUNCTION_WORDS)
            if i % 4 == 1
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for i in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], suffix: object = "") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"changed{position}{suffix}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_text_df(spark, enumerate(texts))


def create_text_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to expose name collisions in operators."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = records(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def ascii_words(text: str | None) -> list[bytes]:
    """Split the text on ASCII whitespace, lowercasing only A-Z."""
    return (text or "").encode().lower().split()


def read_reference_sql(name: str) -> str:
    return (
        files("cartload.llm").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    )
