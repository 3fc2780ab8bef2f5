"""Synthetic text corpora and shared helpers for tests."""

import re
from collections.abc import Iterable
from random import Random

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forecourt.llm.bpe import Vocabulary
from tests.building import make_df

SYLLABLES = {
    "north": ["sch", "ung", "keit", "ach", "ein", "ver", "tz", "pf", "ü", "lich"],
    "south": ["ción", "ado", "lla", "os", "ñe", "que", "rra", "mi", "ja", "í"],
    "west": ["th", "ing", "wh", "ed", "ly", "ea", "sh", "ble", "ou", "nd"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "é😀 a b c \x00 \x1c",
    "z" * 20_000,
]

# Column names that the operators use internally and that may collide with input columns.
INTERNAL_COLUMN_NAMES = (
    "row",
    "id",
    "block",
    "found",
    "origin",
    "draw",
    "place",
    "group",
    "a.b",
    "count",
)


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: Random, count: int, language: str = "west") -> list[str]:
    """Generate random words of one to four syllables."""
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: Random, num_sentences: int, language: str = "west") -> str:
    """Generate random text made of ten-word sentences."""
    return " ".join(
        " ".join(generate_words(rng, 10, language)).capitalize() + "."
        for _ in range(num_sentences)
    )


def junk(rng: Random) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or a single repeated phrase."""
    words = generate_words(rng, rng.randint(20, 80))
    return rng.choice(
        ["!! ".join(words).upper(), "### ".join(words), " ".join(words[:4] * 20)]
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return make_df(spark, "doc_id bigint, text string", rows).coalesce(2)


def add_colliding_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns set to ``mine`` that collide with internal columns and ``output_columns``."""
    return df.select(
        "*",
        *[
            lit("mine").alias(name)
            for name in (*INTERNAL_COLUMN_NAMES, *output_columns)
        ],
    )


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    """Assert that column names are unique and input columns with internal names are unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    rows = df.select(*[f"`{name}`" for name in INTERNAL_COLUMN_NAMES]).collect()
    assert {value for row in rows for value in row} == {"mine"}


def make_tiktoken_encoder(vocabulary: Vocabulary):
    """Return a tiktoken encoding function for the vocabulary."""
    kwargs = {"pat_str": vocabulary.pattern, "mergeable_ranks": vocabulary.ranks}
    return tiktoken.Encoding("test", **kwargs, special_tokens={}).encode_ordinary
