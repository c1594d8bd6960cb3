"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tests.tables import create_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "123 456!",
    "nul\x00byte",
    "é😀 語 İ",
    "a\x0bb\x0cc\x1cd",
]


def generate_words(seed: int, count: int, vocabulary: int = 100_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def replace_random_words(
    words: list[str], seed: int, num_replacements: int
) -> list[str]:
    """Return a copy of `words` with new words substituted at random positions."""
    positions = random.Random(seed).sample(range(len(words)), num_replacements)
    return [
        f"new{seed}x{pos}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


def assign_doc_ids(texts: list[str | None]) -> dict[int, str | None]:
    """Key the texts by shuffled document IDs that include negative, small and very large values."""
    ids = [(i - 3) * 10**11 for i in range(len(texts))]
    return dict(zip(random.Random(0).sample(ids, len(ids)), texts))


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    return create_dataframe(spark, "doc_id long, text string", texts.items()).coalesce(
        3
    )
