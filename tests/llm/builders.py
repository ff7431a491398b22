"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from fundloom.llm.tokens import Vocabulary

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n",
    "a",
    "It's we'll I'd, they've.",
    "two  spaces   three \n\n  mixed\t\ttabs \r\nend ",
    "wide　    \nspaces\u0085   here  \x1c \x1f ends",
    "é ́x ΟΔΟΣ ΟΔΟΣ, İstanbul ß.",
    "日本語の 文章、です。 😀 😀, ok",
    "nul\x00 byte\x00, 3.14, a.b,c... x,.,",
    "a <|endoftext|> b<|endoftext|>. c",
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns(
        {name: lit("clash") for name in (*names, "salt", "row", "odd.name")}
    )


def words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy with random word substitutions, deletions and insertions."""
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randrange(2)] = words(rng, rng.randrange(2))
    return edited


def load_tokenizer_pair(
    filename: str, eos_id: int, by_word: bool = True
) -> tuple[Vocabulary, Tokenizer]:
    """Load a vocabulary and the reference tokenizer whose output it must match."""
    path = Path(os.environ["TOKENIZER_DIR"], filename)
    return Vocabulary.from_file(path, eos_id, by_word), Tokenizer.from_file(str(path))


def reference_token_ids(
    tokenizer: Tokenizer, text: str | None, eos_id: int
) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
