"""Synthetic edge-case texts and helpers for building test DataFrames."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platewatch.runtime import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "a",
    "  two  spaces   and three ",
    "It's what they've said: 'no' 'S",
    "no\xa0break \xa0 wide　 space\x85 line  \x1c \x00 ᠎ end",
    "Café İstanbul ΟΔΟΣ straße ǅ ﬁ",
    "日本語のテキストには空白がない。" * 100,
    "👩‍👩‍👧 🙂🙂 \U0010ffff ﻿",
    "▁marks ▁ of▁▁space <s> </s> <unk> <0x41>",
    "before<|endoftext|>after  <|endoftext|>\n <|startoftext|> <|ENDOFTEXT|>",
    "line one\r\nline one\r\n\r\nline one",
    "a" * 50_001,
    " " * 20_000 + "x",
    "thering" * 5_000,
    "many short words " * 150_000,
]


def generate_random_texts(count: int, seed: int = 0) -> list[str]:
    """Generate short random strings of letters, digits, whitespace, punctuation and special tokens."""
    rng = random.Random(seed)
    fragments = [
        *"aaeeinthsS    \n\t\r'.,!1209é́ß▁\xa0　字🙂",
        "ing",
        "tion",
        "'re",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(count)]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema)).coalesce(2)


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], *conflicting_columns: str
) -> DataFrame:
    """Build a ``doc_id``/``text`` DataFrame with extra columns to test dotted names and internal name collisions."""
    docs = make_df(spark, "doc_id bigint, text string", enumerate(texts))
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in ("odd.name", *conflicting_columns))
    )


def in_order(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by ``doc_id``."""
    table = df.toArrow().sort_by("doc_id")
    return list(zip(*(table[name].to_pylist() for name in columns), strict=True))
