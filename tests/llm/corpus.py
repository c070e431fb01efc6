"""Synthetic texts and DataFrame helpers for the corpus tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "one",
    "  two   spaces  ",
    "it's   what'll they've 12345 ?!?",
    "a<|endoftext|>b <|startoftext|> <s> </s> <unk> <0x0A>",
    "ΣΊΣΥΦΟΣ İstanbul ǅ ß e\u0301 \u0301 ﬁ",
    "no\u00a0break \u2003 em \u3000wide \u0085 next ▁mark▁▁",
    "\x00 nul \x1c \ufeff \ufffd",
    "\U0001f469\u200d\U0001f52c \U0001f9ea 日本語のテキスト、空白なし。" * 40,
    " " * 700,
    "a" * 3000,
    "1234 5678",
]


def generate_text(
    seed: int,
    num_words: int,
    syllables: str = "ka lo mi ren tu sha vel or ni pa dre us",
    longest: int = 4,
) -> str:
    """Generate ``num_words`` words, each made of 1 to ``longest`` random syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, longest)))
        for _ in range(num_words)
    )


def create_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its ``doc_id``."""
    return create_documents_with_ids(spark, list(enumerate(texts)))


def create_documents_with_ids(spark: SparkSession, records: list[tuple]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", records)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names collide with columns used by the operators under test."""
    return df.withColumns(
        {
            name: F.lit("clash")
            for name in ("key", "count", "row_id", "score", *column_names)
        }
    )
