"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row",
    "key",
    "node",
    "count",
    "score",
    "unique",
    "target",
    "found",
    "share",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "a",
    "12345 !!!",
    " two  spaces\tand a tab \r\n",
    "nul\x00byte",
    "Straße İstanbul ΣΊΣΥΦΟΣ é",
    "▁ marks ▁▁ 日本語のテキスト 🙂🙂 \U0010ffff",
    "<s> </s> <unk> <0x41> <|endoftext|>",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus extra columns to expose name collisions."""
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    df = make_df(spark, rows, "doc_id bigint, text string").coalesce(2)
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopé"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopé"
) -> str:
    return " ".join(words(rng, count, alphabet))
