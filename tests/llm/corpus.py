"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "one",
    "ünï cödé 語 \U0001f642 x",
    "nul\x00byte",
    "x" * 70_000,
]
# Temporary column names used by the operators, which may collide with a caller's columns.
CLASHING_COLUMNS = (
    "id",
    "row",
    "_row",
    "spans",
    "match",
    "size",
    "start",
    "digest",
    "_salt",
    "part",
    "text_key",
)


def random_words(seed: int, length: int, vocabulary: int = 50_000) -> list[str]:
    """Generate a seeded list of `length` random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of `texts` with sequential `doc_id` values starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each of `CLASHING_COLUMNS` with its own name as the value."""
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_intact(df: DataFrame) -> None:
    """Assert that the columns added by `with_clashing_columns` are unchanged."""
    assert {tuple(row) for row in df.select(*CLASHING_COLUMNS).collect()} == {
        CLASHING_COLUMNS
    }


def split(text: str | None) -> list[str]:
    """Split `text` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
