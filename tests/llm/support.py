"""Helpers for building small test corpora. All text, names, numbers and keys are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemewatch.operators.frames import constant_frame

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "document",
    "piece",
    "salt",
    "window",
    "position",
    "first",
    "count",
    "grade",
    "_key_0",
    "_value_0",
    "a.b",
)
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def generate_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=2)) for _ in range(count)]


def generate_text(seed: int, num_sentences: int = 8, sentence_len: int = 8) -> str:
    words = generate_words(seed, num_sentences * sentence_len)
    return " ".join(
        " ".join(words[i : i + sentence_len]).capitalize() + "."
        for i in range(0, len(words), sentence_len)
    )


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None | tuple]
) -> DataFrame:
    """Build a documents DataFrame. Each text's id is its index, unless given as a `(doc_id, text)` tuple."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return constant_frame(spark, rows, "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def collect_by_id(df: DataFrame) -> list[dict]:
    """Collect rows sorted by `doc_id`, nulls last. Assert that any conflicting columns are unchanged and drop them."""
    rows = df.toArrow().to_pylist()
    if set(CONFLICTING_COLUMNS) & set(df.columns):
        assert all(
            row.pop(name) == name for row in rows for name in CONFLICTING_COLUMNS
        )
    return sorted(
        rows,
        key=lambda row: (
            row["doc_id"] is None,
            row["doc_id"] or 0,
            row.get("text") or "",
        ),
    )


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()
