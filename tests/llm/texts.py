"""Test helpers for generating synthetic text and building and reading test data."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quotemill.session import create_small_dataframe

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ("ka", "ri", "to", "mi", "na", "su", "ko", "ra", "te", "yu"),
    "sch": ("sch", "ung", "ber", "ein", "lich", "ver", "ach", "zu", "keit", "ö"),
    "eau": ("eau", "que", "ment", "oi", "é", "ier", "elle", "aux", "vi", "ç"),
}


def make_prose(num_words: int, seed: int, language: str = "ka") -> str:
    """Generate deterministic synthetic text averaging about 12 words per sentence."""
    rng = random.Random(f"{language} {seed}")

    def make_word() -> str:
        return "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) + "." * (
            rng.random() < 0.08
        )

    return " ".join(make_word() for _ in range(num_words))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def read_sample_rows(sample_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(sample_dir) / f"{table_name}.parquet").to_pylist()


def as_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
