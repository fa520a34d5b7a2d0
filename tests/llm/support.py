"""Helpers for building small synthetic corpora with edge-case rows."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """bundle class copies copy count doc epoch family fingerprint host id key label n_tokens number offset page
    path posterior range rank rate removed rule score sequence_id shard spans task template verdict version""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "é",
    "one",
    "one two",
    "\x00",
    "ÉTÉ Été\u00a0été 😀\x0bend\x1cx",
    "x" * 50_000,
]


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate sentences of random words, so that texts from different seeds are unlikely to share a phrase."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names need quoting or collide with the operators' internal columns."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in [*CONFLICTING_COLUMNS, "odd.name"]
            if name not in df.columns
        }
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(create_df(spark, "doc_id long, text string", rows))


def embeddings(
    spark: SparkSession, rows: Iterable[tuple[int | None, list | None]]
) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<float>", rows)
    )


def table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
