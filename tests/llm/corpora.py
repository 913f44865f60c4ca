"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.sources.tables import create_small_dataframe

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_FOLD_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [None, "", " \t\n\v\f\r", "one", "ÉÉ é x 😀 \x00 a\x1cb c", "x" * 300]

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_COLUMN_NAMES = (
    "key",
    "id",
    "count",
    "node",
    "_record",
    "_MATCH",
    "_wanted",
    "_counts",
    "_cell",
    "_fixed",
    "a.b`c",
)


def fold_case(text: str | None) -> str:
    return (text or "").translate(_FOLD_CASE)


def random_words(rng: random.Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    return [
        "".join(chr(97 + int(digit)) for digit in str(rng.randrange(vocabulary)))
        for _ in range(n_words)
    ]


def prose(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        n_deleted, n_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        words[pos : pos + n_deleted] = random_words(rng, n_inserted)
    return words


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    return create_small_dataframe(
        spark,
        zip(range(len(texts)) if ids is None else ids, texts),
        "doc_id long, text string",
    )


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in (*CLASHING_COLUMN_NAMES, *extra_columns)
        ),
    )


def collect_and_check_passthrough(df: DataFrame) -> list[dict]:
    """Collect a result, asserting unique column names and intact passthrough columns from ``with_clashing_columns``."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    records = df.toArrow().to_pylist()
    assert all(
        record[name] == "mine" for record in records for name in CLASHING_COLUMN_NAMES
    )
    return records


def read_parquet_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    records = df.collect()
    assert len({record[0] for record in records}) == len(records)
    return {record[0]: record for record in records}
