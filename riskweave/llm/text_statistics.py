"""Text quality features (counts and ratios), and helpers to collect them for labelled samples."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.batches import find_run_starts, iter_text_blocks
from riskweave.llm.frames import text_as_binary, column
from riskweave.llm.words import HASH_MULTIPLIER, WHITESPACE_TABLE, WHITE_SPACE, Words
from riskweave.runtime import ship_package

REPEAT_WINDOW = 8
SHORT_WORD_BYTES = 3

# Byte values included in each character count. A code point is counted once, at its leading byte.
_CHARACTER_CLASSES = {
    "word_chars": bytes(
        byte
        for byte in range(256)
        if byte not in WHITE_SPACE and not 0x80 <= byte < 0xC0
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
COUNT_FIELDS = (
    "n_words",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_short_words",
    "n_distinct_words",
    "n_top_word",
)

# Each ratio's numerator and denominator.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
}
FEATURES = ("n_words", *_RATIOS)


def compute_text_counts(text_col: str) -> Column:
    """Return a struct of ``COUNT_FIELDS`` computed over the full text. All counts are 0 for null or empty text.

    Words are separated by ASCII whitespace. Lines end at a line feed and blank lines are ignored; a duplicate line
    is identical to an earlier one. ``n_repeat_words`` counts words inside any window of ``REPEAT_WINDOW`` words that
    occurs at least twice in the text. ``n_top_word`` is the count of the most frequent word.
    """
    return F.arrow_udf(
        _count_batch, ", ".join(f"{name} long" for name in COUNT_FIELDS)
    )(text_as_binary(text_col))


def features_from_counts(counts: Column) -> dict[str, Column]:
    """Derive the ``FEATURES`` columns from a struct of counts. A ratio with a zero denominator is 0."""
    ratios = {
        name: counts[num] / F.greatest(counts[denom], F.lit(1))
        for name, (num, denom) in _RATIOS.items()
    }
    return {"n_words": counts["n_words"].cast("double"), **ratios}


def sample_deterministically(df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows without nulls, independently of row order and partitioning."""
    return (
        df.dropna()
        .distinct()
        .orderBy(F.xxhash64(F.lit(seed), *df.columns), *df.columns)
        .limit(limit)
    )


def collect_features(
    docs: DataFrame, sample: DataFrame, id_col: str, text_col: str
) -> tuple[pa.Table, np.ndarray]:
    """Collect the rows of a bounded ``sample`` that match a document, sorted by ``id``, and their feature matrix.

    If several documents share an id, the one with the most words is used.
    """
    ship_package(docs.sparkSession)
    matched = (
        docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
        .join(F.broadcast(sample), "id")
        .select(*sample.columns, compute_text_counts("text").alias("counts"))
        .groupBy(*sample.columns)
        .agg(F.max("counts").alias("counts"))
        .withColumns(features_from_counts(F.col("counts")))
        .drop("counts")
        .toArrow()
        .sort_by([(name, "ascending") for name in sample.columns])
    )
    return matched.select(sample.columns), np.column_stack(
        [matched[name].to_numpy() for name in FEATURES]
    )


def collect_labelled_features(
    docs: DataFrame,
    labels: DataFrame,
    limit: int,
    seed: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and boolean labels for up to ``limit`` labelled documents. A nonzero label means good."""
    bool_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("boolean").alias("good")
    )
    matched, features = collect_features(
        docs, sample_deterministically(bool_labels, limit, seed), id_col, text_col
    )
    return features, matched["good"].to_numpy().astype(bool)


def _count_batch(texts: pa.Array) -> pa.Array:
    counts = {name: np.zeros(len(texts), np.int64) for name in COUNT_FIELDS}
    for first_row, block in iter_text_blocks(texts):
        for name, values in (
            _count_characters(block) | _count_lines(block) | _count_words(block)
        ).items():
            counts[name][first_row : first_row + len(block)] = values
    return pa.StructArray.from_arrays(list(counts.values()), COUNT_FIELDS)


def _count_characters(texts: list[bytes]) -> dict:
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    return {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _CHARACTER_CLASSES.items()
    }


def _count_lines(texts: list[bytes]) -> dict:
    nonblank = [
        [line for line in text.split(b"\n") if line and not line.isspace()]
        for text in texts
    ]
    return {
        "n_lines": list(map(len, nonblank)),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in nonblank],
    }


def _count_words(texts: list[bytes]) -> dict:
    words = Words(texts, WHITESPACE_TABLE)
    text_indices = words.owners

    # Pack the text index into the high bits so a single sort orders words within each text and preserves text order.
    run_starts = find_run_starts(
        np.sort(
            text_indices.view(np.uint64) << np.uint64(44)
            | words.hashes >> np.uint64(20)
        )
    )
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_word_counts,
        text_indices[run_starts],
        np.diff(run_starts, append=len(text_indices)),
    )
    return {
        "n_words": words.counts,
        "n_repeat_words": np.bincount(
            text_indices[_repeated_window_mask(words)], minlength=len(texts)
        ),
        "n_short_words": np.bincount(
            text_indices[words.lengths <= SHORT_WORD_BYTES], minlength=len(texts)
        ),
        "n_distinct_words": np.bincount(text_indices[run_starts], minlength=len(texts)),
        "n_top_word": top_word_counts,
    }


def _repeated_window_mask(words: Words) -> np.ndarray:
    starts, window_hashes = words.ngrams(REPEAT_WINDOW)
    window_hashes += words.owners[starts].view(np.uint64) * HASH_MULTIPLIER
    order = np.argsort(window_hashes)
    duplicates = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated_starts = starts[np.concatenate([order[duplicates], order[duplicates + 1]])]
    mask = np.zeros(len(words.owners), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask
