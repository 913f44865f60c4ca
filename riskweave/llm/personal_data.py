"""PII detection and redaction by bootstrapping from seed values, using only DataFrame functions.

E-mail addresses, IP addresses, card numbers and phone numbers are matched by format. They serve as seeds, along
with values that follow a cue word such as "password". Context patterns are extracted from the words around each
seed and each identifier-like candidate, forming a bipartite graph of patterns and values. Confidence is propagated
iteratively: a pattern gets the mean confidence of its values, and a value is scored by its best trusted pattern.
For example, "call me on ..." is learned from well-formed phone numbers and then matches local numbers, whose other
contexts yield further patterns.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.expressions import extract_substrings, let, prefix_scan, make_span
from riskweave.llm.frames import (
    Materializer,
    broadcast_if_small,
    column,
    row_key,
    materialize,
    text_or_empty,
    join_lookup,
    working_tables,
)
from riskweave.llm.identifiers import CANDIDATE_TYPE, FIXED_FORMAT_TYPES, find_mentions

_PII_TYPES = (*FIXED_FORMAT_TYPES, CANDIDATE_TYPE)


@dataclass(frozen=True)
class Bootstrapping:
    """Settings for pattern bootstrapping.

    A pattern is trusted once it matches at least ``min_support`` known values and the mean confidence of all its
    values reaches ``min_confidence``. Matched values receive the pattern's confidence multiplied by ``decay``,
    which stops weak evidence from propagating indefinitely.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.7
    decay: float = 0.9
    cue_words: Sequence[str] = (
        "password",
        "passwd",
        "secret",
        "token",
        "api_key",
        "passport",
        "ssn",
        "iban",
    )


@dataclass(frozen=True)
class PiiDiscoveryResult:
    """Trusted ``patterns`` (pattern, support, confidence) and detected ``spans`` per document (key, spans)."""

    patterns: DataFrame
    spans: DataFrame


def find_personal_data(
    docs: DataFrame,
    settings: Bootstrapping = Bootstrapping(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a ``spans`` column of detected PII as (kind, start, end), sorted by kind and then by start.

    Offsets are in code points and ``end`` is exclusive. The kinds are email, ip (octets up to 255), card (13 to 19
    digits that pass the Luhn check), phone (a plus sign and 9 to 15 digits) and identifier (found by bootstrapping).
    If a match fails validation, its substrings are not retried. Spans of the first four kinds may overlap each
    other; identifiers never overlap them.

    Null and empty texts have no spans, and long texts are not truncated. Each distinct value counts once per
    pattern, so duplicate documents add no evidence and get the same spans. Null and duplicate ids are allowed, and
    empty input returns no rows. Other columns are preserved; an existing ``spans`` column is overwritten.
    """
    spans_lookup = broadcast_if_small(
        discover_pii(docs, settings, id_col, text_col).spans
    )

    def build_spans_struct(match: Column) -> Column:
        return F.struct(F.coalesce(match["spans"], F.array()).alias("spans"))

    return join_lookup(
        docs, row_key(id_col, text_col), spans_lookup, build_spans_struct
    )


def redact(annotated_docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the ``spans`` from ``find_personal_data`` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null texts and texts without spans are unchanged.
    """

    def build_redacted_text(spans: Column, max_ends: Column) -> Column:
        starts = F.concat(spans["start"], F.array(F.length(column(text_col))))
        gaps = F.zip_with(
            max_ends,
            starts,
            lambda start, end: make_span(start, F.greatest(start, end)),
        )
        placeholders = F.transform(
            spans,
            lambda span, i: F.when(
                span["start"] >= max_ends[i],
                F.format_string("[%s]", F.upper(span["kind"])),
            ),
        )
        segments = extract_substrings(column(text_col), gaps)
        return F.array_join(
            F.zip_with(
                segments,
                placeholders,
                lambda segment, tag: F.concat_ws("", segment, tag),
            ),
            "",
        )

    sorted_spans = F.sort_array(
        _select_struct_fields(F.col("spans"), "start", "end", "kind")
    )
    text = let(
        sorted_spans,
        lambda spans: let(
            prefix_scan(spans["end"], F.greatest),
            lambda ends: build_redacted_text(spans, ends),
        ),
    )
    return annotated_docs.withColumn(
        text_col, F.when(F.size("spans") > 0, text).otherwise(column(text_col))
    )


def discover_pii(
    docs: DataFrame,
    settings: Bootstrapping = Bootstrapping(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> PiiDiscoveryResult:
    """Learn and apply context patterns, scanning each text once. Matched values are stored only as hashes."""
    if settings.iterations < 1:
        raise ValueError("Bootstrapping needs at least one iteration")
    with working_tables(docs.sparkSession, "mentions") as store:
        mentions = store(_extract_mentions(docs, settings.cue_words, id_col, text_col))
        patterns, known_values = _propagate_confidence(mentions, settings, store)
        is_candidate = F.col("kind") == CANDIDATE_TYPE.name
        kind_order = F.array_position(
            F.lit([pii_type.name for pii_type in _PII_TYPES]), F.col("kind")
        )
        sorted_spans = F.sort_array(
            F.collect_list(F.struct(kind_order, "kind", "start", "end"))
        )
        spans = (
            mentions.where(is_candidate)
            .join(known_values, "value", "left_semi")
            .unionByName(mentions.where(~is_candidate))
            .groupBy("key")
            .agg(
                _select_struct_fields(sorted_spans, "kind", "start", "end").alias(
                    "spans"
                )
            )
        )
        return PiiDiscoveryResult(
            materialize(patterns, "patterns"), materialize(spans, "identifiers")
        )


def _extract_mentions(
    docs: DataFrame, cue_words: Sequence[str], id_col: str, text_col: str
) -> DataFrame:
    """Return one row per fixed-format match and per candidate that does not overlap such a match."""
    all_mentions = find_mentions(text_or_empty(text_col), _PII_TYPES)
    is_fixed = F.col("kind") != CANDIDATE_TYPE.name
    cue_regex = rf"(?i)(?<![a-z])(?:{'|'.join(map(re.escape, cue_words))})[\s\"':=#]+\z"
    # An outer generator keeps Spark from evaluating the patterns a second time to filter out empty arrays.
    mentions = (
        docs.select(
            row_key(id_col, text_col).alias("key"), all_mentions.alias("mentions")
        )
        .select("key", F.inline_outer("mentions"))
        .where(F.col("kind").isNotNull())
        .select(
            "key",
            "kind",
            "start",
            "end",
            F.xxhash64("value").alias("value"),
            (
                is_fixed | (F.col("before").rlike(cue_regex) & F.lit(bool(cue_words)))
            ).alias("is_seed"),
            _build_context_patterns(F.col("before"), F.col("after")).alias("patterns"),
        )
        .distinct()
    )
    window = Window.partitionBy("key").orderBy("start", "kind")
    prev_fixed_end = F.max(F.when(is_fixed, F.col("end"))).over(window)
    next_fixed_start = F.min(F.when(is_fixed, F.col("start"))).over(
        window.orderBy(F.desc("start"), F.desc("kind"))
    )
    overlaps = F.coalesce(
        (prev_fixed_end > F.col("start")) | (next_fixed_start < F.col("end")),
        F.lit(False),
    )
    return (
        mentions.withColumn("hidden", ~is_fixed & overlaps)
        .where("NOT hidden")
        .drop("hidden")
    )


def _build_context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from one or two words on the left, one word on each side, and two words on the right.

    Words are lowercased, and those containing a digit or ``@`` are masked.
    """
    before, after = (
        F.regexp_replace(F.lower(context), r"\S*[0-9@]\S*", "#")
        for context in (before, after)
    )

    def build_patterns(left: Column, right: Column) -> Column:
        slot = F.lit("___")
        second_last = F.try_element_at(left, F.lit(-2))
        last = F.try_element_at(left, F.lit(-1))
        first, second = F.get(right, 0), F.get(right, 1)
        templates = (
            (last, slot),
            (second_last, last, slot),
            (last, slot, first),
            (slot, first, second),
        )
        complete = F.filter(
            F.array(*(F.array(*template) for template in templates)),
            lambda words: F.forall(words, F.isnotnull),
        )
        return F.transform(complete, lambda words: F.array_join(words, " "))

    left, right = (
        F.regexp_extract_all(context, F.lit(r"\S+"), 0) for context in (before, after)
    )
    return let(
        left,
        lambda left_words: let(
            right, lambda right_words: build_patterns(left_words, right_words)
        ),
    )


def _propagate_confidence(
    mentions: DataFrame, settings: Bootstrapping, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns and the known values with their confidence. Stops early on convergence."""
    edges = store(
        mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    )
    known_values = store(
        mentions.where("is_seed")
        .select("value", F.lit(1.0).alias("confidence"))
        .distinct()
    )
    total = _total_confidence(known_values)
    for _ in range(settings.iterations):
        trusted_patterns = store(
            edges.join(known_values, "value", "left")
            .groupBy("pattern")
            .agg(
                F.count("confidence").alias("support"),
                F.avg(F.coalesce("confidence", F.lit(0.0))).alias("mean"),
            )
            .select("pattern", "support", F.round("mean", 9).alias("confidence"))
            .where(
                (F.col("support") >= settings.min_support)
                & (F.col("confidence") >= settings.min_confidence)
            )
        )
        matched_values = edges.join(trusted_patterns, "pattern").select(
            "value", F.col("confidence") * settings.decay
        )
        known_values = store(
            known_values.union(matched_values)
            .groupBy("value")
            .agg(F.max("confidence").alias("confidence"))
        )
        prev_total = total
        total = _total_confidence(known_values)
        if total == prev_total:
            break
    return trusted_patterns, known_values


def _total_confidence(known_values: DataFrame) -> Decimal | None:
    return known_values.agg(F.sum(F.col("confidence").cast("decimal(20, 9)"))).first()[
        0
    ]


def _select_struct_fields(records: Column, *fields: str) -> Column:
    return F.transform(
        records,
        lambda record: F.struct(*(record[field].alias(field) for field in fields)),
    )
