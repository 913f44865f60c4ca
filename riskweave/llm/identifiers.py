"""Regex-based detection of fixed-format PII and other candidate personal identifiers in text."""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskweave.llm.expressions import let, prefix_scan

_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class PiiType:
    """A PII type, detected as matches of ``pattern`` that pass ``is_valid``.

    ``clue`` is a cheaper prefilter regex; texts that do not match it are skipped.
    """

    name: str
    clue: str
    pattern: str
    is_valid: Callable[[Column], Column]

    def mentions(self, text: Column) -> Column:
        """Return the valid leftmost non-overlapping matches with their kind, code point offsets, value and context."""

        def locate_matches(values: Column, gaps: Column) -> Column:
            def build_mention(value: Column, index: Column, end: Column) -> Column:
                return F.struct(
                    F.lit(self.name).alias("kind"),
                    (end - F.length(value)).alias("start"),
                    end.alias("end"),
                    value.alias("value"),
                    F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
                    F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
                )

            segment_lengths = F.transform(
                values, lambda value, index: F.length(gaps[index]) + F.length(value)
            )
            return let(
                prefix_scan(segment_lengths, operator.add),
                lambda ends: F.transform(
                    values,
                    lambda value, index: build_mention(value, index, ends[index + 1]),
                ),
            )

        matches = let(
            F.regexp_extract_all(text, F.lit(self.pattern), 0),
            lambda values: let(
                F.split(text, self.pattern), lambda gaps: locate_matches(values, gaps)
            ),
        )
        valid_matches = F.filter(
            matches, lambda mention: self.is_valid(mention["value"])
        )
        return F.when(text.rlike(self.clue), valid_matches).otherwise(F.array())


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    def compute_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), compute_term
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Excluded from candidate identifiers: dates, dotted numbers, card-length numbers and words with a short number.
_NON_IDENTIFIER_PATTERN = (
    r"^(?:[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}|[0-9]{1,2}[-/][0-9]{1,2}[-/][0-9]{2,4}"
    r"|v?[0-9]++(?:\.[0-9]++)++|(?:[0-9]-?){13,19}|[A-Za-z]++-?[0-9]{1,2}|[0-9]{1,4}-?[A-Za-z-]++)$"
)

# The patterns avoid backtracking and match only from the start of a run, bounding time and stack use on long runs.
FIXED_FORMAT_TYPES = (
    PiiType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    PiiType(
        "ip",
        r"\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
    ),
    PiiType(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: _extract_digits(value).rlike("^.{13,19}$") & _passes_luhn(value),
    ),
    PiiType(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _extract_digits(value).rlike("^.{9,15}$"),
    ),
)

# Alphanumeric tokens of seven or more characters, optionally joined by punctuation, with at least one digit.
CANDIDATE_TYPE = PiiType(
    "identifier",
    "[0-9]",
    r"(?<![\p{L}0-9._/@+-])(?=[A-Za-z._/@+-]*+[0-9])[A-Za-z0-9]++(?:[._/@+-][A-Za-z0-9]++)*+",
    lambda value: (F.length(value) >= 7) & ~value.rlike(_NON_IDENTIFIER_PATTERN),
)


def find_mentions(text: Column, pii_types: tuple[PiiType, ...]) -> Column:
    """Return the mentions of each PII type, concatenated in type order.

    Every mention contains a digit or ``@``, so prefiltering on those characters skips most texts.
    """
    mentions = F.concat(*(pii_type.mentions(text) for pii_type in pii_types))
    return F.when(text.rlike("[0-9@]"), mentions).otherwise(F.array())
