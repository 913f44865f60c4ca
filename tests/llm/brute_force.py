"""Brute-force, single-machine reference implementations of the operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations, groupby

from tests.llm.corpora import WORD_PATTERN, fold_case


def remove_duplicate_spans(
    texts: Sequence[str | None], window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed byte spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[pos : pos + window])
        for data in encoded
        for pos in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for pos in range(len(data) - window + 1):
            if counts[hash(data[pos : pos + window])] > 1:
                duplicate_mask[pos : pos + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def compute_base_counts(text: str | None) -> dict[str, int]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                pos + n
                for pos, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for n in range(8)
            }
        ),
    }


def shingles(text: str | None, size: int) -> frozenset:
    words = WORD_PATTERN.findall(fold_case(text))
    return frozenset(
        " ".join(words[pos : pos + size])
        for pos in range(max(len(words) - size + 1, 1) if words else 0)
    )


def components(n_nodes: int, edges: Sequence[tuple[int, int]]) -> list[int]:
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def find_jaccard_pairs(
    texts: Sequence[str | None], shingle_size: int = 5, threshold_pct: int = 75
) -> list[tuple[int, int]]:
    shingle_sets = [shingles(text, shingle_size) for text in texts]

    def is_similar(left: frozenset, right: frozenset) -> bool:
        if not left or 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right)
        ):
            return False
        overlap = len(left & right)
        return 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)

    return [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]


def find_jaccard_clusters(
    texts: Sequence[str | None], shingle_size: int = 5, threshold_pct: int = 75
) -> list[tuple[int, int]]:
    """Return each text's distinct shingle count and the lowest text index in its connected component."""
    component_ids = components(
        len(texts), find_jaccard_pairs(texts, shingle_size, threshold_pct)
    )
    return [
        (len(shingles(text, shingle_size)), component_id)
        for text, component_id in zip(texts, component_ids)
    ]


def compute_target_sizes(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped: dict = {}
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining_budget * weight / (sum(uncapped.values()) or 1)
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in targets
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def fixed_format_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value: str) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + n % 2), 10))
                for n, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    def has_valid_octets(value: str) -> bool:
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))

    pii_rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", has_valid_octets),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    matches = (
        (pii_type, match, is_valid)
        for pii_type, pattern, is_valid in pii_rules
        for match in re.finditer(pattern, text or "")
    )
    return [
        (pii_type, *match.span())
        for pii_type, match, is_valid in matches
        if is_valid(match[0])
    ]


def edit_distance(pattern: Sequence, text: Sequence, anywhere: bool = False) -> int:
    """Return the Levenshtein distance to ``text``, or to its best-matching substring if ``anywhere`` is set."""
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold_case(text))


def assemble_conversations(turns: Sequence[dict]) -> dict[int, list[tuple[str, str]]]:
    def sort_key(row: dict) -> tuple:
        return (
            row["conv_id"],
            row["turn"] is None,
            row["turn"] or 0,
            row["role"] or "",
            row["text"] or "",
        )

    grouped = groupby(sorted(turns, key=sort_key), lambda row: row["conv_id"])
    return {conv_id: [sort_key(row)[3:] for row in rows] for conv_id, rows in grouped}
