"""Approximate matching of word sequences within a maximum edit distance."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple


class FuzzyMatch(NamedTuple):
    start: int
    end: int
    edits: int


def find_fuzzy_matches(
    pattern: Sequence[Hashable], text: Sequence[Hashable], max_edits: int
) -> Iterator[FuzzyMatch]:
    """Yield the spans of ``text`` within ``max_edits`` insertions, deletions and substitutions of ``pattern``.

    When spans end too close together to be separate occurrences, only the first with the fewest edits is kept.
    """
    min_spacing = max(len(pattern) - max_edits, 1)
    best_ends: list[tuple[int, int]] = []
    for end, edits in enumerate(
        _iter_edit_distances(pattern, text, free_start=True), 1
    ):
        if edits > max_edits:
            continue
        if not best_ends or end - best_ends[-1][0] >= min_spacing:
            best_ends.append((end, edits))
        elif edits < best_ends[-1][1]:
            best_ends[-1] = (end, edits)
    for end, edits in best_ends:
        reversed_window = text[max(end - len(pattern) - edits, 0) : end][::-1]
        length = (
            list(
                _iter_edit_distances(pattern[::-1], reversed_window, free_start=False)
            ).index(edits)
            + 1
        )
        yield FuzzyMatch(end - length, end, edits)


def _iter_edit_distances(
    pattern: Sequence[Hashable], text: Sequence[Hashable], free_start: bool
) -> Iterator[int]:
    """Yield the last row of the edit-distance matrix, column by column, using Myers' bit-vector algorithm (1999)."""
    symbol_masks: dict[Hashable, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    distance = len(pattern)
    all_rows_mask = (1 << distance) - 1
    last_row_mask = 1 << (distance - 1)
    vertical_pos, vertical_neg = all_rows_mask, 0
    for symbol in text:
        match_or_neg = symbol_masks.get(symbol, 0) | vertical_neg
        diagonal_zero = (
            ((match_or_neg & vertical_pos) + vertical_pos) ^ vertical_pos
        ) | match_or_neg
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        distance += bool(horizontal_pos & last_row_mask) - bool(
            horizontal_neg & last_row_mask
        )
        horizontal_pos = horizontal_pos << 1 | (not free_start)
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos)
        ) & all_rows_mask
        vertical_neg = horizontal_pos & diagonal_zero & all_rows_mask
        yield distance
