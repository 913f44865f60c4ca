"""Sparse suffix array construction using mergesort with hash-based comparisons."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np

from riskweave.llm.batches import find_run_starts

HASH_BASE = 0xD6E8FEB86659FD93

# Maps (left positions, right positions, length limits) to the longest common prefix (LCP) length of each pair.
LcpFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SuffixArray:
    """``ranks[i]`` is the sort rank of suffix ``i``; ``common[r]`` is the LCP length of ranks ``r`` and ``r - 1``."""

    ranks: np.ndarray
    common: np.ndarray

    def longest_matches(self) -> np.ndarray:
        """Return the length of the longest prefix that each suffix shares with any other."""
        return np.maximum(self.common, np.append(self.common[1:], 0))[self.ranks]

    def classes(self, length: int, suffixes: np.ndarray) -> np.ndarray:
        """Return equivalence class ids for ``suffixes``, grouping them by their first ``length`` bytes."""
        return np.cumsum(self.common < length)[self.ranks[suffixes]]


def compute_powers(base: int, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base``, modulo 2**64."""
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, out=factors)


def compute_prefix_hashes(text: bytes | memoryview, powers: np.ndarray) -> np.ndarray:
    """Return the polynomial hash of every prefix, starting with the empty prefix."""
    hashes = np.zeros(len(text) + 1, np.uint64)
    np.multiply(np.frombuffer(text, np.uint8), powers[: len(text)], out=hashes[1:])
    return np.cumsum(hashes, out=hashes)


def sort_suffixes(
    text: bytes,
    starts: np.ndarray,
    lengths: np.ndarray,
    groups: np.ndarray,
    base: int = HASH_BASE,
) -> SuffixArray:
    """Sort the strings ``text[start : start + length]`` within each run of equal ``groups``.

    Two strings are compared in logarithmic time: a binary search over prefix hashes finds their longest common
    prefix, and the next byte determines their order. Adjacent results are then checked byte by byte, which
    verifies the entire ordering. If that reveals a hash collision, the sort falls back to bytewise comparisons.
    """
    run_starts = find_run_starts(groups)
    successors = np.delete(np.arange(len(starts)), run_starts)
    for lcp_fn in (_make_hashed_lcp(text, base), _make_bytewise_lcp(text)):
        compare = _make_comparator(text, starts, lengths, lcp_fn)
        order = _mergesort(compare, run_starts, len(starts))
        left = order[successors - 1]
        right = order[successors]
        signs, lcp = compare(left, right)
        adjacent_pairs = zip(
            starts[left].tolist(), starts[right].tolist(), lcp.tolist()
        )
        if (signs <= 0).all() and all(
            text[a : a + length] == text[b : b + length]
            for a, b, length in adjacent_pairs
        ):
            break
    lcp_array = np.zeros(len(starts), np.int64)
    lcp_array[successors] = lcp
    return SuffixArray(np.argsort(order), lcp_array)


def _make_hashed_lcp(text: bytes, base: int) -> LcpFunction:
    powers = compute_powers(base, len(text) + 1)
    prefix_hashes = compute_prefix_hashes(text, powers)

    def compute_lcp(
        left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        left_prefix = prefix_hashes[left]
        right_prefix = prefix_hashes[right]
        # Scale each side by the other's power to align the two polynomials without division.
        left_scale = powers[right]
        right_scale = powers[left]
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(int(limits.max(initial=0)).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), limits)
            left_hashes = (prefix_hashes[left + candidate] - left_prefix) * left_scale
            lcp = np.where(
                left_hashes
                == (prefix_hashes[right + candidate] - right_prefix) * right_scale,
                candidate,
                lcp,
            )
        return lcp

    return compute_lcp


def _make_bytewise_lcp(text: bytes) -> LcpFunction:
    def compute_lcp(
        left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        pairs = (
            [text[a : a + limit], text[b : b + limit]]
            for a, b, limit in zip(left, right, limits)
        )
        return np.array([len(commonprefix(pair)) for pair in pairs], np.int64)

    return compute_lcp


def _make_comparator(
    text: bytes, starts: np.ndarray, lengths: np.ndarray, lcp_fn: LcpFunction
) -> Callable:
    """Build a comparator that maps two arrays of string indices to signed comparison results and LCP lengths."""
    data = np.frombuffer(text + b"\0", np.uint8)

    def compare(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        limits = np.minimum(lengths[left], lengths[right])
        lcp = lcp_fn(starts[left], starts[right], limits)
        byte_diffs = (
            data[starts[left] + lcp].astype(np.int64) - data[starts[right] + lcp]
        )
        return np.where(lcp < limits, byte_diffs, lengths[left] - lengths[right]), lcp

    return compare


def _mergesort(compare: Callable, run_starts: np.ndarray, count: int) -> np.ndarray:
    """Sort all groups at once with bottom-up mergesort, ranking each item in its sibling run by binary search."""
    sizes = np.diff(run_starts, append=count)
    group_starts = np.repeat(run_starts, sizes)
    group_ends = np.repeat(run_starts + sizes, sizes)
    positions = np.arange(count)
    order = np.arange(count)
    width = 1
    while width < sizes.max(initial=0):
        starts = positions - (positions - group_starts) % (2 * width)
        midpoints = np.minimum(starts + width, group_ends)
        in_first_run = positions < midpoints
        low = np.where(in_first_run, midpoints, starts)
        high = np.where(
            in_first_run, np.minimum(midpoints + width, group_ends), midpoints
        )
        active = np.flatnonzero(low < high)
        while len(active):
            probes = (low[active] + high[active]) // 2
            signs, _ = compare(order[probes], order[active])
            is_after_probe = np.where(in_first_run[active], signs < 0, signs <= 0)
            low[active[is_after_probe]] = probes[is_after_probe] + 1
            high[active[~is_after_probe]] = probes[~is_after_probe]
            active = active[low[active] < high[active]]
        order[positions + low - midpoints] = order.copy()
        width *= 2
    return order
