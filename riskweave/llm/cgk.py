"""Locality-sensitive hashing (LSH) for edit distance, using the CGK embedding and coordinate sampling.

At each step, a CGK walk (Chakraborty, Goldenberg and Koucky 2016) emits its current word, and a random bit derived
from the step and the word decides whether it advances. Walks over similar sequences diverge at an edit and quickly
resynchronize, so a small edit distance gives a small Hamming distance. Similar sequences therefore tend to collide
in a hash table keyed by a few sampled steps, and independent walks increase the collision probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from riskweave.llm.words import HASH_MULTIPLIER

_TABLES_PER_WALK = 12
_STEPS_PER_TABLE = 4
_WALK_COUNTS = (2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128)
_CALIBRATION_TRIALS = 1000
_EMBEDDED_WORDS = 1 << 20


@dataclass(frozen=True)
class RandomWalks:
    """Random parameters for a set of CGK walks.

    ``coins[step, walk]`` hashes a word to a random bit; ``samples[walk, table]`` lists a hash table's sampled steps.
    """

    coins: np.ndarray
    samples: np.ndarray

    @staticmethod
    def drawn(n_walks: int, n_steps: int, rng: np.random.Generator) -> RandomWalks:
        coins = rng.integers(0, 1 << 64, (n_steps, n_walks, 1), np.uint64) | np.uint64(
            1
        )
        # Sample one step from each of a few consecutive intervals, since adjacent steps often emit the same word.
        shape = (n_walks, _TABLES_PER_WALK, 1)
        spans = rng.uniform(min(4 * _STEPS_PER_TABLE, n_steps), n_steps, shape)
        fractions = (
            np.arange(_STEPS_PER_TABLE) + rng.random((*shape[:2], _STEPS_PER_TABLE))
        ) / _STEPS_PER_TABLE
        return RandomWalks(
            coins,
            (rng.random(shape) * (n_steps - spans) + fractions * spans).astype(
                np.int64
            ),
        )

    def keys(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the LSH keys, shaped (table, window), and a mask of those sampled entirely within their window."""
        n_steps, n_walks, _ = self.coins.shape
        embeddings = np.empty((n_steps, n_walks, len(starts)), np.uint64)
        positions = np.tile(starts, (n_walks, 1))
        for step, multipliers in enumerate(self.coins):
            np.multiply(
                words.take(positions, mode="clip"),
                positions < ends,
                out=embeddings[step],
            )
            positions += ((embeddings[step] * multipliers) >> np.uint64(63)).view(
                np.int64
            )
        walk_indices = np.arange(n_walks)[:, None]
        keys = np.arange(n_walks * _TABLES_PER_WALK, dtype=np.uint64).reshape(
            n_walks, -1, 1
        )
        for steps in np.moveaxis(self.samples, 2, 0):
            sampled = embeddings[steps, walk_indices]
            keys = (keys + sampled) * HASH_MULTIPLIER
        return keys.reshape(-1, len(starts)), sampled.reshape(-1, len(starts)) != 0

    def batches(self, count: int) -> list[slice]:
        batch_size = max(_EMBEDDED_WORDS // self.coins.size, 1)
        return [
            slice(start, start + batch_size) for start in range(0, count, batch_size)
        ]


class BloomFilter:
    """A single-hash Bloom filter with no false negatives and a false positive rate of about 1 in 30."""

    def __init__(self, hashes: np.ndarray):
        self._shift = np.uint64(64 - (24 * len(hashes) + 1).bit_length())
        self._present = np.zeros(1 << (64 - int(self._shift)), bool)
        self._present[(hashes >> self._shift).view(np.int64)] = True

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        return self._present[(hashes >> self._shift).view(np.int64)]


class WalkIndex:
    """An LSH index over the CGK embeddings of word sequences of similar length."""

    def __init__(
        self,
        walks: RandomWalks,
        words: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ):
        self.walks = walks
        keys, items = [], []
        for batch in walks.batches(len(starts)):
            batch_keys, in_bounds = walks.keys(words, starts[batch], ends[batch])
            keys.append(batch_keys[in_bounds])
            items.append(np.nonzero(in_bounds)[1] + batch.start)
        order = np.argsort(np.concatenate(keys))
        self._keys = np.concatenate(keys)[order]
        self._items = np.concatenate(items)[order].astype(np.int32)
        self._filter = BloomFilter(self._keys)

    @staticmethod
    def reaching(
        target_recall: float,
        words: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        max_edits: np.ndarray,
        seed: int,
    ) -> WalkIndex:
        """Build the index with the fewest walks that meets ``target_recall`` on copies given ``max_edits`` edits."""
        rng = np.random.default_rng(seed)
        trial_items = rng.integers(len(starts), size=_CALIBRATION_TRIALS)
        edited_copies = [
            _apply_random_edits(words[starts[item] : ends[item]], max_edits[item], rng)
            for item in trial_items
        ]
        offsets = np.cumsum([0, *map(len, edited_copies)])
        n_steps = 2 * int(np.median(ends - starts))
        for n_walks in _WALK_COUNTS:
            walks = RandomWalks.drawn(n_walks, n_steps, rng)
            hits = 0
            for batch in walks.batches(_CALIBRATION_TRIALS):
                original_keys, in_bounds = walks.keys(
                    words, starts[trial_items[batch]], ends[trial_items[batch]]
                )
                edited_keys, _ = walks.keys(
                    np.concatenate(edited_copies),
                    offsets[:-1][batch],
                    offsets[1:][batch],
                )
                hits += ((original_keys == edited_keys) & in_bounds).any(axis=0).sum()
            if hits >= target_recall * _CALIBRATION_TRIALS:
                return WalkIndex(walks, words, starts, ends)
        raise ValueError(
            f"{n_walks} walks reach a recall of only {hits / _CALIBRATION_TRIALS}; allow fewer edits or ask for less"
        )

    def collisions(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return the (item, window start) candidate pairs that share an LSH key."""
        candidates = set()
        for batch in self.walks.batches(len(starts)):
            keys, _ = self.walks.keys(words, starts[batch], ends[batch])
            bloom_mask = self._filter.passes(keys)
            keys = keys[bloom_mask]
            window_starts = starts[batch][np.nonzero(bloom_mask)[1]]
            bucket_starts = np.searchsorted(self._keys, keys)
            counts = np.searchsorted(self._keys, keys, "right") - bucket_starts
            entry_indices = np.repeat(
                bucket_starts - np.cumsum(counts) + counts, counts
            ) + np.arange(counts.sum())
            candidates.update(
                zip(
                    self._items[entry_indices].tolist(),
                    np.repeat(window_starts, counts).tolist(),
                )
            )
        return candidates


def _apply_random_edits(
    words: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of ``words`` with ``n_edits`` random insertions, deletions and substitutions."""
    edited = words.tolist()
    for edit_type, position, word in zip(
        *(rng.integers(1, 1 << 63, n_edits).tolist() for _ in range(3))
    ):
        position %= len(edited)
        n_removed, replacement = ((0, [word]), (1, []), (1, [word]))[edit_type % 3]
        edited[position : position + n_removed] = replacement
    return np.array(edited, np.uint64)
