"""Tokenization of UTF-8 text blocks into 64-bit word and n-gram hashes."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import cached_property

import numpy as np

from riskweave.llm.batches import lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
_NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Byte translation tables that map every word separator to a space. The LOWER variants also lowercase A-Z.
WHITESPACE_TABLE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
WHITESPACE_LOWER_TABLE = WHITESPACE_TABLE.lower()
ALPHANUMERIC_LOWER_TABLE = bytes.maketrans(
    _NOT_ALPHANUMERIC, b" " * len(_NOT_ALPHANUMERIC)
).lower()

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words:
    """A flattened word sequence for several texts. Text ``i`` spans words ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self._data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(self._data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self._starts = boundaries[::2] + 1
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(
            self._starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed in eight-byte chunks and vectorized across all words."""
        chunks = np.ndarray((len(self._data) - 7,), "<u8", self._data, strides=(1,))
        first_chunks = (
            chunks[self._starts] & _PREFIX_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        hashes = mix64(first_chunks + self.lengths.view(np.uint64) * HASH_MULTIPLIER)
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = self.lengths[pending] - offset
            next_chunks = (
                chunks[self._starts[pending] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ next_chunks)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            digest = hashlib.blake2b(
                self.spelled(index, index + 1)[0], digest_size=8
            ).digest()
            hashes[index] = int.from_bytes(digest)
        return hashes

    def spelled(self, start: int, end: int) -> list[bytes]:
        """Return the words from index ``start`` to ``end`` (exclusive) as byte strings."""
        if end <= start:
            return []
        return self._data[
            self._starts[start] : self._starts[end - 1] + self.lengths[end - 1]
        ].split()

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``size`` words that lies within a single text."""
        hashes = rolling_hashes(self.hashes, size)
        starts = np.flatnonzero(self.owners[: len(hashes)] == self.owners[size - 1 :])
        return starts, hashes[starts]

    def ngram_offsets(self, size: int) -> np.ndarray:
        """Return each text's offset into the arrays returned by ``ngrams``."""
        return lengths_to_offsets(np.maximum(self.counts - size + 1, 0))


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the polynomial hash of each sliding window of ``size`` word hashes."""
    count = max(len(hashes) - size + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, size):
        combined *= HASH_MULTIPLIER
        combined += hashes[offset : offset + count]
    return combined
