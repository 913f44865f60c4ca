"""A Bloom filter stored as a table of 64-bit words, built with one aggregation and probed with one broadcast join."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.runtime import checkpoint

WORD_BITS = 64

# All bits for a key are set in a single word, so using more than this would saturate it.
_MAX_BITS_PER_KEY = 6


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over bigint keys. ``words`` has at most ``n_words`` rows, regardless of the key count."""

    words: DataFrame
    n_words: int
    bits_per_key: int

    @classmethod
    def of(cls, keys_df: DataFrame, key: str, n_keys: int, n_words: int) -> BloomFilter:
        optimal_n_hashes = round(math.log(2) * WORD_BITS * n_words / max(n_keys, 1))
        bits_per_key = min(max(optimal_n_hashes, 1), _MAX_BITS_PER_KEY)
        keys_by_word = keys_df.groupBy(_word_index(key, n_words).alias("bloom_word"))
        words_df = keys_by_word.agg(
            F.bit_or(_bit_mask(key, bits_per_key)).alias("bloom_bits")
        )
        return cls(checkpoint(words_df), n_words, bits_per_key)

    def sift(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key may be in the filter. False positives are possible, but false negatives are not."""
        mask = _bit_mask(key, self.bits_per_key)
        might_contain = (F.col("bloom_word") == _word_index(key, self.n_words)) & (
            F.col("bloom_bits").bitwiseAND(mask) == mask
        )
        return df.join(F.broadcast(self.words), might_contain, "left_semi")


def _word_index(key: str, n_words: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(n_words))


def _bit_mask(key: str, n_bits: int) -> Column:
    positions = (
        F.pmod(F.hash(F.col(key).cast("bigint"), F.lit(salt)), F.lit(WORD_BITS))
        for salt in range(n_bits)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
