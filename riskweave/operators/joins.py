"""Join utilities for data with skewed keys."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.arrays import array_literal
from riskweave.operators.bloom_filter import WORD_BITS, BloomFilter
from riskweave.runtime import checkpoint

MAX_BROADCAST_KEYS = 2_000_000
HOT_KEY_ROWS = 200_000

_MAX_HOT_KEYS = 256
_MAX_SALTS = 4096
_SAMPLE_ROWS_PER_HOT_KEY = 100


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join ``df`` to a lookup table of any size that has one row per bigint ``key``.

    Adaptive query execution cannot split a skewed partition when the other side comes directly from an
    aggregation, as these lookups do. Instead, the most frequent keys with over ``hot_key_rows`` rows are salted and
    their lookup rows replicated. The salt is derived from the input partition ID, so it is stable across task retries.
    """
    salt_counts = _estimate_salt_counts(df, key, hot_key_rows)
    if not salt_counts:
        return df.join(lookup_df.hint("merge"), key, how)
    salt_count_map = F.map_from_arrays(
        array_literal(salt_counts, "bigint"), array_literal(salt_counts.values(), "int")
    )
    n_salts = F.coalesce(F.try_element_at(salt_count_map, F.col(key)), F.lit(1))
    salted_df = df.withColumn("salt", F.spark_partition_id() % n_salts)
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "salt"], how).drop("salt")


def _estimate_salt_counts(df: DataFrame, key: str, hot_key_rows: int) -> dict[int, int]:
    """Estimate the number of salt buckets per hot key. Sampling affects only the salting, never the join result."""
    fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / hot_key_rows)
    samples_per_salt = hot_key_rows * fraction
    counts_df = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    hot_keys_df = (
        counts_df.where(F.col("count") > samples_per_salt)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    return {
        hot_key: min(_MAX_SALTS, math.ceil(count / samples_per_salt))
        for hot_key, count in hot_keys_df.collect()
    }


@dataclass(frozen=True)
class KeySet:
    """The distinct keys of a batch, checkpointed and counted so that only small sets are broadcast."""

    keys: DataFrame
    key: str
    n_keys: int
    max_broadcast: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, max_broadcast: int = MAX_BROADCAST_KEYS
    ) -> KeySet:
        keys_df = checkpoint(df.select(key).distinct())
        return cls(keys_df, key, keys_df.count(), max_broadcast)

    @property
    def is_small(self) -> bool:
        return self.n_keys <= self.max_broadcast

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the keys in this set with a left semi join, preserving duplicate rows."""
        if self.is_small:
            return df.join(F.broadcast(self.keys), self.key, "left_semi")
        return join_lookup(df, self.keys, self.key, "left_semi")

    def count_by(self, df: DataFrame, *columns: str) -> DataFrame:
        """Count the rows whose key is in this set, grouped by ``columns``. Only aggregated counts are shuffled."""
        if self.is_small:
            return self.restrict(df).groupBy(*columns).count()
        key_counts_df = df.groupBy(self.key, *columns).count()
        matched_df = key_counts_df.join(self.keys, self.key, "left_semi")
        return matched_df.groupBy(*columns).agg(F.sum("count").alias("count"))

    def prefilter(self, df: DataFrame) -> DataFrame:
        """Drop as many non-matching rows as possible without a shuffle, keeping every row whose key is in this set.

        Intended for rows that are later aggregated and joined to the batch. Sets too large to broadcast are
        approximated by a Bloom filter of ``max_broadcast`` words. Below one bit per key the filter would drop few
        rows, so it is cheaper to skip it and aggregate the non-matching rows too.
        """
        if self.is_small:
            return self.restrict(df)
        return (
            self._bloom_filter.sift(df, self.key)
            if self.n_keys <= WORD_BITS * self.max_broadcast
            else df
        )

    @cached_property
    def _bloom_filter(self) -> BloomFilter:
        return BloomFilter.of(self.keys, self.key, self.n_keys, self.max_broadcast)
