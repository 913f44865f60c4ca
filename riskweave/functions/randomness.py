"""Deterministic pseudorandom values derived from a seed and a row's key.

Results are reproducible regardless of row order, partitioning or task retries. ``purpose`` salts the
hash so that draws sharing a seed stay independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 123


def random_hash(purpose: str, seed: int, *keys: Column | str) -> Column:
    """Return a seeded 64-bit hash of the keys. It is collision-free for a single bigint key."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), *keys)


def random_uniform(purpose: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(random_hash(purpose, seed, *keys), 11) / float(2**53)
