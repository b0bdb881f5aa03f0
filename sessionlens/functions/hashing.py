"""Seeded hashes that order or draw sessions reproducibly.

A draw depends only on the seed and the key, never on row order or
partitioning, so every rerun and every cluster layout picks the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)


def seeded_hash(key, seed: int) -> Column:
    """A 64-bit hash of ``key`` under ``seed``."""
    col = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(int(seed)), col)


def unit_uniform(key, seed: int) -> Column:
    """A value in [0, 1) that is uniform over keys and fixed by ``seed``."""
    return F.pmod(seeded_hash(key, seed), F.lit(1 << 53)).cast("double") / F.lit(_TWO_53)
