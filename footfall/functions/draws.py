"""Deterministic pseudorandom values generated by hashing a row's key.

Unlike `rand`, they do not depend on row order or partitioning, so task retries and reruns produce
the same values. Different salts give independent values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_key(seed: int, salt: str, *key_cols: str) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols)


def random_index(size: int, seed: int, salt: str, *key_cols: str) -> Column:
    """Return a uniformly distributed integer in [0, `size`)."""
    return F.pmod(random_key(seed, salt, *key_cols), F.lit(size))


def random_uniform(seed: int, salt: str, *key_cols: str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(random_key(seed, salt, *key_cols), 11) / float(2**53)
