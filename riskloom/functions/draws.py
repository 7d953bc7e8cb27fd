"""Deterministic pseudo-random values hashed from a row's key, stable across retries, reruns and repartitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def draw(keys: Sequence[str], salt: str, seed: int) -> Column:
    """Return a uniform 64-bit hash. Different salts give independent values; distinct bigint keys never collide."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def uniform_hash(keys: Sequence[str], salt: str, seed: int) -> Column:
    """Hash the key columns to a uniform value in [0, 1)."""
    return shiftrightunsigned(draw(keys, salt, seed), 11) / float(1 << 53)
