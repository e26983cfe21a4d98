"""Deterministic pseudo-random values derived by hashing a row key.

Unlike ``rand()`` and ``uuid()``, they are stable across task retries, repartitioning and the
addition of other rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    sha2,
    shiftrightunsigned,
    xxhash64,
)

_DOUBLE_BITS = 53


def hash_to_uniform(key: Column | str, seed: int) -> Column:
    """Hash a key to a uniform value in [0, 1). Different seeds give independent values."""
    bits = shiftrightunsigned(xxhash64(lit(seed), key), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)


def name_based_uuid(name: Column) -> Column:
    """Build a version 8 UUID (RFC 9562) from the SHA-256 hash of the name."""
    return regexp_replace(
        sha2(name, 256), r"^(.{8})(.{4})(.{3})(.{3})(.{12}).*", r"$1-$2-8$3-a$4-$5"
    )
