"""Deterministic Poisson bootstrap weights for the trees of a random forest.

The uniform variate for a row and tree is ``hash_to_uniform(xxhash64(record_id, tree), seed)``.
XXH64 chains its inputs, so a task receives only the ``record_id`` hash and extends it per tree.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit, xxhash64

# Poisson(1) CDF: the probability that a tree samples a row at most 0, 1, 2, ... times.
POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(16)])
_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


def hash_seed(spark: SparkSession, seed: int) -> int:
    """Hash a seed for use with :func:`draw_bootstrap_weights`."""
    return spark.range(1, numPartitions=1).select(xxhash64(lit(seed))).first()[0]


def draw_bootstrap_weights(
    id_hashes: np.ndarray, num_trees: int, seed_hash: int
) -> np.ndarray:
    """Return a Poisson weight for each tree and row, derived from the hashed ids and seed."""
    prime1, prime2, prime3, prime4, prime5 = _PRIMES
    row_states = id_hashes.view(np.uint64) + prime5
    seed_state = np.int64([seed_hash]).view(np.uint64) + prime5
    weights = np.zeros((num_trees, len(id_hashes)), np.uint8)
    for tree_key, tree_weights in zip(
        np.arange(num_trees, dtype=np.uint64) * prime1, weights
    ):
        row_tree_hashes = _avalanche(
            _rotate_left((row_states + 4) ^ tree_key, 23) * prime2 + prime3
        )
        seeded = (seed_state + 8) ^ (
            _rotate_left(row_tree_hashes * prime2, 31) * prime1
        )
        uniforms = (_avalanche(_rotate_left(seeded, 27) * prime1 + prime4) >> 11).view(
            np.int64
        ) * 2.0**-53
        for threshold in POISSON_CDF[POISSON_CDF < uniforms.max(initial=0)]:
            tree_weights += uniforms > threshold
    return weights


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    return (words << bits) | (words >> (64 - bits))


def _avalanche(words: np.ndarray) -> np.ndarray:
    for shift, prime in zip((33, 29), _PRIMES[1:]):
        words ^= words >> shift
        words *= prime
    words ^= words >> 32
    return words
