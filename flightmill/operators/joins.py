"""Join helpers for handling skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    desc,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from flightmill.functions.conditions import all_of, null_safe_isin

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
SALTS = 1024
_HOT_KEYS = 1000
_BYTES_PER_VALUE = 16


def join_with_nulls(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns from the left side."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Scan a table and return whether its estimated size is within the broadcast limit."""
    string_cols = [col(name).cast("string") for name in table.columns]
    row_bytes = octet_length(concat_ws("", *string_cols)) + _BYTES_PER_VALUE * len(
        string_cols
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized lookup table if it fits the broadcast limit.

    Larger tables use a shuffle join. Because the table is materialized, it feeds the join
    directly, which is the plan shape adaptive query execution needs to split skewed partitions.
    """
    return broadcast(table) if fits_broadcast(table) else table


def get_distinct_keys(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys of ``changes``, broadcast if small so that joins avoid a shuffle."""
    return broadcast_if_small(changes.select(*keys).distinct())


def prefilter(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter ``rows`` with a broadcast semi-join against ``keys_df`` to reduce a later shuffle.

    If the keys are too large to broadcast, all rows are returned, so the caller must still join
    on the keys afterwards.
    """
    keys_df = keys_df.select(*keys).distinct()
    if not fits_broadcast(keys_df):
        return rows
    return rows.join(broadcast(keys_df), list(keys), "left_semi").select(*rows.columns)


def has_hot_key(rows: DataFrame, key: str, min_rows: int) -> Column:
    """Return a predicate matching the most frequent keys with at least ``min_rows`` rows.

    Use it to process hot keys in a separate branch. The predicate is never null. If there are no
    hot keys it is a constant, so the optimizer prunes that branch from the plan.
    """
    key_counts = rows.groupBy(key).count().where(col("count") >= min_rows)
    return null_safe_isin(
        key, [row[key] for row in key_counts.orderBy(desc("count")).take(_HOT_KEYS)]
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join skewed ``rows`` to ``lookup_df``, which has few rows per key.

    Adaptive query execution cannot split a skewed join directly above an aggregation, and
    ``lookup_df`` is expected to come from one. Rows are therefore salted by a hash of the
    ``salt_by`` column, and each lookup row is replicated only to the salts that its key uses.
    """
    salted_df = rows.withColumn("_salt", pmod(xxhash64(salt_by), lit(SALTS)))
    replicated_lookup = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
