"""Incrementally maintained sums that support retractions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flightmill.sources.scratch import materialize
from flightmill.sources.store import Store


def apply_sum_deltas(
    store: Store, table: str, added: DataFrame, retracted: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compute ``stored + added - retracted`` for only the keys in ``added`` or ``retracted``.

    All three must have the same key and sum columns. A streaming aggregation cannot be used here,
    because it cannot retract a row that a later one supersedes.
    """
    sum_cols = [name for name in added.columns if name not in key]
    negated = retracted.withColumns({name: -col(name) for name in sum_cols})
    changes = materialize(added.unionByName(negated))
    combined = store.look_up(table, changes, key).unionByName(changes)
    return combined.groupBy(*key).agg(*[F.sum(name).alias(name) for name in sum_cols])
