"""Streaming deduplication of redelivered requests.

The delivery with the lowest message ID is canonical, however late it arrives. Spark's state store
holds only four numbers per UUID. The delivery rows themselves bypass the state store and are
compared with those aggregates in each batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    min_by,
    struct,
    xxhash64,
)

from flightmill.sources.store import Store

_SEEN_COLUMN = "seen"


def with_history(deliveries: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Union the input stream with one summary row per request in each batch.

    A summary row has only ``request_uuid`` and a ``seen`` struct of running aggregates: the
    delivery count, the lowest message ID, and whether ``value_cols`` differ between deliveries.
    """
    deliveries = _force_exchange_reuse(deliveries)
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    digest = xxhash64(*value_cols, *map(isnull, value_cols))
    stats = struct(
        count("*").alias("deliveries"),
        F.min("message_id").alias("lowest_id"),
        (F.min("digest") != F.max("digest")).alias("varies"),
    )
    hashed = deliveries.where(isnotnull("request_uuid")).withColumn("digest", digest)
    history = hashed.groupBy("request_uuid").agg(stats.alias(_SEEN_COLUMN))
    return deliveries.unionByName(history, allowMissingColumns=True)


def _force_exchange_reuse(deliveries: DataFrame) -> DataFrame:
    """Insert a shuffle so that all branches of the plan share the upstream computation.

    Spark only reuses identical exchanges. The generator prevents branch-specific predicate
    pushdown and column pruning below this exchange.
    """
    cores = deliveries.sparkSession.sparkContext.defaultParallelism
    return deliveries.repartition(cores, "message_id").select(
        inline(array(struct("*")))
    )


def get_request_changes(
    batch: DataFrame, value_cols: Sequence[str], store: Store, table: str
) -> tuple[DataFrame, DataFrame]:
    """Return the upserts in a :func:`with_history` batch and the stored rows they supersede.

    A request is upserted if it is new, or if its lowest-ID delivery so far differs from the stored
    row in ``value_cols``. The table is only read when a lower ID arrives for a request with
    conflicting deliveries.
    """
    row = struct("message_id", *value_cols)
    stats = col(_SEEN_COLUMN)
    batch_requests = (
        batch.where(isnotnull("request_uuid"))
        .groupBy("request_uuid")
        .agg(
            min_by(row, "message_id").alias("lowest"),
            count("message_id").alias("deliveries"),
            F.max(stats).alias(_SEEN_COLUMN),
        )
    )

    def filter_requests(condition: Column) -> DataFrame:
        return batch_requests.where(condition).select("request_uuid", "lowest.*")

    is_new = col("deliveries") == stats["deliveries"]
    is_lowest = col("lowest.message_id") == stats["lowest_id"]
    new = filter_requests(is_new)
    conflicts = filter_requests(~is_new & is_lowest & stats["varies"])
    if batch.where(stats["varies"]).isEmpty() or conflicts.isEmpty():
        return new, new.limit(0)
    stored = store.look_up(table, conflicts, ["request_uuid"])
    joined = conflicts.join(
        stored.select("request_uuid", row.alias("old")), "request_uuid"
    )
    changed = joined.where(struct(*value_cols) != col("old").dropFields("message_id"))
    return new.unionByName(changed.drop("old")), changed.select("request_uuid", "old.*")
