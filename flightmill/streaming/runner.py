"""Write a stream to a store, committing one version per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flightmill.session import default_settings
from flightmill.sources.files import Folder
from flightmill.sources.store import Store, Table

BatchWriter = Callable[[DataFrame, int], Mapping[str, DataFrame]]

_BATCH_PREFIX = "batch-"

# Redeliveries and late rows count however late they arrive, so there is no watermark to evict
# state. RocksDB keeps state on disk, and changelogs keep checkpoint size proportional to the batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and output options for a streaming query.

    A batch is triggered every ``interval``. With ``drain``, the query instead processes all
    available data and stops. ``show`` prints the first rows of each batch's output. Deltas are
    compacted every ``fold_every`` batches so that readers open fewer directories; 0 disables this.
    """

    interval: str = "10 seconds"
    drain: bool = False
    show: bool = False
    fold_every: int = 100


def start_stream(
    stream: DataFrame, store: Store, process_batch: BatchWriter, options: StreamOptions
) -> StreamingQuery:
    """Append ``process_batch(batch, batch_id)`` to the store for every non-empty batch.

    All tables of a batch are committed atomically under its batch ID, so replaying a batch after a
    crash is idempotent. The checkpoint is located inside the store, which keeps the batch IDs and
    the output together.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"{_BATCH_PREFIX}{batch_id}"
        batch.persist()
        try:
            # count() evaluates every partition, which a stateful batch requires even if skipped.
            if batch.count() and not store.holds(label):
                tables = process_batch(batch, batch_id)
                for df in tables.values() if options.show else ():
                    df.show()
                store.append(label, **tables)
        finally:
            batch.unpersist()
        if options.fold_every and (batch_id + 1) % options.fold_every == 0:
            store.fold_deltas()

    spark = stream.sparkSession
    trigger = (
        {"availableNow": True}
        if options.drain
        else {"processingTime": options.interval}
    )
    # State partitions are fixed at the first start and never coalesced: default to one per core.
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with default_settings(spark, {**_STATE_SETTINGS, **shuffle_settings}):
        return (
            stream.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", _resolve_checkpoint(store))
            .trigger(**trigger)
            .start()
        )


def _resolve_checkpoint(store: Store) -> str:
    """Return the checkpoint path, raising if the store has batches but no checkpoint.

    Without it, batch IDs would restart at 0 and new batches would be skipped as already committed.
    """
    checkpoint = Folder(store.spark, f"{store.location}/_checkpoint")
    if not checkpoint.names() and any(
        v.label.startswith(_BATCH_PREFIX) for v in store.versions()
    ):
        raise FileNotFoundError(
            f"{store.location} holds batches, but {checkpoint.path} is gone"
        )
    return checkpoint.path


def materialize_aggregation(
    totals: DataFrame,
    location: str,
    name: str,
    key: Sequence[str],
    options: StreamOptions,
) -> StreamingQuery:
    """Materialize a streaming aggregation as a table, upserting only the groups that changed."""
    store = Store(totals.sparkSession, location).create(**{name: Table(totals, key)})
    return start_stream(totals, store, lambda batch, _: {name: batch}, options)
