"""Uniform random shuffle into exactly sized shards, using a single exchange (Gustedt, 2003).

In a uniform permutation, the row counts sent from each input partition to each output range form a
multivariate hypergeometric matrix. That matrix is sampled first. Each partition then randomly
assigns its rows to match its row of the matrix, and each output range is permuted again.

Shards are split into equal *blocks* of consecutive slots, one per shuffle partition, so a shard can
be much larger than a single task could handle. The full matrix is never materialized: each task
computes its own row from a shared seed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number, spark_partition_id, struct
from pyspark.sql.types import StructType

from flightmill.llm import tasks
from flightmill.llm.arrays import counts_to_offsets, get_parent_indices
from flightmill.sources.scratch import materialize_as_parquet


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, is_file_scan: bool = False
) -> DataFrame:
    """Add ``shard`` and a contiguous, zero-based ``slot``. Shard sizes differ by at most one row.

    Every permutation is equally likely. The result is deterministic for the same files and
    settings, even across task retries. The input is materialized first to keep its partitioning
    and order stable; set ``is_file_scan`` to skip that copy when reading directly from files.

    Values are never inspected, so duplicate rows and rows with nulls or empty or long text each
    get their own slot. If there are fewer rows than shards, the last shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    tasks.ship_package(docs.sparkSession)
    rows = docs.drop("shard", "slot").select(struct("*").alias("row"))
    rows = rows if is_file_scan else materialize_as_parquet(rows)
    partition_sizes = _partition_sizes(rows)
    blocks_per_shard = -(-tasks.get_shuffle_partitions(docs) // num_shards)
    routing_schema = StructType.fromDDL("block int, first_slot long, turn long")
    schema = StructType([*rows.schema, *routing_schema])

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        block_sizes = _split_evenly(
            _split_evenly(partition_sizes.sum(), num_shards), blocks_per_shard
        )
        first_slots = (np.cumsum(block_sizes, axis=1) - block_sizes).ravel()
        rng = np.random.default_rng([seed, partition_id, partition_id + 1])
        blocks = rng.permutation(
            get_parent_indices(
                sample_hypergeometric_row(
                    partition_sizes, block_sizes.ravel(), partition_id, seed
                )
            )
        )
        offset = 0
        for batch in batches:
            batch_blocks = blocks[offset : offset + len(batch)]
            offset = offset + len(batch)
            if offset > len(blocks):
                break
            routing_cols = [
                batch_blocks.astype(np.int32),
                first_slots[batch_blocks],
                rng.integers(2**63, size=len(batch_blocks)),
            ]
            yield pa.record_batch([batch["row"], *routing_cols], schema.names)
        if offset != len(blocks):
            raise RuntimeError(
                "the input's partitions changed; don't set is_file_scan for it"
            )

    shuffled = rows.mapInArrow(assign_blocks, schema).repartitionById(
        num_shards * blocks_per_shard, "block"
    )
    shard = expr(f"int(block div {blocks_per_shard})")
    index_in_block = row_number().over(Window.partitionBy("block").orderBy("turn")) - 1
    sharded = shuffled.withColumns(
        {"shard": shard, "slot": col("first_slot") + index_in_block}
    )
    return sharded.select("row.*", "shard", "slot")


def sample_hypergeometric_row(
    row_sums: np.ndarray, column_sums: np.ndarray, partition_id: int, seed: int
) -> np.ndarray:
    """Sample one row of a hypergeometric matrix with the given row and column sums.

    The partition range is bisected repeatedly, and the column counts are split between the halves
    using a generator seeded by that range. All tasks therefore agree on the splits they share.
    """
    if partition_id >= len(row_sums):
        return np.zeros_like(column_sums)
    offsets = counts_to_offsets(row_sums)
    low = 0
    high = len(row_sums)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        lower_counts = sample_without_replacement(
            column_sums, offsets[middle] - offsets[low], rng
        )
        if partition_id < middle:
            column_sums, high = lower_counts, middle
        else:
            column_sums = column_sums - lower_counts
            low = middle
    return column_sums


def sample_without_replacement(
    population_counts: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``size`` items without replacement and return the count for each category.

    NumPy's built-in sampler is limited to a billion items. Here, each item is selected by an
    independent Bernoulli trial, and the small surplus or shortfall is corrected the same way. No
    step favours any item, so the sample is exactly uniform.
    """
    sample_counts = np.zeros_like(population_counts)
    while shortfall := size - sample_counts.sum():
        pool = population_counts - sample_counts if shortfall > 0 else sample_counts
        sample_counts += np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sample_counts


def _split_evenly(totals: np.ndarray, num_parts: int) -> np.ndarray:
    """Split each total along a new last axis into parts that differ by at most one."""
    return (np.expand_dims(totals, -1) + np.arange(num_parts)[::-1]) // num_parts


def _partition_sizes(rows: DataFrame) -> np.ndarray:
    counts = dict(rows.groupBy(spark_partition_id()).count().collect())
    return np.array(
        [
            counts.get(partition_id, 0)
            for partition_id in range(max(counts, default=0) + 1)
        ]
    )
