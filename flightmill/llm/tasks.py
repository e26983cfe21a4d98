"""Helpers for running this package's NumPy functions inside Spark tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightmill.llm.arrays import SLICE_BYTES, text_slices
from flightmill.operators.joins import broadcast_if_small
from flightmill.sources.package import ship_package

# The columns of a record batch, as Arrow arrays, NumPy arrays or lists.
Columns = tuple

_STRIPE_VALUES = 1 << 13
_BRANCHING = 256


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total UTF-8 size of ``text``, which jobs use to choose their parallelism."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, cast to long, and ``text``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), col("text").alias("text")
    )


def exclude_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join against the materialized ``excluded_ids(doc_id)``, broadcasting it if small."""
    join_key = unique_column_name(docs, "unwanted")
    excluded_ids = broadcast_if_small(excluded_ids.toDF(join_key))
    return docs.join(excluded_ids, col("doc_id") == col(join_key), "left_anti")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches; it must yield columns matching ``schema``."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return rows.mapInArrow(run, schema)


def map_groups(
    rows: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` per group to produce ``schema``'s columns. Groups must be of bounded size."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return rows.groupBy(*keys).applyInArrow(run, schema)


def sum_over_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``func`` to each batch and sum the results, which must share one bounded ``shape``.

    Partial sums are split into stripes and tree-aggregated to limit how much any one task merges.
    """
    n_stripes = max(math.prod(shape) // _STRIPE_VALUES, 1)
    schema = "stripe int, part long, values binary"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = sum(map(func, batches), np.zeros(shape))
        if total.any():
            values = [
                stripe.tobytes() for stripe in np.array_split(total.ravel(), n_stripes)
            ]
            yield range(n_stripes), [
                TaskContext.get().partitionId()
            ] * n_stripes, values

    def sum_stripe(partial_sums: pa.Table) -> Columns:
        total = sum(
            map(np.frombuffer, partial_sums.sort_by("part")["values"].to_pylist())
        )
        return (
            [partial_sums["stripe"][0].as_py()],
            [partial_sums["branch"][0].as_py()],
            [total.tobytes()],
        )

    sums = map_batches(rows, sum_partition, schema)
    n_partitions = rows.rdd.getNumPartitions()
    while n_partitions > 1:
        branches = sums.withColumn("branch", expr(f"part div {_BRANCHING}"))
        sums = map_groups(branches, ["stripe", "branch"], sum_stripe, schema)
        n_partitions = -(-n_partitions // _BRANCHING)
    values = b"".join(sums.toArrow().sort_by("stripe")["values"].to_pylist())
    return np.frombuffer(values).reshape(shape) if values else np.zeros(shape)


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split document batches into slices of about ``limit`` bytes of text."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], limit)
    )


def with_text_annotations(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add ``schema``'s columns by applying ``func`` to slices of about ``limit`` bytes of text.

    Only the ``text`` column is sent to Python workers, and no shuffle is needed.
    """
    ship_package(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(texts[row_slice]), arrow_schema)
            for row_slice in text_slices(texts, limit)
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Mark the UDF nondeterministic so a downstream filter on its output doesn't evaluate it twice.
    annotate_udf = arrow_udf(run, spark_schema).asNondeterministic()
    result_col = unique_column_name(docs, "result")
    annotated = docs.withColumn(result_col, annotate_udf("text"))
    return annotated.withColumns(
        {name: col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
