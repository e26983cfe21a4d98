"""Skew-resistant row numbering, top-N selection and medians per group.

A plain window function sends a whole group to one task. These operators either reduce groups
before the shuffle or distribute them across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from flightmill.functions.numbers import integer_divide
from flightmill.operators.joins import broadcast_if_small, join_with_nulls
from flightmill.session import default_settings
from flightmill.sources.scratch import materialize

Order = Sequence[Column | str]

# By default, Spark applies window group limits up to this rank map-side, before the shuffle.
SHALLOW_LIMIT = 1000
_TRIM_AT_ANY_RANK = {"spark.sql.optimizer.windowGroupLimitThreshold": str(2**31 - 1)}
_LANES = 256
_BAND_SAMPLE = 4096
_NUMBERS_PER_ROW = 10_000


def first_per_key(rows: DataFrame, key: Sequence[str], order: Order) -> DataFrame:
    """Return the row with the lowest ``order`` values per key. Null sorts first and NaN last."""
    return _select_one_per_key(rows, key, order, min_by)


def last_per_key(rows: DataFrame, key: Sequence[str], order: Order) -> DataFrame:
    """Return the row with the highest ``order`` values per key. Null sorts first and NaN last."""
    return _select_one_per_key(rows, key, order, max_by)


def _select_one_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Order,
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = struct(*[name for name in rows.columns if name not in key])
    aggregated = rows.groupBy(*key).agg(agg_func(values, struct(*order)).alias("_row"))
    return aggregated.select(*key, "_row.*").select(*rows.columns)


def largest(counts: DataFrame, size: str, keys: Sequence[str], limit: int) -> DataFrame:
    """Return the top rows by ``size``, then ``keys`` (nulls first), with a 1-based ``position``."""
    top_rows = counts.orderBy(desc(size), *keys).limit(limit)
    entry = struct(-col(size), *keys, struct(*counts.columns).alias("_row"))
    sorted_rows = top_rows.agg(sort_array(collect_list(entry))["_row"].alias("_rows"))
    ranked = sorted_rows.select(posexplode("_rows").alias("_place", "_row"))
    return ranked.select((col("_place") + 1).alias("position"), "_row.*")


def running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Order,
    weight: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add per-group sums of ``weight``: ``before`` over preceding rows and ``total`` over all rows.

    Without a weight each row counts as 1, so ``before`` is its 0-based position. Rows that tie on
    ``order`` share a partition, so pre-aggregate heavily duplicated rows into a weight.

    Range partitioning splits large groups across partitions. Each partition computes local sums
    and combines them with broadcast offsets and totals. Only a partition's first and last groups
    can span other partitions, so the broadcast has at most two rows per partition.
    ``slices`` sets the number of partitions; by default Spark chooses it.
    """
    partitioned = rows.repartitionByRange(*([slices] if slices else []), *group, *order)
    if not group and not weight:
        return _running_counts_by_partition(partitioned, order)
    weighted = materialize(
        partitioned.withColumns(
            {
                "_slice": spark_partition_id(),
                "_weight": col(weight) if weight else lit(1),
                "_table": lit(True),
            }
        )
    )
    group = list(group) or ["_table"]
    local_keys = [*group, "_slice"]

    def build_window_sums(
        partition_by: Sequence[str], order_by: Order
    ) -> tuple[Column, Column]:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        unbounded = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum("_weight").over(running) - col("_weight"), F.sum("_weight").over(
            unbounded
        )

    partition_offset, group_total = build_window_sums(group, ["_slice"])
    offsets = (
        weighted.groupBy(*local_keys)
        .agg(F.sum("_weight").alias("_weight"))
        .withColumns({"_offset": partition_offset, "_total": group_total})
        .where(col("_total") > col("_weight"))
        .drop("_weight")
    )
    local_prefix_sum, local_total = build_window_sums(local_keys, order)
    repartitioned = weighted.repartitionById(
        max(weighted.rdd.getNumPartitions(), 1), "_slice"
    )
    return (
        join_with_nulls(repartitioned, broadcast(offsets), local_keys, "left")
        .withColumns(
            {
                "before": coalesce("_offset", lit(0)) + local_prefix_sum,
                "total": coalesce("_total", local_total),
            }
        )
        .select(*rows.columns, "before", "total")
    )


def _running_counts_by_partition(partitioned: DataFrame, order: Order) -> DataFrame:
    """Compute ungrouped, unweighted :func:`running_totals` without reshuffling the rows.

    Row ids are consecutive within a partition, so each sorted partition only needs an offset.
    """
    index_columns = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
        "_table": lit(True),
    }
    indexed = materialize(
        partitioned.sortWithinPartitions(*order).withColumns(index_columns)
    )
    global_window = Window.partitionBy("_table")
    partition_offset = F.sum("_rows").over(global_window.orderBy("_slice")) - col(
        "_rows"
    )
    offsets = (
        indexed.groupBy("_table", "_slice")
        .agg(count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select(
            "_slice",
            (partition_offset - col("_first")).alias("_offset"),
            F.sum("_rows").over(global_window).alias("_total"),
        )
    )
    return (
        join_with_nulls(indexed, broadcast(offsets), ["_slice"])
        .withColumns({"before": col("_place") + col("_offset"), "total": col("_total")})
        .select(*partitioned.columns, "before", "total")
    )


def with_positions(rows: DataFrame, group: Sequence[str], order: Order) -> DataFrame:
    """Add ``position``, the 0-based row number within each group."""
    ranked = running_totals(rows, group, order)
    return ranked.select(*rows.columns, col("before").alias("position"))


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Order,
    limit: int,
    limit_col: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 0-based ``position``.

    ``limit_col`` names a column that can lower the limit per group. A partial top-N, salted by
    input partition, runs first so that no task receives too much of a skewed group.
    """

    def apply_limit(ranked: DataFrame, rank: Column) -> DataFrame:
        return ranked.where(
            (rank <= limit) & (rank <= col(limit_col) if limit_col else True)
        )

    def take_top_n(candidates: DataFrame, *salt_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*group, *salt_cols).orderBy(*order))
        return apply_limit(candidates.withColumn("_rank", rank), col("_rank"))

    if limit <= SHALLOW_LIMIT:
        local_top = take_top_n(
            rows.withColumn("_lane", spark_partition_id() % _LANES), "_lane"
        )
        position = (col("_rank") - 1).cast("long")
        return take_top_n(local_top).select(*rows.columns, position.alias("position"))

    # A group may still be too large for one task, so number its rows across range partitions.
    with default_settings(rows.sparkSession, _TRIM_AT_ANY_RANK):
        local_top = materialize(
            take_top_n(rows.withColumn("_lane", spark_partition_id()), "_lane")
        )
    ranked = with_positions(local_top, group, [*order, "_lane", "_rank"])
    return apply_limit(ranked, col("position") + 1).select(*rows.columns, "position")


def top_n_by_depth(
    rows: DataFrame,
    depths: DataFrame,
    keys: Sequence[str],
    order: Order,
    group: Sequence[str] | None = None,
) -> DataFrame:
    """Join rows to materialized ``depths`` on ``keys`` and keep each group's first ``depth`` rows.

    ``group`` defaults to ``keys``. Spark only applies a map-side limit that is constant across
    groups, so the few groups deeper than ``SHALLOW_LIMIT`` are ranked in a separate pass.
    """
    is_deep = col("depth") > SHALLOW_LIMIT
    limits = dict(depths.groupBy(is_deep).agg(F.max("depth")).collect()) or {False: 0}

    def rank_groups(deep: bool) -> DataFrame:
        candidates = rows.join(
            broadcast_if_small(depths.where(is_deep == deep)), list(keys)
        )
        return top_n_per_group(candidates, group or keys, order, limits[deep], "depth")

    return reduce(DataFrame.unionByName, map(rank_groups, limits))


def compute_sort_bands(
    rows: DataFrame, columns: Sequence[str], num_bands: int
) -> list[Column]:
    """Return an order-preserving band index below ``num_bands`` for each column, nulls last.

    Each band holds about four times as many rows as the previous one. The boundaries come from a
    small sample, which affects band sizes but never the sort order.
    """

    def bucketize(column: str, values: list) -> Column:
        bounds = [
            values[len(values) // 4**step] for step in range(1, num_bands) if values
        ]
        return sum(
            (when(col(column) <= bound, 0).otherwise(1) for bound in bounds), lit(0)
        )

    sample = rows.select(*columns).sample(
        _BAND_SAMPLE / max(rows.count(), _BAND_SAMPLE), seed=1
    )
    sorted_values = sample.agg(
        *[sort_array(collect_list(name)) for name in columns]
    ).first()
    return list(map(bucketize, columns, sorted_values))


def explode_range(rows: DataFrame, name: str, start: Column, end: Column) -> DataFrame:
    """Explode each row into one row per integer in ``[start, end)``, stored in column ``name``.

    Long ranges are split into chunks and repartitioned across the cluster before being expanded.
    """
    chunks = (
        rows.where(start < end)
        .withColumn("_from", explode(sequence(start, end - 1, lit(_NUMBERS_PER_ROW))))
        .repartition(xxhash64(*rows.columns, "_from"))
    )
    chunk_end = least(col("_from") + _NUMBERS_PER_ROW, end) - 1
    return chunks.withColumn(name, explode(sequence("_from", chunk_end))).drop("_from")


def compute_medians(
    rows: DataFrame, group: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Compute the exact median of ``value`` per group, averaging the middle two for even counts."""
    value_counts = (
        rows.groupBy(*group, value.alias("_value"))
        .agg(count("*").alias("_copies"))
        .where(col("_value").isNotNull())
    )
    first_pos = col("before")
    last_pos = col("before") + col("_copies") - 1
    is_middle = (first_pos <= integer_divide(col("total"), 2)) & (
        last_pos >= integer_divide(col("total") - 1, 2)
    )
    middle_values = running_totals(value_counts, group, ["_value"], "_copies").where(
        is_middle
    )
    return middle_values.groupBy(*group).agg(avg("_value").alias(name))
