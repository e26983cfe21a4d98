"""Filter, prepare and split training records."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    md5,
    struct,
    unhex,
    unix_seconds,
    when,
)

from flightmill.functions.conditions import all_of, evaluate_once, all_not_null
from flightmill.functions.dates import iso_timestamp
from flightmill.functions.delays import DELAY_EDGES, delay_class, route_key
from flightmill.functions.hashing import hash_to_uniform
from flightmill.functions.json_text import json_text
from flightmill.functions.numbers import is_finite
from flightmill.operators.ranking import explode_range, with_positions
from flightmill.sources.schemas import DAY_COLUMNS, ROUTE
from flightmill.sources.tables import count_partition_rows

SCHEDULED_TIMES = ("crs_dep_time", "crs_arr_time")

# (fraction, seed) for each split or sample.
CLASSIFIER_TEST_SPLIT = (0.3, 7)
REGRESSOR_TEST_SPLIT = (0.1, 43)
SPOT_CHECK_SAMPLING = (0.001, 18)
_FOLD_SEED = 11

# During training, a record takes about 25 times its Parquet size in memory.
_ROWS_PER_TASK = 250_000


def with_record_ids(records: DataFrame) -> DataFrame:
    """Add a ``record_id`` hashed from each row's values and its index among duplicate rows.

    IDs, and therefore splits, are deterministic regardless of file layout.
    """
    row_counts = records.groupBy(*records.columns).count()
    indexed_records = explode_range(row_counts, "copy", lit(0), col("count"))
    row_hash = unhex(md5(json_text(struct(*records.columns, "copy"))))
    return indexed_records.select(row_hash.alias("record_id"), *records.columns)


def is_sampled(fraction: float, seed: int) -> Column:
    """Return a predicate that deterministically samples a fraction of records by ``record_id``."""
    return hash_to_uniform("record_id", seed) < fraction


def assign_fold(num_folds: int) -> Column:
    """Return the 1-based cross-validation fold of each record."""
    return (floor(hash_to_uniform("record_id", _FOLD_SEED) * num_folds) + 1).cast("int")


def with_route_and_bucket(
    records: DataFrame, bucket_edges: Sequence[float] = DELAY_EDGES
) -> DataFrame:
    """Add the ``route`` key and the arrival delay class, ``bucket``."""
    return records.withColumns(
        {"route": route_key(), "bucket": delay_class(col("arr_delay"), bucket_edges)}
    )


def _parse_scheduled_time(records: DataFrame, name: str) -> Column:
    return (
        iso_timestamp(col(name))
        if dict(records.dtypes)[name] == "string"
        else col(name)
    )


def with_epoch_seconds(records: DataFrame) -> DataFrame:
    """Convert both scheduled times (string or timestamp) to epoch seconds; null if unparseable."""
    for name in SCHEDULED_TIMES:
        records = records.withColumn(
            name, evaluate_once(unix_seconds(_parse_scheduled_time(records, name)))
        )
    return records


def _is_complete() -> Column:
    all_finite = all_of(map(is_finite, ["arr_delay", "dep_delay", "distance"]))
    return all_finite & all_not_null("carrier", *ROUTE, *DAY_COLUMNS)


def prepare_classifier_records(
    records: DataFrame, bucket_edges: Sequence[float] = DELAY_EDGES
) -> DataFrame:
    """Keep records that have all classifier inputs, and add ``route`` and ``bucket``."""
    return with_route_and_bucket(records.where(_is_complete()), bucket_edges)


def prepare_regressor_records(records: DataFrame) -> DataFrame:
    """Keep records that have all regressor inputs, and convert times to epoch seconds."""
    parsed_records = with_epoch_seconds(
        records.where(_is_complete() & all_not_null("flight_num"))
    )
    return parsed_records.where(all_not_null(*SCHEDULED_TIMES)).withColumn(
        "scheduled_seconds", col("crs_arr_time") - col("crs_dep_time")
    )


def repartition_if_oversized(records: DataFrame) -> DataFrame:
    """Repartition by ``record_id`` if any partition exceeds twice the target rows per task."""
    total_rows, max_partition_rows = count_partition_rows(records)
    if max_partition_rows <= 2 * _ROWS_PER_TASK:
        return records
    return records.repartition(
        _estimate_num_partitions(records, total_rows), "record_id"
    )


def _estimate_num_partitions(records: DataFrame, row_count: int) -> int:
    """Return the partition count for ``row_count``, rounded up to a multiple of the core count."""
    num_cores = records.sparkSession.sparkContext.defaultParallelism
    return num_cores * max(math.ceil(row_count / (num_cores * _ROWS_PER_TASK)), 1)


def in_training_order(records: DataFrame) -> DataFrame:
    """Repartition and sort within partitions by ``record_id``, with at least one partition per core.

    Tree estimators sample by row position, so this makes training reproducible. The partition
    count grows with the data to keep partition size bounded.
    """
    num_partitions = max(
        _estimate_num_partitions(records, records.count()),
        records.rdd.getNumPartitions(),
    )
    return records.repartition(num_partitions, "record_id").sortWithinPartitions(
        "record_id"
    )


def train_test_split(records: DataFrame) -> DataFrame:
    """Assign each record to 'train' or 'test', separately for the classifier and the regressor."""

    def assign_split(split_config: tuple[float, int]) -> Column:
        return when(is_sampled(*split_config), "test").otherwise("train")

    return records.select(
        "record_id",
        assign_split(CLASSIFIER_TEST_SPLIT).alias("classifier_set"),
        assign_split(REGRESSOR_TEST_SPLIT).alias("regressor_set"),
    )


def spot_check_sample(records: DataFrame, num_shown: int = 6) -> DataFrame:
    """Rank a deterministic sample by scheduled departure and flag the first rows as ``shown``."""
    scheduled_at = _parse_scheduled_time(records, "crs_dep_time").alias("scheduled_at")
    sampled_records = records.where(is_sampled(*SPOT_CHECK_SAMPLING))
    sample = sampled_records.select("record_id", scheduled_at, "carrier", *ROUTE)
    return (
        with_positions(sample, [], ["scheduled_at", "record_id"])
        .withColumn("position", col("position") + 1)
        .withColumn("shown", col("position") <= num_shown)
    )
