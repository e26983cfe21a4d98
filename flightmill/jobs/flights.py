"""Jobs that ingest deliveries of flight reports."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from flightmill.functions.conditions import null_safe_isin
from flightmill.functions.dates import year_month
from flightmill.functions.json_text import json_text
from flightmill.operators import merges, quality, sketches
from flightmill.session import default_settings
from flightmill.sources.schemas import ROUTE
from flightmill.sources.store import Store, Table
from flightmill.sources.tables import fingerprint, count_partition_rows, read_checked

_MONTH = "year_month"
_RECEIPT = "loaded_on date, part string, digest string"
# During a sort, a flight row takes about 25 times its Parquet size in memory.
_SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "12m"}
_MOST_ROWS_PER_SORT = 1_500_000


class DeliveryConflictError(ValueError):
    """Raised when a delivery was already merged with different rows."""


def _month_partition_value(flight_date: Column) -> Column:
    return coalesce(year_month(flight_date), lit("unknown"))


def _with_month_partition(flights: DataFrame) -> DataFrame:
    return flights.withColumn(_MONTH, _month_partition_value(col("flight_date")))


def _sort_for_storage(flights: DataFrame) -> DataFrame:
    """Sort within partitions, repartitioning by range first if any is too large for one task."""
    df = _with_month_partition(flights)
    sort_cols = [_MONTH, "flight_date", *ROUTE]
    total_rows, max_partition_rows = count_partition_rows(flights)
    if max_partition_rows > _MOST_ROWS_PER_SORT:
        # Range boundaries are sampled, so target half the limit. The row ID breaks ties.
        num_partitions = math.ceil(2 * total_rows / _MOST_ROWS_PER_SORT)
        with_row_id = df.withColumn("_place", monotonically_increasing_id())
        df = with_row_id.repartitionByRange(num_partitions, *sort_cols, "_place").drop(
            "_place"
        )
    return df.sortWithinPartitions(*sort_cols)


def load_flights(
    spark: SparkSession, source: str, location: str, skip_unchanged: bool = False
) -> DataFrame:
    """Overwrite the flight store with the rows of the Parquet files at ``source``.

    The store is partitioned by month and sorted by date and route, so a lookup prunes to one
    partition and skips most of its data. Deliveries arrive by month, so this layout needs no
    shuffle unless the input splits are too large to sort.
    With ``skip_unchanged``, skip the load if file names, sizes and timestamps match the last load.
    """
    flights = read_checked(spark, source, "on_time_performance")
    store = Store(spark, location)
    source_fingerprint = fingerprint(spark, source)
    if not (
        skip_unchanged
        and store.versions()
        and store.versions()[-1].label == source_fingerprint
    ):
        with default_settings(spark, _SMALL_SPLITS), store.publishing(
            label=source_fingerprint
        ) as draft:
            draft.write(
                flights=Table(_sort_for_storage(flights), partition_by=[_MONTH])
            )
    return read_stored_flights(spark, location)


def read_stored_flights(
    spark: SparkSession, location: str, flight_date: str | None = None
) -> DataFrame:
    """Read the flight store, optionally filtering on an exact ``flight_date``."""
    flights = Store(spark, location).read("flights")
    if flight_date is not None:
        partition_filter = col(_MONTH) == _month_partition_value(lit(flight_date))
        flights = flights.where(partition_filter & (col("flight_date") == flight_date))
    return flights.drop(_MONTH)


def merge_deliveries(flights: DataFrame, location: str, part: str = "") -> DataFrame:
    """Merge deliveries into the current flights table and return the stored table.

    A receipt with each delivery's digest is committed atomically with the data. An identical
    redelivery is skipped and one with different rows is rejected, so each piece of a multi-part
    delivery needs its own ``part`` name. Only the affected month partitions are rewritten, and
    only the flights in the deliveries are re-aggregated.
    """
    store = Store(flights.sparkSession, location)
    digests = _compute_delivery_digests(flights)

    def build_receipts(load_dates: Iterable[date]) -> DataFrame:
        receipts = [(day, part, digests[day]) for day in load_dates]
        return store.spark.createDataFrame(receipts, _RECEIPT).coalesce(1)

    if not store.versions():
        latest_flights = _with_month_partition(
            merges.get_latest_flights(merges.to_flight_reports(flights))
        )
        initial_table = Table(latest_flights, key=[_MONTH], partition_by=[_MONTH])
        store.replace(current_flights=initial_table, receipts=build_receipts(digests))
    elif new_dates := _get_unmerged_dates(
        digests, store.read("receipts").where(col("part") == part)
    ):
        reports = merges.to_flight_reports(
            flights.where(null_safe_isin("loaded_on", new_dates))
        )
        months = [
            month
            for (month,) in _with_month_partition(reports)
            .select(_MONTH)
            .distinct()
            .collect()
        ]
        existing = (
            store.read("current_flights").where(col(_MONTH).isin(months)).drop(_MONTH)
        )
        merged = _with_month_partition(merges.merge_reports(existing, reports))
        store.append(current_flights=merged, receipts=build_receipts(new_dates))
    return store.read("current_flights").drop(_MONTH)


def _compute_delivery_digests(flights: DataFrame) -> dict[date, str]:
    """Compute an order-independent digest per delivery. Collects only one row per load date."""
    row_hash = xxhash64(json_text(struct(*sorted(flights.columns)))).cast("decimal(20)")
    return dict(
        flights.groupBy("loaded_on").agg(F.sum(row_hash).cast("string")).collect()
    )


def _get_unmerged_dates(digests: dict[date, str], receipts: DataFrame) -> list[date]:
    stored_digests = dict(receipts.select("loaded_on", "digest").collect())
    if conflicts := [
        str(day)
        for day, digest in digests.items()
        if stored_digests.get(day, digest) != digest
    ]:
        raise DeliveryConflictError(
            f"other rows were merged for {conflicts}; name these as a new part"
        )
    return [day for day in digests if day not in stored_digests]


def validate_deliveries(flights: DataFrame, location: str) -> DataFrame:
    """Write invalid rows with their failure reasons and return a per-delivery quality report."""
    store = Store(flights.sparkSession, location)
    store.replace(offending_flights=quality.offending_flights(flights))
    return quality.build_quality_report(flights, store.read("offending_flights"))


def summarize_fleets(flights: DataFrame, location: str) -> DataFrame:
    """Upsert the deliveries' fleet sketches and estimate fleet sizes from all stored sketches."""
    fleet_sketches = sketches.build_fleet_sketches(flights)
    store = Store(flights.sparkSession, location)
    store.create(fleet_summaries=Table(fleet_sketches, key=["carrier", "loaded_on"]))
    store.append(fleet_summaries=fleet_sketches)
    return sketches.approx_fleet_sizes(store.read("fleet_summaries"))
