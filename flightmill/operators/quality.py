"""Data quality checks for flight loads and training records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    size,
)

from flightmill.functions.conditions import (
    all_of,
    all_failure_reasons,
    first_failure_reason,
    sum_where,
)
from flightmill.functions.dates import real_date
from flightmill.functions.numbers import finite_or_null
from flightmill.functions.text import is_filled
from flightmill.operators.joins import broadcast_if_small, join_with_nulls
from flightmill.sources.schemas import FLIGHT_KEY
from flightmill.sources.scratch import materialize

QUALITY_CHECKS = (
    "bad_date",
    "missing_code",
    "missing_tail",
    "bad_distance",
    "exact_repeats",
    "reported_before",
)


def profile_nulls(df: DataFrame) -> DataFrame:
    """Count nulls per column in a single pass, omitting columns without nulls."""
    null_counts = df.agg(*[count_if(isnull(name)).alias(name) for name in df.columns])
    profile = null_counts.unpivot([], df.columns, "column_name", "null_count")
    return profile.where(col("null_count") > 0)


def offending_flights(flights: DataFrame) -> DataFrame:
    """Return the distinct flight rows that fail a check, with ``copies`` and all ``reasons``.

    Keys are counted first, so full rows are only compared when they have a duplicate key or an
    invalid value.
    """
    report_key = [*FLIGHT_KEY, "loaded_on"]
    first_loaded_on = F.min("loaded_on").over(Window.partitionBy(*FLIGHT_KEY))
    duplicate_keys = materialize(
        flights.groupBy(*report_key)
        .count()
        .withColumn("_again", col("loaded_on") > first_loaded_on)
        .where(col("_again") | (col("count") > 1))
        .drop("count")
    )
    value_checks = {
        "bad_date": real_date(col("flight_date")).isNull(),
        "missing_code": ~all_of(
            map(is_filled, ["carrier", "flight_num", "origin", "dest"])
        ),
        "missing_tail": ~is_filled("tail_num"),
        "bad_distance": coalesce(finite_or_null("distance"), lit(0)) <= 0,
    }
    duplicate_checks = {
        "exact_repeats": col("copies") > 1,
        "reported_before": col("_again"),
    }
    return (
        join_with_nulls(flights, broadcast_if_small(duplicate_keys), report_key, "left")
        .where(isnotnull("_again") | first_failure_reason(value_checks).isNotNull())
        .groupBy(*flights.columns, "_again")
        .agg(count("*").alias("copies"))
        .select(
            *flights.columns,
            "copies",
            all_failure_reasons(value_checks | duplicate_checks).alias("reasons"),
        )
        .where(size("reasons") > 0)
    )


def build_quality_report(flights: DataFrame, invalid_flights: DataFrame) -> DataFrame:
    """Return the row count and per-check failure counts for each load date."""

    def count_failures(reason: str) -> Column:
        row_count = col("copies") - 1 if reason == "exact_repeats" else col("copies")
        return sum_where(row_count, array_contains("reasons", reason)).alias(reason)

    row_counts = flights.groupBy("loaded_on").agg(count("*").alias("flights"))
    failure_counts = invalid_flights.groupBy("loaded_on").agg(
        *map(count_failures, QUALITY_CHECKS)
    )
    return join_with_nulls(row_counts, failure_counts, ["loaded_on"], "left").fillna(0)
