"""Carrier fleet aggregations, enriched with airplane catalog data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    lit,
    nullif,
    row_number,
    sort_array,
    try_divide,
)

from flightmill.functions.dates import real_date
from flightmill.functions.numbers import finite_or_null, percentage
from flightmill.functions.text import is_filled
from flightmill.operators.ranking import first_per_key


def get_carrier_tails(flights: DataFrame) -> DataFrame:
    """Return distinct (carrier, tail number) pairs, including nulls and empty strings."""
    return flights.select("carrier", "tail_num").distinct()


def fleet_roster(flights: DataFrame) -> DataFrame:
    """Compute the flight count and first and last flight dates per carrier and tail number.

    Also supports streaming DataFrames.
    """
    dated_flights = flights.withColumn("day", real_date(col("flight_date")))
    return dated_flights.groupBy("carrier", "tail_num").agg(
        count("*").alias("flights"),
        F.min("day").alias("first_flown"),
        F.max("day").alias("last_flown"),
    )


def fleet_per_carrier(flights: DataFrame) -> DataFrame:
    """Return each carrier's sorted tail numbers and fleet size.

    Null and empty tail numbers are excluded from the list, but each counts as one unidentified
    airplane.
    """
    tail_numbers = collect_list(nullif("tail_num", lit("")))
    return (
        get_carrier_tails(flights)
        .groupBy("carrier")
        .agg(
            sort_array(tail_numbers).alias("tail_numbers"),
            count("*").alias("fleet_count"),
        )
    )


def deduplicate_by_tail(airplanes: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` for each tail number, keeping the catalog record with the lowest ID."""
    records = airplanes.where(is_filled("tail_num")).select(
        "airplane_id", "tail_num", *columns
    )
    return first_per_key(records, ["tail_num"], ["airplane_id"]).drop("airplane_id")


def fleet_makeup_by_carrier(flights: DataFrame, airplanes: DataFrame) -> DataFrame:
    """Count airplanes per carrier and manufacturer, with fleet percentage and rank.

    The windows run after aggregation, so they hold one row per manufacturer, not per airplane.
    """
    manufacturer_counts = (
        get_carrier_tails(flights.where(is_filled("tail_num")))
        .join(deduplicate_by_tail(airplanes, "manufacturer"), "tail_num", "left")
        .groupBy("carrier", "manufacturer")
        .agg(count("*").alias("total"))
    )
    carrier_window = Window.partitionBy("carrier")
    return manufacturer_counts.withColumns(
        {
            "percentage_total": percentage(
                col("total"), F.sum("total").over(carrier_window)
            ),
            "position": row_number().over(
                carrier_window.orderBy(desc("total"), "manufacturer")
            ),
        }
    )


def delays_by_airplane_model(flights: DataFrame, airplanes: DataFrame) -> DataFrame:
    """Compute the flight count, total miles and mean delays per airplane model.

    Flights are pre-aggregated by tail number before the join.
    """
    delay_cols = ["arr_delay", "carrier_delay"]
    tail_totals = flights.groupBy("tail_num").agg(
        count("*").alias("flights"),
        F.sum(finite_or_null("distance")).alias("miles"),
        *[F.sum(finite_or_null(name)).alias(f"{name}_sum") for name in delay_cols],
        *[count(finite_or_null(name)).alias(f"{name}_count") for name in delay_cols],
    )
    avg_delays = [
        try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(f"avg_{name}")
        for name in delay_cols
    ]
    return (
        tail_totals.join(
            deduplicate_by_tail(airplanes, "manufacturer", "model"), "tail_num", "left"
        )
        .groupBy("manufacturer", "model")
        .agg(
            F.sum("flights").alias("flights"),
            count_if(is_filled("tail_num")).alias("tails"),
            coalesce(F.sum("miles"), lit(0.0)).alias("miles"),
            *avg_delays,
        )
    )


def fleet_record_coverage(
    flights: DataFrame, airplanes: DataFrame, images: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Count each carrier's tail numbers that have a description, an image, or neither."""

    def flag_distinct_keys(
        df: DataFrame, source_col: str, join_key: str, flag_col: str
    ) -> DataFrame:
        return (
            df.select(col(source_col).alias(join_key))
            .distinct()
            .withColumn(flag_col, lit(True))
        )

    non_empty_images = images.where(exists("images", is_filled))
    has_tail_num = is_filled("tail_num")
    coverage = (
        get_carrier_tails(flights.where(col("carrier").isNotNull()))
        .join(
            flag_distinct_keys(airplanes, "tail_num", "tail_num", "described"),
            "tail_num",
            "left",
        )
        .join(
            flag_distinct_keys(non_empty_images, "tail_num", "tail_num", "pictured"),
            "tail_num",
            "left",
        )
        .groupBy("carrier")
        .agg(
            count_if(has_tail_num).alias("tails"),
            count_if(has_tail_num & col("described")).alias("described"),
            count_if(has_tail_num & col("pictured")).alias("pictured"),
            count_if(has_tail_num & coalesce("described", "pictured").isNull()).alias(
                "bare"
            ),
        )
    )
    profile_flags = flag_distinct_keys(airlines, "carrier_code", "carrier", "profiled")
    has_profile = col("profiled").isNotNull().alias("has_profile")
    return coverage.join(profile_flags, "carrier", "left").select(
        "carrier", has_profile, "tails", "described", "pictured", "bare"
    )
