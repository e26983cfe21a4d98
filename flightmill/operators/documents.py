"""Build nested documents for the airplane and airline pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    flatten,
    greatest,
    least,
    size,
    sort_array,
    struct,
    substring,
)

from flightmill.functions.numbers import integer_divide
from flightmill.functions.text import is_filled
from flightmill.operators.fleets import fleet_per_carrier, deduplicate_by_tail
from flightmill.operators.joins import has_hot_key
from flightmill.operators.ranking import explode_range, first_per_key, running_totals
from flightmill.sources.schemas import AIRLINE_DETAILS, AIRPLANE_FIELDS, FLIGHT_KEY

HISTORY_FIELDS = (*FLIGHT_KEY, "tail_num")
HISTORY_ORDER = ("flight_num", "flight_date", "origin", "dest", "carrier")
FLIGHTS_PER_PART = 1000
HOT_KEY_THRESHOLD = 50_000


def flights_per_airplane(
    flights: DataFrame, crowded_from: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return one row per tail number with its full flight history, sorted by :data:`HISTORY_ORDER`.

    Tail numbers with at least ``crowded_from`` flights are hot keys. Their flights are sorted in
    parallel runs, one per flight number and month, so the final step only concatenates the runs in
    order. A row can hold about 20 million flights. If a tail number may exceed that, as the null
    key of a very large table will, use :func:`flight_history_parts`.
    """

    def collect_sorted_legs(df: DataFrame, *group_cols: str) -> DataFrame:
        legs = sort_array(collect_list(struct(*HISTORY_ORDER)))
        return df.groupBy(*group_cols).agg(legs.alias("legs"))

    is_hot_key = has_hot_key(flights, "tail_num", crowded_from)
    run_keys = ("flight_num", "month")
    hot_key_flights = flights.where(is_hot_key).withColumn(
        "month", substring("flight_date", 1, 7)
    )
    sorted_runs = collect_sorted_legs(hot_key_flights, "tail_num", *run_keys)
    merged_legs = flatten(sort_array(collect_list(struct(*run_keys, "legs")))["legs"])
    histories = collect_sorted_legs(flights.where(~is_hot_key), "tail_num").unionByName(
        sorted_runs.groupBy("tail_num").agg(merged_legs.alias("legs"))
    )
    field_arrays = [col("legs")[name].alias(name) for name in FLIGHT_KEY]
    tail_array = array_repeat("tail_num", size("legs")).alias("tail_num")
    return histories.select(
        "tail_num", arrays_zip(*field_arrays, tail_array).alias("flights")
    )


def flight_history_parts(
    flights: DataFrame, part_size: int = FLIGHTS_PER_PART
) -> DataFrame:
    """The histories of :func:`flights_per_airplane`, cut into documents of bounded size.

    ``part`` counts from 0 and ``flight_count`` is the length of the whole history. No task ever
    holds more than a slice of one airplane's flights.
    """
    flight_counts = flights.groupBy(*HISTORY_FIELDS).count()
    flight_offsets = running_totals(flight_counts, ["tail_num"], HISTORY_ORDER, "count")
    start = col("before")
    end = col("before") + col("count")
    flight_parts = explode_range(
        flight_offsets,
        "part",
        integer_divide(start, part_size),
        integer_divide(end - 1, part_size) + 1,
    )
    part_start = col("part") * part_size
    count_in_part = least(end, part_start + part_size) - greatest(start, part_start)
    repeated_flights = array_repeat(
        struct(*HISTORY_FIELDS), count_in_part.cast("int")
    ).alias("flights")
    sorted_runs = sort_array(collect_list(struct("before", repeated_flights)))
    return flight_parts.groupBy("tail_num", "part").agg(
        flatten(sorted_runs["flights"]).alias("flights"),
        F.max("total").alias("flight_count"),
    )


def airplane_descriptions(airplanes: DataFrame) -> DataFrame:
    """Nest each catalog record in a ``description`` struct alongside its ID and tail number."""
    description = struct(*AIRPLANE_FIELDS).alias("description")
    return airplanes.select("airplane_id", "tail_num", description)


def airline_profiles(airlines: DataFrame) -> DataFrame:
    """Select the profile fields shown on the airline page."""
    return airlines.select("carrier_code", *AIRLINE_DETAILS)


def airplane_pages(
    flights: DataFrame, airplanes: DataFrame, images: DataFrame
) -> DataFrame:
    """Return the description, images and flights for every tail number found in any input."""
    descriptions = deduplicate_by_tail(airplane_descriptions(airplanes), "description")
    tail_images = first_per_key(
        images.where(is_filled("tail_num")), ["tail_num"], ["line_no"]
    )
    pages = (
        flights_per_airplane(flights.where(is_filled("tail_num")))
        .join(descriptions.join(tail_images, "tail_num", "full"), "tail_num", "full")
        .withColumns({name: coalesce(name, array()) for name in ("images", "flights")})
    )
    flight_count = size("flights").cast("long").alias("flight_count")
    return pages.select("tail_num", "description", "images", "flights", flight_count)


def airline_pages(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Return the profile and fleet for every carrier code found in either input."""
    fleets = fleet_per_carrier(flights).withColumnRenamed("carrier", "carrier_code")
    return (
        airline_profiles(first_per_key(airlines, ["carrier_code"], ["line_no"]))
        .join(fleets, "carrier_code", "full")
        .where(col("carrier_code").isNotNull())
        .withColumn("tail_numbers", coalesce("tail_numbers", array()))
        .fillna({"fleet_count": 0})
    )
