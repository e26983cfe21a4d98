"""Jobs that publish the collections read by the web application."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from flightmill.operators import documents, fleets, manufacturers, traffic
from flightmill.sources.schemas import ROUTE
from flightmill.sources.store import Store, Table
from flightmill.sources.tables import read_checked, read_json_lines, register_views


def publish(
    df: DataFrame, location: str, name: str, format: str = "parquet"
) -> DataFrame:
    """Overwrite the store with ``df`` as its only collection and return the stored collection."""
    store = Store(df.sparkSession, location)
    return store.replace(**{name: Table(df, format=format)}).read(name)


def publish_json_file(df: DataFrame, location: str, name: str) -> DataFrame:
    """Like :func:`publish`, but write one JSON Lines file. Only for small, aggregated results."""
    return publish(df.repartition(1), location, name, "json")


def publish_collections(
    spark: SparkSession,
    location: str,
    *,
    flights: str,
    airplanes: str,
    images: str,
    airlines: str,
    part_size: int | None = None,
) -> DataFrame:
    """Build all ten collections, publish them atomically and return their document counts.

    ``flights`` is a Parquet path; the other three inputs are JSON Lines. The inputs also remain
    registered as SQL views under their table names. If ``part_size`` is set, flight histories are
    split into numbered parts to limit document size for tail numbers with many flights.
    """
    inputs = {
        "on_time_performance": read_checked(spark, flights, "on_time_performance"),
        "airplanes": read_json_lines(spark, airplanes, "airplanes"),
        "airplane_images": read_json_lines(spark, images, "airplane_images"),
        "airlines": read_json_lines(spark, airlines, "airlines"),
    }
    register_views(**inputs)
    collections = build_collections(**inputs, part_size=part_size)
    return count_collection_documents(Store(spark, location).replace(**collections))


def build_collections(
    on_time_performance: DataFrame,
    airplanes: DataFrame,
    airplane_images: DataFrame,
    airlines: DataFrame,
    part_size: int | None = None,
) -> dict[str, DataFrame]:
    """Build the ten collections, keyed by name. Lookup collections are sorted by lookup key."""
    flights = on_time_performance
    descriptions = documents.airplane_descriptions(airplanes)
    if part_size:
        histories = documents.flight_history_parts(flights, part_size)
    else:
        histories = documents.flights_per_airplane(flights)
    return {
        "flights_by_month": traffic.flights_by_month(flights),
        "weekday_carrier_delay": traffic.weekday_carrier_delay(flights),
        "busy_routes_top20": traffic.busy_routes(flights),
        "route_distances": traffic.route_distances(flights).sortWithinPartitions(
            *ROUTE
        ),
        "flights_per_airplane": histories,
        "fleet_per_carrier": fleets.fleet_per_carrier(flights),
        "airplane_image_lists": airplane_images.sortWithinPartitions("tail_num"),
        "airplane_descriptions": descriptions.sortWithinPartitions("tail_num"),
        "airline_profiles": documents.airline_profiles(airlines),
        "manufacturer_chart_document": manufacturers.manufacturer_chart_document(
            airplanes
        ),
    }


def count_collection_documents(store: Store) -> DataFrame:
    """Count the ``documents`` in each ``collection`` of a store by reading its files."""
    counts = [
        store.read(name).agg(
            lit(name).alias("collection"), count("*").alias("documents")
        )
        for name in sorted(store.snapshot().tables)
    ]
    return reduce(DataFrame.unionByName, counts)


def load_airline_profiles(spark: SparkSession, source: str, location: str) -> DataFrame:
    """Overwrite the airlines collection with the JSON Lines profiles at ``source``."""
    profiles = documents.airline_profiles(read_json_lines(spark, source, "airlines"))
    return publish(profiles, location, "airline_profiles")


def load_airplane_images(spark: SparkSession, source: str, location: str) -> DataFrame:
    """Overwrite the images collection with the JSON Lines image lists at ``source``."""
    images = read_json_lines(spark, source, "airplane_images").sortWithinPartitions(
        "tail_num"
    )
    return publish(images, location, "airplane_image_lists")


def publish_route_distances(
    flights: DataFrame, export_location: str, location: str
) -> DataFrame:
    """Export the route distances as one JSON Lines file and reload the lookup table from it."""
    exported = publish_json_file(
        traffic.route_distances(flights), export_location, "route_distances"
    )
    return publish(exported.sortWithinPartitions(*ROUTE), location, "route_distances")


def publish_monthly_feed(flights: DataFrame, location: str) -> DataFrame:
    """Write the monthly chart's JSON array to the ``feed`` table as a single file.

    Returns the serialized array and the maximum monthly total.
    """
    store = Store(flights.sparkSession, location)
    with store.publishing() as draft:
        draft.write(chart=traffic.monthly_chart_feed(traffic.flights_by_month(flights)))
        draft.write(
            feed=Table(draft.read("chart").select("feed").coalesce(1), format="text")
        )
    return store.read("chart")
