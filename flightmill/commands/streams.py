"""Commands that start a streaming query and block. --drain exits once the backlog is processed."""

from __future__ import annotations

from pyspark.sql import SparkSession

from flightmill.commands import options
from flightmill.sources.tables import stream_files
from flightmill.sources.topics import open_topic
from flightmill.streaming import collections, following, intake, monitors, scoring
from flightmill.streaming.runner import StreamOptions

_TOPIC_STREAMS = {
    "requests": intake.parse_requests,
    "unique_requests": monitors.count_deliveries,
    "intake_counts": monitors.count_intake,
    "hourly_demand": monitors.track_demand,
}
_FLIGHT_STREAMS = {
    "route_totals": collections.track_routes,
    "fleet_roster": collections.track_fleets,
}


def classify_stream(
    spark: SparkSession,
    *,
    topic: str,
    models: str,
    store: str,
    interval: str = StreamOptions.interval,
    drain: bool = False,
    show: bool = False,
) -> None:
    """Score prediction requests from a topic as they arrive, until stopped.

    --drain exits once the backlog is processed, and --show prints each micro-batch.
    """
    messages_df = open_topic(spark, topic).stream()
    stream_options = StreamOptions(interval, drain, show)
    scoring.classify_requests(
        messages_df, models, store, stream_options
    ).awaitTermination()


def watch_topic(
    spark: SparkSession, *, topic: str, table: str, store: str, drain: bool = False
) -> None:
    """Stream a topic into requests, unique_requests, intake_counts or hourly_demand."""
    start_query = options.get_choice(table, _TOPIC_STREAMS)
    start_query(
        open_topic(spark, topic).stream(), store, StreamOptions(drain=drain)
    ).awaitTermination()


def watch_status(
    spark: SparkSession, *, topic: str, responses: str, store: str, drain: bool = False
) -> None:
    """Track each request's status from a topic and a directory of response files."""
    responses_df = stream_files(spark, responses, "prediction_responses")
    messages_df = open_topic(spark, topic).stream()
    monitors.track_status(
        messages_df, responses_df, store, StreamOptions(drain=drain)
    ).awaitTermination()


def watch_scorer(
    spark: SparkSession, *, topic: str, responses: str, store: str, drain: bool = False
) -> None:
    """Keep the status of each request current from a topic and the store of classify-stream."""
    messages_df = open_topic(spark, topic).stream()
    stream_options = StreamOptions(drain=drain)
    following.track_status_from_scorer(
        messages_df, responses, store, stream_options
    ).awaitTermination()


def watch_forms(
    spark: SparkSession, *, forms: str, distances: str, store: str, drain: bool = False
) -> None:
    """Enrich forms as they arrive in a directory and split them into valid and rejected records."""
    forms_df = stream_files(spark, forms, "prediction_forms")
    distances_df = options.load_distances(spark, distances)
    intake.enrich_forms(
        forms_df, distances_df, store, StreamOptions(drain=drain)
    ).awaitTermination()


def watch_flights(
    spark: SparkSession, *, flights: str, table: str, store: str, drain: bool = False
) -> None:
    """Update route_totals or fleet_roster as flight files arrive in a directory."""
    start_query = options.get_choice(table, _FLIGHT_STREAMS)
    flights_df = stream_files(spark, flights, "on_time_performance")
    start_query(flights_df, store, StreamOptions(drain=drain)).awaitTermination()


def watch_puts(
    spark: SparkSession, *, puts: str, airplanes: str, store: str, drain: bool = False
) -> None:
    """Update the catalog and its manufacturer totals as upserts arrive in a directory."""
    updates_df = stream_files(spark, puts, "airplane_updates")
    initial_df = options.load_airplanes(spark, airplanes)
    collections.track_catalog(
        updates_df, initial_df, store, StreamOptions(drain=drain)
    ).awaitTermination()
