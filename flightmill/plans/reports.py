"""Traffic, fleet and manufacturer reports, and denormalized documents for the web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightmill.jobs import flights as flight_jobs
from flightmill.jobs import publishing
from flightmill.operators import documents, fleets, manufacturers, sketches, traffic
from flightmill.sources.scratch import create_scratch_folder
from flightmill.sources.tables import read_flights, read_table


def flights_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per year and month."""
    return traffic.flights_by_month(read_flights(spark, data_dir))


def monthly_chart_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly totals as the chart's JSON array, with the busiest month flagged."""
    flights = read_flights(spark, data_dir)
    return publishing.publish_monthly_feed(
        flights, create_scratch_folder(spark, "feed")
    )


def weekday_carrier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean carrier-caused delay per day of the week."""
    return traffic.weekday_carrier_delay(read_flights(spark, data_dir))


def busy_routes_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 routes by flight count."""
    return traffic.busy_routes(read_flights(spark, data_dir), limit=20)


def route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each route's mean distance as JSON lines and reload the lookup table from them."""
    folder = create_scratch_folder(spark, "distances")
    flights = read_flights(spark, data_dir)
    return publishing.publish_route_distances(
        flights, f"{folder}/export", f"{folder}/lookup"
    )


def shortest_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest distance and fewest legs between all connected airports."""
    return traffic.shortest_route_distances(
        traffic.route_distances(read_flights(spark, data_dir))
    )


def busy_airports_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's top 20 airports by departures plus arrivals."""
    return traffic.busy_airports_by_month(read_flights(spark, data_dir), limit=20)


def delay_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a cube of flight and delay class counts by carrier, origin and month."""
    totals = traffic.delay_dashboard_totals(read_flights(spark, data_dir))
    return publishing.publish(
        totals, create_scratch_folder(spark, "dashboard"), "delay_dashboard"
    )


def airplane_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive very late legs per airplane and day."""
    return traffic.airplane_delay_chains(read_flights(spark, data_dir))


def carrier_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct pairs of carrier and tail number."""
    return fleets.get_carrier_tails(read_flights(spark, data_dir))


def fleet_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and count each carrier's airplanes."""
    return fleets.fleet_per_carrier(read_flights(spark, data_dir))


def fleet_makeup_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each carrier's fleet by manufacturer."""
    airplanes = read_table(spark, data_dir, "airplanes")
    return fleets.fleet_makeup_by_carrier(read_flights(spark, data_dir), airplanes)


def delays_by_airplane_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flights, miles and delays by airplane model."""
    airplanes = read_table(spark, data_dir, "airplanes")
    return fleets.delays_by_airplane_model(read_flights(spark, data_dir), airplanes)


def fleet_record_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each carrier's airplanes that have a description, an image or neither."""
    return fleets.fleet_record_coverage(
        read_flights(spark, data_dir),
        read_table(spark, data_dir, "airplanes"),
        read_table(spark, data_dir, "airplane_images"),
        read_table(spark, data_dir, "airlines"),
    )


def manufacturer_share_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 10 manufacturers by airplane count, with their share of the total."""
    return manufacturers.top_manufacturers(
        read_table(spark, data_dir, "airplanes"), limit=10
    )


def manufacturer_chart_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single document containing the manufacturer chart data."""
    return manufacturers.manufacturer_chart_document(
        read_table(spark, data_dir, "airplanes")
    )


def flights_per_airplane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each airplane's flights into one ordered document."""
    return documents.flights_per_airplane(read_flights(spark, data_dir))


def flight_history_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each airplane's flights into ordered documents of at most 1,000 flights."""
    return documents.flight_history_parts(read_flights(spark, data_dir))


def airplane_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each catalog record nested under its tail number."""
    descriptions = documents.airplane_descriptions(
        read_table(spark, data_dir, "airplanes")
    )
    output_path = create_scratch_folder(spark, "descriptions")
    return publishing.publish(descriptions, output_path, "airplane_descriptions")


def airplane_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each airplane's description, images and flights into a page document."""
    return documents.airplane_pages(
        read_flights(spark, data_dir),
        read_table(spark, data_dir, "airplanes"),
        read_table(spark, data_dir, "airplane_images"),
    )


def airline_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each airline's profile and fleet into a page document."""
    airlines = read_table(spark, data_dir, "airlines")
    return documents.airline_pages(read_flights(spark, data_dir), airlines)


def flight_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and duplicate rows per load date, and save them with their reasons."""
    flights = read_flights(spark, data_dir)
    return flight_jobs.validate_deliveries(
        flights, create_scratch_folder(spark, "quality")
    )


def approx_fleet_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's fleet size, per load date and overall, from stored sketches."""
    flights = read_flights(spark, data_dir)
    return flight_jobs.summarize_fleets(
        flights, create_scratch_folder(spark, "fleet-sketches")
    )


def approx_route_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each route's arrival delay."""
    return sketches.approx_route_delay_quantiles(read_flights(spark, data_dir))


def approx_crowded_route_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which route days account for at least 0.1% of all flights."""
    return sketches.approx_crowded_route_days(
        read_flights(spark, data_dir), share=0.001
    )
