"""Commands that load, merge, publish and index data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flightmill.commands import options
from flightmill.jobs import catalog, publishing
from flightmill.jobs import flights as flight_jobs
from flightmill.search import corpus
from flightmill.search.index import SearchIndex
from flightmill.sources.store import Store
from flightmill.sources.tables import read_checked

_SAVE_MODES = {"fail": "errorifexists", "skip": "ignore", "append": "append"}


def load_flights(
    spark: SparkSession, *, flights: str, store: str, skip_unchanged: bool = False
) -> None:
    """Overwrite the flight store used by lookups with the given flight files.

    --skip-unchanged skips the load if file names, sizes and modification times match the last load.
    """
    flight_jobs.load_flights(spark, flights, store, skip_unchanged)


def check_delivery(spark: SparkSession, *, flights: str, store: str) -> DataFrame:
    """Count invalid and duplicate rows per delivery and store them with their failure reasons."""
    return flight_jobs.validate_deliveries(options.flights(spark, flights), store)


def merge_delivery(
    spark: SparkSession, *, flights: str, store: str, part: str = ""
) -> None:
    """Merge deliveries into the table of current flights.

    For a multi-part delivery, give each part a unique --part name.
    """
    flight_jobs.merge_deliveries(options.flights(spark, flights), store, part)


def publish_collections(
    spark: SparkSession,
    *,
    flights: str,
    airplanes: str,
    images: str,
    airlines: str,
    store: str,
    part_size: int = 0,
) -> DataFrame:
    """Build the ten collections used by the web pages and publish them atomically.

    --part-size splits each airplane's history into numbered documents of up to that many flights.
    """
    inputs = {
        "flights": flights,
        "airplanes": airplanes,
        "images": images,
        "airlines": airlines,
    }
    return publishing.publish_collections(
        spark, store, **inputs, part_size=part_size or None
    )


def publish_distances(
    spark: SparkSession, *, flights: str, export: str, store: str
) -> None:
    """Export the route distances as one JSON-lines file and reload the lookup table from it."""
    publishing.publish_route_distances(options.flights(spark, flights), export, store)


def put_airplanes(
    spark: SparkSession, *, airplanes: str, puts: str, store: str
) -> None:
    """Apply upserts to the airplane catalog, initializing it from --airplanes on the first run."""
    catalog.create_catalog(options.load_airplanes(spark, airplanes), store)
    catalog.put_airplanes(read_checked(spark, puts, "airplane_updates"), store)


def resolve_manufacturers(spark: SparkSession, *, airplanes: str, store: str) -> None:
    """Write the airplanes as JSON lines with canonical manufacturer names."""
    catalog.publish_resolved_airplanes(options.load_airplanes(spark, airplanes), store)


def list_missing_tails(
    spark: SparkSession, *, flights: str, airplanes: str, pages: str, store: str
) -> None:
    """Write the tail numbers found in flights but not in the catalog, with their registry URLs."""
    input_dfs = options.flights(spark, flights), options.load_airplanes(
        spark, airplanes
    )
    catalog.publish_fetch_list(
        *input_dfs, read_checked(spark, pages, "registry_pages"), store
    )


def extract_registry(spark: SparkSession, *, pages: str, store: str) -> None:
    """Parse stored registry pages into aircraft records and quarantine unparseable pages."""
    catalog.extract_registry_records(
        read_checked(spark, pages, "registry_pages"), store
    )


def merge_registry(
    spark: SparkSession, *, records: str, airplanes: str, store: str
) -> None:
    """Merge the --records that extract-registry stored into the catalog by tail number."""
    registry_df = Store(spark, records).read("registry_records")
    catalog.merge_registry_records(
        registry_df, options.load_airplanes(spark, airplanes), store
    )


def index_flights(spark: SparkSession, *, flights: str, index: str) -> None:
    """Rebuild the flight search index."""
    SearchIndex(spark, index, corpus.FLIGHTS).rebuild(options.flights(spark, flights))


def index_airplanes(spark: SparkSession, *, airplanes: str, index: str) -> None:
    """Rebuild the airplane search index."""
    catalog.build_airplane_index(options.load_airplanes(spark, airplanes), index)


def update_index(spark: SparkSession, *, puts: str, index: str) -> DataFrame:
    """Apply upserts to the airplane search index and show the entries that changed."""
    return catalog.update_airplane_index(
        read_checked(spark, puts, "airplane_updates"), index
    )


def export(
    spark: SparkSession,
    *,
    store: str,
    table: str,
    format: str,
    settings: Sequence[str] = (),
    if_exists: str = "fail",
) -> None:
    """Write a stored table to any Spark data source, configured with --settings NAME=VALUE.

    This can write to a document database or search engine if its connector is on the classpath.
    --if-exists is fail, skip or append. Only append can create duplicates; no mode deletes data.
    """
    writer = (
        Store(spark, store)
        .read(table)
        .write.mode(options.get_choice(if_exists, _SAVE_MODES))
    )
    writer.format(format).options(**options.parse_assignments(settings)).save()


def compact(spark: SparkSession, *, store: str) -> DataFrame:
    """Compact a store's changes into a single version and list the superseded paths."""
    superseded = Store(spark, store).compact().superseded_paths()
    return spark.createDataFrame([(path,) for path in superseded], "superseded string")
