"""Loading and updating the flight store, the airplane catalog and the search indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flightmill.jobs import catalog
from flightmill.jobs import flights as flight_jobs
from flightmill.operators import manufacturers, merges, registry
from flightmill.search.corpus import FLIGHTS
from flightmill.search.index import SearchIndex
from flightmill.sources.schemas import AIRPLANE_FIELDS
from flightmill.sources.scratch import create_scratch_folder
from flightmill.sources.tables import (
    read_flights,
    read_table,
    ensure_parallelism,
    table_path,
)


def _load_registry_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "registry_pages"))


def load_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flight store twice to exercise the load's idempotency."""
    source_path = table_path(data_dir, "on_time_performance")
    output_path = create_scratch_folder(spark, "flights")
    flight_jobs.load_flights(spark, source_path, output_path)
    return flight_jobs.load_flights(spark, source_path, output_path)


def merge_flight_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest delivery into the flight snapshot built from all earlier deliveries."""
    flights = read_flights(spark, data_dir)
    output_path = create_scratch_folder(spark, "current-flights")
    is_latest = col("loaded_on").eqNullSafe(flights.agg(F.max("loaded_on")).first()[0])
    flight_jobs.merge_deliveries(flights.where(~is_latest), output_path)
    return flight_jobs.merge_deliveries(flights.where(is_latest), output_path)


def upsert_airplanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the airplane catalog and upsert all updates by airplane ID."""
    catalog_path = create_scratch_folder(spark, "catalog")
    catalog.create_catalog(read_table(spark, data_dir, "airplanes"), catalog_path)
    updates = read_table(spark, data_dir, "airplane_updates")
    return catalog.put_airplanes(updates, catalog_path).drop("put_at")


def build_airplane_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airplane search index and return its postings."""
    airplanes = ensure_parallelism(read_table(spark, data_dir, "airplanes"))
    return catalog.build_airplane_index(
        airplanes, create_scratch_folder(spark, "index")
    ).postings()


def update_airplane_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all updates to the airplane search index and return the changed postings."""
    index_path = create_scratch_folder(spark, "index")
    catalog.build_airplane_index(
        ensure_parallelism(read_table(spark, data_dir, "airplanes")), index_path
    )
    return catalog.update_airplane_index(
        read_table(spark, data_dir, "airplane_updates"), index_path
    )


def build_flight_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flight search index and return its vocabulary."""
    index = SearchIndex(spark, create_scratch_folder(spark, "index"), FLIGHTS)
    index.rebuild(ensure_parallelism(read_flights(spark, data_dir)))
    return index.vocabulary().withColumnRenamed("documents", "flights")


def extract_registry_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract an aircraft record from each registry page, flagging parse failures."""
    pages = _load_registry_pages(spark, data_dir)
    records = catalog.extract_registry_records(
        pages, create_scratch_folder(spark, "registry")
    ).records
    return records.select("fetch_id", "parsed", *AIRPLANE_FIELDS)


def registry_values_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each registry page's fields by label, regardless of page layout."""
    records = registry.records_by_label(_load_registry_pages(spark, data_dir))
    return records.select("fetch_id", "found", *AIRPLANE_FIELDS)


def registry_fetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the registry fetch list: tail numbers with flights but no catalog record."""
    return catalog.publish_fetch_list(
        read_flights(spark, data_dir),
        read_table(spark, data_dir, "airplanes"),
        read_table(spark, data_dir, "registry_pages"),
        create_scratch_folder(spark, "fetch-list"),
    )


def merge_registry_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest parsed registry record for each tail number into the catalog."""
    records = registry.records_by_position(_load_registry_pages(spark, data_dir))
    airplanes = read_table(spark, data_dir, "airplanes")
    output_path = create_scratch_folder(spark, "tails")
    merged = catalog.merge_registry_records(
        records.where("parsed"), airplanes, output_path
    )
    return merged.drop(*merges.FETCH_ORDER)


def resolve_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the airplanes with canonical manufacturer names."""
    airplanes = read_table(spark, data_dir, "airplanes")
    resolved = catalog.publish_resolved_airplanes(
        airplanes, create_scratch_folder(spark, "resolved")
    )
    return resolved.select(
        "airplane_id", "manufacturer", "resolved_manufacturer", "group_airplanes"
    )


def resolved_manufacturer_share_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten manufacturers by airplane count, grouped by canonical name."""
    resolved = manufacturers.resolve_manufacturers(
        read_table(spark, data_dir, "airplanes")
    )
    canonical_names = resolved.select(
        col("resolved_manufacturer").alias("manufacturer")
    )
    return manufacturers.top_manufacturers(canonical_names, limit=10)
