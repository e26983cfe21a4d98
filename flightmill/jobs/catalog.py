"""Jobs that maintain the airplane catalog and its search index."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from flightmill.functions.text import plain_words
from flightmill.jobs.publishing import publish
from flightmill.operators import merges, registry
from flightmill.operators.joins import broadcast_if_small
from flightmill.operators.manufacturers import resolve_manufacturers
from flightmill.search.corpus import AIRPLANES
from flightmill.search.index import SearchIndex
from flightmill.sources.scratch import materialize
from flightmill.sources.store import Store, Table

log = logging.getLogger(__name__)


def put_airplanes(documents: DataFrame, location: str) -> DataFrame:
    """Upsert documents into the catalog by airplane ID, rewriting only the affected airplanes.

    Update IDs are committed atomically with the data, and already applied updates are skipped.
    """
    store = Store(documents.sparkSession, location)
    updates = merges.to_airplane_revisions(documents)

    def build_receipts(revisions: DataFrame) -> DataFrame:
        return revisions.select("update_id").dropna().distinct()

    if not store.versions():
        initial_table = Table(merges.get_latest_airplanes(updates), key=["airplane_id"])
        return store.replace(
            airplanes=initial_table, receipts=build_receipts(updates)
        ).read("airplanes")
    new_updates = updates.join(
        broadcast_if_small(store.read("receipts")), "update_id", "left_anti"
    )
    if not new_updates.isEmpty():
        revisions = store.look_up(
            "airplanes", new_updates, ["airplane_id"]
        ).unionByName(new_updates)
        store.append(
            airplanes=merges.get_latest_airplanes(revisions),
            receipts=build_receipts(new_updates),
        )
    return store.read("airplanes")


def create_catalog(airplanes: DataFrame, location: str) -> None:
    """Initialize the catalog from ``airplanes`` if it does not exist."""
    if not Store(airplanes.sparkSession, location).versions():
        put_airplanes(airplanes, location)


def build_airplane_index(airplanes: DataFrame, location: str) -> SearchIndex:
    """Rebuild the airplane index and smoke-test it with a tail number lookup."""
    documents = merges.to_airplane_revisions(airplanes).drop("version")
    index = SearchIndex(airplanes.sparkSession, location, AIRPLANES).rebuild(documents)
    for sample in index.documents().where(plain_words(col("tail_num")) != "").take(1):
        matches = index.find(tail_num=sample.tail_num)
        if matches.where(col("airplane_id") == sample.airplane_id).isEmpty():
            raise RuntimeError(
                f"the index at {location} does not find {sample.tail_num}"
            )
    return index


def update_airplane_index(updates: DataFrame, location: str) -> DataFrame:
    """Index the latest update for each airplane and return the entries that changed.

    The index stores each document's update timestamp, so stale, late-arriving updates are ignored.
    """
    index = SearchIndex(updates.sparkSession, location, AIRPLANES)
    existing = index.store.look_up("documents", updates, ["airplane_id"])
    revisions = merges.to_airplane_revisions(existing).unionByName(
        merges.to_airplane_revisions(updates)
    )
    return index.put(merges.get_latest_airplanes(revisions))


def publish_resolved_airplanes(airplanes: DataFrame, location: str) -> DataFrame:
    """Write the airplanes as JSON Lines with canonical manufacturer names."""
    return publish(
        resolve_manufacturers(airplanes), location, "resolved_airplanes", "json"
    )


def publish_fetch_list(
    flights: DataFrame, airplanes: DataFrame, pages: DataFrame, location: str
) -> DataFrame:
    """Write the tail numbers whose registry pages still need fetching, as JSON Lines."""
    return publish(
        registry.build_fetch_list(flights, airplanes, pages),
        location,
        "fetch_list",
        "json",
    )


@dataclass(frozen=True)
class ExtractionResult:
    """Result of parsing registry pages. ``records`` has one row per page."""

    records: DataFrame
    parsed: int
    failed: int


def extract_registry_records(pages: DataFrame, location: str) -> ExtractionResult:
    """Write parsed aircraft records as JSON Lines and quarantine pages that fail to parse."""
    is_parsed = col("parsed")
    extracted = materialize(
        registry.records_by_position(pages).withColumn(
            "html", when(~is_parsed, col("html"))
        )
    )
    Store(pages.sparkSession, location).replace(
        registry_records=Table(
            extracted.where(is_parsed).drop("html", "parsed"), format="json"
        ),
        failed_pages=extracted.where(~is_parsed).select(*pages.columns),
    )
    parsed_count, failed_count = extracted.agg(
        count_if(is_parsed), count_if(~is_parsed)
    ).first()
    log.info("registry pages: %d parsed, %d failed", parsed_count, failed_count)
    return ExtractionResult(extracted.drop("html"), parsed_count, failed_count)


def merge_registry_records(
    records: DataFrame, airplanes: DataFrame, location: str
) -> DataFrame:
    """Upsert parsed records by tail number, seeding the catalog from ``airplanes`` on first run."""
    store = Store(records.sparkSession, location)
    if not store.versions():
        store.replace(
            airplanes_by_tail=Table(merges.catalog_by_tail(airplanes), ["tail_num"])
        )
    changes = merges.compute_registry_changes(store.read("airplanes_by_tail"), records)
    return store.append(airplanes_by_tail=changes).read("airplanes_by_tail")
