"""Streaming jobs that incrementally update collections from flight files and airplane upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from flightmill.operators.fleets import fleet_roster
from flightmill.operators.manufacturers import manufacturer_totals, with_share
from flightmill.operators.merges import to_airplane_revisions, get_latest_airplanes
from flightmill.operators.traffic import route_totals
from flightmill.sources.schemas import ROUTE
from flightmill.sources.scratch import materialize
from flightmill.sources.store import Store, Table
from flightmill.streaming.runner import (
    StreamOptions,
    materialize_aggregation,
    start_stream,
)
from flightmill.streaming.sums import apply_sum_deltas


def track_routes(
    flights: DataFrame, location: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain ``route_totals``: the flight count and mean distance per route."""
    return materialize_aggregation(
        route_totals(flights), location, "route_totals", ROUTE, options
    )


def track_fleets(
    flights: DataFrame, location: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain ``fleet_roster``: each carrier's airplanes, with first-seen and last-seen dates."""
    key = ["carrier", "tail_num"]
    return materialize_aggregation(
        fleet_roster(flights), location, "fleet_roster", key, options
    )


def track_catalog(
    upserts: DataFrame,
    airplanes: DataFrame,
    location: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Apply upserts to ``airplanes`` and keep ``manufacturer_totals`` consistent with the result.

    Each batch rewrites only the affected documents, subtracting their stored revisions from the
    totals and adding their latest revisions. Both tables are committed in the same version.
    """
    store = Store(upserts.sparkSession, location)
    if not store.versions():
        store.replace(
            airplanes=Table(to_airplane_revisions(airplanes), ["airplane_id"]),
            manufacturer_totals=Table(manufacturer_totals(airplanes), ["manufacturer"]),
        )

    def process_batch(batch: DataFrame, _: int) -> dict[str, DataFrame]:
        incoming = get_latest_airplanes(to_airplane_revisions(batch))
        existing = materialize(store.look_up("airplanes", batch, ["airplane_id"]))
        merged = get_latest_airplanes(existing.unionByName(incoming))
        changes = manufacturer_totals(merged), manufacturer_totals(existing)
        totals = apply_sum_deltas(
            store, "manufacturer_totals", *changes, ["manufacturer"]
        )
        return {"airplanes": merged, "manufacturer_totals": totals}

    return start_stream(upserts, store, process_batch, options)


def manufacturer_shares(store: Store) -> DataFrame:
    """Return the total and share for each manufacturer that currently has airplanes."""
    totals = store.read("manufacturer_totals").where(col("total") > 0)
    return with_share(totals, totals)
