"""Upsert logic for flight reports, airplane puts and registry records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, size, struct, when

from flightmill.functions.conditions import all_failure_reasons
from flightmill.functions.text import is_filled
from flightmill.operators.fleets import deduplicate_by_tail
from flightmill.operators.joins import join_with_nulls, get_distinct_keys
from flightmill.operators.ranking import last_per_key
from flightmill.sources.schemas import AIRPLANE_DETAILS, AIRPLANE_FIELDS, FLIGHT_KEY

PUT_ORDER = ("put_at", "update_id")
FETCH_ORDER = ("fetched_at", "fetch_id")
_REPORT_ORDER = ("loaded_on", "arr_delay", "dep_delay", "tail_num")


def to_flight_reports(flights: DataFrame) -> DataFrame:
    """Convert raw flights to the :func:`get_latest_flights` schema, with a report count of 1."""
    report_count = lit(1).cast("long").alias("reports")
    return flights.select(*FLIGHT_KEY, *reversed(_REPORT_ORDER), report_count)


def get_latest_flights(reports: DataFrame) -> DataFrame:
    """Return the most recently loaded report and the total report count for each flight.

    The result can be re-aggregated incrementally with new reports.
    """
    aggregated = reports.groupBy(*FLIGHT_KEY).agg(
        F.max(struct(*_REPORT_ORDER)).alias("latest"), F.sum("reports").alias("reports")
    )
    return aggregated.select("*", "latest.*").select(*reports.columns)


def merge_reports(existing: DataFrame, reports: DataFrame) -> DataFrame:
    """Upsert reports into stored :func:`get_latest_flights` output; other flights are unchanged."""
    report_keys = get_distinct_keys(reports, FLIGHT_KEY)
    matched, unmatched = (
        join_with_nulls(existing, report_keys, FLIGHT_KEY, how)
        for how in ("left_semi", "left_anti")
    )
    return unmatched.unionByName(get_latest_flights(matched.unionByName(reports)))


def to_airplane_revisions(documents: DataFrame) -> DataFrame:
    """Convert catalog records or puts to the :func:`get_latest_airplanes` schema, with version 1.

    Catalog records have a null ``put_at``, so they sort as older than any put.
    """
    if "put_at" not in documents.columns:
        defaults = {
            "put_at": lit(None).cast("timestamp"),
            "update_id": lit(None).cast("long"),
        }
        documents = documents.withColumns(defaults)
    version = lit(1).cast("long").alias("version")
    return documents.select("airplane_id", *AIRPLANE_FIELDS, *PUT_ORDER, version)


def get_latest_airplanes(revisions: DataFrame) -> DataFrame:
    """Return the full latest revision and the total revision count for each airplane id.

    The result can be re-aggregated incrementally with new revisions, in any order.
    """
    aggregated = revisions.groupBy("airplane_id").agg(
        F.max(struct(*PUT_ORDER, *AIRPLANE_FIELDS)).alias("latest"),
        F.sum("version").alias("version"),
    )
    return aggregated.select("*", "latest.*").select(*revisions.columns)


def catalog_by_tail(airplanes: DataFrame) -> DataFrame:
    """Deduplicate the catalog by tail number and initialize the registry merge metadata."""
    return deduplicate_by_tail(airplanes, *AIRPLANE_DETAILS).withColumns(
        {
            "fetched_at": lit(None).cast("timestamp"),
            "fetch_id": lit(None).cast("long"),
            "action": lit("kept"),
            "changed_fields": array().cast("array<string>"),
        }
    )


def compute_registry_changes(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """Return :func:`catalog_by_tail` rows that parsed registry records insert, confirm or update.

    Only the latest record per tail number applies, and only if it is newer than the catalog's.
    """
    columns = [*AIRPLANE_DETAILS, *FETCH_ORDER]
    latest = last_per_key(
        records.where(is_filled("tail_num")).select("tail_num", *columns),
        ["tail_num"],
        FETCH_ORDER,
    )
    old = col("old")
    changed_fields = all_failure_reasons(
        {name: ~col(name).eqNullSafe(old[name]) for name in sorted(AIRPLANE_DETAILS)}
    )
    action = (
        when(old.isNull(), "inserted")
        .when(size("changed_fields") > 0, "updated")
        .otherwise("confirmed")
    )
    return (
        latest.join(
            catalog.select("tail_num", struct(*columns).alias("old")),
            "tail_num",
            "left",
        )
        .where(
            struct(*FETCH_ORDER)
            > struct(*[old[name].alias(name) for name in FETCH_ORDER])
        )
        .withColumn(
            "changed_fields", when(old.isNotNull(), changed_fields).otherwise(array())
        )
        .withColumn("action", action)
        .select(*catalog.columns)
    )
