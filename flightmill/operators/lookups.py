"""Key-based lookups, either individually or in batch for a log of page visits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, time, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    isnull,
    lit,
    struct,
    when,
)

from flightmill.functions.conditions import all_of
from flightmill.functions.dates import leading_date, utc_day
from flightmill.functions.delays import delay_label
from flightmill.operators.joins import prefilter, salted_join

FLIGHT_LOOKUP_KEYS = ("carrier", "flight_date", "flight_num")
FLIGHT_DETAILS = ("dep_time", "origin", "dest", "tail_num", "air_time", "distance")


def find(
    rows: DataFrame, criteria: Mapping[str, Any], skip_blank: bool = False
) -> DataFrame:
    """Filter rows by equality on all criteria. ``skip_blank`` ignores None and '' criteria."""
    non_blank = {
        name: value for name, value in criteria.items() if value not in (None, "")
    }
    filters = non_blank if skip_blank else criteria
    return rows.where(
        all_of(col(name) == lit(value) for name, value in filters.items())
    )


def find_one(
    rows: DataFrame, criteria: Mapping[str, Any], order: Sequence[str] = ()
) -> DataFrame:
    """Return the first match, if any, sorted by ``order`` and then all columns, nulls last."""
    return (
        find(rows, criteria)
        .orderBy(*map(asc_nulls_last, [*order, *rows.columns]))
        .limit(1)
    )


def filter_by_day(rows: DataFrame, ts_col: str, day: date) -> DataFrame:
    """Filter ``ts_col`` to one UTC day, using a range filter to allow predicate pushdown."""
    day_start = datetime.combine(day, time(), UTC)
    return rows.where(
        (col(ts_col) >= day_start) & (col(ts_col) < day_start + timedelta(1))
    )


def filter_by_page_kind(visits: DataFrame, page_kind: str) -> DataFrame:
    """Return the visits with the given ``page_kind``."""
    return find(visits, {"page_kind": page_kind})


def answer_flight_lookups(requests: DataFrame, flights: DataFrame) -> DataFrame:
    """Return the match count and the earliest matching report for each flight lookup request."""
    sort_keys = [expr for name in FLIGHT_DETAILS for expr in (isnull(name), col(name))]
    matches = (
        prefilter(flights, requests, FLIGHT_LOOKUP_KEYS)
        .groupBy(*FLIGHT_LOOKUP_KEYS)
        .agg(count("*").alias("matches"), F.min(struct(*sort_keys)).alias("first"))
    )
    request_keys = requests.select("request_id", *FLIGHT_LOOKUP_KEYS)
    return salted_join(
        request_keys, matches, FLIGHT_LOOKUP_KEYS, "request_id", "left"
    ).select(
        "request_id",
        coalesce("matches", lit(0)).alias("matches"),
        *[f"first.{name}" for name in FLIGHT_DETAILS],
    )


def answer_polls(polls: DataFrame, responses: DataFrame) -> DataFrame:
    """Answer each poll with OK and the earliest response stored by poll time, or else WAIT.

    Only the earliest response per UUID matters, so responses are aggregated before the join.
    """
    earliest = F.min(struct("stored_at", isnull("prediction"), "prediction")).alias(
        "first"
    )
    first_responses = responses.groupBy("request_uuid").agg(earliest)
    poll_keys = polls.select("request_id", "request_uuid", "requested_at")
    is_ready = col("first.stored_at") <= col("requested_at")
    return salted_join(
        poll_keys, first_responses, ["request_uuid"], "request_id", "left"
    ).select(
        "request_id",
        "request_uuid",
        when(is_ready, "OK").otherwise("WAIT").alias("status"),
        when(is_ready, col("first.prediction")).alias("prediction"),
        when(is_ready, delay_label(col("first.prediction"))).alias("label"),
    )


def get_responses_for_days(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the responses stored on each requested day, with that day's visit count.

    The visit counts are safe to broadcast: they have one row per day regardless of traffic.
    """
    next_day = date_add("result_day", 1).cast("string").alias("next_day")
    days = (
        requests.groupBy(leading_date(col("iso_date")).alias("result_day"))
        .agg(count("*").alias("visits"))
        .select("result_day", next_day, "visits")
    )
    with_day = responses.withColumn("result_day", utc_day(col("stored_at")))
    return with_day.join(broadcast(days), "result_day").select(
        *days.columns, *responses.columns
    )
