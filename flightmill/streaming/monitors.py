"""Streaming monitors for the request topic. Results do not depend on batching or arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    min_by,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from flightmill.functions.conditions import sum_where
from flightmill.functions.dates import SECONDS_PER_HOUR, micros_between, period_start
from flightmill.operators.messages import parse_messages, filter_valid_requests
from flightmill.sources.store import Store, Table
from flightmill.streaming.deliveries import get_request_changes, with_history
from flightmill.streaming.runner import (
    StreamOptions,
    materialize_aggregation,
    start_stream,
)
from flightmill.streaming.sums import apply_sum_deltas

INTAKE_PERIOD_SECONDS = 10
LATE_AFTER_MICROS = SECONDS_PER_HOUR * 1_000_000
_DEMAND_KEY = ("hour_start", "origin")
_DEMAND_INPUT_COLUMNS = (*_DEMAND_KEY, "dep_delay", "late")


def count_deliveries(
    messages: DataFrame, location: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain ``unique_requests``: one row per request, with its delivery count and timestamps."""
    requests = filter_valid_requests(parse_messages(messages))
    totals = requests.groupBy("request_uuid").agg(
        F.min("message_id").alias("first_message_id"),
        count("*").alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return materialize_aggregation(
        totals, location, "unique_requests", ["request_uuid"], options
    )


def count_intake(
    messages: DataFrame, location: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain ``intake_counts``: message count, reject count and max lag per arrival window."""
    period = period_start(col("received_at"), INTAKE_PERIOD_SECONDS).alias(
        "period_start"
    )
    totals = (
        parse_messages(messages)
        .groupBy(period)
        .agg(
            count("*").alias("messages"),
            count_if(~col("valid")).alias("rejected"),
            F.max(micros_between("requested_at", "received_at")).alias(
                "max_lag_micros"
            ),
        )
    )
    return materialize_aggregation(
        totals, location, "intake_counts", ["period_start"], options
    )


def track_status(
    messages: DataFrame,
    responses: DataFrame,
    location: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain ``request_status``, where a request moves from WAIT to OK on its first response.

    Both streams feed one aggregation. Unlike a stream-stream join, this keeps a single state row
    per request, needs no watermark, and emits pending requests immediately.
    """
    requests = filter_valid_requests(parse_messages(messages))
    request_rows = requests.select("request_uuid", "message_id", "requested_at")
    response_rows = responses.select("request_uuid", "stored_at").where(
        isnotnull("request_uuid")
    )
    merged = (
        request_rows.unionByName(response_rows, allowMissingColumns=True)
        .groupBy("request_uuid")
        .agg(
            min_by("requested_at", "message_id").alias("requested_at"),
            count_if(isnull("message_id")).alias("responses"),
            F.min("stored_at").alias("answered_at"),
        )
    )
    status = merged.where(isnotnull("requested_at")).select(
        "request_uuid",
        "requested_at",
        when(col("responses") > 0, "OK").otherwise("WAIT").alias("status"),
        "responses",
        "answered_at",
        micros_between("requested_at", "answered_at").alias("wait_micros"),
    )
    return materialize_aggregation(
        status, location, "request_status", ["request_uuid"], options
    )


def track_demand(
    messages: DataFrame, location: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain ``hourly_demand``: sums over deduplicated requests, read by :func:`hourly_demand`.

    ``counted`` records each request's contribution. It is only read when a lower message ID
    supersedes a delivery that was already counted, which never happens on an ordered topic. Each
    batch re-aggregates only the affected hours and origins.
    """
    requests = filter_valid_requests(parse_messages(messages)).select(
        "request_uuid",
        "message_id",
        period_start(col("requested_at"), SECONDS_PER_HOUR).alias("hour_start"),
        "origin",
        "dep_delay",
        (micros_between("requested_at", "received_at") > LATE_AFTER_MICROS).alias(
            "late"
        ),
    )
    store = Store(messages.sparkSession, location).create(
        counted=Table(requests, ["request_uuid"]),
        hourly_demand=Table(_aggregate_demand(requests), _DEMAND_KEY),
    )

    def process_batch(batch: DataFrame, _: int) -> dict[str, DataFrame]:
        upserts, superseded = get_request_changes(
            batch, _DEMAND_INPUT_COLUMNS, store, "counted"
        )
        changes = _aggregate_demand(upserts), _aggregate_demand(superseded)
        demand = apply_sum_deltas(store, "hourly_demand", *changes, _DEMAND_KEY)
        return {"counted": upserts, "hourly_demand": demand}

    return start_stream(
        with_history(requests, _DEMAND_INPUT_COLUMNS), store, process_batch, options
    )


def _aggregate_demand(requests: DataFrame) -> DataFrame:
    is_late = col("late")
    return requests.groupBy(*_DEMAND_KEY).agg(
        count_if(~is_late).alias("requests"),
        count_if(is_late).alias("late_requests"),
        sum_where("dep_delay", ~is_late).alias("dep_delay_sum"),
    )


def hourly_demand(store: Store) -> DataFrame:
    """Return on-time and late request counts per hour and origin.

    The mean reported departure delay excludes late-arriving requests.
    """
    return (
        store.read("hourly_demand")
        .where(col("requests") + col("late_requests") > 0)
        .withColumn("avg_dep_delay", try_divide("dep_delay_sum", "requests"))
        .drop("dep_delay_sum")
    )
