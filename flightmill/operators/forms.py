"""Parse, enrich and validate submitted prediction forms, and build their responses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from flightmill.functions.conditions import first_failure_reason
from flightmill.functions.dates import day_columns, leading_date
from flightmill.functions.delays import delay_label, route_key
from flightmill.functions.hashing import name_based_uuid
from flightmill.functions.numbers import decimal_number
from flightmill.operators.joins import broadcast_if_small
from flightmill.sources.schemas import ROUTE

# Monday's day-of-week index in requests and tasks, and in model training records.
REQUEST_MONDAY_INDEX = 0
MODEL_MONDAY_INDEX = 1


def enrich_forms(
    forms: DataFrame,
    distances: DataFrame,
    *,
    monday: int,
    read_delay: Callable[[Column], Column] = decimal_number,
) -> DataFrame:
    """Parse each form and add its route, distance, day columns, request ID and ``status``.

    ``forms`` may be a stream, and ``distances`` is the stored route lookup table. No rows are
    dropped: ``status`` holds the first validation failure or 'ok', and ``form`` keeps the raw
    input. The request ID is derived from ``form_id`` and ``posted_at``, so it is stable across
    task retries.
    """
    distance_lookup = broadcast_if_small(distances.select(*ROUTE, "distance"))
    form_key = concat_ws("/", "form_id", unix_micros("posted_at"))
    parsed_forms = forms.select(
        "form_id",
        struct(*forms.columns).alias("form"),
        name_based_uuid(form_key).alias("request_uuid"),
        col("posted_at").alias("requested_at"),
        "carrier",
        leading_date(col("flight_date")).alias("flight_date"),
        "flight_num",
        *ROUTE,
        route_key().alias("route"),
        read_delay(col("dep_delay")).alias("dep_delay"),
    )
    failure_reason = first_failure_reason(
        {
            "unknown_route": isnull("distance"),
            "bad_date": isnull("flight_date"),
            "bad_delay": isnull("dep_delay"),
            "no_carrier": isnull("carrier"),
        }
    )
    return (
        parsed_forms.join(distance_lookup, list(ROUTE), "left")
        .withColumns(day_columns(col("flight_date"), monday=monday))
        .withColumn("status", coalesce(failure_reason, lit("ok")))
    )


def _is_accepted() -> Column:
    return isnotnull("distance") & isnotnull("flight_date")


def filter_accepted_forms(enriched_forms: DataFrame) -> DataFrame:
    """Return the enriched forms that have a known route and a valid date."""
    return enriched_forms.where(_is_accepted())


def filter_rejected_forms(enriched_forms: DataFrame) -> DataFrame:
    """Return the raw fields of rejected forms with the rejection ``reason``."""
    return enriched_forms.where(~_is_accepted()).select(
        "form.*", col("status").alias("reason")
    )


def get_model_input_overrides(requests: DataFrame) -> dict[str, Column]:
    """Return column overrides that convert a request's 0-based weekday to the model's 1-based one."""
    return {
        "day_of_week": requests["day_of_week"].cast("long")
        + (MODEL_MONDAY_INDEX - REQUEST_MONDAY_INDEX)
    }


def build_form_responses(enriched_forms: DataFrame, responses: DataFrame) -> DataFrame:
    """Build the user-facing response for each form. Assumes at most one response per request ID."""
    prediction = col("prediction")
    status = (
        when(~_is_accepted(), "REFUSED")
        .when(prediction.isNull(), "WAIT")
        .otherwise("OK")
    )
    predictions = responses.select("request_uuid", "prediction")
    return enriched_forms.join(predictions, "request_uuid", "left").select(
        "form_id",
        "dep_delay",
        status.alias("status"),
        "prediction",
        when(prediction.isNotNull(), delay_label(prediction)).alias("label"),
    )
