"""Serialize and parse JSON prediction requests, and parse JSON Lines training records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, trim, when

from flightmill.functions.conditions import first_failure_reason
from flightmill.functions.dates import iso_timestamp, real_date, utc_day
from flightmill.functions.json_text import JsonObject, json_text, read_json_object
from flightmill.functions.numbers import finite_or_null
from flightmill.operators.ranking import first_per_key
from flightmill.sources import schemas
from flightmill.sources.schemas import (
    REQUEST_COLUMNS,
    REQUEST_MESSAGE,
    TRAINING_COLUMNS,
    TRAINING_LINE,
)

# Field readers by data type. Each returns null on a type mismatch.
_LINE_READERS = {
    schemas.TEXT: JsonObject.string,
    schemas.INT: JsonObject.value,
    schemas.DOUBLE: JsonObject.value,
    schemas.TIMESTAMP: lambda json, key: iso_timestamp(json.string(key)),
    schemas.DATE: lambda json, key: utc_day(iso_timestamp(json.string(key))),
}
_MESSAGE_READERS = {
    **_LINE_READERS,
    schemas.DOUBLE: lambda json, key: finite_or_null(json.value(key)),
    schemas.DATE: lambda json, key: real_date(json.string(key)),
}


def encode_requests(requests: DataFrame, message_id: str) -> DataFrame:
    """Serialize typed requests as ``(message_id, received_at, payload)`` messages."""
    payload_fields = [
        col(field.name).alias(key) for key, field in REQUEST_MESSAGE.items()
    ]
    return requests.select(
        col(message_id).alias("message_id"),
        col("requested_at").alias("received_at"),
        json_text(struct(*payload_fields)).alias("payload"),
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse batch or streaming messages, adding typed request columns, ``valid`` and ``reason``.

    Every field except the flight number must be present and correctly typed. Invalid messages are
    retained, with the first validation error as ``reason`` and all request columns null.
    """

    def extract_columns(json: JsonObject) -> dict[str, Column]:
        columns = {
            field.name: _MESSAGE_READERS[field.dataType](json, key)
            for key, field in REQUEST_MESSAGE.items()
        }
        return {
            **columns,
            "flight_num": json.value("FlightNum"),
            "_is_object": json.is_whole,
        }

    field_types = {key: field.dataType for key, field in REQUEST_MESSAGE.items()}
    checks = {
        f"bad_{name}": isnull(name) for name in REQUEST_COLUMNS if name != "flight_num"
    }
    is_valid = isnull("reason")
    return (
        messages.select(
            "*", read_json_object(col("payload"), field_types, extract_columns)
        )
        .withColumn(
            "reason",
            first_failure_reason({"not_a_json_object": ~col("_is_object"), **checks}),
        )
        .select(
            *messages.columns,
            is_valid.alias("valid"),
            "reason",
            *[when(is_valid, col(name)).alias(name) for name in REQUEST_COLUMNS],
        )
    )


def extract_request_uuids(messages: DataFrame) -> DataFrame:
    """Extract ``request_uuid`` from each JSON object payload that has one, valid request or not."""

    def extract_columns(json: JsonObject) -> dict[str, Column]:
        return {"request_uuid": when(json.is_whole, json.string("UUID"))}

    uuids = messages.select(
        read_json_object(col("payload"), {"UUID": schemas.TEXT}, extract_columns)
    )
    return uuids.where(isnotnull("request_uuid"))


def filter_valid_requests(parsed: DataFrame) -> DataFrame:
    """Return the typed requests from valid messages, including redeliveries."""
    return parsed.where("valid").select("message_id", "received_at", *REQUEST_COLUMNS)


def filter_invalid_messages(parsed: DataFrame) -> DataFrame:
    """Return invalid messages with their raw payload and rejection ``reason``."""
    return parsed.where(~col("valid")).select(
        "message_id", "received_at", "payload", "reason"
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by UUID, keeping the row with the lowest message id."""
    return first_per_key(requests, ["request_uuid"], ["message_id"])


def parse_training_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line_text``, adding the 13 typed training columns and ``reason``.

    Fields may be missing or null. ``reason`` is null for valid lines. A line that is not a JSON
    object or has a field of the wrong type is flagged for rejection as a whole.
    """

    def extract_columns(json: JsonObject) -> dict[str, Column]:
        columns = {"_is_object": json.is_whole}
        for key, field in TRAINING_LINE.items():
            columns[field.name] = _LINE_READERS[field.dataType](json, key)
            columns[f"_has_{field.name}"] = json.has(key)
        return columns

    field_types = {key: field.dataType for key, field in TRAINING_LINE.items()}
    checks = {
        f"bad_{name}": isnull(name) & col(f"_has_{name}") for name in TRAINING_COLUMNS
    }
    reason = first_failure_reason({"not_a_json_object": ~col("_is_object"), **checks})
    return (
        lines.where(trim("line_text") != "")
        .select("*", read_json_object(col("line_text"), field_types, extract_columns))
        .select(*lines.columns, reason.alias("reason"), *TRAINING_COLUMNS)
    )


def filter_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the training records from valid lines."""
    return parsed.where(isnull("reason")).select(*TRAINING_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return invalid lines with their raw text and rejection ``reason``."""
    return parsed.where(isnotnull("reason")).drop(*TRAINING_COLUMNS)
