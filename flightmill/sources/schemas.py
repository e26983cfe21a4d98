"""Explicit schemas for every input. Schemas are never inferred from the data."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _string_fields(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, TEXT)


ROUTE = ("origin", "dest")
FLIGHT_KEY = ("carrier", "flight_date", "flight_num", *ROUTE)
DAY_COLUMNS = ("day_of_month", "day_of_week", "day_of_year")
AIRPLANE_DETAILS = (
    "serial_number",
    "manufacturer",
    "model",
    "manufacturer_year",
    "owner_name",
    "owner_state",
    "engine_manufacturer",
    "engine_model",
)
AIRPLANE_FIELDS = ("tail_num", *AIRPLANE_DETAILS)
AIRLINE_DETAILS = ("airline_name", "web_domain", "logo_url", "summary", "url")

TABLES = {
    "on_time_performance": _build_schema(
        **_string_fields(
            "carrier", "flight_date", "flight_num", "flight_year", "flight_month"
        ),
        **_string_fields(
            "day_of_week", "tail_num", "origin", "dest", "dep_time", "arr_time"
        ),
        dep_delay=DOUBLE,
        arr_delay=DOUBLE,
        carrier_delay=DOUBLE,
        air_time=DOUBLE,
        distance=DOUBLE,
        loaded_on=DATE,
    ),
    "delay_features": _build_schema(
        record_id=LONG,
        arr_delay=DOUBLE,
        **_string_fields("crs_arr_time", "crs_dep_time", "carrier"),
        **dict.fromkeys(DAY_COLUMNS, INT),
        dep_delay=DOUBLE,
        dest=TEXT,
        distance=DOUBLE,
        **_string_fields("flight_date", "flight_num", "origin"),
    ),
    "feature_lines": _build_schema(line_no=LONG, line_text=TEXT),
    "airplanes": _build_schema(airplane_id=LONG, **_string_fields(*AIRPLANE_FIELDS)),
    "airplane_updates": _build_schema(
        update_id=LONG,
        airplane_id=LONG,
        put_at=TIMESTAMP,
        **_string_fields(*AIRPLANE_FIELDS),
    ),
    "airplane_images": _build_schema(
        line_no=LONG, tail_num=TEXT, images=ArrayType(TEXT)
    ),
    "registry_pages": _build_schema(
        fetch_id=LONG, tail_num=TEXT, fetched_at=TIMESTAMP, html=TEXT
    ),
    "airlines": _build_schema(
        line_no=LONG, carrier_code=TEXT, **_string_fields(*AIRLINE_DETAILS)
    ),
    "prediction_forms": _build_schema(
        form_id=LONG,
        posted_at=TIMESTAMP,
        **_string_fields(
            "endpoint",
            "dep_delay",
            "carrier",
            "flight_date",
            "origin",
            "dest",
            "flight_num",
        ),
    ),
    "request_messages": _build_schema(
        message_id=LONG, received_at=TIMESTAMP, payload=TEXT
    ),
    "prediction_responses": _build_schema(
        request_uuid=TEXT, stored_at=TIMESTAMP, prediction=DOUBLE
    ),
    "page_requests": _build_schema(
        request_id=LONG,
        requested_at=TIMESTAMP,
        page_kind=TEXT,
        url=TEXT,
        page_start=INT,
        page_end=INT,
        **_string_fields(*FLIGHT_KEY, *AIRPLANE_FIELDS, "request_uuid", "iso_date"),
    ),
}

# Maps the 13 keys in a line of the training export to their columns.
TRAINING_LINE = {
    "ArrDelay": StructField("arr_delay", DOUBLE),
    "CRSArrTime": StructField("crs_arr_time", TIMESTAMP),
    "CRSDepTime": StructField("crs_dep_time", TIMESTAMP),
    "Carrier": StructField("carrier", TEXT),
    "DayOfMonth": StructField("day_of_month", INT),
    "DayOfWeek": StructField("day_of_week", INT),
    "DayOfYear": StructField("day_of_year", INT),
    "DepDelay": StructField("dep_delay", DOUBLE),
    "Dest": StructField("dest", TEXT),
    "Distance": StructField("distance", DOUBLE),
    "FlightDate": StructField("flight_date", DATE),
    "FlightNum": StructField("flight_num", TEXT),
    "Origin": StructField("origin", TEXT),
}
TRAINING_COLUMNS = tuple(field.name for field in TRAINING_LINE.values())

# Maps the 12 keys in a prediction request message to their columns.
REQUEST_MESSAGE = {
    "UUID": StructField("request_uuid", TEXT),
    "Timestamp": StructField("requested_at", TIMESTAMP),
    "Carrier": StructField("carrier", TEXT),
    "FlightDate": StructField("flight_date", DATE),
    "FlightNum": StructField("flight_num", TEXT),
    "Origin": StructField("origin", TEXT),
    "Dest": StructField("dest", TEXT),
    "DepDelay": StructField("dep_delay", DOUBLE),
    "Distance": StructField("distance", DOUBLE),
    "DayOfMonth": StructField("day_of_month", INT),
    "DayOfWeek": StructField("day_of_week", INT),
    "DayOfYear": StructField("day_of_year", INT),
}
REQUEST_COLUMNS = tuple(field.name for field in REQUEST_MESSAGE.values())

# Output schemas of the scoring stream, for valid requests and for rejected messages.
RESPONSE = _build_schema(
    **{field.name: field.dataType for field in REQUEST_MESSAGE.values()},
    route=TEXT,
    message_id=LONG,
    prediction=INT,
    stored_at=TIMESTAMP,
    batch_no=LONG,
    model_version=INT,
)
REJECTED_MESSAGE = _build_schema(
    message_id=LONG, received_at=TIMESTAMP, payload=TEXT, reason=TEXT
)
