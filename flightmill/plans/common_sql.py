"""SQL fragments shared by the DuckDB reference queries.

The reference queries favor simplicity over scalability and share no logic with the Spark code
that they validate.
"""

from __future__ import annotations

AIRPLANE_DETAILS = (
    "serial_number, manufacturer, model, manufacturer_year, "
    "owner_name, owner_state, engine_manufacturer, engine_model"
)
AIRPLANE_FIELDS = f"tail_num, {AIRPLANE_DETAILS}"
FLIGHT_KEY = "carrier, flight_date, flight_num, origin, dest"


def struct_of(columns: str) -> str:
    return f"struct_pack({columns})"


def finite(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def parse_date_sql(text: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001' "
        f"THEN try_cast({text} AS DATE) END"
    )


def parse_timestamp_sql(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?"
    return (
        f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS TIMESTAMP) "
        rf"WHEN regexp_full_match({text}, '{pattern}(Z|[+-]\d\d:\d\d)') "
        f"THEN {utc(f'try_cast({text} AS TIMESTAMPTZ)')} END"
    )


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def bucket(delay: str) -> str:
    return (
        f"CASE WHEN isnan({delay}) THEN NULL WHEN {delay} < -15 THEN 0 WHEN {delay} < 0 THEN 1 "
        f"WHEN {delay} < 30 THEN 2 WHEN {delay} >= 30 THEN 3 END"
    )


def tokens(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"


def percent(numerator: str, denominator: str) -> str:
    return f"floor(10000 * {numerator} / {denominator} + 0.5)::DOUBLE / 100"


def _extract_json_field(text: str, key: str, sql_type: str) -> str:
    json_types = {
        "VARCHAR": "'VARCHAR'",
        "INT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }[sql_type]
    return (
        f"(CASE WHEN json_type({text}, '$.{key}') IN ({json_types}) "
        f"THEN try_cast(json_extract_string({text}, '$.{key}') AS {sql_type}) END)"
    )


def _json_object_or_null(text: str) -> str:
    return f"CASE WHEN json_valid({text}) AND ltrim({text}) LIKE '{{%' THEN {text} END"


def _extract_common_fields(text: str) -> str:
    return f"""
        {_extract_json_field(text, "Carrier", "VARCHAR")} AS carrier,
        {_extract_json_field(text, "Origin", "VARCHAR")} AS origin,
        {_extract_json_field(text, "Dest", "VARCHAR")} AS dest,
        {_extract_json_field(text, "DepDelay", "DOUBLE")} AS dep_delay,
        {_extract_json_field(text, "Distance", "DOUBLE")} AS distance,
        {_extract_json_field(text, "DayOfMonth", "INT")} AS day_of_month,
        {_extract_json_field(text, "DayOfWeek", "INT")} AS day_of_week,
        {_extract_json_field(text, "DayOfYear", "INT")} AS day_of_year"""


VALID_MESSAGES_SQL = f"""
SELECT * FROM (
    SELECT message_id, {utc("received_at")} AS received_at,
        {_extract_json_field("body", "UUID", "VARCHAR")} AS request_uuid,
        {parse_timestamp_sql(_extract_json_field("body", "Timestamp", "VARCHAR"))} AS requested_at,
        {parse_date_sql(_extract_json_field("body", "FlightDate", "VARCHAR"))} AS flight_date,
        json_extract_string(body, '$.FlightNum') AS flight_num, {_extract_common_fields("body")}
    FROM (SELECT *, {_json_object_or_null("payload")} AS body FROM request_messages)
)
WHERE COLUMNS(* EXCLUDE (flight_num)) IS NOT NULL AND isfinite(dep_delay) AND isfinite(distance)
"""

FIRST_DELIVERIES_SQL = f"""
SELECT * FROM ({VALID_MESSAGES_SQL})
QUALIFY row_number() OVER (PARTITION BY request_uuid ORDER BY message_id) = 1
"""

_LINE_KEYS = {
    "ArrDelay": "arr_delay",
    "CRSArrTime": "crs_arr_time",
    "CRSDepTime": "crs_dep_time",
    "Carrier": "carrier",
    "DayOfMonth": "day_of_month",
    "DayOfWeek": "day_of_week",
    "DayOfYear": "day_of_year",
    "DepDelay": "dep_delay",
    "Dest": "dest",
    "Distance": "distance",
    "FlightDate": "flight_date",
    "FlightNum": "flight_num",
    "Origin": "origin",
}
_LINE_ERROR_CASES = " ".join(
    f"WHEN {name} IS NULL AND json_type(body, '$.{key}') <> 'NULL' THEN 'bad_{name}'"
    for key, name in _LINE_KEYS.items()
)

TRAINING_LINES_SQL = f"""
SELECT line_no, line_text, {", ".join(_LINE_KEYS.values())},
    CASE WHEN body IS NULL THEN 'not_a_json_object' {_LINE_ERROR_CASES} END AS reason
FROM (
    SELECT *, {_extract_json_field("body", "ArrDelay", "DOUBLE")} AS arr_delay,
        {parse_timestamp_sql(_extract_json_field("body", "CRSArrTime", "VARCHAR"))} AS crs_arr_time,
        {parse_timestamp_sql(_extract_json_field("body", "CRSDepTime", "VARCHAR"))} AS crs_dep_time,
        ({parse_timestamp_sql(_extract_json_field("body", "FlightDate", "VARCHAR"))})::DATE AS flight_date,
        {_extract_json_field("body", "FlightNum", "VARCHAR")} AS flight_num, {_extract_common_fields("body")}
    FROM (SELECT *, {_json_object_or_null("line_text")} AS body FROM feature_lines)
    WHERE trim(line_text, ' ') <> ''
)
"""

RECORD_PER_TAIL_SQL = """
SELECT * FROM airplanes WHERE tail_num <> ''
QUALIFY row_number() OVER (PARTITION BY tail_num ORDER BY airplane_id) = 1
"""

LATEST_PUTS_SQL = """
SELECT * FROM airplane_updates
QUALIFY row_number() OVER (PARTITION BY airplane_id ORDER BY put_at DESC, update_id DESC) = 1
"""

ENRICHED_FORMS_SQL = rf"""
SELECT *, day(flight_date)::INT AS day_of_month, isodow(flight_date)::INT AS day_of_week,
    dayofyear(flight_date)::INT AS day_of_year
FROM (
    SELECT form_id, endpoint, {utc("posted_at")} AS requested_at, carrier, flight_num, origin, dest,
        {parse_date_sql("left(flight_date, 10)")} AS flight_date,
        CASE WHEN regexp_full_match(dep_delay, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN {finite("try_cast(dep_delay AS DOUBLE)")} END AS dep_delay
    FROM prediction_forms
)
LEFT JOIN (
    SELECT origin, dest, avg({finite("distance")}) AS distance
    FROM on_time_performance GROUP BY ALL
) USING (origin, dest)
"""
