"""DuckDB reference queries for :mod:`flightmill.plans.models`."""

from flightmill.plans.common_sql import (
    FIRST_DELIVERIES_SQL,
    FLIGHT_KEY,
    TRAINING_LINES_SQL,
    VALID_MESSAGES_SQL,
    bucket,
    parse_timestamp_sql,
)

_CATEGORIES = {
    "carrier": "carrier",
    "day_of_month": "day_of_month",
    "day_of_week": "day_of_week",
    "day_of_year": "day_of_year",
    "origin": "origin",
    "dest": "dest",
    "route": "origin || '-' || dest",
}
_BOTH_DELAYS = (
    "SELECT * FROM delay_features WHERE isfinite(arr_delay) AND isfinite(dep_delay)"
)


def _label_counts_sql(rows: str) -> str:
    labels_sql = " UNION ALL ".join(
        f"SELECT '{feature}' AS feature, ({expr})::VARCHAR AS label FROM counted_rows"
        for feature, expr in _CATEGORIES.items()
    )
    return f"""
    WITH counted_rows AS ({rows})
    SELECT feature, label, count(*) AS frequency FROM ({labels_sql}) WHERE label IS NOT NULL
    GROUP BY ALL
    """


def _encode_features_sql(rows: str) -> str:
    index_lookups = ", ".join(
        f"(SELECT label_index FROM indexes WHERE feature = '{feature}' "
        f"AND label = ({expr})::VARCHAR) AS {feature}_index"
        for feature, expr in _CATEGORIES.items()
    )
    encoded_values = ", ".join(
        f"coalesce({feature}_index, (SELECT count(*) FROM indexes WHERE feature = '{feature}'))"
        for feature in _CATEGORIES
        for _ in range(2 if feature == "origin" else 1)
    )
    unseen_count = " + ".join(
        f"({feature}_index IS NULL)::INT" for feature in _CATEGORIES
    )
    return f"""
    WITH indexes AS ({CATEGORY_INDEXES_SQL})
    SELECT *, [dep_delay, distance, {encoded_values}]::DOUBLE[] AS features, {unseen_count} AS unseen
    FROM (SELECT *, {index_lookups} FROM ({rows}))
    """


FEATURE_NULL_PROFILE_SQL = """
SELECT * FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (record_id))) FROM delay_features)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
WHERE null_count > 0
"""

REJECTED_FEATURE_LINES_SQL = f"""
SELECT line_no, line_text, reason FROM ({TRAINING_LINES_SQL}) WHERE reason IS NOT NULL
"""

DELAY_BUCKETS_SQL = f"""
SELECT record_id, origin || '-' || dest AS route, {bucket("arr_delay")} AS bucket
FROM delay_features
"""

CATEGORY_INDEXES_SQL = f"""
SELECT *,
    (row_number() OVER (PARTITION BY feature ORDER BY frequency DESC, label) - 1)::INT
        AS label_index
FROM ({_label_counts_sql("FROM delay_features")})
"""

FEATURE_VECTORS_SQL = f"""
SELECT record_id, {bucket("arr_delay")} AS bucket, features
FROM ({_encode_features_sql(_BOTH_DELAYS)}) WHERE isfinite(distance) AND unseen = 0
"""

REQUEST_FEATURE_VECTORS_SQL = f"""
SELECT message_id, features, unseen
FROM ({_encode_features_sql(f"SELECT * REPLACE (day_of_week + 1 AS day_of_week) FROM ({VALID_MESSAGES_SQL})")})
"""

_ONE_HOT_ENTRIES = " UNION ALL ".join(
    [
        f"SELECT record_id, '{name}' AS name, {name}::DOUBLE AS amount FROM delay_features"
        for name in (
            "dep_delay",
            "distance",
            "day_of_month",
            "day_of_week",
            "day_of_year",
        )
    ]
    + [
        f"SELECT record_id, '{name}', floor(epoch({parse_timestamp_sql(name)})) FROM delay_features"
        for name in ("crs_dep_time", "crs_arr_time")
    ]
    + [
        f"SELECT record_id, '{name}=' || {name}, 1 FROM delay_features WHERE {name} IS NOT NULL"
        for name in ("carrier", "origin", "dest", "flight_num")
    ]
)

ONE_HOT_FEATURES_SQL = f"""
WITH entries AS (
    SELECT *, (dense_rank() OVER (ORDER BY name) - 1)::INT AS place,
        isfinite(amount) AND amount <> 0 AS kept
    FROM ({_ONE_HOT_ENTRIES})
)
SELECT record_id, (SELECT max(place) + 1 FROM entries) AS dimensions,
    coalesce(list(place ORDER BY place) FILTER (kept), []) AS indices,
    coalesce(list(amount ORDER BY place) FILTER (kept), []) AS feature_values
FROM entries GROUP BY record_id
"""

BASELINE_METRICS_SQL = f"""
SELECT if(grouping(carrier) = 1, 'all', 'carrier') AS scope, carrier, count(*) AS records,
    median(abs(arr_delay - dep_delay)) AS median_error,
    CASE WHEN min(arr_delay) < max(arr_delay)
        THEN 1 - avg((arr_delay - dep_delay) ** 2) / var_pop(arr_delay) END AS r2,
    avg(({bucket("arr_delay")} = {bucket("dep_delay")})::INT) AS accuracy
FROM ({_BOTH_DELAYS}) GROUP BY ROLLUP (carrier) HAVING count(*) > 0
"""

LEAST_SQUARES_BY_ROUTE_SQL = f"""
WITH lines AS (
    SELECT origin, dest, count(DISTINCT dep_delay) > 1 AS has_line,
        if(has_line, covar_pop(arr_delay, dep_delay) / var_pop(dep_delay), NULL) AS slope,
        avg(arr_delay) - slope * avg(dep_delay) AS intercept
    FROM ({_BOTH_DELAYS}) GROUP BY origin, dest
), fits AS (
    SELECT origin, dest, count(*) AS records, slope, intercept,
        CASE WHEN count(DISTINCT arr_delay) > 1
            THEN 1 - avg((arr_delay - intercept - slope * dep_delay) ** 2) / var_pop(arr_delay)
        END AS r2,
        median(abs(arr_delay - intercept - slope * dep_delay)) AS median_error
    FROM ({_BOTH_DELAYS}) JOIN lines USING (origin, dest) GROUP BY origin, dest, slope, intercept
)
SELECT origin, dest, records, if(abs(slope) < 1e-9, 0, slope) AS slope,
    if(abs(intercept) < 1e-9, 0, intercept) AS intercept, if(abs(r2) < 1e-9, 0, r2) AS r2,
    if(median_error < 1e-9, 0, median_error) AS median_error
FROM fits
"""

SERVED_PREDICTION_ACCURACY_SQL = f"""
SELECT carrier, count(*) AS requests, count(prediction) AS answered,
    count(prediction + arr_delay) AS judged,
    count(*) FILTER (prediction = {bucket("arr_delay")}) AS correct,
    correct / nullif(judged, 0) AS accuracy
FROM ({FIRST_DELIVERIES_SQL})
LEFT JOIN (
    SELECT * FROM prediction_responses WHERE prediction IN (0, 1, 2, 3)
    QUALIFY row_number() OVER (PARTITION BY request_uuid ORDER BY stored_at, prediction) = 1
) USING (request_uuid)
LEFT JOIN (
    SELECT carrier AS c, flight_date AS f, flight_num AS n, origin AS o, dest AS d, arr_delay
    FROM on_time_performance WHERE isfinite(arr_delay)
    QUALIFY row_number() OVER (
        PARTITION BY {FLIGHT_KEY} ORDER BY loaded_on DESC, arr_delay DESC
    ) = 1
) ON c = carrier AND f = flight_date::VARCHAR AND n = flight_num AND o = origin AND d = dest
GROUP BY carrier
"""

REQUEST_CATEGORY_DRIFT_SQL = f"""
WITH both_sides AS (
    SELECT feature, coalesce(t.frequency, 0) AS trained, coalesce(l.frequency, 0) AS live,
        sum(t.frequency) OVER (PARTITION BY feature) AS all_trained,
        sum(l.frequency) OVER (PARTITION BY feature) AS all_live
    FROM ({_label_counts_sql("FROM delay_features")}) t
    FULL JOIN ({_label_counts_sql(VALID_MESSAGES_SQL)}) l USING (feature, label)
)
SELECT feature, count(*) FILTER (trained = 0) AS unseen_values,
    coalesce(sum(live) FILTER (trained = 0), 0)::BIGINT AS unseen_messages,
    sum(abs(trained / all_trained - live / all_live)) / 2 AS drift
FROM (SELECT unnest({list(_CATEGORIES)}) AS feature) LEFT JOIN both_sides USING (feature)
GROUP BY feature
"""
