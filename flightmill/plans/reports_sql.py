"""DuckDB reference queries for validating :mod:`flightmill.plans.reports`."""

from flightmill.plans.common_sql import (
    AIRPLANE_FIELDS,
    FLIGHT_KEY,
    RECORD_PER_TAIL_SQL,
    bucket,
    finite,
    percent,
    parse_date_sql,
    struct_of,
)


def _truncate_to_int_sql(text: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+) *') "
        f"THEN try_cast(trunc(try_cast({text} AS DOUBLE)) AS INT) END"
    )


_YEAR_MONTH = f"strftime({parse_date_sql('flight_date')}, '%Y-%m')"
_HISTORY_ENTRY = struct_of(f"{FLIGHT_KEY}, tail_num")
_HISTORY_ORDER = (
    "flight_num NULLS FIRST, flight_date NULLS FIRST, origin NULLS FIRST, "
    "dest NULLS FIRST, carrier NULLS FIRST"
)

FLIGHTS_BY_MONTH_SQL = f"""
SELECT {_truncate_to_int_sql("flight_year")} AS flight_year, {_truncate_to_int_sql("flight_month")} AS flight_month,
    count(*) AS total_flights
FROM on_time_performance GROUP BY 1, 2
"""

MONTHLY_CHART_FEED_SQL = f"""
SELECT '[' || coalesce(string_agg(
        json_object('Month', flight_month, 'Year', flight_year, 'total_flights', total_flights,
            'is_mode', total_flights = most)::VARCHAR,
        ',' ORDER BY flight_year NULLS FIRST, flight_month NULLS FIRST), '') || ']' AS feed,
    max(total_flights) AS max_flights
FROM (SELECT *, max(total_flights) OVER () AS most FROM ({FLIGHTS_BY_MONTH_SQL}))
"""

WEEKDAY_CARRIER_DELAY_SQL = f"""
SELECT {_truncate_to_int_sql("day_of_week")} AS day_of_week,
    avg({finite("carrier_delay")}) AS avg_carrier_delay
FROM on_time_performance GROUP BY 1
"""

BUSY_ROUTES_TOP20_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, origin NULLS FIRST, dest NULLS FIRST))::INT
    AS position, origin, dest, count(*) AS flights
FROM on_time_performance GROUP BY origin, dest QUALIFY position <= 20
"""

ROUTE_DISTANCES_SQL = f"""
SELECT origin, dest, avg({finite("distance")}) AS distance FROM on_time_performance GROUP BY ALL
"""

BUSY_AIRPORTS_BY_MONTH_SQL = f"""
WITH movements AS (
    SELECT {_YEAR_MONTH} AS year_month, origin AS airport, true AS departs FROM on_time_performance
    UNION ALL SELECT {_YEAR_MONTH}, dest, false FROM on_time_performance
)
SELECT year_month,
    (row_number() OVER (PARTITION BY year_month ORDER BY count(*) DESC, airport))::INT AS position,
    airport, count(*) FILTER (departs) AS departures, count(*) FILTER (NOT departs) AS arrivals,
    count(*) AS movements
FROM movements WHERE year_month IS NOT NULL AND airport IS NOT NULL
GROUP BY year_month, airport QUALIFY position <= 20
"""

DELAY_DASHBOARD_TOTALS_SQL = f"""
SELECT grouping(carrier, origin, year_month)::INT AS grouping_level, carrier, origin, year_month,
    count(*) AS flights, count(*) FILTER (class = 0) AS early,
    count(*) FILTER (class = 1) AS slightly_early, count(*) FILTER (class = 2) AS slightly_late,
    count(*) FILTER (class = 3) AS very_late, avg(delay) AS avg_arr_delay
FROM (
    SELECT carrier, origin, {_YEAR_MONTH} AS year_month, {finite("arr_delay")} AS delay,
        {bucket("delay")} AS class
    FROM on_time_performance
)
GROUP BY CUBE (carrier, origin, year_month) HAVING count(*) > 0
"""

AIRPLANE_DELAY_CHAINS_SQL = """
WITH legs AS (
    SELECT tail_num, flight_date, dep_time, max(arr_delay) AS delay,
        row_number() OVER (PARTITION BY tail_num, flight_date ORDER BY dep_time) AS leg
    FROM on_time_performance
    WHERE isfinite(arr_delay) AND tail_num <> '' AND flight_date <> '' AND dep_time <> ''
    GROUP BY tail_num, flight_date, dep_time
), late AS (
    SELECT *, leg - row_number() OVER (PARTITION BY tail_num, flight_date ORDER BY leg) AS chain
    FROM legs WHERE delay >= 30
)
SELECT tail_num, flight_date, min(dep_time) AS first_dep_time, max(dep_time) AS last_dep_time,
    count(*)::INT AS legs, sum(delay) AS total_delay
FROM late GROUP BY tail_num, flight_date, chain HAVING count(*) >= 2
"""

CARRIER_TAILS_SQL = "SELECT DISTINCT carrier, tail_num FROM on_time_performance"

FLEET_PER_CARRIER_SQL = f"""
SELECT carrier,
    coalesce(list(tail_num ORDER BY tail_num) FILTER (tail_num <> ''), []) AS tail_numbers,
    count(*) AS fleet_count
FROM ({CARRIER_TAILS_SQL}) GROUP BY carrier
"""

FLEET_MAKEUP_BY_CARRIER_SQL = f"""
SELECT carrier, manufacturer, count(*) AS total,
    {percent("count(*)", "sum(count(*)) OVER (PARTITION BY carrier)")} AS percentage_total,
    (row_number() OVER (PARTITION BY carrier ORDER BY count(*) DESC, manufacturer NULLS FIRST))::INT
        AS position
FROM ({CARRIER_TAILS_SQL}) LEFT JOIN ({RECORD_PER_TAIL_SQL}) USING (tail_num)
WHERE tail_num <> '' GROUP BY carrier, manufacturer
"""

DELAYS_BY_AIRPLANE_MODEL_SQL = f"""
SELECT manufacturer, model, count(*) AS flights, count(DISTINCT nullif(tail_num, '')) AS tails,
    coalesce(sum({finite("distance")}), 0) AS miles, avg({finite("arr_delay")}) AS avg_arr_delay,
    avg({finite("carrier_delay")}) AS avg_carrier_delay
FROM on_time_performance LEFT JOIN ({RECORD_PER_TAIL_SQL}) USING (tail_num) GROUP BY ALL
"""

FLEET_RECORD_COVERAGE_SQL = f"""
SELECT carrier,
    EXISTS (SELECT 1 FROM airlines WHERE carrier_code = carrier) AS has_profile,
    count(*) FILTER (tail_num <> '') AS tails,
    count(*) FILTER (tail_num <> '' AND in_catalog) AS described,
    count(*) FILTER (tail_num <> '' AND has_picture) AS pictured,
    count(*) FILTER (tail_num <> '' AND NOT in_catalog AND NOT has_picture) AS bare
FROM (
    SELECT *, EXISTS (SELECT 1 FROM airplanes a WHERE a.tail_num = t.tail_num) AS in_catalog,
        EXISTS (
            SELECT 1 FROM airplane_images i WHERE i.tail_num = t.tail_num AND list_max(images) <> ''
        ) AS has_picture
    FROM ({CARRIER_TAILS_SQL}) t WHERE carrier IS NOT NULL
)
GROUP BY carrier
"""

MANUFACTURER_SHARE_TOP10_SQL = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, manufacturer NULLS FIRST))::INT AS position,
    manufacturer, count(*) AS total,
    {percent("count(*)", "sum(count(*)) OVER ()")} AS percentage_total
FROM airplanes GROUP BY manufacturer QUALIFY position <= 10
"""

MANUFACTURER_CHART_DOCUMENT_SQL = f"""
SELECT coalesce(list(struct_pack(
        manufacturer,
        label := if(length(manufacturer) > 14, left(manufacturer, 14) || '...', manufacturer),
        total, percentage_total) ORDER BY position), []) AS chart_data,
    max(total) AS max_total
FROM ({MANUFACTURER_SHARE_TOP10_SQL})
"""

FLIGHTS_PER_AIRPLANE_SQL = f"""
SELECT tail_num, list({_HISTORY_ENTRY} ORDER BY {_HISTORY_ORDER}) AS flights
FROM on_time_performance GROUP BY tail_num
"""

FLIGHT_HISTORY_PARTS_SQL = f"""
SELECT tail_num, part, list({_HISTORY_ENTRY} ORDER BY {_HISTORY_ORDER}) AS flights, flight_count
FROM (
    SELECT *, count(*) OVER (PARTITION BY tail_num) AS flight_count,
        (row_number() OVER (PARTITION BY tail_num ORDER BY {_HISTORY_ORDER}) - 1) // 1000 AS part
    FROM on_time_performance
)
GROUP BY tail_num, part, flight_count
"""

AIRPLANE_DESCRIPTIONS_SQL = f"""
SELECT airplane_id, tail_num, {struct_of(AIRPLANE_FIELDS)} AS description FROM airplanes
"""

AIRPLANE_PAGES_SQL = f"""
SELECT tail_num, description, coalesce(images, []) AS images, coalesce(h.flights, []) AS flights,
    coalesce(len(h.flights), 0) AS flight_count
FROM ({FLIGHTS_PER_AIRPLANE_SQL}) h
FULL JOIN (
    SELECT tail_num, {struct_of(AIRPLANE_FIELDS)} AS description FROM ({RECORD_PER_TAIL_SQL})
) USING (tail_num)
FULL JOIN (
    SELECT * FROM airplane_images
    QUALIFY row_number() OVER (PARTITION BY tail_num ORDER BY line_no) = 1
) USING (tail_num)
WHERE tail_num <> ''
"""

AIRLINE_PAGES_SQL = f"""
SELECT coalesce(a.carrier_code, carrier) AS carrier_code, airline_name, web_domain, logo_url,
    summary, url, coalesce(tail_numbers, []) AS tail_numbers,
    coalesce(fleet_count, 0) AS fleet_count
FROM (
    SELECT * FROM airlines
    QUALIFY row_number() OVER (PARTITION BY carrier_code ORDER BY line_no) = 1
) a
FULL JOIN ({FLEET_PER_CARRIER_SQL}) ON a.carrier_code = carrier
WHERE coalesce(a.carrier_code, carrier) IS NOT NULL
"""

FLIGHT_QUALITY_REPORT_SQL = f"""
SELECT loaded_on, count(*) AS flights,
    count(*) FILTER ({parse_date_sql("flight_date")} IS NULL) AS bad_date,
    count(*) - count(*) FILTER (carrier <> '' AND flight_num <> '' AND origin <> '' AND dest <> '')
        AS missing_code,
    count(*) FILTER (coalesce(tail_num, '') = '') AS missing_tail,
    count(*) - count(*) FILTER (isfinite(distance) AND distance > 0) AS bad_distance,
    count(*) - count(DISTINCT whole_row) AS exact_repeats,
    count(*) FILTER (loaded_on > first_loaded_on) AS reported_before
FROM (
    SELECT *, f AS whole_row, min(loaded_on) OVER (PARTITION BY {FLIGHT_KEY}) AS first_loaded_on
    FROM on_time_performance f
)
GROUP BY loaded_on
"""
