"""DuckDB reference queries for validating :mod:`flightmill.plans.visits`."""

from flightmill.plans.common_sql import (
    AIRPLANE_FIELDS,
    finite,
    parse_date_sql,
    tokens,
    utc,
)

FLIGHT_LOOKUP_SQL = """
SELECT request_id, count(f.carrier) OVER (PARTITION BY request_id) AS matches,
    f.dep_time, f.origin, f.dest, f.tail_num, f.air_time, f.distance
FROM page_requests r LEFT JOIN on_time_performance f
    ON r.carrier = f.carrier AND r.flight_date = f.flight_date AND r.flight_num = f.flight_num
WHERE page_kind = 'flight'
QUALIFY row_number() OVER (
    PARTITION BY request_id
    ORDER BY f.dep_time, f.origin, f.dest, f.tail_num, f.air_time, f.distance
) = 1
"""

POLL_REQUEST_STATUS_SQL = """
SELECT request_id, p.request_uuid, if(stored_at IS NULL, 'WAIT', 'OK') AS status, prediction,
    CASE WHEN stored_at IS NULL THEN NULL
        WHEN prediction = 0 THEN 'Early (15+ Minutes Early)'
        WHEN prediction = 1 THEN 'Slightly Early (0-15 Minute Early)'
        WHEN prediction = 2 THEN 'Slightly Late (0-30 Minute Delay)'
        WHEN prediction = 3 THEN 'Very Late (30+ Minutes Late)'
        ELSE 'No entra' END AS label
FROM page_requests p LEFT JOIN prediction_responses r
    ON p.request_uuid = r.request_uuid AND stored_at <= requested_at
WHERE page_kind = 'poll'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY stored_at, prediction) = 1
"""

POLL_REPLIES_SQL = f"""
SELECT request_id, if(status = 'WAIT', json_object('status', status, 'id', request_uuid),
    json_object('status', status, 'id', request_uuid, 'prediction',
        json_object('UUID', request_uuid, 'prediction', {finite("prediction")}, 'label', label))
    )::VARCHAR AS reply
FROM ({POLL_REQUEST_STATUS_SQL})
"""

RESPONSES_OF_DAY_SQL = f"""
SELECT result_day, (result_day + 1)::VARCHAR AS next_day, visits, request_uuid,
    {utc("stored_at")} AS stored_at, prediction
FROM (
    SELECT {parse_date_sql("left(iso_date, 10)")} AS result_day, count(*) AS visits
    FROM page_requests WHERE page_kind = 'day_results' GROUP BY 1
)
JOIN prediction_responses ON {utc("stored_at")}::DATE = result_day
"""

_ROUTE_DAY_REQUESTS = """
SELECT request_id, origin, dest, flight_date,
    coalesce(page_start, 0)::BIGINT AS low, coalesce(page_end, 15)::BIGINT AS high
FROM page_requests WHERE page_kind = 'route_day'
"""

ROUTE_DAY_FLIGHTS_PAGE_SQL = f"""
SELECT request_id,
    row_number() OVER (
        PARTITION BY request_id
        ORDER BY dep_time NULLS FIRST, arr_time NULLS FIRST, carrier NULLS FIRST,
            flight_num NULLS FIRST, tail_num NULLS FIRST, air_time NULLS FIRST, distance NULLS FIRST
    ) - 1 AS position,
    count(*) OVER (PARTITION BY request_id) AS total,
    dep_time, arr_time, carrier, flight_num, tail_num, air_time, distance
FROM ({_ROUTE_DAY_REQUESTS}) JOIN on_time_performance USING (origin, dest, flight_date)
QUALIFY low >= 0 AND position >= low AND position < high
"""

MALFORMED_PAGE_REQUESTS_SQL = f"""
SELECT request_id, low AS page_start, high AS page_end,
    if(low < 0, 'negative_start', 'empty_width') AS reason
FROM ({_ROUTE_DAY_REQUESTS}) WHERE low < 0 OR high <= low
"""

PAGE_NAVIGATION_SQL = f"""
SELECT *, next_start >= 0 AND next_end > 0 AND total > next_start AS has_next,
    prev_end > 0 AND total > prev_start AS has_prev
FROM (
    SELECT request_id, count(loaded_on) AS total, low + 15 AS next_start, high + 15 AS next_end,
        greatest(low - 15, 0) AS prev_start, greatest(high - 15, 0) AS prev_end
    FROM ({_ROUTE_DAY_REQUESTS}) LEFT JOIN on_time_performance USING (origin, dest, flight_date)
    GROUP BY request_id, low, high
)
"""

PAGING_BASE_URL_SQL = r"""
SELECT request_id, coalesce(nullif(if(page_kind = 'airplane_search',
        regexp_extract(url, '(?s)^(.+)&start=.+&end=.+', 1),
        regexp_extract(url, '(?s)^(.+)\?start=.+&end=.+', 1)), ''), url) AS base_url,
    base_url <> url AS stripped
FROM page_requests
"""

FLIGHT_LISTING_PAGES_SQL = """
SELECT place AS page_start, least(15, total - place)::INT AS page_rows,
    flight_date, dep_time, carrier, flight_num, place - first_equal AS equal_before
FROM (
    SELECT *, row_number() OVER listing - 1 AS place, rank() OVER listing - 1 AS first_equal,
        count(*) OVER () AS total
    FROM on_time_performance WINDOW listing AS (ORDER BY flight_date, dep_time, carrier, flight_num)
)
WHERE place % 15 = 0
"""


def _hits_sql(table: str, page_kind: str, fields: str) -> str:
    """Build SQL selecting all search hits with their BM25 ``score`` and request ``page_start``."""

    def field_tokens_sql(relation: str, id_column: str) -> str:
        return " UNION ALL ".join(
            f"SELECT {id_column}, '{name}' AS field, "
            f"{f'[{name}]' if name == 'flight_date' else tokens(name)} AS words "
            f"FROM {relation} WHERE {name} <> ''"
            for name in fields.split(", ")
        )

    return f"""
    WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, * FROM {table}),
    requests AS (SELECT * FROM page_requests WHERE page_kind = '{page_kind}'),
    arguments AS ({field_tokens_sql("requests", "request_id")}),
    held AS (SELECT * FROM ({field_tokens_sql("docs", "doc")}) WHERE len(words) > 0),
    fields AS (SELECT field, count(*) AS filled, avg(len(words)) AS mean FROM held GROUP BY field),
    postings AS (
        SELECT *, count(*) AS f, count(*) OVER (PARTITION BY field, word) AS n
        FROM (SELECT doc, field, len(words) AS width, unnest(words) AS word FROM held)
        GROUP BY doc, field, width, word
    ),
    scored AS (
        SELECT request_id, doc, count(DISTINCT field) AS matched,
            sum(if(field = 'flight_date', 0, ln(1 + (filled - n + 0.5) / (n + 0.5))
                * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * width / mean)))) AS score
        FROM (SELECT request_id, field, unnest(list_distinct(words)) AS word FROM arguments)
        JOIN postings USING (field, word) JOIN fields USING (field)
        GROUP BY request_id, doc
    ),
    given AS (
        SELECT request_id, coalesce(page_start, 0)::BIGINT AS page_start, count(field) AS wanted
        FROM requests LEFT JOIN arguments USING (request_id) GROUP BY ALL
    )
    SELECT request_id, page_start, score, docs.*
    FROM given JOIN scored USING (request_id) JOIN docs USING (doc) WHERE matched = wanted
    UNION ALL
    SELECT request_id, page_start, 0, every_doc.* EXCLUDE (wanted)
    FROM given JOIN (SELECT *, 0 AS wanted FROM docs) every_doc USING (wanted)
    """


def _pages(hits_sql: str, order: str, size: int, shown: str) -> str:
    return f"""
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY {order}) - 1 AS position,
        count(*) OVER (PARTITION BY request_id) AS total, {shown}
    FROM ({hits_sql})
    QUALIFY page_start >= 0 AND position >= page_start AND position < page_start + {size}
    """


def _hit_totals_sql(hits_sql: str, page_kind: str, fields: str, size: int) -> str:
    argument_count_sql = " + ".join(
        f"if({name} <> '', 1, 0)" for name in fields.split(", ")
    )
    return f"""
    SELECT request_id, page_kind, {argument_count_sql} AS arguments, coalesce(found, 0) AS total,
        ceil(total / {size})::BIGINT AS pages,
        total > coalesce(page_start, 0)::BIGINT + {size} AS has_next
    FROM page_requests
    LEFT JOIN (SELECT request_id, count(*) AS found FROM ({hits_sql}) GROUP BY 1) USING (request_id)
    WHERE page_kind = '{page_kind}'
    """


_FLIGHT_FIELDS = "carrier, origin, dest, tail_num, flight_num, flight_date"
_FLIGHT_HITS = _hits_sql("on_time_performance", "flight_search", _FLIGHT_FIELDS)
_AIRPLANE_HITS = _hits_sql("airplanes", "airplane_search", AIRPLANE_FIELDS)
_WITHIN_DAY = "dep_time, carrier, flight_num, origin, dest, tail_num"

SEARCH_FLIGHTS_SQL = _pages(
    _FLIGHT_HITS, f"flight_date, {_WITHIN_DAY}", 15, f"flight_date, {_WITHIN_DAY}"
)

SEARCH_FLIGHTS_RANKED_SQL = _pages(
    _FLIGHT_HITS,
    f"flight_date, round(score, 6) DESC, {_WITHIN_DAY}",
    15,
    f"score, flight_date, {_WITHIN_DAY}",
)

SEARCH_AIRPLANES_SQL = _pages(
    _AIRPLANE_HITS,
    "round(score, 6) DESC, airplane_id",
    5,
    "score, airplane_id, tail_num",
)

SEARCH_AIRPLANES_BY_OWNER_SQL = _pages(
    _AIRPLANE_HITS,
    "owner_name, round(score, 6) DESC, airplane_id",
    5,
    f"score, airplane_id, {AIRPLANE_FIELDS}",
)

SEARCH_HIT_TOTALS_SQL = f"""
{_hit_totals_sql(_FLIGHT_HITS, "flight_search", _FLIGHT_FIELDS, 15)}
UNION ALL
{_hit_totals_sql(_AIRPLANE_HITS, "airplane_search", AIRPLANE_FIELDS, 5)}
"""
