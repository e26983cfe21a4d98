"""DuckDB reference queries for validating :mod:`flightmill.plans.upkeep`."""

from flightmill.plans.common_sql import (
    AIRPLANE_FIELDS,
    FLIGHT_KEY,
    LATEST_PUTS_SQL,
    percent,
    tokens,
    utc,
)


def _postings_sql(documents: str, id_column: str, fields: str) -> str:
    field_tokens_sql = " UNION ALL ".join(
        f"SELECT {id_column}, '{name}' AS field, "
        f"{f'[{name}]' if name == 'flight_date' else tokens(name)} AS words "
        f"FROM documents WHERE {name} <> ''"
        for name in fields.split(", ")
    )
    return f"""
    WITH documents AS MATERIALIZED ({documents})
    SELECT {id_column}, field, token, count(*)::INT AS frequency, field_length
    FROM (SELECT *, unnest(words) AS token, len(words)::INT AS field_length FROM ({field_tokens_sql}))
    GROUP BY ALL
    """


LOAD_FLIGHTS_SQL = "SELECT * FROM on_time_performance"

MERGE_FLIGHT_DELIVERY_SQL = f"""
SELECT {FLIGHT_KEY}, tail_num, dep_delay, arr_delay, loaded_on,
    count(*) OVER (PARTITION BY {FLIGHT_KEY}) AS reports
FROM on_time_performance
QUALIFY row_number() OVER (
    PARTITION BY {FLIGHT_KEY}
    ORDER BY loaded_on DESC, arr_delay DESC NULLS LAST, dep_delay DESC NULLS LAST,
        tail_num DESC NULLS LAST
) = 1
"""

UPSERT_AIRPLANES_SQL = f"""
SELECT * FROM (
    SELECT airplane_id, {AIRPLANE_FIELDS}, update_id FROM ({LATEST_PUTS_SQL})
    UNION ALL
    SELECT *, NULL FROM airplanes ANTI JOIN airplane_updates USING (airplane_id)
)
JOIN (
    SELECT airplane_id, count(*) AS version
    FROM (SELECT airplane_id FROM airplanes UNION ALL SELECT airplane_id FROM airplane_updates)
    GROUP BY airplane_id
) USING (airplane_id)
"""

BUILD_AIRPLANE_INDEX_SQL = _postings_sql(
    "SELECT * FROM airplanes", "airplane_id", AIRPLANE_FIELDS
)

UPDATE_AIRPLANE_INDEX_SQL = f"""
SELECT airplane_id, field, token,
    coalesce(earlier.frequency, 0) AS old_frequency, coalesce(later.frequency, 0) AS new_frequency
FROM ({BUILD_AIRPLANE_INDEX_SQL}) earlier
FULL JOIN ({_postings_sql(LATEST_PUTS_SQL, "airplane_id", AIRPLANE_FIELDS)}) later
    USING (airplane_id, field, token)
WHERE airplane_id IN (SELECT airplane_id FROM airplane_updates) AND old_frequency <> new_frequency
"""

_FLIGHT_ENTRIES = _postings_sql(
    "SELECT row_number() OVER () AS flight, * FROM on_time_performance",
    "flight",
    f"{FLIGHT_KEY}, tail_num",
)

BUILD_FLIGHT_INDEX_SQL = f"""
SELECT field, token, count(*) AS flights, sum(frequency)::BIGINT AS occurrences
FROM ({_FLIGHT_ENTRIES}) GROUP BY ALL
"""

REGISTRY_FETCH_LIST_SQL = f"""
SELECT tail_num, 'https://registry.example/inquiry?mark=' || tail_num AS url, flights,
    count(fetch_id) AS fetches, {utc("max(fetched_at)")} AS last_fetched_at
FROM (SELECT tail_num, count(*) AS flights FROM on_time_performance GROUP BY tail_num)
ANTI JOIN airplanes USING (tail_num) LEFT JOIN registry_pages USING (tail_num)
WHERE tail_num <> '' GROUP BY tail_num, flights
"""

RESOLVE_MANUFACTURERS_SQL = f"""
WITH RECURSIVE spellings AS (
    SELECT manufacturer, array_to_string({tokens("manufacturer")}, ' ') AS name, count(*) AS total
    FROM airplanes GROUP BY manufacturer HAVING name <> ''
), variants AS (
    SELECT name, spot, left(name, spot - 1) AS head, name[spot] AS letter,
        substr(name, spot + 1) AS rest
    FROM (SELECT DISTINCT name, unnest(range(1, length(name) + 1)) AS spot FROM spellings)
), one_way AS (
    SELECT v.name AS a, s.name AS b FROM variants v JOIN spellings s ON s.name = v.head
    WHERE letter = ' '
    UNION SELECT v.name, s.name FROM variants v JOIN spellings s ON s.name = v.head || v.rest
    WHERE length(s.name) >= 6
    UNION SELECT v.name, w.name FROM variants v JOIN variants w USING (head, rest)
    WHERE length(v.name) >= 6
), reached(name, other) AS (
    SELECT name, name FROM spellings
    UNION
    SELECT name, b FROM reached JOIN (FROM one_way UNION SELECT b, a FROM one_way) ON other = a
), resolved AS (
    SELECT manufacturer,
        first(manufacturer) OVER (PARTITION BY maker ORDER BY total DESC, manufacturer)
            AS resolved_manufacturer,
        (sum(total) OVER (PARTITION BY maker))::BIGINT AS group_airplanes
    FROM spellings JOIN (SELECT name, min(other) AS maker FROM reached GROUP BY name) USING (name)
)
SELECT airplane_id, manufacturer, resolved_manufacturer, group_airplanes
FROM airplanes LEFT JOIN resolved USING (manufacturer)
"""

RESOLVED_MANUFACTURER_SHARE_TOP10_SQL = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, manufacturer NULLS FIRST))::INT AS position,
    manufacturer, count(*) AS total,
    {percent("count(*)", "sum(count(*)) OVER ()")} AS percentage_total
FROM (SELECT resolved_manufacturer AS manufacturer FROM ({RESOLVE_MANUFACTURERS_SQL}))
GROUP BY manufacturer QUALIFY position <= 10
"""
