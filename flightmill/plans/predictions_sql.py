"""DuckDB reference queries for :mod:`flightmill.plans.predictions`."""

from flightmill.plans.common_sql import ENRICHED_FORMS_SQL

QUEUE_BATCH_TASKS_SQL = f"""
SELECT form_id, requested_at::DATE AS task_day, requested_at, carrier, flight_date, flight_num,
    origin, dest, dep_delay, distance, day_of_month, day_of_week - 1 AS day_of_week, day_of_year
FROM ({ENRICHED_FORMS_SQL})
WHERE endpoint = 'batch' AND flight_date IS NOT NULL AND distance IS NOT NULL
"""

REFUSED_PREDICTION_FORMS_SQL = f"""
SELECT f.* REPLACE (requested_at AS posted_at),
    if(distance IS NULL, 'unknown_route', 'bad_date') AS reason
FROM prediction_forms f JOIN ({ENRICHED_FORMS_SQL}) e USING (form_id)
WHERE distance IS NULL OR e.flight_date IS NULL
"""
