"""DuckDB reference SQL for the ``fetching`` queries, using their default parameters."""

from skyledger.plans.planning_sql import PENDING_DAYS
from skyledger.plans.shared_sql import ASSESSED_RESPONSES, FIRST_DAY, OBSERVATION_LIST
from skyledger.schemas import MEASURES, VALUE_JSON_FIELDS

HISTORY_FETCH = f"""
SELECT response_id, city, request_date, fetched_at, http_status, body, fetch_error
FROM ({PENDING_DAYS}) LEFT JOIN api_responses USING (city, request_date)
QUALIFY row_number() OVER (PARTITION BY city, request_date ORDER BY response_id DESC) = 1
"""

RESPONSE_OUTCOMES = (
    f"SELECT response_id, city, request_date, outcome FROM ({ASSESSED_RESPONSES})"
)

FETCHED_ONLY = f"{RESPONSE_OUTCOMES} WHERE outcome NOT IN ('failed', 'empty')"

FORECAST_GUARD = (
    f"{RESPONSE_OUTCOMES} WHERE outcome NOT IN ('failed', 'empty', 'no_forecast')"
)

FIRST_FORECAST_DAY = f"""
SELECT response_id, json_array_length(doc, '$.forecast.forecastday')::INT AS n_days,
    json_extract_string(doc, '{FIRST_DAY}.date') AS date_text,
    {", ".join(f"{name} AS {VALUE_JSON_FIELDS[name]}" for name in MEASURES)},
    condition_text AS condition
FROM ({ASSESSED_RESPONSES})
WHERE outcome <> 'failed' AND json_type(doc, '{FIRST_DAY}') <> 'NULL'
"""

EXTRACT_DAILY = f"""
SELECT response_id, {OBSERVATION_LIST} FROM ({ASSESSED_RESPONSES}) WHERE outcome = 'accepted'
"""

FETCH_HEALTH_DAILY = f"""
SELECT timezone('UTC', fetched_at)::DATE AS fetch_day, count(*) AS n_attempts,
    count(DISTINCT city) AS n_cities, count(*) FILTER (outcome = 'failed') AS n_failed,
    count(*) FILTER (http_status = 429) AS n_throttled, count(*) FILTER (turn > 1) AS n_repeats,
    count(*) FILTER (outcome = 'failed' AND good_later) AS n_recovered,
    n_failed / n_attempts AS failure_rate
FROM (SELECT *, row_number() OVER request AS turn,
          bool_or(outcome <> 'failed')
              OVER (request ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS good_later
      FROM ({ASSESSED_RESPONSES})
      WINDOW request AS (PARTITION BY city, request_date ORDER BY response_id))
GROUP BY 1
"""
