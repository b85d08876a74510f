"""DuckDB SQL equivalents of the ``upkeep`` queries, using the default parameters."""

from skyledger.plans.archive_sql import SERVING_SCAN
from skyledger.plans.load_sql import STREAM_LOAD
from skyledger.plans.planning_sql import CITY_DAY_GRID, CURSOR_LOOKUP, PENDING_DAYS
from skyledger.plans.shared_sql import ASSESSED_RESPONSES, json_number
from skyledger.schemas import VALUES

_PUBLISHED_KEYS = f"""
SELECT city, date FROM ({SERVING_SCAN}) UNION SELECT city, date FROM ({STREAM_LOAD})
"""

COVERAGE_GAPS = f"""
SELECT city, date + 1 AS gap_start, next_date - 1 AS gap_end,
    (next_date - date - 1)::INT AS n_missing
FROM (SELECT city, date, lead(date) OVER (PARTITION BY city ORDER BY date) AS next_date
      FROM ({SERVING_SCAN}))
WHERE next_date > date + 1
"""

REFETCH_SKIPPED_DAYS = f"""
SELECT city, request_date, coalesce(arg_max(outcome, response_id), 'unanswered') AS outcome
FROM (SELECT city, request_date FROM ({CITY_DAY_GRID})
      EXCEPT SELECT city, request_date FROM ({PENDING_DAYS})
      EXCEPT SELECT city, date FROM ({_PUBLISHED_KEYS}))
LEFT JOIN ({ASSESSED_RESPONSES}) USING (city, request_date)
GROUP BY city, request_date
"""

_CHANGED_COLUMN_LIST = ", ".join(
    f"CASE WHEN n.{v} IS DISTINCT FROM o.{v} THEN '{v}' END" for v in VALUES
)

LOAD_PREVIEW = f"""
SELECT city, date,
    CASE WHEN names IS NULL THEN 'insert' WHEN names = '' THEN 'none' ELSE 'update' END AS change,
    names AS changed_values
FROM (SELECT city, date, CASE WHEN o.city IS NOT NULL THEN concat_ws(',', {_CHANGED_COLUMN_LIST}) END AS names
      FROM ({STREAM_LOAD}) n LEFT JOIN ({SERVING_SCAN}) o USING (city, date))
"""

CITY_FRESHNESS = f"""
SELECT city, cursor_date, last_date, (DATE '2024-01-30' - last_date)::INT AS days_behind,
    CASE WHEN listed.city IS NULL THEN 'unlisted' WHEN last_date IS NULL THEN 'no_data'
         WHEN last_date = DATE '2024-01-30' THEN 'current' ELSE 'stale' END AS status
FROM ({CURSOR_LOOKUP}) listed
FULL JOIN (SELECT city, max(date) AS last_date FROM ({_PUBLISHED_KEYS})
           WHERE date <= DATE '2024-01-30' GROUP BY city) USING (city)
"""

CITY_ALIASES = f"""
WITH places AS (
    SELECT city, json_extract_string(doc, '$.location.name') AS name,
        {json_number("$.location.lat")} AS lat, {json_number("$.location.lon")} AS lon
    FROM ({ASSESSED_RESPONSES}) WHERE outcome <> 'failed' AND NOT isnan(lat) AND NOT isnan(lon)
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY response_id DESC) = 1)
SELECT city,
    coalesce(min(city) FILTER (city = name) OVER place, min(city) OVER place) AS main_name,
    count(*) OVER place AS n_names, lat, lon
FROM places WINDOW place AS (PARTITION BY lat, lon) QUALIFY n_names > 1
"""
