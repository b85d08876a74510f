"""DuckDB SQL equivalents of the ``report`` queries."""

from skyledger.plans.shared_sql import VALID_LOG, VALUE_LIST, extreme_aggregates
from skyledger.schemas import VALUES

DISTINCT_CITIES = "SELECT DISTINCT city FROM daily_weather"

CITY_OPTIONS = f"SELECT city AS label, city AS value FROM ({DISTINCT_CITIES})"

LAST_POSITION = (
    "SELECT city, (count(*) - 1)::INT AS last_position FROM daily_weather GROUP BY city"
)

DATE_ORDER = """
SELECT *, (row_number() OVER (PARTITION BY city ORDER BY date) - 1)::INT AS position
FROM daily_weather ORDER BY city, date
"""

CITY_FILTER = (
    "SELECT * FROM daily_weather WHERE city IN (SELECT city FROM report_requests)"
)

_RESOLVED_REQUESTS = """
SELECT request_id, coalesce(nullif(r.city, ''), (SELECT min(city) FROM daily_weather)) AS city,
    nullif(r.city, '') IS NULL AS is_default, range_lo, range_hi
FROM report_requests r
"""

DEFAULT_CITY = f"SELECT request_id, city, is_default FROM ({_RESOLVED_REQUESTS})"

POSITION_SLICE = f"""
SELECT request_id, city, position, date, {VALUE_LIST}
FROM ({_RESOLVED_REQUESTS}) JOIN ({DATE_ORDER}) USING (city)
WHERE position BETWEEN range_lo AND range_hi
"""

CLAMP_RANGE = f"""
SELECT request_id, city, p.last_position IS NOT NULL AS is_known,
    coalesce(p.last_position, 0) AS last_position,
    CASE WHEN is_known AND range_lo <= range_hi IS NOT NULL THEN greatest(range_lo, 0) END AS lo,
    CASE WHEN lo IS NOT NULL THEN least(range_hi, p.last_position) END AS hi,
    coalesce(n_selected, 0) AS n_rows
FROM ({_RESOLVED_REQUESTS}) LEFT JOIN ({LAST_POSITION}) p USING (city)
LEFT JOIN (SELECT request_id, count(*) AS n_selected FROM ({POSITION_SLICE}) GROUP BY 1)
    USING (request_id)
"""

STRINGIFY_SLICE = f"""
SELECT request_id, city, position, {", ".join(f"{c}::VARCHAR AS {c}" for c in ("date", *VALUES))}
FROM ({POSITION_SLICE})
"""

TEMPERATURE_SERIES = (
    f"SELECT request_id, city, position, date, avg_temp_c FROM ({POSITION_SLICE})"
)

HUMIDITY_SERIES = (
    f"SELECT request_id, city, position, date, humidity FROM ({POSITION_SLICE})"
)

WIND_SERIES = (
    f"SELECT request_id, city, position, date, wind_kph FROM ({POSITION_SLICE})"
)


def _extremes_sql(sql_type: str) -> str:
    return f"""
    SELECT request_id, city, last_position, n_rows, {extreme_aggregates(sql_type)}
    FROM ({CLAMP_RANGE}) LEFT JOIN ({POSITION_SLICE}) USING (request_id, city)
    GROUP BY request_id, city, last_position, n_rows"""


def _caption(name: str, label: str, unit: str) -> str:
    caption_expr = f"'{label}: ' || {name}::VARCHAR || '{unit}'"
    return f"coalesce({caption_expr}, 'No data available') AS {name}_caption"


_REQUEST_COLUMN_LIST = "request_id, city, last_position, n_rows"

_LABEL_LIST = f"""
    {_caption("max_temp_c", "Maximum Temperature", "°C")},
    {_caption("min_temp_c", "Minimum Temperature", "°C")},
    {_caption("max_humidity", "Maximum Humidity", "%")},
    {_caption("min_humidity", "Minimum Humidity", "%")},
    {_caption("max_wind_kph", "Maximum Wind Speed", " kph")},
    {_caption("min_wind_kph", "Minimum Wind Speed", " kph")},
    'Average Temperature Over Time - ' || city AS temperature_title,
    'Humidity Over Time - ' || city AS humidity_title,
    'Wind Speed Over Time - ' || city AS wind_title
"""

TEMPERATURE_EXTREMES = f"SELECT {_REQUEST_COLUMN_LIST}, max_temp_c, min_temp_c FROM ({_extremes_sql('DOUBLE')})"

HUMIDITY_EXTREMES = f"SELECT {_REQUEST_COLUMN_LIST}, max_humidity, min_humidity FROM ({_extremes_sql('DOUBLE')})"

WIND_EXTREMES = f"SELECT {_REQUEST_COLUMN_LIST}, max_wind_kph, min_wind_kph FROM ({_extremes_sql('DOUBLE')})"

EXTREME_LABELS = f"SELECT request_id, {_LABEL_LIST} FROM ({_extremes_sql('DOUBLE')})"

NO_DATA_REPORT = f"""
SELECT request_id, city, last_position,
    CASE WHEN NOT is_known THEN 'unknown_city' WHEN lo IS NULL THEN 'missing_bound'
         ELSE 'empty_range' END AS reason,
    'No data available' AS caption
FROM ({CLAMP_RANGE}) WHERE n_rows = 0
"""

CITY_REPORT = f"SELECT *, {_LABEL_LIST} FROM ({_extremes_sql('DOUBLE')})"

CITY_REPORT_TEXT_ORDER = f"SELECT *, {_LABEL_LIST} FROM ({_extremes_sql('VARCHAR')})"

REPORT_AS_OF = f"""
WITH debuts AS (SELECT city, min(ingested_at) AS since FROM ({VALID_LOG}) GROUP BY city),
asked AS (
    SELECT request_id, requested_at, coalesce(range_lo, 0) AS lo, coalesce(range_hi, 1) AS hi,
        coalesce(nullif(r.city, ''), (SELECT min(city) FROM debuts WHERE since <= requested_at))
            AS city
    FROM report_requests r),
seen AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY date) - 1 AS position
    FROM (SELECT request_id, lo, hi, max(ingest_seq) AS ingest_seq
          FROM asked JOIN ({VALID_LOG}) USING (city) WHERE ingested_at <= requested_at
          GROUP BY request_id, lo, hi, date)
    JOIN observation_log USING (ingest_seq))
SELECT request_id, asked.city,
    (SELECT coalesce(max(position), 0) FROM seen s WHERE s.request_id = asked.request_id)
        AS last_position,
    count(date) AS n_rows, min(date) AS first_date, max(date) AS last_date, {extreme_aggregates()}
FROM asked LEFT JOIN (SELECT * FROM seen WHERE position BETWEEN lo AND hi) USING (request_id)
GROUP BY request_id, asked.city
"""
