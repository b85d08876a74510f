"""DuckDB reference SQL for the ``archive`` queries, using their default parameters."""

from skyledger.plans.shared_sql import (
    CURRENT_LOG,
    OBSERVATION_LIST,
    VALID_KEY,
    VALID_LOG,
    VALUE_LIST,
    in_range,
    extreme_aggregates,
)
from skyledger.schemas import MEASURES, VALUES

VALID_KEYS = VALID_LOG

LATEST_PER_KEY = f"""
SELECT {OBSERVATION_LIST}, ingest_seq, count(*) OVER (PARTITION BY city, date) AS n_writes
FROM ({VALID_LOG})
QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY city, date)
"""

SERVING_SCAN = f"""
WITH written AS (SELECT {OBSERVATION_LIST} FROM ({CURRENT_LOG}))
SELECT * FROM written UNION ALL SELECT * FROM daily_weather ANTI JOIN written USING (city, date)
"""

FIRST_DAYS_EXTREMES = f"""
SELECT city, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date, {extreme_aggregates()}
FROM (SELECT * FROM ({CURRENT_LOG})
      QUALIFY row_number() OVER (PARTITION BY city ORDER BY date) <= 10)
GROUP BY city
"""

LATE_ARRIVALS = f"""
SELECT city, count(*) AS n_rows,
    count(*) FILTER (date < newest AND delivery = 1) AS n_late_inserts,
    count(*) FILTER (date < newest AND delivery > 1) AS n_late_overwrites,
    max(newest - date)::INT AS max_days_behind
FROM (SELECT *, max(date) OVER (PARTITION BY city ORDER BY ingest_seq) AS newest,
          row_number() OVER (PARTITION BY city, date ORDER BY ingest_seq) AS delivery
      FROM ({VALID_LOG}))
GROUP BY city
"""

REVISION_HISTORY = f"""
WITH marked AS (
    SELECT *, row_number() OVER arrival = 1
        OR {" OR ".join(f"{v} IS DISTINCT FROM lag({v}) OVER arrival" for v in VALUES)} AS differs
    FROM ({VALID_LOG}) WINDOW arrival AS (PARTITION BY city, date ORDER BY ingest_seq)),
numbered AS (
    SELECT *, count(*) FILTER (differs) OVER (PARTITION BY city, date ORDER BY ingest_seq) AS number
    FROM marked)
SELECT city, date, number::INT AS version, min(ingest_seq) AS from_seq,
    lead(min(ingest_seq)) OVER (PARTITION BY city, date ORDER BY number) AS to_seq,
    count(*) AS n_deliveries, {VALUE_LIST}
FROM numbered GROUP BY city, date, number, {VALUE_LIST}
"""

OBSERVATION_QUALITY = f"""
WITH finite AS (
    SELECT ingest_seq, city, date,
        {", ".join(f"CASE WHEN isfinite({m}) THEN {m} END AS {m}" for m in MEASURES)}
    FROM observation_log)
SELECT ingest_seq, 'bad_key' AS rule, city, date FROM finite WHERE NOT {VALID_KEY}
UNION ALL SELECT ingest_seq, 'missing_measure', city, date FROM finite
WHERE {" OR ".join(f"{m} IS NULL" for m in MEASURES)}
UNION ALL SELECT ingest_seq, 'out_of_range', city, date FROM finite
WHERE least(max_temp_c, min_temp_c, avg_temp_c) < -90
    OR greatest(max_temp_c, min_temp_c, avg_temp_c) > 60 OR wind_kph NOT BETWEEN 0 AND 500
    OR precipitation_mm NOT BETWEEN 0 AND 2000 OR humidity NOT BETWEEN 0 AND 100
UNION ALL SELECT ingest_seq, 'temp_order', city, date FROM finite
WHERE min_temp_c > avg_temp_c OR min_temp_c > max_temp_c OR avg_temp_c > max_temp_c
UNION ALL SELECT ingest_seq, 'unit_mismatch', city, date FROM finite
WHERE greatest(abs(max_temp_f - (1.8 * max_temp_c + 32)), abs(min_temp_f - (1.8 * min_temp_c + 32)),
               abs(avg_temp_f - (1.8 * avg_temp_c + 32)), abs(wind_kph - 1.609344 * wind_mph),
               abs(precipitation_mm - 25.4 * precipitation_in)) > 0.25
"""


def _repair_sql(
    measure: str,
    conversion_expr: str,
    low: int,
    high: int,
    fahrenheit_col: str = "NULL",
) -> str:
    return f"""
    SELECT ingest_seq, city, date, '{measure}' AS measure,
        CASE WHEN isfinite({measure}) IS NOT TRUE AND restored IS NOT NULL THEN 'missing'
             WHEN isfinite({measure}) AND {measure} NOT BETWEEN {low} AND {high} THEN 'implausible'
             WHEN {fahrenheit_col} IS NULL OR (abs({measure} - restored) > 0.25) IS NOT TRUE THEN NULL
             WHEN {measure} = {fahrenheit_col} THEN 'wrong_unit'
             WHEN avg_temp_c NOT BETWEEN min_temp_c AND max_temp_c
                 AND avg_temp_f BETWEEN min_temp_f AND max_temp_f THEN 'out_of_order' END AS fault,
        {measure} AS old_value, restored AS new_value
    FROM (SELECT *, CASE WHEN {in_range(conversion_expr, low, high)}
                         THEN floor(({conversion_expr}) * 10 + 0.5) / 10 END AS restored
          FROM observation_log)
    WHERE fault IS NOT NULL"""


OBSERVATION_REPAIR = " UNION ALL ".join(
    [
        _repair_sql("max_temp_c", "(max_temp_f - 32) / 1.8", -90, 60, "max_temp_f"),
        _repair_sql("min_temp_c", "(min_temp_f - 32) / 1.8", -90, 60, "min_temp_f"),
        _repair_sql("avg_temp_c", "(avg_temp_f - 32) / 1.8", -90, 60, "avg_temp_f"),
        _repair_sql("wind_kph", "wind_mph * 1.609344", 0, 500),
        _repair_sql("precipitation_mm", "precipitation_in * 25.4", 0, 2000),
        _repair_sql("humidity", "NULL::DOUBLE", 0, 100),
    ]
)

ARCHIVE_COMPACTION = """
SELECT coalesce(strftime(date, '%Y-%m'), 'unknown') AS month, count(*) AS n_rows,
    count(DISTINCT city) AS n_cities, min(ingest_seq) AS min_seq, max(ingest_seq) AS max_seq
FROM observation_log GROUP BY 1
"""

FREQUENT_CITIES = """
SELECT city, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM observation_log WHERE city <> '' GROUP BY city
QUALIFY approx_rows * 1000 >= total_rows
"""
