"""DuckDB reference SQL for the ``climate`` queries."""

from skyledger.functions.captions import CHARTED_MEASURES
from skyledger.functions.readings import PLAUSIBLE_RANGES
from skyledger.plans.shared_sql import CURRENT_LOG, in_range

_IN_RANGE_MEASURE_LIST = ", ".join(
    f"CASE WHEN {in_range(measure, low, high)} THEN {measure} END AS {measure}"
    for measure, (low, high) in PLAUSIBLE_RANGES.items()
)
_IN_RANGE_WEATHER = f"SELECT city, date, {_IN_RANGE_MEASURE_LIST} FROM daily_weather"

TWIN_SERIES = f"""
WITH RECURSIVE equal_days AS (
    SELECT a.city, b.city AS other, date
    FROM ({_IN_RANGE_WEATHER}) a
    JOIN ({_IN_RANGE_WEATHER}) b USING (date, max_temp_c, min_temp_c, avg_temp_c, wind_kph)
    WHERE a.city <> b.city),
links AS (
    SELECT DISTINCT city, other FROM equal_days
    QUALIFY lag(date, 2) OVER (PARTITION BY city, other ORDER BY date) = date - 2),
reach(city, other) AS (
    SELECT * FROM links
    UNION SELECT reach.city, links.other FROM reach JOIN links ON links.city = reach.other),
spans AS (
    SELECT city, min(date) AS first_date, max(date) AS last_date FROM daily_weather GROUP BY city)
SELECT own.city, first(other ORDER BY theirs.last_date DESC, other) AS main_name,
    count(*) AS n_names, own.first_date, own.last_date
FROM reach JOIN spans own ON own.city = reach.city JOIN spans theirs ON theirs.city = reach.other
GROUP BY own.city, own.first_date, own.last_date
"""

_INTERPOLATED_MEASURE_LIST = ", ".join(
    f"if(step = 0, a.{m}, a.{m} + (b.{m} - a.{m}) * (step / distance)) AS {m}"
    for m in CHARTED_MEASURES
)

FILLED_SERIES = f"""
SELECT a.city, a.date + step AS date, {_INTERPOLATED_MEASURE_LIST}, step > 0 AS is_filled
FROM (SELECT *, unnest(range(if(distance <= 5, distance, 1)))::INT AS step
      FROM (SELECT *, (lead(date) OVER (PARTITION BY city ORDER BY date) - date)::INT AS distance
            FROM ({_IN_RANGE_WEATHER}))) a
LEFT JOIN ({_IN_RANGE_WEATHER}) b ON b.city = a.city AND b.date = a.date + distance
"""

_PENTAD = "least((dayofyear(date) - 1) // 5, 72) AS pentad"

TEMPERATURE_ANOMALIES = f"""
SELECT d.city, d.date, d.avg_temp_c, avg(b.avg_temp_c) AS normal_c, count(b.avg_temp_c) AS n_days,
    CASE WHEN {in_range("d.avg_temp_c", -90, 60)} THEN d.avg_temp_c - normal_c END AS anomaly_c,
    anomaly_c / nullif(stddev(b.avg_temp_c), 0) AS z_score,
    CASE WHEN coalesce(isnan(d.avg_temp_c), true) THEN 'no_reading'
         WHEN NOT {in_range("d.avg_temp_c", -90, 60)} THEN 'implausible_reading'
         WHEN n_days = 0 THEN 'no_normal'
         WHEN min(b.avg_temp_c) = max(b.avg_temp_c) THEN 'no_spread' END AS reason
FROM (SELECT *, {_PENTAD} FROM ({CURRENT_LOG})) d
LEFT JOIN (SELECT *, {_PENTAD} FROM ({_IN_RANGE_WEATHER})) b
    ON b.city = d.city AND abs(b.pentad - d.pentad) IN (0, 1, 72)
GROUP BY d.city, d.date, d.avg_temp_c
"""

CLIMATE_SPELLS = f"""
WITH days AS (
    SELECT city, date, 'frost' AS kind FROM ({_IN_RANGE_WEATHER}) WHERE min_temp_c < 0
    UNION ALL SELECT city, date, 'heat' FROM ({_IN_RANGE_WEATHER}) WHERE max_temp_c >= 30
    UNION ALL SELECT city, date, 'dry' FROM ({_IN_RANGE_WEATHER}) WHERE precipitation_mm < 1
    UNION ALL SELECT city, date, 'wet' FROM ({_IN_RANGE_WEATHER}) WHERE precipitation_mm >= 1),
starts AS (SELECT * FROM days EXCEPT SELECT city, date + 1, kind FROM days)
SELECT days.city, days.kind, starts.date AS first_date, max(days.date) AS last_date,
    count(*) AS n_days
FROM days ASOF JOIN starts
    ON starts.city = days.city AND starts.kind = days.kind AND days.date >= starts.date
GROUP BY ALL
"""
