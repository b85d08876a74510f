"""DuckDB SQL that reproduces the final results of the ``monitors`` queries."""

from skyledger.plans.shared_sql import (
    ASSESSED_RESPONSES,
    CURRENT_LOG,
    DECODED_MESSAGES,
    OBSERVATION_LIST,
    VALID_KEY,
    VALID_LOG,
    in_range,
    extreme_aggregates,
)

STREAM_DROP_REPEATS = f"SELECT DISTINCT {OBSERVATION_LIST} FROM ({VALID_LOG})"

STREAM_CITY_EXTREMES = f"""
SELECT city, count(*) AS n_days, max(date) AS last_date, {extreme_aggregates()}
FROM ({CURRENT_LOG}) GROUP BY city
"""

STREAM_WEEKLY_SUMMARY = f"""
SELECT city, date_trunc('week', date)::DATE AS week_start, count(*) AS n_days,
    avg(avg_temp_c) FILTER ({in_range("avg_temp_c", -90, 60)}) AS mean_temp_c,
    max(wind_kph) FILTER ({in_range("wind_kph", 0, 500)}) AS max_wind_kph,
    sum(precipitation_mm) FILTER ({in_range("precipitation_mm", 0, 2000)})
        AS total_precipitation_mm
FROM ({CURRENT_LOG}) GROUP BY 1, 2
"""

STREAM_INGEST_SESSIONS = f"""
WITH marked AS (
    SELECT *, epoch_us(ingested_at) - lag(epoch_us(ingested_at))
        OVER (PARTITION BY city ORDER BY ingested_at) > 30 * 60 * 1000000 AS after_pause
    FROM ({VALID_LOG})),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY city ORDER BY ingested_at) AS number
    FROM marked)
SELECT city, min(ingested_at) AS session_start, max(ingested_at) AS session_end,
    count(*) AS n_rows, min(date) AS oldest_date, max(date) AS newest_date
FROM numbered GROUP BY city, number
"""

STREAM_TOPIC_HEALTH = f"""
SELECT to_timestamp((floor(epoch(msg_time) / 900) - quarters_back) * 900) AS window_start,
    count(*) AS n_messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS n_bytes,
    count(*) FILTER (NOT {VALID_KEY}) AS n_rejected,
    count(*) FILTER ({VALID_KEY} AND date < timezone('UTC', msg_time)::DATE - 1) AS n_backfill
FROM (SELECT *, unnest(range(4)) AS quarters_back FROM ({DECODED_MESSAGES}))
GROUP BY 1
"""

STREAM_PUBLISH_AUDIT = f"""
SELECT response_id, r.city, r.date, count(msg_time) > 0 AS published,
    min(epoch_us(msg_time) - epoch_us(fetched_at)) // 1000 AS delay_ms
FROM (SELECT * FROM ({ASSESSED_RESPONSES}) WHERE outcome = 'accepted') r
LEFT JOIN ({DECODED_MESSAGES}) m ON m.city = r.city AND m.date = r.date
    AND epoch_us(msg_time) - epoch_us(fetched_at) BETWEEN 0 AND 60 * 1000000
GROUP BY response_id, r.city, r.date
"""
