"""DuckDB SQL equivalents of the ``load`` queries, using the default parameters."""

from skyledger.plans.shared_sql import (
    DECODED_MESSAGES,
    OBSERVATION_LIST,
    VALID_KEY,
    json_day,
    json_object,
    json_value,
)
from skyledger.plans.topic_sql import FLATTEN_RECORD, MESSAGE_REJECTS, MESSAGE_TEXT
from skyledger.schemas import OBSERVATION_COLUMNS, VALUES

_LATEST_MESSAGES = f"""
SELECT *, count(*) OVER same_key AS n_archived,
    count(*) FILTER (msg_time < TIMESTAMPTZ '2024-01-01 00:00:00+00') OVER same_key
        AS n_archived_first
FROM ({DECODED_MESSAGES}) WHERE {VALID_KEY}
WINDOW same_key AS (PARTITION BY city, date)
QUALIFY row_number() OVER (same_key ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
"""

TOPIC_STREAM = "SELECT * FROM topic_messages"

TOPIC_REPLAY = MESSAGE_TEXT

ARCHIVE_APPEND = FLATTEN_RECORD

STREAM_LOAD = f"SELECT {OBSERVATION_LIST} FROM ({_LATEST_MESSAGES})"

SERVING_SINK = f"""
WITH loaded AS ({STREAM_LOAD})
SELECT * FROM loaded UNION ALL SELECT * FROM daily_weather ANTI JOIN loaded USING (city, date)
"""

STREAM_FANOUT = f"""
SELECT sink, msg_partition, count(*) AS n_rows, max(msg_offset) AS last_offset
FROM (SELECT 'serving' AS sink, msg_partition, msg_offset FROM ({_LATEST_MESSAGES})
      UNION ALL SELECT 'archive', msg_partition, msg_offset FROM topic_messages
      UNION ALL SELECT 'quarantine', msg_partition, msg_offset FROM ({MESSAGE_REJECTS}))
GROUP BY sink, msg_partition
"""

STREAM_RESUME = f"""
SELECT city, date, n_archived_first, n_archived, msg_partition, msg_offset, avg_temp_c
FROM ({_LATEST_MESSAGES})
"""


def _json_field_sql(name: str) -> str:
    return f"""(SELECT e.value FROM json_each(doc) e WHERE lower(e.key) = '{name}'
        AND strlen(e.key) = {len(name)} ORDER BY e.key = '{name}' DESC, e.id DESC LIMIT 1)"""


QUARANTINE_REPLAY = f"""
WITH unwrapped AS (
    SELECT *,
        if(try(json_array_length(sent)) = 1, try(json_extract(sent, '$[0]'))::TEXT, sent) AS text
    FROM (SELECT *, try(decode(msg_value)) AS sent FROM ({MESSAGE_REJECTS}))),
members AS (
    SELECT msg_partition, msg_offset, msg_time, {_json_field_sql("city")} ->> '$' AS city,
        {_json_field_sql("date")} AS date_json, {", ".join(json_value(v, f"$.{v}") for v in VALUES)}
    FROM (SELECT *, {json_object("text")} AS doc FROM unwrapped)),
mended AS (
    SELECT *, CASE WHEN regexp_full_match(doc ->> '$', '[0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{4}}')
        THEN try_strptime(doc ->> '$', '%d.%m.%Y')::DATE ELSE {json_day("$")} END AS date
    FROM (SELECT *, date_json AS doc FROM members)),
newest AS (
    SELECT city, date, max((msg_time, msg_partition, msg_offset)) AS message
    FROM (SELECT city, date, msg_time, msg_partition, msg_offset FROM mended
          UNION ALL SELECT city, date, msg_time, msg_partition, msg_offset FROM ({_LATEST_MESSAGES}))
    WHERE {VALID_KEY} GROUP BY city, date)
SELECT msg_partition, msg_offset,
    CASE WHEN NOT {VALID_KEY} THEN 'unrepairable'
         WHEN (msg_time, msg_partition, msg_offset) = message THEN 'applied'
         ELSE 'superseded' END AS status,
    {", ".join(f"CASE WHEN {VALID_KEY} THEN {name} END AS {name}" for name in OBSERVATION_COLUMNS)}
FROM mended LEFT JOIN newest USING (city, date)
"""
