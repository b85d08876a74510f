"""DuckDB SQL equivalents of the ``topic`` queries."""

from skyledger.plans.fetching_sql import EXTRACT_DAILY
from skyledger.plans.shared_sql import DECODED_MESSAGES, OBSERVATION_LIST, VALID_KEY
from skyledger.schemas import OBSERVATION_COLUMNS

TOPIC_PUBLISH = f"""
SELECT 'daily_observations' AS topic, city AS msg_key, {OBSERVATION_LIST} FROM ({EXTRACT_DAILY})
"""

MESSAGE_TEXT = """
SELECT msg_partition, msg_offset, try(decode(msg_value)) AS message_text FROM topic_messages
"""

DECODE_MESSAGE = f"""
SELECT msg_partition, msg_offset, doc IS NOT NULL AS is_object, {OBSERVATION_LIST}
FROM ({DECODED_MESSAGES})
"""

FLATTEN_RECORD = f"SELECT {OBSERVATION_LIST} FROM ({DECODED_MESSAGES})"

MESSAGE_REJECTS = f"""
SELECT msg_partition, msg_offset, msg_time,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
         WHEN doc IS NULL THEN 'not_object'
         WHEN coalesce(city, '') = '' THEN 'no_city'
         ELSE 'no_date' END AS reason,
    msg_value
FROM ({DECODED_MESSAGES}) WHERE NOT {VALID_KEY}
"""

TOPIC_AUDIT = """
SELECT msg_partition, count(*) AS n_messages, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, count(*) FILTER (step > 1) AS n_gaps,
    coalesce(sum(step - 1), 0)::BIGINT AS n_missing_offsets,
    count(*) FILTER (msg_time < time_before) AS n_out_of_order,
    count(msg_value) FILTER (sighting > 1) AS n_repeated
FROM (SELECT *, msg_offset - lag(msg_offset) OVER sent AS step,
          lag(msg_time) OVER sent AS time_before,
          row_number() OVER (PARTITION BY msg_partition, msg_value ORDER BY msg_offset) AS sighting
      FROM topic_messages WINDOW sent AS (PARTITION BY msg_partition ORDER BY msg_offset))
GROUP BY msg_partition
"""

MESSAGE_SCHEMA_DRIFT = f"""
SELECT member, json_type, member IN {OBSERVATION_COLUMNS} AS in_schema, count(*) AS n_messages,
    min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM (SELECT msg_time, e.key AS member,
          CASE WHEN e.type = 'VARCHAR' THEN 'string'
               WHEN e.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
               ELSE lower(e.type) END AS json_type
      FROM ({DECODED_MESSAGES}), json_each(doc) e
      QUALIFY row_number()
          OVER (PARTITION BY msg_partition, msg_offset, e.key ORDER BY e.id DESC) = 1)
GROUP BY member, json_type
"""
