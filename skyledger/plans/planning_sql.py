"""DuckDB SQL equivalents of the ``planning`` queries, using the default parameters."""

from skyledger.plans.shared_sql import json_object

CITY_CATALOG = "SELECT DISTINCT city FROM cities WHERE city <> ''"

PARSE_CURSOR_DATE = f"""
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY e.id) - 1)::INT AS entry,
    e.key AS city, json_extract_string(e.value, '$') AS cursor_text,
    CASE WHEN regexp_full_match(cursor_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN try_cast(cursor_text AS DATE) END AS cursor_date
FROM cursor_files, json_each({json_object("body")}) e
"""

CURSOR_IMPORT = f"""
SELECT city, file_id, cursor_date FROM ({PARSE_CURSOR_DATE})
QUALIFY row_number() OVER (PARTITION BY city ORDER BY file_id DESC, entry DESC) = 1
"""

CURSOR_READ = (
    f"SELECT city, cursor_date FROM ({CURSOR_IMPORT}) WHERE cursor_date IS NOT NULL"
)

FORMAT_CURSOR_DATE = f"""
SELECT city, strftime(cursor_date, '%Y-%m-%d') AS cursor_text FROM ({CURSOR_READ})
"""

CURSOR_LOOKUP = f"SELECT * FROM ({CITY_CATALOG}) LEFT JOIN ({CURSOR_READ}) USING (city)"

LOOKBACK_DAYS = """
SELECT city, run_date, run_date - days_back AS request_date, days_back
FROM (SELECT *, unnest(range(1, 26))::INT AS days_back
      FROM (SELECT DISTINCT city, timezone('UTC', fetched_at)::DATE AS run_date FROM api_responses))
"""


def pending_days_sql(cursors_sql: str, run_date: str = "2024-01-31") -> str:
    """Build a query for the pending lookback dates, given the city cursors in ``cursors_sql``."""
    return f"""
    SELECT city, cursor_date, DATE '{run_date}' - days_back AS request_date, days_back
    FROM (SELECT *, unnest(range(1, 26))::INT AS days_back FROM ({cursors_sql}))
    WHERE cursor_date IS NULL OR request_date >= cursor_date"""


CITY_DAY_GRID = f"""
SELECT city, DATE '2024-01-31' - days_back AS request_date, days_back
FROM (SELECT city, unnest(range(1, 26))::INT AS days_back FROM ({CITY_CATALOG}))
"""

PENDING_DAYS = pending_days_sql(CURSOR_LOOKUP)

# DuckDB uses percent-encoding, which differs from form encoding for space, `*` and `~`.
BACKFILL_PLAN = f"""
SELECT city, request_date, days_back,
    'q=' || url_encode(city).replace('%20', '+').replace('%2A', '*').replace('~', '%7E')
        || '&dt=' || request_date::VARCHAR AS request_query
FROM ({PENDING_DAYS})
"""

REQUEST_URL = f"""
SELECT city, request_date, 'https://history.example/v1/history.json?' || request_query AS url
FROM ({BACKFILL_PLAN})
"""
