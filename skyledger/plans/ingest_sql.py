"""DuckDB SQL equivalents of the ``ingest`` queries, using the default parameters."""

from skyledger.plans.planning_sql import (
    CITY_CATALOG,
    CITY_DAY_GRID,
    CURSOR_LOOKUP,
    CURSOR_READ,
    PENDING_DAYS,
    pending_days_sql,
)
from skyledger.plans.shared_sql import (
    ASSESSED_RESPONSES,
    VALUE_LIST,
    extreme_aggregates,
)

_BASE_CTES = f"""
WITH attempts AS (
    SELECT *, row_number() OVER (request ORDER BY response_id) AS turn,
        count(*) OVER request AS n_turns
    FROM ({ASSESSED_RESPONSES}) WINDOW request AS (PARTITION BY city, request_date)),
run0 AS (SELECT city, cursor_date AS any_success, cursor_date AS first_failure
         FROM ({CURSOR_LOOKUP}))"""


def _run(
    run_number: int, cursor_policy: str, turn: str, run_date: str = "2024-01-31"
) -> str:
    """Build the CTE for one ingest run, starting from the prior run's ``cursor_policy`` cursors."""
    previous_cursors = (
        f"SELECT city, {cursor_policy} AS cursor_date FROM run{run_number - 1}"
    )
    return f"""
run{run_number} AS (
    SELECT {run_number} AS run, city, before.cursor_date AS cursor_before,
        count(request_date) AS n_planned, count(*) FILTER (outcome = 'accepted') AS n_accepted,
        CASE WHEN bool_or(outcome NOT IN ('failed', 'empty')) THEN DATE '{run_date}'
             ELSE before.cursor_date END AS any_success,
        CASE WHEN count(request_date) = 0 THEN before.cursor_date
             ELSE coalesce(min(request_date) FILTER (outcome IS DISTINCT FROM 'accepted'),
                           DATE '{run_date}') END AS first_failure
    FROM ({previous_cursors}) AS before
    LEFT JOIN ({pending_days_sql(previous_cursors, run_date)}) USING (city)
    LEFT JOIN (SELECT * FROM attempts WHERE turn = {turn}) USING (city, request_date)
    GROUP BY city, before.cursor_date)"""


INCREMENTAL_INGEST = f"""{_BASE_CTES}
SELECT city, request_date, date, {VALUE_LIST}
FROM ({PENDING_DAYS}) JOIN attempts USING (city, request_date)
WHERE turn = n_turns AND outcome = 'accepted'
"""

CURSOR_ADVANCE = f"""{_BASE_CTES}, {_run(1, "any_success", "n_turns")}
SELECT city, cursor_date::VARCHAR AS old_cursor, coalesce(n_planned, 0) AS n_planned,
    coalesce(any_success, cursor_date)::VARCHAR AS cursor_any_success,
    coalesce(first_failure, cursor_date)::VARCHAR AS cursor_first_failure
FROM run1 FULL JOIN ({CURSOR_READ}) USING (city)
"""

INGEST_RERUN = f"""{_BASE_CTES}, {_run(1, "any_success", "1", "2024-01-30")},
{_run(2, "any_success", "1")}, {_run(3, "any_success", "n_turns")}
SELECT run, city, cursor_before, n_planned, n_accepted AS n_published, any_success AS cursor_after
FROM (FROM run1 UNION ALL FROM run2 UNION ALL FROM run3)
"""

BACKFILL_CATCH_UP = f"""{_BASE_CTES},
{", ".join(_run(k, "first_failure", f"least({k}, n_turns)") for k in range(1, 6))}
SELECT city, run AS round, n_planned, n_accepted, first_failure AS cursor_after
FROM ({" UNION ALL ".join(f"FROM run{k}" for k in range(1, 6))})
WHERE n_planned > 0
"""

INGEST_LOAD_REPORT = f"""{_BASE_CTES},
archive AS (
    SELECT * FROM ({CITY_DAY_GRID}) JOIN attempts USING (city, request_date)
    WHERE turn = n_turns AND outcome = 'accepted'),
serving AS (
    SELECT *, count(*) OVER (PARTITION BY city) AS n_archived FROM archive
    QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY request_date) = 1)
SELECT city, coalesce(max(n_archived), 0) AS n_archived, count(date) AS n_rows,
    min(date) AS first_date, max(date) AS last_date, {extreme_aggregates()}
FROM ({CITY_CATALOG}) LEFT JOIN serving USING (city)
GROUP BY city
"""
