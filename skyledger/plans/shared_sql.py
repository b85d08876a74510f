"""DuckDB SQL fragments shared by the other ``_sql`` modules."""

from skyledger.schemas import MEASURES, VALUE_JSON_FIELDS, VALUES

VALUE_LIST = ", ".join(VALUES)
OBSERVATION_LIST = f"city, date, {VALUE_LIST}"
VALID_KEY = "coalesce(city <> '' AND date IS NOT NULL, false)"


def in_range(expr: str, low: int, high: int) -> str:
    """Build an inclusive range predicate that excludes NaN.

    ``BETWEEN`` alone lets NaN pass when the Parquet statistics, which omit NaN, are in range.
    """
    return f"({expr} BETWEEN {low} AND {high} AND NOT isnan({expr}))"


def json_object(expr: str) -> str:
    """Build SQL that returns ``expr`` if it is a JSON object, and null otherwise."""
    return f"CASE WHEN try(json_type({expr})) = 'OBJECT' THEN {expr} END"


def json_day(path: str) -> str:
    """Build SQL that parses the date at ``path`` in ``doc``, ignoring any time component."""
    time = "([01]?[0-9]|2[0-3]):[0-5][0-9](:([0-5][0-9]|60)([.,][0-9]+)?)?"
    zone = "(Z| ?UTC| ?[+-]([01][0-9]|2[0-3])(:?[0-5][0-9])?)"
    pattern = f"^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})([ T]{time}{zone}?)?$"
    return f"try_cast(regexp_extract(json_extract_string(doc, '{path}'), '{pattern}', 1) AS DATE)"


def json_number(path: str) -> str:
    """Build SQL that extracts the number at ``path`` in ``doc``. Quoted numbers yield null."""
    is_number = f"json_type(doc, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_number} THEN json_extract_string(doc, '{path}')::DOUBLE END"


def json_value(name: str, path: str) -> str:
    """Build SQL that extracts the observation column ``name`` from ``path`` in ``doc``."""
    expr = (
        json_number(path) if name in MEASURES else f"json_extract_string(doc, '{path}')"
    )
    return f"{expr} AS {name}"


def extreme_aggregates(sql_type: str = "DOUBLE") -> str:
    """Build the report's min/max aggregates, comparing values as ``sql_type``."""
    return f"""
        max(max_temp_c::{sql_type}) FILTER (NOT isnan(max_temp_c)) AS max_temp_c,
        min(min_temp_c::{sql_type}) FILTER (NOT isnan(min_temp_c)) AS min_temp_c,
        max(humidity::{sql_type}) FILTER (NOT isnan(humidity)) AS max_humidity,
        min(humidity::{sql_type}) FILTER (NOT isnan(humidity)) AS min_humidity,
        max(wind_kph::{sql_type}) FILTER (NOT isnan(wind_kph)) AS max_wind_kph,
        min(wind_kph::{sql_type}) FILTER (NOT isnan(wind_kph)) AS min_wind_kph"""


DECODED_MESSAGES = f"""
SELECT *, json_extract_string(doc, '$.city') AS city, {json_day("$.date")} AS date,
    {", ".join(json_value(name, f"$.{name}") for name in VALUES)}
FROM (SELECT *, {json_object("try(decode(msg_value))")} AS doc FROM topic_messages)
"""

FIRST_DAY = "$.forecast.forecastday[0]"

ASSESSED_RESPONSES = f"""
SELECT *, {json_day(f"{FIRST_DAY}.date")} AS date,
    {", ".join(json_value(name, f"{FIRST_DAY}.day.{field}") for name, field in VALUE_JSON_FIELDS.items())},
    CASE WHEN fetch_error IS NOT NULL OR http_status IS NULL OR http_status >= 400 THEN 'failed'
         WHEN coalesce(len(json_keys(doc)), 0) = 0 THEN 'empty'
         WHEN coalesce(json_type(doc, '$.forecast'), 'NULL') = 'NULL' THEN 'no_forecast'
         WHEN date IS NULL THEN 'no_day'
         ELSE 'accepted' END AS outcome
FROM (SELECT DISTINCT *, {json_object("body")} AS doc FROM api_responses)
"""

VALID_LOG = f"SELECT * FROM observation_log WHERE {VALID_KEY}"

CURRENT_LOG = f"""
SELECT * FROM ({VALID_LOG})
QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY ingest_seq DESC) = 1
"""
