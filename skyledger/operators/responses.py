"""Classify history service responses and flatten them into observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import parse_date_prefix
from skyledger.functions.strict_json import with_json_object
from skyledger.schemas import OBSERVATION_COLUMNS, RESPONSE_JSON, VALUE_JSON_FIELDS

# A request's outcome is the first of these that applies.
UNANSWERED = "unanswered"
FAILED = "failed"
EMPTY = "empty"
NO_FORECAST = "no_forecast"
NO_DAY = "no_day"
ACCEPTED = "accepted"

_EMPTY_OBJECT_PATTERN = r"\A\s*\{\s*\}"


def has_failed() -> Column:
    """Return whether an attempt has a transport error, no HTTP status or an error status."""
    return F.expr(
        "fetch_error IS NOT NULL OR http_status IS NULL OR http_status >= 400"
    )


def has_content() -> Column:
    """Return whether ``outcome`` indicates a non-empty JSON object."""
    return F.col("outcome").isin(NO_FORECAST, NO_DAY, ACCEPTED)


def has_forecast() -> Column:
    """Return whether ``outcome`` indicates a body with a ``forecast`` field."""
    return F.col("outcome").isin(NO_DAY, ACCEPTED)


def is_accepted() -> Column:
    """Return whether ``outcome`` indicates a body that yields an observation."""
    return F.col("outcome") == ACCEPTED


def with_first_day(responses: DataFrame) -> DataFrame:
    """Add the parsed ``payload`` and its ``first_day``. Failed attempts are not parsed."""
    body = F.when(~has_failed(), F.col("body"))
    parsed = with_json_object(responses, "payload", body, RESPONSE_JSON)
    return parsed.withColumn("first_day", F.get("payload.forecast.forecastday", 0))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``outcome`` and the date and values of its first forecast day.

    The city comes from the request, while the date comes from the response. A row with a null
    ``response_id`` represents a request that received no response.
    """
    parsed = with_first_day(responses).withColumn(
        "date", parse_date_prefix(F.col("first_day.date"))
    )
    outcome = (
        F.when(F.isnull("response_id"), UNANSWERED)
        .when(has_failed(), FAILED)
        .when(F.isnull("payload") | F.col("body").rlike(_EMPTY_OBJECT_PATTERN), EMPTY)
        .when(F.isnull("payload.forecast"), NO_FORECAST)
        .when(F.isnull("date"), NO_DAY)
        .otherwise(ACCEPTED)
    )
    value_cols = [
        F.expr(f"first_day.day.{field} AS {name}")
        for name, field in VALUE_JSON_FIELDS.items()
    ]
    return parsed.select(
        *responses.columns, outcome.alias("outcome"), "date", *value_cols
    )


def flatten(responses: DataFrame) -> DataFrame:
    """Like :func:`classify_responses`, but keep the body only for rejected responses."""
    return classify_responses(responses).withColumn("body", rejected_body())


def observations(responses: DataFrame) -> DataFrame:
    """Extract the observation and ``response_id`` from each accepted response.

    Responses are deduplicated after flattening to avoid shuffling their bodies.
    """
    accepted = classify_responses(responses).filter(is_accepted())
    return accepted.select("response_id", *OBSERVATION_COLUMNS).dropDuplicates(
        ["response_id"]
    )


def rejected_body() -> Column:
    """Return ``body`` for rejected responses and null otherwise. Repairs need no other bodies."""
    return F.when(~is_accepted(), F.col("body")).alias("body")


def distinct_outcomes(responses: DataFrame) -> DataFrame:
    """Return distinct responses with their ``outcome``. Only rejected ones keep their body."""
    metadata_cols = [name for name in responses.columns if name != "body"]
    return (
        classify_responses(responses)
        .select(*metadata_cols, "outcome", rejected_body())
        .distinct()
    )
