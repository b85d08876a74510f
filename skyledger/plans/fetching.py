"""Queries that fetch, classify and flatten history API responses."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import fetch_health, responses
from skyledger.plans.planning import RUN_DATE, pending_days
from skyledger.schemas import REQUEST_KEY
from skyledger.session import new_workspace
from skyledger.sources.datasets import read_table
from skyledger.sources.history import HistorySource, RecordedHistory
from skyledger.sources.tables import save


def history_fetch(
    spark: SparkSession,
    data_dir: str,
    run_date: datetime.date = RUN_DATE,
    history: HistorySource | None = None,
) -> DataFrame:
    """Fetch each planned request from ``history``, defaulting to the latest recorded responses."""
    history = history or RecordedHistory.latest(
        read_table(spark, data_dir, "api_responses")
    )
    return history.fetch(pending_days(spark, data_dir, run_date))


def fetched_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successful, non-empty responses."""
    classified = responses.classify_responses(
        read_table(spark, data_dir, "api_responses")
    )
    return _select_outcomes(classified.filter(responses.has_content())).distinct()


def forecast_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses that contain a forecast, which is required to extract an observation."""
    classified = responses.classify_responses(
        read_table(spark, data_dir, "api_responses")
    )
    return _select_outcomes(classified.filter(responses.has_forecast())).distinct()


def first_forecast_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's first forecast day, using the API's field names, and its day count."""
    parsed = responses.with_first_day(read_table(spark, data_dir, "api_responses"))
    first_days = parsed.filter("first_day IS NOT NULL").selectExpr(
        "response_id",
        "size(payload.forecast.forecastday) AS n_days",
        "first_day.date AS date_text",
        "first_day.day.*",
    )
    return first_days.withColumn("condition", F.col("condition.text")).dropDuplicates(
        ["response_id"]
    )


def response_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each response's outcome: accepted as an observation, or the rejection reason.

    Rejected responses are written to the ``quarantine`` table with their reason and original body.
    """
    output = output or new_workspace(spark, "response-outcomes")
    raw_responses = read_table(spark, data_dir, "api_responses")
    classified = save(responses.distinct_outcomes(raw_responses), f"{output}/outcomes")
    rejected = classified.filter(~responses.is_accepted()).withColumnRenamed(
        "outcome", "reason"
    )
    save(rejected, f"{output}/quarantine")
    return _select_outcomes(classified)


def extract_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess all raw responses into typed observations."""
    return responses.observations(read_table(spark, data_dir, "api_responses"))


def fetch_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API attempts, failures, repeated requests and recoveries per day."""
    return fetch_health.daily_fetch_stats(read_table(spark, data_dir, "api_responses"))


def _select_outcomes(classified: DataFrame) -> DataFrame:
    return classified.select("response_id", *REQUEST_KEY, "outcome")
