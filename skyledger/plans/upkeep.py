"""Pipeline-wide maintenance queries for gaps, stale data, duplicates and pending changes."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.jobs.ingest import Ingest
from skyledger.operators import catalogue_checks, keyed, messages, responses, series
from skyledger.plans.archive import serving_scan, valid_keys
from skyledger.plans.planning import RUN_DATE, cursor_lookup
from skyledger.schemas import KEY, LOADED_OBSERVATION, MESSAGE_ORDER, REQUEST_KEY
from skyledger.session import new_workspace
from skyledger.sources.datasets import read_table, table_path
from skyledger.sources.history import RecordedHistory


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each city's series, such as failed fetches the cursor advanced past."""
    return series.find_gaps(_loaded_keys(spark, data_dir).distinct())


def refetch_skipped_days(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: datetime.date = RUN_DATE,
) -> DataFrame:
    """Refetch and publish missing lookback dates that a cursor has already advanced past.

    Returns each city and date with the outcome of the retry.
    """
    output = output or new_workspace(spark, "refetch")
    cities_df = read_table(spark, data_dir, "cities")
    ingest = Ingest.under(cities_df, output, table_path(data_dir, "cursor_files"))
    history = RecordedHistory.latest(read_table(spark, data_dir, "api_responses"))
    result = ingest.refetch(history, run_date, _published_keys(spark, data_dir))
    accepted_df = result.published.select(
        *REQUEST_KEY, F.lit(responses.ACCEPTED).alias("outcome")
    )
    return accepted_df.union(result.rejected.select(*REQUEST_KEY, "reason"))


def load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each key in the topic as an insert, update or no-op without loading it."""
    decoded_df = messages.decode(read_table(spark, data_dir, "topic_messages"))
    valid_df = keyed.filter_valid_keys(decoded_df).select(*LOADED_OBSERVATION.names)
    latest_df = keyed.latest_per_key(valid_df, KEY, MESSAGE_ORDER)
    return keyed.compute_changes(serving_scan(spark, data_dir), latest_df)


def city_freshness(
    spark: SparkSession, data_dir: str, run_date: datetime.date = RUN_DATE
) -> DataFrame:
    """Return each city's freshness status: current, stale, no data or unlisted."""
    published_df = _published_keys(spark, data_dir)
    return catalogue_checks.check_freshness(
        cursor_lookup(spark, data_dir), published_df, run_date
    )


def city_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city names that resolve to the same location, and choose a canonical name."""
    return catalogue_checks.find_aliases(read_table(spark, data_dir, "api_responses"))


def _loaded_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    seed_keys_df = read_table(spark, data_dir, "daily_weather").select(*KEY)
    return seed_keys_df.union(valid_keys(spark, data_dir).select(*KEY))


def _published_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded_df = messages.decode_keys(read_table(spark, data_dir, "topic_messages"))
    return _loaded_keys(spark, data_dir).union(
        keyed.filter_valid_keys(decoded_df).select(*KEY)
    )
