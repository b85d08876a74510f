"""Queries that plan the next run's requests from the city list and the saved cursors."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import wire
from skyledger.functions.dates import to_utc_date
from skyledger.operators import backfill, cursors
from skyledger.operators.backfill import LOOKBACK_DAYS
from skyledger.session import new_workspace
from skyledger.sources.cursor_store import CursorStore
from skyledger.sources.datasets import read_table

# Default run date for the named queries. Fixed so that results are reproducible.
RUN_DATE = datetime.date(2024, 1, 31)

EXAMPLE_ENDPOINT = "https://history.example/v1/history.json"


def city_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct, non-empty cities to ingest."""
    return backfill.distinct_cities(read_table(spark, data_dir, "cities"))


def parse_cursor_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cursor file entry with its parsed date, or null if the date is invalid."""
    return cursors.parse_file_entries(read_table(spark, data_dir, "cursor_files"))


def cursor_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import the cursor files into a table with one typed cursor per city."""
    store = CursorStore(
        spark, f"{output or new_workspace(spark, 'cursor-import')}/cursors"
    )
    return store.save(
        cursors.latest_file_entries(read_table(spark, data_dir, "cursor_files"))
    )


def cursor_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the initial cursors for a first run, ignoring missing or corrupt files."""
    return cursors.valid_cursors(
        cursors.latest_file_entries(read_table(spark, data_dir, "cursor_files"))
    )


def format_cursor_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each cursor as the date string used in cursor files."""
    return cursors.format_cursors(cursor_read(spark, data_dir))


def cursor_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each catalog city to its cursor, which is null for new cities."""
    cities_df = read_table(spark, data_dir, "cities")
    return backfill.with_cursors(cities_df, cursor_read(spark, data_dir))


def lookback_days(
    spark: SparkSession, data_dir: str, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the lookback dates of every past run, per city and UTC fetch date."""
    df = read_table(spark, data_dir, "api_responses")
    runs_df = df.select(
        "city", to_utc_date(F.col("fetched_at")).alias("run_date")
    ).distinct()
    return backfill.explode_lookback_days(runs_df, F.col("run_date"), days)


def city_day_grid(
    spark: SparkSession,
    data_dir: str,
    run_date: datetime.date = RUN_DATE,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return every combination of catalog city and lookback date, as requested on a cold start."""
    return backfill.explode_lookback_days(city_catalog(spark, data_dir), run_date, days)


def pending_days(
    spark: SparkSession,
    data_dir: str,
    run_date: datetime.date = RUN_DATE,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return each city's pending lookback dates along with its cursor."""
    return backfill.pending_days(cursor_lookup(spark, data_dir), run_date, days)


def backfill_plan(
    spark: SparkSession,
    data_dir: str,
    run_date: datetime.date = RUN_DATE,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the requests planned for the next run, each with its query string."""
    plan_df = pending_days(spark, data_dir, run_date, days).drop("cursor_date")
    query = wire.request_query(F.col("city"), F.col("request_date"))
    return plan_df.withColumn("request_query", query)


def request_url(
    spark: SparkSession,
    data_dir: str,
    run_date: datetime.date = RUN_DATE,
    endpoint: str = EXAMPLE_ENDPOINT,
) -> DataFrame:
    """Build the URL for each planned request. URLs never include credentials."""
    url = wire.request_url(endpoint, F.col("city"), F.col("request_date"))
    return pending_days(spark, data_dir, run_date).select(
        "city", "request_date", url.alias("url")
    )
