"""Plan which cities and dates to request in an ingest run."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.readings import has_city
from skyledger.schemas import REQUEST_KEY

LOOKBACK_DAYS = 25


def distinct_cities(cities: DataFrame) -> DataFrame:
    """Return the distinct, non-empty names in a manually maintained city list."""
    return cities.filter(has_city()).select("city").distinct()


def with_cursors(cities: DataFrame, cursors: DataFrame) -> DataFrame:
    """Join each catalogued city to its ``cursor_date``, which is null for a new city."""
    return distinct_cities(cities).join(
        cursors.select("city", "cursor_date"), "city", "left"
    )


def explode_lookback_days(
    df: DataFrame, run_date: datetime.date | Column, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Explode each row into one row for each of the ``days`` days before the run, newest first.

    Adds ``request_date`` and ``days_back``. The dates are generated inline to avoid a join.
    """
    if days < 1:
        raise ValueError(f"The look-back must be at least one day, not {days}")
    run_date_col = F.lit(run_date)
    lookback_dates = F.sequence(
        F.date_sub(run_date_col, 1), F.date_sub(run_date_col, days)
    )
    exploded = df.withColumn("request_date", F.explode(lookback_dates))
    return exploded.withColumn("days_back", F.datediff(run_date_col, "request_date"))


def in_lookback_window(run_date: datetime.date, days: int = LOOKBACK_DAYS) -> Column:
    """Return whether ``request_date`` falls within the ``days`` days before the run date."""
    start_date = run_date - datetime.timedelta(days=days)
    return (F.col("request_date") >= start_date) & (F.col("request_date") < run_date)


def pending_days(
    city_cursors: DataFrame, run_date: datetime.date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the lookback dates on or after each city's cursor, or all if it has no cursor."""
    lookback_dates = _days_in_lookback(city_cursors, run_date, days)
    return lookback_dates.filter("cursor_date IS NULL OR request_date >= cursor_date")


def skipped_days(
    city_cursors: DataFrame,
    existing: DataFrame,
    run_date: datetime.date,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the lookback dates before each city's cursor that are missing from ``existing``.

    These gaps come from failed requests or lost messages, and regular runs will not retry them.
    """
    before_cursor = _days_in_lookback(city_cursors, run_date, days).filter(
        "request_date < cursor_date"
    )
    existing_dates = existing.selectExpr("city", "date AS request_date").distinct()
    return before_cursor.join(existing_dates, list(REQUEST_KEY), "left_anti")


def plan(
    cities: DataFrame,
    cursors: DataFrame,
    run_date: datetime.date,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the requests for a run as ``(city, request_date, days_back)``."""
    return pending_days(with_cursors(cities, cursors), run_date, days).drop(
        "cursor_date"
    )


def _days_in_lookback(df: DataFrame, run_date: datetime.date, days: int) -> DataFrame:
    # This filter drops no rows, but Spark pushes it down to scans of tables joined on the date.
    return explode_lookback_days(df, run_date, days).filter(
        in_lookback_window(run_date, days)
    )
