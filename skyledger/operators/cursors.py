"""Ingestion progress tracking. A city's cursor is the first date that still has to be fetched."""

import datetime
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import format_date, parse_iso_date
from skyledger.functions.readings import has_city
from skyledger.functions.strict_json import with_json_entries
from skyledger.operators.keyed import latest_per_key
from skyledger.operators.responses import has_content, is_accepted


class CursorRule(Enum):
    """Policy for advancing a city's cursor after a run."""

    # Advance to the run date after any response with content. Failed days are never retried.
    ANY_SUCCESS = "any_success"
    # Advance to the earliest day that was not accepted, so that the next run retries it.
    FIRST_FAILURE = "first_failure"

    @property
    def column(self) -> str:
        """Name of the :func:`advance_cursors` output column that holds this rule's cursor."""
        return f"cursor_{self.value}"


def parse_file_entries(cursor_files: DataFrame) -> DataFrame:
    """Return one row per entry of each cursor file that is a JSON object of city to date string.

    ``entry`` is the position in the file, and ``cursor_date`` is null unless the string is exactly
    a ``yyyy-MM-dd`` date.
    """
    parsed = with_json_entries(cursor_files, "entries", F.col("body"))
    return parsed.select(
        "file_id", F.posexplode("entries").alias("entry", "pair")
    ).select(
        "file_id",
        "entry",
        F.col("pair.key").alias("city"),
        F.col("pair.value").alias("cursor_text"),
        parse_iso_date(F.col("pair.value")).alias("cursor_date"),
    )


def latest_file_entries(cursor_files: DataFrame) -> DataFrame:
    """Return each city's latest entry across parseable files, even if its date is invalid."""
    entries = parse_file_entries(cursor_files).select(
        "city", "file_id", "entry", "cursor_date"
    )
    return latest_per_key(entries, ["city"], ["file_id", "entry"]).drop("entry")


def valid_cursors(cursors: DataFrame) -> DataFrame:
    """Return ``(city, cursor_date)`` for the cities with a non-null cursor."""
    return cursors.filter(F.col("cursor_date").isNotNull()).select(
        "city", "cursor_date"
    )


def format_cursors(cursors: DataFrame) -> DataFrame:
    """Return ``(city, cursor_text)``, with dates in the cursor file format."""
    return valid_cursors(cursors).select(
        "city", format_date(F.col("cursor_date")).alias("cursor_text")
    )


def advance_cursors(
    cities: DataFrame,
    cursors: DataFrame,
    results: DataFrame,
    run_date: datetime.date,
    rule: CursorRule,
) -> DataFrame:
    """Merge a run's ``results``, one per planned request, into the cursors.

    Returns a row per city that is catalogued (``is_listed``) or has a cursor: ``cursor_before``,
    ``n_planned``, ``n_accepted``, the new cursor for each rule, and a copy of the one for ``rule``
    as ``cursor_date``. Planned dates range from the cursor up to but excluding the run date, so
    cursors never move backwards. A city with no planned requests keeps its cursor.
    """
    run_date_col = F.lit(run_date)
    cursor_aggs = {
        CursorRule.ANY_SUCCESS.column: F.max(F.when(has_content(), run_date_col)),
        CursorRule.FIRST_FAILURE.column: F.min(
            F.when(is_accepted(), run_date_col).otherwise(F.col("request_date"))
        ),
    }
    # Aggregating a union of the three inputs takes one shuffle; two outer joins would take four.
    unioned = (
        cities.filter(has_city())
        .selectExpr("city", "true AS is_listed")
        .unionByName(cursors.select("city", "cursor_date"), allowMissingColumns=True)
        .unionByName(
            results.select("city", "request_date", "outcome"), allowMissingColumns=True
        )
    )
    previous_cursor = F.max("cursor_date")
    city_progress = unioned.groupBy("city").agg(
        (F.count("is_listed") > 0).alias("is_listed"),
        previous_cursor.alias("cursor_before"),
        F.count("outcome").alias("n_planned"),
        F.count_if(is_accepted()).alias("n_accepted"),
        *[
            F.coalesce(agg, previous_cursor).alias(name)
            for name, agg in cursor_aggs.items()
        ],
    )
    return city_progress.withColumn("cursor_date", F.col(rule.column))
