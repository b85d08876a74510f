"""Per-city time series operations on the serving table.

The table has one row per city and date, so the date range bounds the size of every per-city window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.readings import plausible_or_null, series_summary_aggs


def cities(serving: DataFrame) -> DataFrame:
    """Return the distinct cities that have data."""
    return serving.select("city").distinct()


def city_options(serving: DataFrame) -> DataFrame:
    """Return the ``(label, value)`` options for the city drop-down."""
    return cities(serving).selectExpr("city AS label", "city AS value")


def first_city(serving: DataFrame) -> str | None:
    """Return the first city in code point order, or None for an empty table."""
    return serving.agg(F.min("city")).first()[0]


def filter_selected_cities(serving: DataFrame, selections: DataFrame) -> DataFrame:
    """Filter to the selected cities. Names match exactly, and quotes are treated literally."""
    return serving.join(selections.select("city").distinct(), "city", "left_semi")


def last_positions(serving: DataFrame) -> DataFrame:
    """Return each city's ``last_position``, the upper bound of the range slider."""
    return serving.groupBy("city").agg(
        (F.count("*") - 1).cast("int").alias("last_position")
    )


def with_positions(serving: DataFrame) -> DataFrame:
    """Add a zero-based ``position`` per city, ordered by date. Missing dates are not counted."""
    return serving.withColumn("position", _rank() - 1)


def sort_with_positions(serving: DataFrame) -> DataFrame:
    """Sort by city and date and add ``position``, using a single shuffle for both."""
    return with_positions(serving.repartitionByRange("city")).sortWithinPartitions(
        "city", "date"
    )


def first_n_days(serving: DataFrame, n_days: int) -> DataFrame:
    """Return each city's first ``n_days`` rows. Spark also applies the limit before the shuffle."""
    return (
        serving.withColumn("_rank", _rank())
        .filter(F.col("_rank") <= n_days)
        .drop("_rank")
    )


def summarize(serving: DataFrame) -> DataFrame:
    """Compute the row count, date range and six extremes for each city."""
    return serving.groupBy("city").agg(*series_summary_aggs())


def find_gaps(serving: DataFrame) -> DataFrame:
    """Return the missing date ranges in each city's series, from ``gap_start`` to ``gap_end``."""
    previous_date = F.lag("date").over(Window.partitionBy("city").orderBy("date"))
    intervals = serving.select(
        "city", "date", previous_date.alias("previous")
    ).selectExpr(
        "city",
        "date_add(previous, 1) AS gap_start",
        "date_sub(date, 1) AS gap_end",
        "datediff(date, previous) - 1 AS n_missing",
    )
    return intervals.filter("n_missing > 0")


def fill_gaps(
    serving: DataFrame, measures: Sequence[str], max_missing: int = 4
) -> DataFrame:
    """Null out implausible ``measures`` and fill gaps of up to ``max_missing`` days.

    Added rows have ``is_filled`` set and are linearly interpolated between the surrounding rows.
    """
    readings = serving.select(
        "city", "date", *[plausible_or_null(name).alias(name) for name in measures]
    )
    next_row = F.lead(F.struct("date", *measures)).over(
        Window.partitionBy("city").orderBy("date")
    )
    days_to_next = F.datediff("next.date", "date")
    n_to_fill = F.when(days_to_next - 1 <= max_missing, days_to_next - 1).otherwise(0)
    days = readings.withColumn("next", next_row)
    days = days.withColumn("step", F.explode(F.sequence(F.lit(0), n_to_fill)))
    is_filled = F.col("step") > 0
    fraction = F.col("step") / days_to_next

    def interpolate(name: str) -> Column:
        interpolated = F.col(name) + (F.col(f"next.{name}") - F.col(name)) * fraction
        return F.when(is_filled, interpolated).otherwise(F.col(name)).alias(name)

    date = F.date_add("date", F.col("step")).alias("date")
    return days.select(
        "city", date, *map(interpolate, measures), is_filled.alias("is_filled")
    )


def _rank() -> Column:
    return F.row_number().over(Window.partitionBy("city").orderBy("date"))
