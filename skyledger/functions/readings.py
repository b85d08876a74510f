"""Predicates and aggregates over the columns of an observation."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# The physically plausible range of each metric measure, with inclusive bounds.
PLAUSIBLE_RANGES = {
    "max_temp_c": (-90, 60),
    "min_temp_c": (-90, 60),
    "avg_temp_c": (-90, 60),
    "wind_kph": (0, 500),
    "precipitation_mm": (0, 2000),
    "humidity": (0, 100),
}


class Extreme(NamedTuple):
    """A min or max aggregate of a measure, with the subject and unit for its caption."""

    name: str
    measure: str
    greatest: bool
    subject: str
    unit: str

    def of_rows(self, value: Column | str) -> Column:
        """Return the min or max aggregate of ``value``, aliased to this extreme's name."""
        return (F.max if self.greatest else F.min)(value).alias(self.name)

    def of_array(self, values: Column | str) -> Column:
        """Return the min or max of an array's non-null elements."""
        return (F.array_max if self.greatest else F.array_min)(values)


# The six min/max statistics shown in the report.
TEMPERATURE_EXTREMES = (
    Extreme("max_temp_c", "max_temp_c", True, "Temperature", "°C"),
    Extreme("min_temp_c", "min_temp_c", False, "Temperature", "°C"),
)
HUMIDITY_EXTREMES = (
    Extreme("max_humidity", "humidity", True, "Humidity", "%"),
    Extreme("min_humidity", "humidity", False, "Humidity", "%"),
)
WIND_EXTREMES = (
    Extreme("max_wind_kph", "wind_kph", True, "Wind Speed", " kph"),
    Extreme("min_wind_kph", "wind_kph", False, "Wind Speed", " kph"),
)
EXTREMES = TEMPERATURE_EXTREMES + HUMIDITY_EXTREMES + WIND_EXTREMES


def get_source_measures(extremes: Iterable[Extreme]) -> list[str]:
    """Return the distinct measures that ``extremes`` are computed from."""
    return list(dict.fromkeys(extreme.measure for extreme in extremes))


def series_summary_aggs() -> list[Column]:
    """Return aggregates for a group's row count, date range and six extremes."""
    return [
        F.count("*").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *[extreme.of_rows(nan_to_null(extreme.measure)) for extreme in EXTREMES],
    ]


def has_city() -> Column:
    """Check that ``city`` is neither null nor empty. Never evaluates to null."""
    return F.expr("city IS NOT NULL AND city != ''")


def has_valid_key() -> Column:
    """Check that the row has a valid serving table key. Never evaluates to null."""
    return has_city() & F.col("date").isNotNull()


def nan_to_null(measure: str) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number, so ``max`` would return it."""
    return F.expr(f"nanvl({measure}, NULL)")


def finite_or_null(measure: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"if(abs({measure}) < double('inf'), {measure}, NULL)")


def plausible_or_null(measure: str) -> Column:
    """Replace values outside the measure's plausible range with null."""
    low, high = PLAUSIBLE_RANGES[measure]
    return F.expr(f"if({measure} BETWEEN {low} AND {high}, {measure}, NULL)")
