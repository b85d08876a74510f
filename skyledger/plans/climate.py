"""Queries over each city's long-term climate history."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.captions import CHARTED_MEASURES
from skyledger.operators import climate, keyed, series, twins
from skyledger.sources.datasets import read_table


def twin_series(spark: SparkSession, data_dir: str, n_days: int = 3) -> DataFrame:
    """Find city names that refer to the same location, based on identical readings."""
    return twins.find_duplicate_series(
        read_table(spark, data_dir, "daily_weather"), n_days
    )


def filled_series(
    spark: SparkSession, data_dir: str, max_missing: int = 4
) -> DataFrame:
    """Interpolate and flag short gaps in the charted measures, so that charts are continuous."""
    serving = read_table(spark, data_dir, "daily_weather")
    return series.fill_gaps(serving, CHARTED_MEASURES, max_missing)


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each archived day's temperature anomaly against the normals from earlier years."""
    latest = keyed.get_latest_measures(
        read_table(spark, data_dir, "observation_log"), ["avg_temp_c"]
    )
    return climate.compute_anomalies(
        latest, climate.compute_normals(read_table(spark, data_dir, "daily_weather"))
    )


def climate_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's frost, heat, dry and wet spells, which single-day extremes do not show."""
    return climate.find_spells(read_table(spark, data_dir, "daily_weather"))
