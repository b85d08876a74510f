"""Current-state, data quality and maintenance queries for the append-only archive."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.readings import EXTREMES, get_source_measures
from skyledger.jobs import archive
from skyledger.operators import arrivals, keyed, profiles, quality, series
from skyledger.session import new_workspace
from skyledger.sources.datasets import read_table


def valid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive rows that have a valid serving table key."""
    return keyed.filter_valid_keys(_read_observation_log(spark, data_dir))


def latest_per_key(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild a serving table from the archive, keeping the latest write per city and date."""
    output = output or new_workspace(spark, "rebuilt-serving")
    return archive.rebuild_serving(_read_observation_log(spark, data_dir), output)


def serving_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all current rows: the existing serving table with the archive's writes upserted."""
    return keyed.apply_log(
        read_table(spark, data_dir, "daily_weather"),
        _read_observation_log(spark, data_dir),
    )


def first_days_extremes(
    spark: SparkSession, data_dir: str, n_days: int = 10
) -> DataFrame:
    """Compute the report's extremes over each city's first observed days in the archive."""
    latest = keyed.get_latest_measures(
        _read_observation_log(spark, data_dir), get_source_measures(EXTREMES)
    )
    return series.summarize(series.first_n_days(latest, n_days))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving rows per city, split into inserts and overwrites."""
    return arrivals.summarize_late_arrivals(_read_observation_log(spark, data_dir))


def revision_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of each city and date with its validity interval."""
    output = output or new_workspace(spark, "revision-history")
    return archive.write_history(_read_observation_log(spark, data_dir), output)


def observation_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the archive into clean and quarantined rows; return one row per rule violation."""
    validated = archive.validate(
        _read_observation_log(spark, data_dir),
        output or new_workspace(spark, "quality"),
    )
    return quality.explode_violations(validated.quarantine)


def observation_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the archive, repairing bad readings from their alternate unit; return the changes."""
    output = output or new_workspace(spark, "repaired")
    return archive.write_repaired(_read_observation_log(spark, data_dir), output)


def archive_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the archive into monthly partitions; return their manifest."""
    return archive.compact(
        _read_observation_log(spark, data_dir),
        output or new_workspace(spark, "compacted"),
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of the charted measures, for chart scales and drift checks."""
    return profiles.monthly_quantiles(_read_observation_log(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cities and keys per load month and overall, to size the serving table."""
    return profiles.estimate_distinct_keys(_read_observation_log(spark, data_dir))


def frequent_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the archive's heavy-hitter cities, which indicate a lost cursor."""
    return profiles.frequent_cities(_read_observation_log(spark, data_dir))


def _read_observation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observation_log")
