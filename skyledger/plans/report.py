"""Dashboard report queries, evaluated for all recorded requests in one batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.captions import (
    NO_DATA,
    axis_labels,
    captions,
    measure_text,
    chart_titles,
)
from skyledger.functions.dates import format_date
from skyledger.functions.readings import (
    EXTREMES,
    HUMIDITY_EXTREMES,
    TEMPERATURE_EXTREMES,
    WIND_EXTREMES,
)
from skyledger.jobs.report import write_point_in_time_report, write_report
from skyledger.operators import series
from skyledger.operators.past_report import PointInTimeReport
from skyledger.operators.report import CompareMode, Report
from skyledger.schemas import MEASURES
from skyledger.session import new_workspace
from skyledger.sources.datasets import read_table


def distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cities in the serving table."""
    return series.cities(_read_serving_table(spark, data_dir))


def city_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the city drop-down."""
    return series.city_options(_read_serving_table(spark, data_dir))


def last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upper bound of each city's range slider."""
    return series.last_positions(_read_serving_table(spark, data_dir))


def date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the serving table by city and date, adding each row's position within its city."""
    return series.sort_with_positions(_read_serving_table(spark, data_dir))


def city_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose city exactly matches a requested city."""
    requests_df = read_table(spark, data_dir, "report_requests")
    return series.filter_selected_cities(
        _read_serving_table(spark, data_dir), requests_df
    )


def default_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's city, defaulting to the first city with data."""
    return _build_report(spark, data_dir).selections.select(
        "request_id", "city", "is_default"
    )


def clamp_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp each request's range to the positions available for its city."""
    return _build_report(spark, data_dir).ranges


def position_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows selected by each request."""
    return _build_report(spark, data_dir).slices()


def stringify_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's rows with the date and measures formatted as display strings."""
    exprs = {name: measure_text(F.col(name)) for name in MEASURES}
    return position_slice(spark, data_dir).withColumns(
        {"date": format_date(F.col("date")), **exprs}
    )


def temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for each request's temperature chart."""
    return _build_report(spark, data_dir).slices(["avg_temp_c"])


def humidity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for each request's humidity chart."""
    return _build_report(spark, data_dir).slices(["humidity"])


def wind_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for each request's wind chart."""
    return _build_report(spark, data_dir).slices(["wind_kph"])


def temperature_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum daily high and minimum daily low temperature for each request."""
    return _build_report(spark, data_dir).extremes(TEMPERATURE_EXTREMES)


def humidity_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum humidity for each request."""
    return _build_report(spark, data_dir).extremes(HUMIDITY_EXTREMES)


def wind_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum wind speed for each request."""
    return _build_report(spark, data_dir).extremes(WIND_EXTREMES)


def extreme_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six captions and three chart titles for each request."""
    return (
        _build_report(spark, data_dir)
        .extremes()
        .select("request_id", *captions(), *chart_titles())
    )


def no_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that select no data, with the reason and the fallback caption."""
    return (
        _build_report(spark, data_dir)
        .unanswerable()
        .withColumn("caption", F.lit(NO_DATA))
    )


def city_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the city list and each request's chart points and summary; return the summaries."""
    summary_df = write_report(
        _build_report(spark, data_dir), output or new_workspace(spark, "report")
    )
    return summary_df.drop(*axis_labels())


def city_report_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's min/max values and captions, comparing values lexicographically."""
    return _build_report(spark, data_dir).summary(CompareMode.TEXT)


def report_as_of(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: DataFrame | None = None,
) -> DataFrame:
    """Write a report from the archive as of each request's timestamp; return the summary metrics.

    ``start`` is an optional snapshot of the serving table that predates the archive.
    """
    log_df, requests_df = (
        read_table(spark, data_dir, n) for n in ("observation_log", "report_requests")
    )
    output = output or new_workspace(spark, "past-report")
    summary_df = write_point_in_time_report(
        PointInTimeReport(log_df, requests_df, start), output
    )
    range_cols = ("last_position", "n_rows", "first_date", "last_date")
    return summary_df.select(
        "request_id", "city", *range_cols, *[extreme.name for extreme in EXTREMES]
    )


def _read_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_weather")


def _build_report(spark: SparkSession, data_dir: str) -> Report:
    return Report(
        _read_serving_table(spark, data_dir),
        read_table(spark, data_dir, "report_requests"),
    )
