"""Write report tables for a front end to render."""

from pyspark.sql import DataFrame

from skyledger.functions.captions import (
    CHARTED_MEASURES,
    REPORTED_MEASURES,
    axis_labels,
)
from skyledger.operators import series
from skyledger.operators.past_report import PointInTimeReport
from skyledger.operators.report import (
    CompareMode,
    Report,
    explode_slices,
    build_summary,
)
from skyledger.session import cached
from skyledger.sources.tables import save


def write_report(
    report: Report, output: str, compare_mode: CompareMode = CompareMode.NUMBERS
) -> DataFrame:
    """Write ``options``, ``series`` and ``summary`` under ``output``, and return ``summary``.

    ``options`` holds the city drop-down and ``series`` the data points of the three charts.
    ``summary`` holds the extremes with their captions, chart titles, axis labels and slider end.
    """
    save(series.city_options(report.serving), f"{output}/options")
    with cached(report.pieces(REPORTED_MEASURES)) as chunks:
        save(explode_slices(chunks, CHARTED_MEASURES), f"{output}/series")
        return _save_summary(build_summary(chunks, compare_mode), output)


def write_point_in_time_report(report: PointInTimeReport, output: str) -> DataFrame:
    """Write ``series`` and ``summary`` as of each request, and return ``summary``."""
    return _save_summary(
        report.summary(save(report.slices(), f"{output}/series")), output
    )


def _save_summary(summary: DataFrame, output: str) -> DataFrame:
    return save(summary.withColumns(axis_labels()), f"{output}/summary")
