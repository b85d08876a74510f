"""Chart titles, axis labels and captions for the report."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.readings import EXTREMES, Extreme, get_source_measures

NO_DATA = "No data available"

# Maps each report chart to its (plotted measure, title subject, unit).
CHARTS = {
    "temperature": ("avg_temp_c", "Average Temperature", "°C"),
    "humidity": ("humidity", "Humidity", "%"),
    "wind": ("wind_kph", "Wind Speed", "kph"),
}
CHARTED_MEASURES = tuple(measure for measure, _, _ in CHARTS.values())
REPORTED_MEASURES = tuple(
    dict.fromkeys([*CHARTED_MEASURES, *get_source_measures(EXTREMES)])
)


def measure_text(measure: Column) -> Column:
    """Format a measure for display, e.g. ``94.0``, ``-2.7``, ``nan`` or ``inf``."""
    return F.replace(F.lower(measure.cast("string")), F.lit("infinity"), F.lit("inf"))


def chart_titles() -> list[Column]:
    """Return the three chart title columns for the row's ``city``."""
    return [
        F.concat(F.lit(f"{subject} Over Time - "), "city").alias(f"{chart}_title")
        for chart, (_, subject, _) in CHARTS.items()
    ]


def axis_labels() -> dict[str, Column]:
    """Return labels for the date axis and each chart's value axis, keyed by column name."""
    labels = {
        f"{name}_axis": f"{subject} ({unit})"
        for name, (_, subject, unit) in CHARTS.items()
    }
    return {
        name: F.lit(label) for name, label in ({"date_axis": "Date"} | labels).items()
    }


def captions() -> list[Column]:
    """A caption for each of the row's six extremes, such as ``Maximum Humidity: 94.0%``."""
    return [_caption(extreme).alias(f"{extreme.name}_caption") for extreme in EXTREMES]


def _caption(extreme: Extreme) -> Column:
    prefix = f"{'Maximum' if extreme.greatest else 'Minimum'} {extreme.subject}: "
    text = F.concat(
        F.lit(prefix), measure_text(F.col(extreme.name)), F.lit(extreme.unit)
    )
    return F.coalesce(text, F.lit(NO_DATA))
