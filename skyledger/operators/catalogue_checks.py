"""Data quality checks for the manually maintained city list."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.strict_json import with_json_object
from skyledger.operators.keyed import latest_per_key
from skyledger.operators.responses import has_failed
from skyledger.operators.skew import HotKeys
from skyledger.schemas import LOCATION_JSON
from skyledger.session import materialize

_COORDINATE_COLUMNS = ("lat", "lon")


def check_freshness(
    city_cursors: DataFrame, existing: DataFrame, run_date: datetime.date
) -> DataFrame:
    """Report how far each city's latest date lags behind the day before ``run_date``.

    Covers every city that is listed or has data. ``status`` is ``current``, ``stale``, ``no_data``,
    or ``unlisted`` for a city that has data but is no longer ingested.
    """
    history = existing.filter(F.col("date") < run_date)
    last_dates = history.groupBy("city").agg(F.max("date").alias("last_date"))
    cities = city_cursors.withColumn("is_listed", F.lit(True)).join(
        last_dates, "city", "full"
    )
    days_behind = F.datediff(F.lit(run_date), "last_date") - 1
    status = (
        F.when(F.isnull("is_listed"), "unlisted")
        .when(F.isnull("last_date"), "no_data")
        .when(days_behind > 0, "stale")
        .otherwise("current")
    )
    return cities.select(
        "city",
        "cursor_date",
        "last_date",
        days_behind.alias("days_behind"),
        status.alias("status"),
    )


def find_aliases(responses: DataFrame) -> DataFrame:
    """Find city names that the API resolves to the same coordinates. Each is billed separately.

    A location's ``main_name`` is the name that matches the API's, or else the first in sort order.
    """
    locations = materialize(_latest_coordinates(responses), "places")
    name_priority = F.struct(~F.col("city").eqNullSafe(F.col("name")), "city")
    alias_groups = (
        locations.groupBy(*_COORDINATE_COLUMNS)
        .agg(
            F.min_by("city", name_priority).alias("main_name"),
            F.count("*").alias("n_names"),
        )
        .filter("n_names > 1")
    )
    aliases = HotKeys.find(locations, _COORDINATE_COLUMNS).join(
        locations, alias_groups, "inner", spread_by="city"
    )
    return aliases.select("city", "main_name", "n_names", *_COORDINATE_COLUMNS)


def _latest_coordinates(responses: DataFrame) -> DataFrame:
    parsed = with_json_object(
        responses.filter(~has_failed()), "payload", F.col("body"), LOCATION_JSON
    )
    locations = parsed.select("city", "response_id", "payload.location.*").dropna(
        subset=_COORDINATE_COLUMNS
    )
    return latest_per_key(locations, ["city"], ["response_id"])
