"""Detect locations stored under multiple city names, using only their readings.

When a city is renamed or listed twice, both names receive identical readings for a period, and the
report shows only a partial history for each.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.readings import plausible_or_null
from skyledger.operators import components
from skyledger.operators.skew import HotKeys
from skyledger.session import materialize

COMPARED_MEASURES = ("max_temp_c", "min_temp_c", "avg_temp_c", "wind_kph")

_FINGERPRINT_KEY = ("date", "fingerprint")


def find_duplicate_series(serving: DataFrame, n_days: int = 3) -> DataFrame:
    """Group cities that share ``n_days`` consecutive days of readings, directly or transitively.

    Each row includes the city's own date range. A group's canonical name, ``main_name``, is the
    city with the most recent data, with ties broken by ascending name.
    """
    roots = components.connected(_build_edges(serving, n_days)).withColumnRenamed(
        "node", "city"
    )
    date_ranges = serving.groupBy("city").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    members = materialize(roots.join(date_ranges, "city"), "twin-names")
    sort_key = F.struct(-F.unix_date("last_date"), "city")
    canonical_names = members.groupBy("root").agg(
        F.min_by("city", sort_key).alias("main_name"), F.count("*").alias("n_names")
    )
    joined = HotKeys.find(members, ["root"]).join(
        members, canonical_names, "inner", spread_by="city"
    )
    return joined.select("city", "main_name", "n_names", "first_date", "last_date")


def _build_edges(serving: DataFrame, n_days: int) -> DataFrame:
    """Link each city to the first by name with the same fingerprint, avoiding an all-pairs join."""
    fingerprints = materialize(_rolling_fingerprints(serving, n_days), "stretches")
    groups = fingerprints.groupBy(*_FINGERPRINT_KEY).agg(
        F.min("city").alias("other"), F.count("*").alias("n")
    )
    hot_keys = HotKeys.find(fingerprints, _FINGERPRINT_KEY)
    edges = hot_keys.join(
        fingerprints, groups.filter("n > 1"), "inner", spread_by="city"
    )
    return edges.selectExpr("city AS node", "other")


def _rolling_fingerprints(serving: DataFrame, n_days: int) -> DataFrame:
    """Hash each run of ``n_days`` plausible days ending on ``date`` to a 128-bit ``fingerprint``."""
    readings = serving.select(
        "city", "date", *[plausible_or_null(m).alias(m) for m in COMPARED_MEASURES]
    )
    daily_digests = readings.dropna().select(
        "city", "date", F.xxhash64(*COMPARED_MEASURES).alias("digest")
    )
    window = Window.partitionBy("city").orderBy("date")
    digests = [F.lag("digest", offset).over(window) for offset in range(n_days)]
    fingerprints = daily_digests.select(
        "city",
        "date",
        F.struct(F.xxhash64(*digests), F.xxhash64("date", *digests)).alias(
            "fingerprint"
        ),
        F.datediff("date", F.lag("date", n_days - 1).over(window)).alias("days_apart"),
    )
    return fingerprints.filter(F.col("days_apart") == n_days - 1).drop("days_apart")
