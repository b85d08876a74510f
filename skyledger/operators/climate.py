"""What is usual for a city, and which of its days were not."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.readings import plausible_or_null, nan_to_null

# A year has 73 periods of five days. The last one takes a leap year's extra day.
PENTADS = 73

# The days that make up each kind of spell: a measure, and the condition that it meets.
SPELL_RULES = {
    "frost": ("min_temp_c", lambda celsius: celsius < 0),
    "heat": ("max_temp_c", lambda celsius: celsius >= 30),
    "dry": ("precipitation_mm", lambda millimetres: millimetres < 1),
    "wet": ("precipitation_mm", lambda millimetres: millimetres >= 1),
}


def compute_normals(baseline: DataFrame) -> DataFrame:
    """Per city and ``pentad``: the mean temperature's usual value and spread, from ``n_days``.

    Each pools the plausible readings of the pentad and its two neighbours over all years.
    """
    around = F.array(*[F.pmod(_pentad() + step, F.lit(PENTADS)) for step in (-1, 0, 1)])
    readings = baseline.filter(plausible_or_null("avg_temp_c").isNotNull())
    pooled = readings.select("city", "avg_temp_c", F.explode(around).alias("pentad"))
    return pooled.groupBy("city", "pentad").agg(
        F.count("*").alias("n_days"),
        F.avg("avg_temp_c").alias("normal_c"),
        F.stddev("avg_temp_c").alias("spread_c"),
    )


def compute_anomalies(current: DataFrame, city_normals: DataFrame) -> DataFrame:
    """Every day's departure from its normal of ``n_days`` days, in degrees and in spreads.

    Where a figure is null, ``reason`` has the first cause: ``no_reading``, ``implausible_reading``,
    ``no_normal``, or ``no_spread`` if the normal's days are all alike.
    """
    days = current.select("city", "date", "avg_temp_c", _pentad().alias("pentad"))
    departure = plausible_or_null("avg_temp_c") - F.col("normal_c")
    z_score = F.try_divide(departure, "spread_c")
    reason = (
        F.when(nan_to_null("avg_temp_c").isNull(), "no_reading")
        .when(plausible_or_null("avg_temp_c").isNull(), "implausible_reading")
        .when(F.isnull("normal_c"), "no_normal")
        .when(z_score.isNull(), "no_spread")
    )
    return days.join(city_normals.hint("merge"), ["city", "pentad"], "left").select(
        "city",
        "date",
        "avg_temp_c",
        "normal_c",
        F.coalesce("n_days", F.lit(0)).alias("n_days"),
        departure.alias("anomaly_c"),
        z_score.alias("z_score"),
        reason.alias("reason"),
    )


def find_spells(serving: DataFrame) -> DataFrame:
    """Every run of days of one ``kind``, however short. A day without a reading ends it."""
    kinds = [
        F.when(test(plausible_or_null(measure)), kind)
        for kind, (measure, test) in SPELL_RULES.items()
    ]
    days = serving.select(
        "city", "date", F.explode(F.array(*kinds)).alias("kind")
    ).dropna()
    # Within a run, the date and its rank rise together.
    rank = F.row_number().over(Window.partitionBy("city", "kind").orderBy("date"))
    runs = days.withColumn("run", F.unix_date("date") - rank).groupBy(
        "city", "kind", "run"
    )
    return runs.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("n_days"),
    ).drop("run")


def _pentad() -> Column:
    return F.expr(f"least((dayofyear(date) - 1) div 5, {PENTADS - 1})")
