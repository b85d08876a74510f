"""Aggregates over the latest records, updated incrementally as observations and corrections arrive.

A correction retracts the value it replaces, so a running sum or maximum would be wrong. Instead, the
state has one row per city and week, holding the latest measures for each of its seven days.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.readings import (
    EXTREMES,
    get_source_measures,
    plausible_or_null,
    nan_to_null,
)
from skyledger.operators.keyed import filter_valid_keys, write_order
from skyledger.sources.keyed_table import KeyedTable
from skyledger.streaming.job import StreamJob, batch_sink, upsert_job

_WEEK_KEY = ("city", "week_start")


def weekly_summary(log: DataFrame, output: str) -> StreamJob:
    """Maintain mean temperature, maximum wind speed and total precipitation per city and week.

    Weeks start on Monday. Implausible values are ignored. Each batch upserts only affected weeks.
    """
    measures = {
        m: plausible_or_null(m) for m in ("avg_temp_c", "wind_kph", "precipitation_mm")
    }
    summary = _aggregate_weekly(log, measures).select(
        *_WEEK_KEY,
        "n_days",
        F.try_divide(_array_sum("avg_temp_c"), F.size("avg_temp_c")).alias(
            "mean_temp_c"
        ),
        F.array_max("wind_kph").alias("max_wind_kph"),
        _array_sum("precipitation_mm").alias("total_precipitation_mm"),
    )
    return upsert_job(summary, _WEEK_KEY, output)


def city_extremes(log: DataFrame, output: str) -> StreamJob:
    """Maintain the day count, latest date and the report's six extremes for each city.

    Each batch upserts the extremes of the affected weeks. It then rolls up the stored weeks for
    each affected city and year, and the stored years for each affected city.
    """
    metrics = [
        "n_days",
        "last_date",
        *[e.of_array(e.measure).alias(e.name) for e in EXTREMES],
    ]
    changed_weeks = _aggregate_weekly(
        log, {m: nan_to_null(m) for m in get_source_measures(EXTREMES)}
    ).select(F.year("week_start").alias("year"), *_WEEK_KEY, *metrics)

    def build_rollup_table(name: str, *keys: str) -> KeyedTable:
        schema = _roll_up_periods(changed_weeks, *keys).schema
        return KeyedTable(log.sparkSession, f"{output}/{name}", schema, keys)

    weeks = build_rollup_table("weeks", "year", *_WEEK_KEY)
    years = build_rollup_table("years", "year", "city")
    cities = build_rollup_table("result", "city")

    def update_rollups(batch: DataFrame, _: int) -> None:
        changed_keys = weeks.upsert(batch).select("year", "city")
        year_filter = F.col("year").isin(
            changed_keys.agg(F.collect_set("year")).first()[0]
        )
        changed_years = years.upsert(
            _roll_up_periods(weeks.lookup(changed_keys, year_filter), "year", "city")
        )
        cities.upsert(
            _roll_up_periods(years.lookup(changed_years.select("city")), "city")
        )

    sink = batch_sink(changed_weeks, update_rollups, f"{output}/checkpoint")
    return StreamJob(log.sparkSession, [sink], cities.read)


def _aggregate_weekly(log: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Return ``n_days``, ``last_date`` and each measure's current non-null values per city and week."""
    weekday = F.weekday("date")
    rows = filter_valid_keys(log).select(
        "city",
        F.date_sub("date", weekday).alias("week_start"),
        weekday.alias("weekday"),
        write_order(log).alias("order"),
        F.struct(
            "date", *[value.alias(name) for name, value in measures.items()]
        ).alias("day"),
    )
    latest_per_weekday = [
        F.expr(f"max_by(day, order) FILTER (WHERE weekday = {n})") for n in range(7)
    ]
    weeks = rows.groupBy(*_WEEK_KEY).agg(
        F.array_compact(F.array(*latest_per_weekday)).alias("days")
    )
    return weeks.select(
        *_WEEK_KEY,
        F.size("days").cast("long").alias("n_days"),
        F.array_max("days.date").alias("last_date"),
        *[F.array_compact(f"days.{name}").alias(name) for name in measures],
    )


def _array_sum(column: str) -> Column:
    return F.expr(
        f"if(size({column}) > 0, aggregate({column}, 0D, (sum, x) -> sum + x), NULL)"
    )


def _roll_up_periods(periods: DataFrame, *keys: str) -> DataFrame:
    return periods.groupBy(*keys).agg(
        F.sum("n_days").alias("n_days"),
        F.max("last_date").alias("last_date"),
        *[extreme.of_rows(extreme.name) for extreme in EXTREMES],
    )
