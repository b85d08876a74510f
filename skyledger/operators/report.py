"""Compute the dashboard report for any number of selections in a single query plan."""

from collections.abc import Sequence
from enum import Enum
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.captions import captions, measure_text, chart_titles
from skyledger.functions.readings import (
    EXTREMES,
    Extreme,
    has_city,
    get_source_measures,
)
from skyledger.operators import series
from skyledger.operators.skew import HotKeys
from skyledger.schemas import VALUES

# Initial position of the dashboard's range slider.
DEFAULT_RANGE = (0, 1)

BLOCK_ROWS = 128


class CompareMode(Enum):
    """How values are compared when computing extremes."""

    NUMBERS = "numbers"
    # Lexicographic order, in which "9.5" exceeds "10.2". For dashboards that compare that way.
    TEXT = "text"


class Report:
    """Evaluate ``(request_id, city, range_lo, range_hi)`` requests on a serving table.

    The range holds inclusive, zero-based row positions in the city's date order. Bounds are
    clamped to the existing rows and never swapped; a null bound selects nothing. A null or
    empty city defaults to the first city that has data.

    To avoid joining on individual days, each series is packed into blocks of ``BLOCK_ROWS`` rows,
    and a request is joined only to the blocks that overlap its range. Hot city keys are salted.
    ``scope`` is a filter on the serving table that must keep all requested cities.
    """

    def __init__(
        self, serving: DataFrame, requests: DataFrame, scope: Column | None = None
    ):
        self.serving = serving
        self.requests = requests
        self._rows = serving if scope is None else serving.filter(scope)

    @classmethod
    def for_city(
        cls,
        serving: DataFrame,
        city: str | None = None,
        positions: tuple[int, int] = DEFAULT_RANGE,
    ) -> "Report":
        """Build the report for one selection. The city filter is pushed down to the table scan."""
        city_name = F.lit(city or series.first_city(serving)).cast("string")
        request = serving.sparkSession.range(1, numPartitions=1).select(
            F.col("id").alias("request_id"),
            city_name.alias("city"),
            F.lit(positions[0]).alias("range_lo"),
            F.lit(positions[1]).alias("range_hi"),
        )
        return cls(serving, request, scope=F.col("city") == city_name)

    @cached_property
    def selections(self) -> DataFrame:
        """The requests with the default city filled in, flagged by ``is_default``."""
        default_city = F.lit(series.first_city(self._rows))
        return self.requests.select(
            "request_id",
            F.when(has_city(), F.col("city")).otherwise(default_city).alias("city"),
            (~has_city()).alias("is_default"),
            "range_lo",
            "range_hi",
        )

    @cached_property
    def ranges(self) -> DataFrame:
        """Each selection's clamped range ``lo`` to ``hi`` and its ``n_rows``.

        An unknown city has ``is_known`` false, a ``last_position`` of 0 and null bounds.
        """
        last_positions = series.last_positions(self._rows)
        joined = self._hot.join(
            self.selections, last_positions, "left", spread_by="request_id"
        )
        has_bounds = "last_position IS NOT NULL AND range_lo IS NOT NULL AND range_hi IS NOT NULL"
        clamped = joined.selectExpr(
            "request_id",
            "city",
            "last_position IS NOT NULL AS is_known",
            "coalesce(last_position, 0) AS last_position",
            f"if({has_bounds}, greatest(range_lo, 0), NULL) AS lo",
            f"if({has_bounds}, least(range_hi, last_position), NULL) AS hi",
        )
        return clamped.withColumn("n_rows", F.expr("if(lo <= hi, hi - lo + 1L, 0)"))

    def pieces(self, value_cols: Sequence[str]) -> DataFrame:
        """Return a row per request and overlapping block, with its selected rows in ``days``.

        A request that selects nothing keeps one row, in which ``days`` is null.
        """
        block_ids = (
            f"if(n_rows > 0, sequence(lo div {BLOCK_ROWS}, hi div {BLOCK_ROWS}), NULL)"
        )
        request_blocks = self.ranges.withColumn(
            "block", F.explode_outer(F.expr(block_ids))
        )
        joined = self._hot.join(
            request_blocks,
            self._blocks(value_cols),
            "left",
            "request_id",
            also=["block"],
        )
        block_start = (F.col("block") * BLOCK_ROWS).cast("int")
        first_pos = F.greatest("lo", block_start)
        return joined.withColumn(
            "days",
            F.slice("days", first_pos - block_start + 1, F.col("hi") - first_pos + 1),
        )

    def slices(self, value_cols: Sequence[str] = VALUES) -> DataFrame:
        """Return each request's selected rows, with their ``position``, date and ``value_cols``."""
        return explode_slices(self.pieces(value_cols), value_cols)

    def extremes(
        self,
        extreme_specs: Sequence[Extreme] = EXTREMES,
        compare_mode: CompareMode = CompareMode.NUMBERS,
    ) -> DataFrame:
        """Return one row per request with the extremes of its slice, ignoring nulls and NaN."""
        return _aggregate_extremes(
            self.pieces(get_source_measures(extreme_specs)), extreme_specs, compare_mode
        )

    def summary(self, compare_mode: CompareMode = CompareMode.NUMBERS) -> DataFrame:
        """Return one row per request with its extremes, captions and chart titles."""
        return build_summary(self.pieces(get_source_measures(EXTREMES)), compare_mode)

    def unanswerable(self) -> DataFrame:
        """Return the requests that select no rows, with the ``reason``."""
        reason = (
            F.when(~F.col("is_known"), "unknown_city")
            .when(F.isnull("lo"), "missing_bound")
            .otherwise("empty_range")
        )
        empty_ranges = self.ranges.filter("n_rows = 0")
        return empty_ranges.select(
            "request_id", "city", "last_position", reason.alias("reason")
        )

    @cached_property
    def _hot(self) -> HotKeys:
        return HotKeys.find(self.selections, ["city"])

    def _blocks(self, value_cols: Sequence[str]) -> DataFrame:
        """Collect the requested cities' series into one ``days`` array per ``block``."""
        day = F.struct("position", "date", *value_cols)
        return (
            series.with_positions(
                series.filter_selected_cities(self._rows, self.selections)
            )
            .groupBy("city", F.expr(f"position div {BLOCK_ROWS} AS block"))
            .agg(F.sort_array(F.collect_list(day)).alias("days"))
        )


def explode_slices(block_slices: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Explode :meth:`Report.pieces` into one row per request and day, keeping ``value_cols``."""
    days = block_slices.select("request_id", "city", F.inline("days"))
    return days.select("request_id", "city", "position", "date", *value_cols)


def build_summary(
    block_slices: DataFrame, compare_mode: CompareMode = CompareMode.NUMBERS
) -> DataFrame:
    """Compute each request's extremes, captions and chart titles from :meth:`Report.pieces`."""
    return _aggregate_extremes(block_slices, EXTREMES, compare_mode).select(
        "*", *captions(), *chart_titles()
    )


def _aggregate_extremes(
    block_slices: DataFrame, extreme_specs: Sequence[Extreme], compare_mode: CompareMode
) -> DataFrame:
    def build_agg(extreme: Extreme) -> Column:
        values = F.array_remove(f"days.{extreme.measure}", float("nan"))
        comparable = (
            F.transform(values, measure_text)
            if compare_mode is CompareMode.TEXT
            else values
        )
        return extreme.of_rows(extreme.of_array(comparable))

    return block_slices.groupBy("request_id", "city", "last_position", "n_rows").agg(
        *map(build_agg, extreme_specs)
    )
