"""Point-in-time dashboard reports, using only the rows ingested as of each request.

Reports are computed in two steps. First, each request's dates are selected. This depends only on
each date's first arrival time, so the data per city is bounded by the number of calendar days.
Then an as-of join looks up the values of each selected date at the request time.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.captions import REPORTED_MEASURES, captions, chart_titles
from skyledger.functions.readings import has_city, series_summary_aggs
from skyledger.operators import keyed, series
from skyledger.operators.as_of import as_of_join
from skyledger.operators.report import BLOCK_ROWS, DEFAULT_RANGE
from skyledger.operators.skew import HotKeys
from skyledger.schemas import KEY
from skyledger.session import materialize

_MIN_TIMESTAMP = -(2**63)


class PointInTimeReport:
    """Evaluate ``(request_id, requested_at, city, range_lo, range_hi)`` requests on an archive.

    Each request uses the latest write per key among the ``log`` rows ingested up to its time.
    These override the rows of ``start``, a snapshot of the serving table from before the log began.
    A null or empty city defaults to the first city by name with data at that time, and a null
    bound to the slider's default.
    """

    def __init__(
        self, log: DataFrame, requests: DataFrame, start: DataFrame | None = None
    ):
        self.requests = requests
        version_cols = F.unix_micros("ingested_at").alias("at"), keyed.write_order(
            log
        ).alias("order")
        writes = log.select(*KEY, *version_cols, *REPORTED_MEASURES)
        if start is not None:
            writes = writes.unionByName(start.select(*KEY, *REPORTED_MEASURES), True)
        self._writes = keyed.filter_valid_keys(writes).select(
            *KEY,
            F.coalesce("at", F.lit(_MIN_TIMESTAMP)).alias("at"),
            F.struct("order", *REPORTED_MEASURES).alias("value"),
        )

    def slices(self) -> DataFrame:
        """Return each request's selected rows, with their ``position``, date and measures."""
        dates = self._selected.select("*", F.posexplode("dates").alias("step", "date"))
        probes = dates.selectExpr(
            "request_id", "city", "lo + step AS position", "date", "at"
        )
        return as_of_join(probes, self._writes, KEY).select(
            *probes.drop("at").columns, "value.*"
        )

    def summary(self, slices: DataFrame) -> DataFrame:
        """Aggregate ``slices`` to one row per request with statistics, captions and chart titles."""
        stats = slices.groupBy("request_id").agg(*series_summary_aggs())
        requests = self._selected.select("request_id", "city", "last_position")
        summaries = requests.join(stats, "request_id", "left").fillna(0, ["n_rows"])
        return summaries.select("*", *captions(), *chart_titles())

    @cached_property
    def _selected(self) -> DataFrame:
        """Each request's ``last_position`` and selected ``dates``, starting at position ``lo``."""
        arrivals = materialize(
            self._writes.groupBy(*KEY).agg(F.min("at").alias("at")), "arrivals"
        )
        requests = materialize(self._with_cities(arrivals), "past-requests")
        joined = HotKeys.find(requests, ["city"]).join(
            requests, _build_date_blocks(arrivals), "left", "request_id"
        )
        scanned = joined.withColumn("seen", _scan_date_blocks())
        last_position = F.expr("greatest(seen.n - 1, 0) AS last_position")
        selected = scanned.select(
            "request_id", "city", "at", "lo", last_position, "seen.dates"
        )
        return materialize(selected, "past-selections")

    def _with_cities(self, arrivals: DataFrame) -> DataFrame:
        requests = self.requests.select(
            "request_id",
            "city",
            F.unix_micros("requested_at").alias("at"),
            F.expr(f"bigint(greatest(nvl(range_lo, {DEFAULT_RANGE[0]}), 0)) AS lo"),
            F.expr(f"bigint(nvl(range_hi, {DEFAULT_RANGE[1]})) AS hi"),
        )
        constant_key = F.lit(0).alias("anywhere")
        arrivals_by_city = arrivals.groupBy(constant_key, F.col("city").alias("value"))
        cities = arrivals_by_city.agg(F.min("at").alias("at"))
        missing_city = requests.filter(~has_city()).select("*", constant_key)
        defaulted = as_of_join(missing_city, cities, ["anywhere"], F.min).withColumn(
            "city", F.col("value")
        )
        return requests.filter(has_city()).union(defaulted.select(*requests.columns))


def _build_date_blocks(arrivals: DataFrame) -> DataFrame:
    """Group each city's dates into ``blocks``, each with its earliest and latest arrival time."""
    numbered = series.with_positions(arrivals)
    blocks = numbered.groupBy(
        "city", F.expr(f"position div {BLOCK_ROWS} AS block")
    ).agg(
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        F.sort_array(F.collect_list(F.struct("date", "at"))).alias("days"),
    )
    sorted_blocks = F.sort_array(
        F.collect_list(F.struct("block", "first_at", "last_at", "days"))
    )
    return blocks.groupBy("city").agg(sorted_blocks.alias("blocks"))


def _scan_date_blocks() -> Column:
    """Return the count ``n`` of dates visible to a request, and the ``dates`` in its range.

    A block's elements are only read if it was partly ingested at the time or overlaps the range.
    """
    at, lo, hi = map(F.col, ("at", "lo", "hi"))

    def get_visible_days(block: Column) -> Column:
        filtered_days = F.filter(block["days"], lambda day: day["at"] <= at)
        return F.when(block["last_at"] <= at, block["days"]).when(
            block["first_at"] <= at, filtered_days
        )

    def merge_block(acc: Column, days: Column) -> Column:
        first_position = F.greatest(lo, acc["n"])
        n = acc["n"] + F.size(days)
        n_selected = F.least(hi + 1, n) - first_position
        selected = F.slice(
            days, (first_position - acc["n"] + 1).cast("int"), n_selected.cast("int")
        )["date"]
        dates = F.when(n_selected > 0, F.concat(acc["dates"], selected)).otherwise(
            acc["dates"]
        )
        return F.struct(n.alias("n"), dates.alias("dates"))

    initial_value = F.expr(
        "cast(struct(0, array()) AS struct<n: bigint, dates: array<date>>)"
    )
    return F.aggregate(
        F.array_compact(F.transform("blocks", get_visible_days)),
        initial_value,
        merge_block,
    )
