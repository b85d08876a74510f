"""Single-pass profiling of the whole archive, for sizing, chart scales and hot key detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.captions import CHARTED_MEASURES
from skyledger.functions.dates import format_month, to_utc_date
from skyledger.functions.readings import finite_or_null, has_city
from skyledger.operators.keyed import filter_valid_keys
from skyledger.schemas import KEY

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def monthly_quantiles(log: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate quantiles of each charted measure's finite values per month of ``date``.

    Each quantile is one of the n input values, with a rank error of at most n / ``accuracy``.
    """
    probabilities = list(QUANTILES.values())
    summary_aggs = [
        F.struct(
            F.count(finite_or_null(measure)).alias("n_values"),
            F.percentile_approx(finite_or_null(measure), probabilities, accuracy).alias(
                "quantiles"
            ),
        ).alias(measure)
        for measure in CHARTED_MEASURES
    ]
    by_month = log.filter("date IS NOT NULL").groupBy(
        F.trunc("date", "month").alias("month")
    )
    unpivoted = by_month.agg(*summary_aggs).unpivot(
        "month", list(CHARTED_MEASURES), "measure", "summary"
    )
    quantiles = [
        f"summary.quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    non_empty = unpivoted.filter("summary.n_values > 0")
    return non_empty.selectExpr("month", "measure", "summary.n_values", *quantiles)


def estimate_distinct_keys(log: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """Count rows and estimate distinct cities and keys, per load month and for ``all`` months.

    The total merges the monthly HyperLogLog sketches instead of rescanning the rows. With
    2**15 registers the standard error is about 0.6 percent.
    """
    load_month = F.trunc(to_utc_date(F.col("ingested_at")), "month").alias("month")
    monthly_sketches = (
        filter_valid_keys(log)
        .groupBy(load_month)
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("city"), sketch_bits).alias("cities"),
            F.hll_sketch_agg(F.xxhash64(*KEY), sketch_bits).alias("keys"),
        )
    )
    count_aggs = [
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("cities")).alias("approx_cities"),
        F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("approx_keys"),
    ]
    monthly_counts = monthly_sketches.groupBy(
        format_month(F.col("month")).alias("period")
    ).agg(*count_aggs)
    return monthly_counts.unionByName(
        monthly_sketches.agg(*count_aggs).withColumn("period", F.lit("all"))
    )


def frequent_cities(log: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return the cities with at least 1 / ``share_denominator`` of the rows that have a city.

    The counts are exact: each task partially aggregates by city before the shuffle, so a sketch
    would save little.
    """
    counts = (
        log.filter(has_city()).groupBy("city").agg(F.count("*").alias("approx_rows"))
    )
    total = counts.select(F.sum("approx_rows")).scalar()
    return counts.withColumn("total_rows", total).filter(
        F.col("approx_rows") * share_denominator >= F.col("total_rows")
    )
