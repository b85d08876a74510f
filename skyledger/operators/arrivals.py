"""Metrics for late-arriving data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.keyed import filter_valid_keys
from skyledger.operators.skew import HotKeys
from skyledger.schemas import KEY


def summarize_late_arrivals(log: DataFrame) -> DataFrame:
    """Count each city's rows that arrived after a newer date, and report the maximum lag in days.

    A late row is an insert if it is the first for its date, and an overwrite otherwise. Non-skewed
    cities need one shuffle. Hot cities are split into chunks, and each chunk is joined with the
    maximum date of the preceding chunks.
    """
    df = filter_valid_keys(log).select(*KEY, "ingest_seq")
    hot_keys = HotKeys.find(df, ["city"])
    if not hot_keys:
        return _aggregate_lateness(df, _running_max_date("city"))
    non_skewed, chunked = hot_keys.split(df, "ingest_seq")
    with_prior_max = chunked.join(
        _max_date_before_chunk(chunked), ["city", "chunk"], "left"
    )
    max_date = F.greatest("newest_before", _running_max_date("city", "chunk"))
    return _aggregate_lateness(non_skewed, _running_max_date("city")).union(
        _aggregate_lateness(with_prior_max, max_date)
    )


def _running_max_date(*partition_columns: str) -> Column:
    window = Window.partitionBy(*partition_columns).orderBy("ingest_seq")
    return F.max("date").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _max_date_before_chunk(chunked: DataFrame) -> DataFrame:
    chunks = chunked.groupBy("city", "chunk").agg(F.max("date").alias("date"))
    preceding_chunks = (
        Window.partitionBy("city")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return chunks.select(
        "city", "chunk", F.max("date").over(preceding_chunks).alias("newest_before")
    )


def _aggregate_lateness(df: DataFrame, max_date: Column) -> DataFrame:
    """Aggregate lateness per city, given the city's running ``max_date`` as each row arrived."""
    with_lag = df.withColumn("days_behind", F.datediff(max_date, "date"))
    is_late = (F.col("days_behind") > 0).cast("int")
    daily_stats = with_lag.groupBy(*KEY).agg(
        F.count("*").alias("n_rows"),
        F.sum(is_late).alias("n_late"),
        F.min_by(is_late, "ingest_seq").alias("n_late_inserts"),
        F.max("days_behind").alias("days_behind"),
    )
    return daily_stats.groupBy("city").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_late_inserts").alias("n_late_inserts"),
        F.sum(F.col("n_late") - F.col("n_late_inserts")).alias("n_late_overwrites"),
        F.max("days_behind").alias("max_days_behind"),
    )
