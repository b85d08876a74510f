"""Reliability metrics for the history service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import to_utc_date
from skyledger.operators.responses import has_failed
from skyledger.operators.skew import HotKeys
from skyledger.schemas import REQUEST_KEY

TOO_MANY_REQUESTS = 429


def daily_fetch_stats(responses: DataFrame) -> DataFrame:
    """Count attempts, failures, repeated requests and later-recovered failures per UTC day."""
    fetches = responses.select(
        "response_id",
        *REQUEST_KEY,
        to_utc_date(F.col("fetched_at")).alias("fetch_day"),
        has_failed().alias("failed"),
        (F.col("http_status") == TOO_MANY_REQUESTS).alias("throttled"),
    )
    request_stats = fetches.groupBy(*REQUEST_KEY).agg(
        F.min("response_id").alias("first_id"),
        F.max(F.when(~F.col("failed"), F.col("response_id"))).alias("last_good_id"),
    )
    hot_keys = HotKeys.find(fetches, REQUEST_KEY)
    attempts = hot_keys.join(
        fetches.distinct(), request_stats, "inner", spread_by="response_id"
    )
    daily_stats = attempts.groupBy("fetch_day").agg(
        F.count("*").alias("n_attempts"),
        F.count_distinct("city").alias("n_cities"),
        F.count_if("failed").alias("n_failed"),
        F.count_if("throttled").alias("n_throttled"),
        F.count_if(F.expr("response_id > first_id")).alias("n_repeats"),
        F.count_if(F.expr("failed AND response_id < last_good_id")).alias(
            "n_recovered"
        ),
    )
    return daily_stats.withColumn(
        "failure_rate", F.col("n_failed") / F.col("n_attempts")
    )
