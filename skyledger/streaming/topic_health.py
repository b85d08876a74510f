"""Topic health metrics over sliding windows: volume, rejected messages and backfill share."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import to_utc_date
from skyledger.functions.readings import has_valid_key
from skyledger.operators import messages
from skyledger.session import SHUFFLE_PARTITIONS
from skyledger.streaming.job import StreamJob, upsert_job

# A few partitions suffice: state is one row per window at any volume, and tasks pre-aggregate.
_STATE_PARTITION_SETTINGS = {SHUFFLE_PARTITIONS: "4"}


def watch(
    topic: DataFrame, output: str, length: str = "1 hour", every: str = "15 minutes"
) -> StreamJob:
    """Count messages, bytes, rejects and backfills per sliding window of ``msg_time``.

    A regular message covers the day before it is sent. Messages for earlier days count as backfill.
    """
    age_days = F.datediff(to_utc_date(F.col("msg_time")), "date")
    message_stats = messages.decode_keys(topic).select(
        "msg_time",
        F.coalesce(F.length("msg_value"), F.lit(0)).alias("n_bytes"),
        (~has_valid_key()).alias("is_rejected"),
        (has_valid_key() & (age_days > 1)).alias("is_backfill"),
    )
    metrics = {
        "n_messages": F.count("*"),
        "n_bytes": F.sum("n_bytes"),
        "n_rejected": F.count_if("is_rejected"),
        "n_backfill": F.count_if("is_backfill"),
    }
    windows = message_stats.groupBy(F.window("msg_time", length, every)).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    health = windows.select(F.col("window.start").alias("window_start"), *metrics)
    return replace(
        upsert_job(health, ["window_start"], output), settings=_STATE_PARTITION_SETTINGS
    )
