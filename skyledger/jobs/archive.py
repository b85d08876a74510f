"""Maintenance jobs for the append-only archive. None of them modifies the source archive."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import format_month
from skyledger.operators import keyed, quality, repairs, revisions
from skyledger.schemas import KEY
from skyledger.session import with_default_settings
from skyledger.sources.tables import save

UNKNOWN_MONTH = "unknown"
CLEAN = "clean"
QUARANTINE = "quarantine"

_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


class ValidationResult(NamedTuple):
    """Rows that pass validation, and quarantined rows with the ``rules`` they violate."""

    clean: DataFrame
    quarantine: DataFrame


def rebuild_serving(log: DataFrame, output: str) -> DataFrame:
    """Rebuild the serving table from the latest archive record per key, and return it."""
    return save(keyed.get_latest_records(log), output)


def write_history(log: DataFrame, output: str) -> DataFrame:
    """Write and return every version of each (city, date) record with its validity interval."""
    return save(revisions.history(log), output)


def validate(log: DataFrame, output: str) -> ValidationResult:
    """Write the clean and quarantined rows, partitioned by ``verdict``.

    Both partitions are produced in a single pass over the archive and committed together.
    """
    verdict = F.when(F.size("rules") == 0, CLEAN).otherwise(QUARANTINE)
    validated_df = quality.with_violated_rules(log).withColumn("verdict", verdict)
    with with_default_settings(log.sparkSession, _CONCURRENT_WRITER_CONF):
        saved_df = save(validated_df, output, partition_by=["verdict"])
    return ValidationResult(
        clean=saved_df.filter(F.col("verdict") == CLEAN).drop("verdict", "rules"),
        quarantine=saved_df.filter(F.col("verdict") == QUARANTINE).drop("verdict"),
    )


def write_repaired(log: DataFrame, output: str) -> DataFrame:
    """Write a copy of the archive with invalid readings repaired, and return the repair log."""
    return repairs.build_repair_log(save(repairs.repair(log), output))


def compact(log: DataFrame, output: str) -> DataFrame:
    """Rewrite all rows partitioned by the month of ``date``, and return a partition manifest.

    Rebalancing coalesces small months into few files and splits months too large for one task.
    Files are sorted by key so that city filters can skip row groups. A rerun overwrites the table.
    """
    month = F.coalesce(format_month(F.col("date")), F.lit(UNKNOWN_MONTH))
    rebalanced_df = log.withColumn("month", month).hint("rebalance", "month")
    saved_df = save(
        rebalanced_df.sortWithinPartitions("month", *KEY),
        output,
        partition_by=["month"],
    )
    return saved_df.groupBy("month").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("city").alias("n_cities"),
        F.min("ingest_seq").alias("min_seq"),
        F.max("ingest_seq").alias("max_seq"),
    )
