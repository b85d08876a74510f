"""Detect drift between the archive and the serving table caused by missed messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.keyed import filter_valid_keys
from skyledger.schemas import KEY, LOADED_OBSERVATION, MESSAGE_ORDER, VALUES

ARCHIVE, SERVING = "archive", "serving"


def compare(archive: DataFrame, serving: DataFrame) -> DataFrame:
    """Return keys whose latest rows differ, with each sink's row and the stale sink in ``behind``.

    The sinks are unioned and aggregated once, so a hot key is reduced to one row per task before
    the shuffle. If they hold different values for the same message, the archive takes precedence.
    """
    row = F.struct(
        F.struct(*MESSAGE_ORDER).alias("message"), F.struct(*VALUES).alias("values")
    )
    archive_rows = archive.withColumnRenamed("ingested_at", "msg_time").select(
        *KEY, row.alias(ARCHIVE)
    )
    unioned = archive_rows.unionByName(serving.select(*KEY, row.alias(SERVING)), True)
    latest_aggs = [F.max(sink).alias(sink) for sink in (ARCHIVE, SERVING)]
    mismatches = (
        filter_valid_keys(unioned)
        .groupBy(*KEY)
        .agg(*latest_aggs)
        .filter("NOT archive <=> serving")
    )
    archive_is_behind = F.expr("archive IS NULL OR archive.message < serving.message")
    return mismatches.withColumn(
        "behind", F.when(archive_is_behind, ARCHIVE).otherwise(SERVING)
    )


def report(mismatches: DataFrame) -> DataFrame:
    """Report missing rows and value mismatches, ignoring differences in message metadata alone."""
    status = (
        F.when(F.isnull(SERVING), "not_served")
        .when(F.isnull(ARCHIVE), "not_archived")
        .otherwise(F.concat("behind", F.lit("_stale")))
    )
    n_differing = " + ".join(
        f"int(NOT archive.values.{v} <=> serving.values.{v})" for v in VALUES
    )
    return mismatches.filter("NOT archive.values <=> serving.values").select(
        *KEY,
        status.alias("status"),
        F.expr(
            f"if(archive IS NULL OR serving IS NULL, NULL, {n_differing}) AS n_differing"
        ),
        F.col("archive.message.msg_time").alias("archive_time"),
        F.col("serving.message.msg_time").alias("serving_time"),
    )


def get_rows_to_sync(mismatches: DataFrame, sink: str) -> DataFrame:
    """Return the rows from the other sink needed to bring ``sink`` up to date."""
    source = SERVING if sink == ARCHIVE else ARCHIVE
    stale_rows = mismatches.filter(F.col("behind") == sink)
    flattened = stale_rows.select(*KEY, f"{source}.values.*", f"{source}.message.*")
    return flattened.select(*LOADED_OBSERVATION.names)
