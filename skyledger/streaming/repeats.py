"""Streaming deduplication that drops redelivered observations and keeps revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.keyed import filter_valid_keys
from skyledger.schemas import OBSERVATION, OBSERVATION_COLUMNS
from skyledger.sources.tables import AppendTable
from skyledger.streaming.job import StreamJob, batch_sink


def drop_repeats(log: DataFrame, output: str) -> StreamJob:
    """Append each distinct observation with a valid key once, however late its duplicates arrive.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial
    aggregation combines them before the shuffle. In a stream, ``current_timestamp`` is the
    micro-batch timestamp, so a row is new if and only if its earliest and latest batch times match.
    """
    table = AppendTable(log.sparkSession, f"{output}/observations", OBSERVATION)
    timestamped = filter_valid_keys(log).withColumn("batch_time", F.current_timestamp())
    deduplicated = timestamped.groupBy(*OBSERVATION_COLUMNS).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )

    def append_idempotently(batch: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_number():
            table.append(batch, batch_id)
        else:
            # This batch was written before a restart, but must still be evaluated to update the state.
            batch.write.format("noop").mode("append").save()

    sink = batch_sink(
        deduplicated.filter("is_new"), append_idempotently, f"{output}/checkpoint"
    )
    return StreamJob(log.sparkSession, [sink], table.read)
