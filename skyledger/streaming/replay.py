"""Replay a topic from its earliest offset."""

from functools import partial

from pyspark.sql import DataFrame

from skyledger.operators import messages
from skyledger.sources import files
from skyledger.streaming.job import StreamJob, parquet_sink


def replay_as_text(topic: DataFrame, output: str) -> StreamJob:
    """Store every message verbatim as text."""
    return mirror(messages.with_message_text(topic), output)


def mirror(topic: DataFrame, output: str) -> StreamJob:
    """Store every message unchanged to preserve it beyond the broker's retention period."""
    spark = topic.sparkSession
    table_path = f"{output}/messages"
    sink = parquet_sink(topic, table_path, f"{output}/checkpoint")
    return StreamJob(
        spark, [sink], partial(files.read_if_present, spark, table_path, topic.schema)
    )
