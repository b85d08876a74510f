"""Streaming queries that replay the topic and load it into the archive and serving table."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.jobs import recovery, restart_drill
from skyledger.schemas import KEY, MESSAGE_ID, OBSERVATION_COLUMNS
from skyledger.session import new_workspace
from skyledger.sources import serving
from skyledger.sources.datasets import read_table, stream_table
from skyledger.sources.topics import FolderTopic
from skyledger.streaming import replay
from skyledger.streaming.load import Load

DRILL_STOP = datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC)


def topic_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Subscribe to the topic from its earliest offset and write every message unchanged."""
    topic_df = stream_table(spark, data_dir, "topic_messages")
    return replay.mirror(topic_df, output or new_workspace(spark, "mirror")).drain()


def topic_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the topic from its earliest offset and emit every message as text."""
    topic_df = stream_table(spark, data_dir, "topic_messages")
    return replay.replay_as_text(
        topic_df, output or new_workspace(spark, "replay")
    ).drain()


def archive_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream every message into the archive exactly once; return the archive."""
    topic_df = stream_table(spark, data_dir, "topic_messages")
    return (
        _build_load(spark, output)
        .archive_job(topic_df)
        .drain()
        .select(*OBSERVATION_COLUMNS)
    )


def serving_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the topic into a serving table seeded from ``daily_weather``; return the table."""
    load = _build_load(spark, output)
    if load.serving.read().isEmpty():
        serving.seed(load.serving, read_table(spark, data_dir, "daily_weather"))
    topic_df = stream_table(spark, data_dir, "topic_messages")
    return load.serving_job(topic_df).drain().select(*OBSERVATION_COLUMNS)


def stream_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the topic into archive, serving table and quarantine; return the serving table."""
    topic_df = stream_table(spark, data_dir, "topic_messages")
    return _build_load(spark, output).job(topic_df).drain().select(*OBSERVATION_COLUMNS)


def stream_fanout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the load; return row counts and last offsets by sink and partition for reconciliation."""
    load = _build_load(spark, output)
    serving_df = load.job(stream_table(spark, data_dir, "topic_messages")).drain()
    sink_offsets_df = (
        serving_df.select(F.lit("serving").alias("sink"), *MESSAGE_ID)
        .union(load.read_archive().select(F.lit("archive"), *MESSAGE_ID))
        .union(load.rejects().read().select(F.lit("quarantine"), *MESSAGE_ID))
    )
    return sink_offsets_df.groupBy("sink", "msg_partition").agg(
        F.count("*").alias("n_rows"), F.max("msg_offset").alias("last_offset")
    )


def stream_resume(
    spark: SparkSession, data_dir: str, stop_at: datetime.datetime = DRILL_STOP
) -> DataFrame:
    """Stop the load mid-stream and restart it twice; return each sink's state per key."""
    workspace = new_workspace(spark, "restart-drill")
    messages_df = read_table(spark, data_dir, "topic_messages")
    topic = FolderTopic(spark, f"{workspace}/topic")
    result_df = restart_drill.run(
        messages_df, stop_at, topic, Load.under(spark, workspace)
    )
    return result_df.select(
        *KEY, "n_archived_first", "n_archived", *MESSAGE_ID, "avg_temp_c"
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the topic, then repair and upsert quarantined messages; return the status of each."""
    output = output or new_workspace(spark, "quarantine-replay")
    load = Load.under(spark, output)
    load.serving_job(stream_table(spark, data_dir, "topic_messages")).drain()
    result_df = recovery.replay_quarantine(
        load.rejects().read(), load.serving, f"{output}/replay"
    )
    return result_df.select(*MESSAGE_ID, "status", *OBSERVATION_COLUMNS)


def _build_load(spark: SparkSession, output: str | None) -> Load:
    return Load.under(spark, output or new_workspace(spark, "load"))
