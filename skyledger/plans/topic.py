"""Batch queries that encode, publish, decode and audit topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.wire import encode_observation
from skyledger.operators import messages, responses, topic_checks
from skyledger.schemas import KEY, MESSAGE_ID, OBSERVATION_COLUMNS
from skyledger.session import materialize, new_workspace
from skyledger.sources.datasets import read_table
from skyledger.sources.tables import save
from skyledger.sources.topics import FolderTopic


def encode_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each row of the serving table as a message value."""
    serving_df = read_table(spark, data_dir, "daily_weather")
    return serving_df.select(*KEY, encode_observation().alias("msg_value"))


def topic_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish accepted responses in ``response_id`` order; return the topic's decoded messages."""
    topic = FolderTopic(spark, f"{output or new_workspace(spark, 'publish')}/topic")
    responses_df = read_table(spark, data_dir, "api_responses")
    accepted_df = materialize(responses.observations(responses_df), "accepted")
    topic.publish(messages.encode(accepted_df, send_order=F.col("response_id")))
    decoded_df = messages.decode(topic.read())
    return decoded_df.selectExpr(
        "topic", "string(msg_key) AS msg_key", *OBSERVATION_COLUMNS
    )


def message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's value as a string."""
    return messages.with_message_text(read_table(spark, data_dir, "topic_messages"))


def decode_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message permissively, including its partition, offset and parse status."""
    decoded_df = messages.decode(read_table(spark, data_dir, "topic_messages"))
    return decoded_df.select(*MESSAGE_ID, "is_object", *OBSERVATION_COLUMNS)


def flatten_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded observations without message metadata."""
    return decode_message(spark, data_dir).select(*OBSERVATION_COLUMNS)


def message_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the messages without a valid key, unchanged, for repair and replay."""
    rejected_df = messages.rejects(
        messages.decode_keys(read_table(spark, data_dir, "topic_messages"))
    )
    return save(
        rejected_df,
        f"{output or new_workspace(spark, 'message-rejects')}/rejected_messages",
    )


def topic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing offsets, out-of-order timestamps and duplicate payloads per partition."""
    return topic_checks.audit(read_table(spark, data_dir, "topic_messages"))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON fields and types that producers send, including those the decoder ignores."""
    return topic_checks.schema_drift(read_table(spark, data_dir, "topic_messages"))
