"""Encode and decode observations as topic messages. Supports batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.dates import parse_date_prefix
from skyledger.functions.readings import has_city, has_valid_key
from skyledger.functions.strict_json import with_json_object
from skyledger.functions.wire import encode_observation, decode_utf8
from skyledger.schemas import (
    ARCHIVED_OBSERVATION,
    MESSAGE_ID,
    MESSAGE_JSON,
    MESSAGE_KEY_JSON,
)

_PARTITION_BITS = 16


def encode(observations: DataFrame, send_order: Column) -> DataFrame:
    """Serialize observations into messages with ``msg_key``, ``msg_value`` and ``send_order``.

    The key is the city, so that a city's messages share a partition and keep their order.
    """
    return observations.select(
        F.col("city").cast("binary").alias("msg_key"),
        encode_observation().alias("msg_value"),
        send_order.alias("send_order"),
    )


def with_message_text(messages: DataFrame) -> DataFrame:
    """Decode each message's value as ``message_text``, which is null for invalid UTF-8."""
    return messages.select(
        *MESSAGE_ID, decode_utf8(F.col("msg_value")).alias("message_text")
    )


def decode(messages: DataFrame) -> DataFrame:
    """Add ``is_object`` and the 14 observation columns.

    All 14 are null if the value is not a JSON object. A missing or invalid field only nulls its
    own column.
    """
    return _decode(messages, MESSAGE_JSON)


def decode_keys(messages: DataFrame) -> DataFrame:
    """Like :func:`decode`, but parse only ``city`` and ``date`` and skip the other fields."""
    return _decode(messages, MESSAGE_KEY_JSON)


def to_archive_rows(decoded: DataFrame) -> DataFrame:
    """Convert decoded messages to archive rows.

    ``ingest_seq`` is derived from offset and partition. It is unique, increases within each
    partition, and is stable across replays. It gives no meaningful order across partitions,
    so readers of the archive use ``keyed.write_order``.
    """
    ingest_seq = F.shiftleft("msg_offset", _PARTITION_BITS) + F.col("msg_partition")
    with_metadata = decoded.withColumns(
        {"ingest_seq": ingest_seq, "ingested_at": F.col("msg_time")}
    )
    return with_metadata.select(*ARCHIVED_OBSERVATION.names)


def rejects(decoded: DataFrame) -> DataFrame:
    """Return messages without a valid serving table key, with their raw value and a ``reason``."""
    reason = (
        F.when(F.expr("msg_value IS NULL OR length(msg_value) = 0"), "no_value")
        .when(~F.col("is_object"), "not_object")
        .when(~has_city(), "no_city")
        .otherwise("no_date")
    )
    rejected = decoded.filter(~has_valid_key())
    return rejected.select(*MESSAGE_ID, "msg_time", reason.alias("reason"), "msg_value")


def _decode(messages: DataFrame, schema: StructType) -> DataFrame:
    parsed = with_json_object(
        messages, "record", decode_utf8(F.col("msg_value")), schema
    )
    flattened = parsed.selectExpr(
        *messages.columns, "record IS NOT NULL AS is_object", "record.*"
    )
    return flattened.withColumn("date", parse_date_prefix(F.col("date")))
