"""The message topic between the ingest and load jobs, backed by Kafka or a Parquet directory."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, TimestampType

from skyledger.schemas import MESSAGE, record
from skyledger.session import shuffle_partitions
from skyledger.sources import files
from skyledger.sources.tables import VersionedTable

DEFAULT_TOPIC = "daily_observations"
BATCH_MESSAGES_PER_TASK = 1_000_000

_OFFSET_GROUP_KEY = ("msg_partition", "stretch", "key_group")
# Each sequence bucket (`stretch`) spans 2**18 `send_order` values, so it holds at most that many
# messages per key.
_SEQUENCE_BUCKET_BITS = 18
_OFFSET_RESERVATION_SCHEMA = record(
    msg_partition=IntegerType(),
    stretch=LongType(),
    key_group=IntegerType(),
    first_offset=LongType(),
    end_offset=LongType(),
    msg_time=TimestampType(),
)

# Maps message columns to their names in Spark's Kafka source.
_KAFKA_COLUMNS = {
    "msg_offset": "offset",
    "msg_partition": "partition",
    "topic": "topic",
    "msg_time": "timestamp",
    "msg_time_type": "timestampType",
    "msg_key": "key",
    "msg_value": "value",
}


class Topic(Protocol):
    """An ordered, replayable log of messages with the columns of ``schemas.MESSAGE``."""

    def publish(self, messages_df: DataFrame) -> None:
        """Append ``(msg_key, msg_value)`` rows in ascending ``send_order`` within each key."""

    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def stream(self) -> DataFrame:
        """Read all messages as a stream, starting from the earliest offset."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files.

    Messages are partitioned by key, and each partition's offsets and timestamps continue
    monotonically. Offsets are reserved before messages are written, so the next publish does not
    scan existing messages and a failed publish only leaves an offset gap. Concurrent publishers
    are not supported.
    """

    spark: SparkSession
    path: str
    name: str = DEFAULT_TOPIC
    partitions: int = 2

    def publish(self, messages_df: DataFrame) -> None:
        """Publish messages, assigning offsets in parallel across offset groups.

        Each group covers a hash bucket of keys and a range of ``send_order``, and a partition's
        groups get consecutive offset ranges. This avoids sending a whole partition or hot key
        through one task. Counting the rows per group takes a separate pass, so ``messages_df``
        should come from a materialized table.
        """
        n_key_groups = shuffle_partitions(self.spark)
        bucketed_df = messages_df.selectExpr(
            "*",
            f"int(pmod(xxhash64(msg_key), {self.partitions})) AS msg_partition",
            f"pmod(hash(msg_key), {n_key_groups}) AS key_group",
            f"shiftright(bigint(send_order), {_SEQUENCE_BUCKET_BITS}) AS stretch",
        )
        group_window = Window.partitionBy(*_OFFSET_GROUP_KEY).orderBy(
            "msg_key", "send_order", "msg_value"
        )
        metadata_columns = {
            "msg_offset": F.col("first_offset") + F.row_number().over(group_window) - 1,
            "topic": F.lit(self.name),
            "msg_time_type": F.lit(0),
        }
        reservations_df = self._claims().replace(self._lane_starts(bucketed_df))
        self._write(
            bucketed_df.join(
                reservations_df, list(_OFFSET_GROUP_KEY), "left"
            ).withColumns(metadata_columns)
        )

    def append(self, messages_df: DataFrame) -> None:
        """Append messages that already have offsets and timestamps, e.g. from another topic."""
        end_offsets_df = self._ends(messages_df)
        self._claims().replace(
            files.empty_dataframe(self.spark, _OFFSET_RESERVATION_SCHEMA).unionByName(
                end_offsets_df, True
            )
        )
        self._write(messages_df)

    def read(self) -> DataFrame:
        return files.read_if_present(self.spark, self.path, MESSAGE)

    def stream(self) -> DataFrame:
        # A subscriber may start before anything has been published.
        files.make_folder(self.spark, self.path)
        return files.stream(self.spark, self.path, MESSAGE)

    def _claims(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.path}/_claims", _OFFSET_RESERVATION_SCHEMA
        )

    def _write(self, messages_df: DataFrame) -> None:
        messages_df.select(*MESSAGE.names).write.mode("append").parquet(self.path)

    def _ends(self, *extra_dfs: DataFrame) -> DataFrame:
        """Return each partition's ``end_offset`` and latest timestamp, including ``extra_dfs``.

        Falls back to scanning the topic's messages if there are no offset reservations.
        """
        reservation_table = self._claims()
        columns = ("msg_partition", "end_offset", "msg_time")
        end_offsets_df = reservation_table.read().select(*columns)
        for messages_df in (
            extra_dfs if any(reservation_table.writes()) else (self.read(), *extra_dfs)
        ):
            end_offsets_df = end_offsets_df.union(
                messages_df.selectExpr("msg_partition", "msg_offset + 1", "msg_time")
            )
        return end_offsets_df.groupBy(columns[0]).agg(
            *[F.max(name).alias(name) for name in columns[1:]]
        )

    def _lane_starts(self, bucketed_df: DataFrame) -> DataFrame:
        """Compute the offset range and timestamp for each offset group.

        A partition's existing offsets are treated as its first group.
        """
        existing_sizes_df = self._ends().withColumnRenamed("end_offset", "size")
        group_sizes_df = bucketed_df.groupBy(*_OFFSET_GROUP_KEY).agg(
            F.count("*").alias("size")
        )
        cumulative_window = Window.partitionBy("msg_partition").orderBy(
            "stretch", "key_group"
        )
        return group_sizes_df.unionByName(
            existing_sizes_df, allowMissingColumns=True
        ).select(
            *_OFFSET_GROUP_KEY,
            (F.sum("size").over(cumulative_window) - F.col("size")).alias(
                "first_offset"
            ),
            F.sum("size").over(cumulative_window).alias("end_offset"),
            F.greatest(
                F.current_timestamp(), F.max("msg_time").over(cumulative_window)
            ).alias("msg_time"),
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` connector and passes ``options`` to it."""

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def publish(self, messages_df: DataFrame) -> None:
        writer = (
            _to_kafka_records(messages_df).write.format(self.connector).mode("append")
        )
        writer.options(**self._options(topic=self.name)).save()

    def read(self) -> DataFrame:
        return self._subscribe(self.spark.read)

    def stream(self) -> DataFrame:
        batch_size = shuffle_partitions(self.spark) * BATCH_MESSAGES_PER_TASK
        return self._subscribe(
            self.spark.readStream, maxOffsetsPerTrigger=str(batch_size)
        )

    def _subscribe(self, reader, **defaults: str) -> DataFrame:
        """Read the topic, splitting offset ranges so its partition count does not cap parallelism."""
        n_tasks = str(shuffle_partitions(self.spark))
        options = self._options(
            subscribe=self.name,
            startingOffsets="earliest",
            minPartitions=n_tasks,
            **defaults,
        )
        return _from_kafka_records(
            reader.format(self.connector).options(**options).load()
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def _to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to ``(key, value)`` rows, partitioned by key and sorted by ``send_order``.

    Kafka does not guarantee ordering across producers, so one task must send all of a key's
    messages. During ingest, the lookback window bounds the number of messages per key.
    """
    sorted_df = messages_df.repartition("msg_key").sortWithinPartitions(
        "msg_key", "send_order"
    )
    return sorted_df.selectExpr("msg_key AS key", "msg_value AS value")


def _from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Rename Kafka source columns to match the message schema."""
    return kafka_df.select(
        *[F.col(kafka_name).alias(name) for name, kafka_name in _KAFKA_COLUMNS.items()]
    )
