"""Streaming load from the topic into an append-only archive and a serving table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.readings import has_valid_key
from skyledger.operators import keyed, messages
from skyledger.schemas import LOADED_OBSERVATION, REJECTED_MESSAGE
from skyledger.session import cached
from skyledger.sources.archive import Archive
from skyledger.sources.serving import ServingTable, parquet_serving_table
from skyledger.sources.tables import AppendTable
from skyledger.streaming.job import StreamJob, batch_sink, parquet_sink


@dataclass(frozen=True)
class Load:
    """The archive and serving sinks. Each consumes the topic independently, with its own checkpoint.

    Every decoded row is written to the archive exactly once. Rows with a valid key are upserted
    into the serving table, and rejected messages are appended to the table at ``quarantine``.
    """

    spark: SparkSession
    archive: str
    serving: ServingTable
    quarantine: str
    checkpoints: str

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "Load":
        """Create a load that stores all its tables and checkpoints under ``root``."""
        return cls(
            spark,
            archive=f"{root}/archive",
            serving=parquet_serving_table(spark, f"{root}/serving"),
            quarantine=f"{root}/rejected_messages",
            checkpoints=f"{root}/checkpoints",
        )

    def job(self, topic: DataFrame) -> StreamJob:
        """Build a job that writes to both sinks. Its result is the serving table."""
        decoded = messages.decode(topic)
        sinks = [self._to_serving(decoded), self._to_archive(decoded)]
        return StreamJob(self.spark, sinks, self.serving.read)

    def archive_job(self, topic: DataFrame) -> StreamJob:
        """Build a job that runs only the archive sink."""
        return StreamJob(
            self.spark, [self._to_archive(messages.decode(topic))], self.read_archive
        )

    def serving_job(self, topic: DataFrame) -> StreamJob:
        """Build a job that runs only the serving sink."""
        return StreamJob(
            self.spark, [self._to_serving(messages.decode(topic))], self.serving.read
        )

    def read_archive(self) -> DataFrame:
        """Read the committed rows of the archive."""
        return Archive(self.spark, self.archive).read()

    def rejects(self) -> AppendTable:
        """Return the quarantine table of raw rejected messages, each with its ``reason``."""
        return AppendTable(self.spark, self.quarantine, REJECTED_MESSAGE)

    def _to_archive(self, decoded: DataFrame) -> DataStreamWriter:
        return parquet_sink(
            messages.to_archive_rows(decoded),
            self.archive,
            f"{self.checkpoints}/archive",
        )

    def _to_serving(self, decoded: DataFrame) -> DataStreamWriter:
        rejected_payload = F.when(~has_valid_key(), F.col("msg_value")).alias(
            "msg_value"
        )
        rows = decoded.select(*LOADED_OBSERVATION.names, "is_object", rejected_payload)
        return batch_sink(rows, self._serve, f"{self.checkpoints}/serving")

    def _serve(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.serving.upsert(
                keyed.filter_valid_keys(batch).select(*LOADED_OBSERVATION.names)
            )
            rejected = messages.rejects(batch)
            if not rejected.isEmpty():
                self.rejects().append(rejected, batch_id)
