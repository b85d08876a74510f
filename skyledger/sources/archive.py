"""Append-only archive of rows written by the streaming load job and rows added afterwards."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import ARCHIVED_OBSERVATION
from skyledger.sources import files
from skyledger.sources.tables import StreamableTable


@dataclass(frozen=True)
class Archive:
    """The union of a streaming Parquet sink and a table of additional rows.

    Readers of the sink only see files recorded in its metadata log, so rows from other writers
    are stored in a separate table inside the sink directory.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read all committed rows."""
        sink_df = files.read_if_present(self.spark, self.path, ARCHIVED_OBSERVATION)
        return sink_df.union(self.additions().read())

    def stream(self) -> DataFrame:
        """Read all committed rows as a stream."""
        sink_df = files.stream(self.spark, self.path, ARCHIVED_OBSERVATION)
        return sink_df.union(self.additions().stream())

    def additions(self) -> StreamableTable:
        """Return the table for rows written outside the load job."""
        return StreamableTable(
            self.spark, f"{self.path}/_additions", ARCHIVED_OBSERVATION
        )
