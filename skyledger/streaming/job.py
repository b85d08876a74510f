"""Run a job's streaming queries as a single unit."""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.session import overriding, with_default_settings
from skyledger.sources.keyed_table import KeyedTable

# State never expires without a watermark, so store it on disk in RocksDB instead of on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 1

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamJob:
    """A set of unstarted streaming queries and a function that reads their output.

    Each query resumes from its own checkpoint. If one fails, the others are stopped and its
    error is raised. ``settings`` override the session configuration for these queries.
    """

    spark: SparkSession
    sinks: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)

    def drain(self) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        return self._run(availableNow=True)

    def follow(self, interval: str) -> DataFrame:
        """Process new data every ``interval``, such as ``"1 minute"``, until stopped."""
        return self._run(processingTime=interval)

    def _run(self, **trigger: bool | str) -> DataFrame:
        with ExitStack() as stack:
            queries = []
            # Each query copies the session configuration at startup.
            with with_default_settings(self.spark, _STATE_SETTINGS), overriding(
                self.spark, self.settings
            ):
                for sink in self.sinks:
                    queries.append(sink.trigger(**trigger).start())
                    stack.callback(queries[-1].stop)
            _await_all(queries)
        for progress in filter(None, (query.lastProgress for query in queries)):
            _log.info("%s stopped at batch %d", progress.name, progress.batchId)
        return self.read()


def parquet_sink(df: DataFrame, path: str, checkpoint_dir: str) -> DataStreamWriter:
    """Build a writer that appends ``df`` to a Parquet directory with exactly-once semantics."""
    return _build_writer(df, checkpoint_dir).format("parquet").option("path", path)


def batch_sink(
    df: DataFrame, write_batch: Callable[[DataFrame, int], object], checkpoint_dir: str
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer in update mode.

    ``write_batch`` receives each micro-batch's new or updated rows and ID, and must be idempotent.
    """
    return (
        _build_writer(df, checkpoint_dir).outputMode("update").foreachBatch(write_batch)
    )


def upsert_job(
    aggregate_df: DataFrame, keys: Sequence[str], output_dir: str
) -> StreamJob:
    """Build a job that upserts a streaming aggregate's changes to a table under ``output_dir``."""
    table = KeyedTable(
        aggregate_df.sparkSession, f"{output_dir}/result", aggregate_df.schema, keys
    )
    sink = batch_sink(
        aggregate_df,
        lambda batch_df, _: table.upsert(batch_df),
        f"{output_dir}/checkpoint",
    )
    return StreamJob(aggregate_df.sparkSession, [sink], table.read)


def _build_writer(df: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
    """Build a writer that uses its unique checkpoint path as the query name in logs and metrics."""
    return df.writeStream.queryName(checkpoint_dir).option(
        "checkpointLocation", checkpoint_dir
    )


def _await_all(queries: list[StreamingQuery]) -> None:
    while queries:
        queries = [
            query for query in queries if not query.awaitTermination(_POLL_SECONDS)
        ]
