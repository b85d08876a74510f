"""Serving tables keyed by city and date, backed by Parquet or a database that supports upserts."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.keyed import latest_per_key, filter_valid_keys
from skyledger.schemas import (
    KEY,
    LOADED_OBSERVATION,
    MESSAGE_ORDER,
    OBSERVATION_COLUMNS,
)
from skyledger.sources.keyed_table import KeyedTable

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"

_WRITE_TIME = "write_time"


class ServingTable(Protocol):
    """Holds the current observation for each city and date."""

    def upsert(self, df: DataFrame) -> object:
        """Upsert ``schemas.LOADED_OBSERVATION`` rows, which must have valid keys."""

    def read(self) -> DataFrame:
        """Read the current rows, including at least the 14 observation columns."""


def parquet_serving_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a serving table that keeps the latest message per key, regardless of write order."""
    return KeyedTable(spark, path, LOADED_OBSERVATION, KEY, MESSAGE_ORDER)


@dataclass(frozen=True)
class ConnectorTable:
    """A serving table backed by a Spark connector that upserts on append, such as Cassandra's.

    Each row's write timestamp is its message timestamp (0 for seeded rows), so the latest message
    is kept regardless of batch order. Timestamp ties are broken by partition and offset within a
    batch, and by the database's own conflict resolution across batches.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    connector: str = CASSANDRA_FORMAT

    def upsert(self, df: DataFrame) -> None:
        write_time = F.coalesce(F.unix_micros("msg_time"), F.lit(0)).alias(_WRITE_TIME)
        latest_df = latest_per_key(df, KEY, MESSAGE_ORDER).select(
            *OBSERVATION_COLUMNS, write_time
        )
        writer = latest_df.write.format(self.connector).option("writetime", _WRITE_TIME)
        writer.options(**self.options).mode("append").save()

    def read(self) -> DataFrame:
        return self.spark.read.format(self.connector).options(**self.options).load()


def seed(table: ServingTable, observations_df: DataFrame) -> None:
    """Seed a new table from an export.

    Seeded rows have null message metadata, so any message takes precedence over them.
    """
    null_metadata = {
        name: F.lit(None).cast(LOADED_OBSERVATION[name].dataType)
        for name in MESSAGE_ORDER
    }
    table.upsert(
        filter_valid_keys(observations_df)
        .select(*OBSERVATION_COLUMNS)
        .withColumns(null_metadata)
    )
