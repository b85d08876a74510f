"""Resolve location strings, such as command-line arguments, to topics and serving tables.

URL query parameters are passed to the connector as additional options.
"""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import CITY, OBSERVATION
from skyledger.sources import keyed_table
from skyledger.sources.archive import Archive
from skyledger.sources.serving import (
    ConnectorTable,
    ServingTable,
    parquet_serving_table,
)
from skyledger.sources.tables import read_saved
from skyledger.sources.topics import DEFAULT_TOPIC, FolderTopic, KafkaTopic, Topic

CASSANDRA_PORT = 9042


def topic(spark: SparkSession, location: str) -> Topic:
    """Open the topic at ``kafka://host:port[,host:port]/name`` or a Parquet path."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FolderTopic(spark, location)
    name = url.path.strip("/") or DEFAULT_TOPIC
    return KafkaTopic(spark, url.netloc, name, dict(parse_qsl(url.query)))


def open_serving_table(spark: SparkSession, location: str) -> ServingTable:
    """The serving table at ``cassandra://host[:port]/keyspace/table``, or in a Parquet folder."""
    url = urlsplit(location)
    if url.scheme != "cassandra":
        return parquet_serving_table(spark, location)
    keyspace, _, table = url.path.strip("/").partition("/")
    if not (url.hostname and keyspace and table):
        raise ValueError(
            "A Cassandra table is named as cassandra://host[:port]/keyspace/table"
        )
    options = {
        "spark.cassandra.connection.host": url.hostname,
        "spark.cassandra.connection.port": str(url.port or CASSANDRA_PORT),
        "keyspace": keyspace,
        "table": table,
    }
    return ConnectorTable(spark, options | dict(parse_qsl(url.query)))


def read_serving_rows(spark: SparkSession, location: str) -> DataFrame:
    """Read the current rows from a serving table, an export or a rebuilt table."""
    if urlsplit(location).scheme == "cassandra" or keyed_table.exists(spark, location):
        return open_serving_table(spark, location).read()
    return read_saved(spark, location, OBSERVATION)


def read_archive_rows(spark: SparkSession, location: str) -> DataFrame:
    """Read rows from the load job's archive, an export or a compacted copy."""
    archive = Archive(spark, location)
    return (
        archive.read()
        if any(archive.additions().writes())
        else read_saved(spark, location)
    )


def read_city_list(spark: SparkSession, location: str) -> DataFrame:
    """Read cities from a Parquet table or a ``.txt`` file with one city per line."""
    if location.endswith(".txt"):
        return spark.read.text(location).toDF("city")
    return read_saved(spark, location, CITY)
