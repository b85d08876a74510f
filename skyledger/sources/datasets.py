"""Readers for the input tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.sources import files

TABLES = {
    "cities": schemas.CITY,
    "cursor_files": schemas.CURSOR_FILE,
    "api_responses": schemas.RESPONSE,
    "topic_messages": schemas.MESSAGE,
    "observation_log": schemas.OBSERVATION_LOG,
    "daily_weather": schemas.OBSERVATION,
    "report_requests": schemas.REPORT_REQUEST,
}

# Tables that may be missing: there is no saved progress before the first ingest.
_OPTIONAL_TABLES = {"cursor_files"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    if name in _OPTIONAL_TABLES:
        return files.read_if_present(spark, table_path(data_dir, name), TABLES[name])
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream with its declared schema."""
    return files.stream(spark, table_path(data_dir, name), TABLES[name])
