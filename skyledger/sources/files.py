"""File and Parquet utilities for any Hadoop-compatible file system."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.session import shuffle_partitions

BATCH_BYTES_PER_TASK = 128 * 1024 * 1024

_BETWEEN_PATHS = "\0\0"


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _get_fs_and_path(spark, pattern)
    statuses = file_system.globStatus(path)
    if not statuses:
        return []
    # Join the paths in the JVM to fetch them in one Py4J call instead of several per path.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = (
        _get_jvm_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString(_BETWEEN_PATHS)
    )
    return sorted(joined.split(_BETWEEN_PATHS))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the size of a file or directory in bytes."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read(
    spark: SparkSession, locations: Sequence[str], schema: StructType | None
) -> DataFrame:
    """Read Parquet files or directories, inferring the schema if none is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*locations)


def read_if_present(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read Parquet from ``location``, or return an empty DataFrame if it does not exist."""
    return (
        read(spark, [location], schema)
        if exists(spark, location)
        else empty_dataframe(spark, schema)
    )


def stream(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet directory or single file as a stream, including all existing data.

    Micro-batch size scales with the shuffle partition count, so a large backlog is committed
    incrementally.
    """
    file_system, path = _get_fs_and_path(spark, location)
    if file_system.isFile(path):
        # The file source accepts a directory or a glob, but not a plain file path.
        parent_dir, separator, name = location.rpartition("/")
        location = f"{parent_dir}{separator}{{{name}}}"
    batch_size = shuffle_partitions(spark) * BATCH_BYTES_PER_TASK
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_size)
    # By default, the source skips files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(location)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory unless ``location`` already exists."""
    file_system, path = _get_fs_and_path(spark, location)
    if not file_system.exists(path):
        file_system.mkdirs(path)


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    file_system, path = _get_fs_and_path(spark, location)
    if not file_system.rename(path, _get_fs_and_path(spark, new_location)[1]):
        raise OSError(f"Cannot rename {location} to {new_location}")


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
