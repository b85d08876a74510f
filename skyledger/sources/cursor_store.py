"""Storage for the cursors that track ingest progress between runs."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import cursors
from skyledger.schemas import CURSOR, CURSOR_FILE
from skyledger.sources import files
from skyledger.sources.tables import VersionedTable, save


class CursorStore:
    """Stores cursors in a versioned table, so an interrupted save keeps the previous version.

    Until the first save to ``path``, cursors are read from the JSON progress files at
    ``progress_files``. Missing or corrupt files are treated as no progress.
    """

    def __init__(
        self, spark: SparkSession, path: str, progress_files: str | None = None
    ):
        self._table = VersionedTable(spark, path, CURSOR)
        self._progress_files = progress_files

    def read(self) -> DataFrame:
        """Return ``(city, cursor_date)`` for every city that has a cursor."""
        if self._progress_files is None or any(self._table.writes()):
            return cursors.valid_cursors(self._table.read())
        progress_df = read_progress_files(self._table.spark, self._progress_files)
        return cursors.valid_cursors(cursors.latest_file_entries(progress_df))

    def save(self, cursors_df: DataFrame) -> DataFrame:
        """Replace the cursors and return the written rows. Any extra columns are also stored."""
        return save(cursors_df, self._table.path)


def read_progress_files(spark: SparkSession, location: str) -> DataFrame:
    """Return ``(file_id, body)`` for each progress file. Newer files have higher IDs.

    ``location`` is either a Parquet table with these columns, or a path or glob ending in
    ``.json`` that matches the files themselves.
    """
    if not location.endswith(".json"):
        return files.read_if_present(spark, location, CURSOR_FILE)
    if not files.matching(spark, location):
        return files.empty_dataframe(spark, CURSOR_FILE)
    return spark.read.text(location, wholetext=True).selectExpr(
        "unix_micros(_metadata.file_modification_time) AS file_id", "value AS body"
    )
