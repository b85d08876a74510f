"""Output tables stored as plain Parquet directories.

Each write goes to a new numbered directory under the table path and is committed once Spark
writes its ``_SUCCESS`` marker. Nothing is overwritten or deleted, so a job can read a table while
writing its next state, and an interrupted write leaves the table unchanged. Concurrent writers
are not supported.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from skyledger.sources import files


class TableWrite(NamedTuple):
    """The sequence number and output directory of a single write."""

    number: int
    folder: str


@dataclass(frozen=True)
class _NumberedFolderTable:
    """Base class for tables that store each write in a numbered directory.

    Without a ``schema``, the table is read-only and its schema is inferred from the files.
    """

    PREFIX: ClassVar[str]
    # Write numbers per directory at each nesting level. Nesting keeps directory listings small.
    SHELVES: ClassVar[tuple[int, ...]] = ()

    spark: SparkSession
    path: str
    schema: StructType | None = None

    def writes(self, after: int = -1) -> Iterator[TableWrite]:
        """Yield committed writes numbered above ``after``, newest first, pruning older ones."""
        for range_dir in self._shelves(self.path, self.SHELVES, after):
            yield from self._completed(f"{range_dir}/{self.PREFIX}-[0-9]*-*", after)

    def last_number(self) -> int:
        """Return the sequence number of the latest committed write, or -1 if there is none."""
        return next((write.number for write in self.writes()), -1)

    def scan(self, writes: Iterable[TableWrite]) -> DataFrame:
        """Read the rows from the given writes."""
        folders = [write.folder for write in writes]
        if not folders:
            return files.empty_dataframe(self.spark, self.schema)
        return files.read(self.spark, folders, self.schema)

    def _shelves(
        self, folder: str, range_sizes: Sequence[int], after: int
    ) -> Iterator[str]:
        if not range_sizes:
            yield folder
            return
        names = [
            path.rpartition("/")[2]
            for path in files.matching(self.spark, f"{folder}/from-*")
        ]
        for start in sorted(
            (int(name.removeprefix("from-")) for name in names), reverse=True
        ):
            if start + range_sizes[0] > after + 1:
                yield from self._shelves(
                    f"{folder}/from-{start}", range_sizes[1:], after
                )

    def _completed(self, pattern: str, after: int = -1) -> Iterator[TableWrite]:
        folders = files.matching(self.spark, pattern)
        candidates = [
            TableWrite(int(folder.split("-")[-2]), folder) for folder in folders
        ]
        for write in sorted(candidates, reverse=True):
            if write.number > after and files.exists(
                self.spark, f"{write.folder}/_SUCCESS"
            ):
                yield write

    def _write_once(
        self, df: DataFrame, number: int | None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        if number is None:
            number = self.last_number() + 1
        range_dirs = [
            f"from-{number - number % range_size}" for range_size in self.SHELVES
        ]
        path_prefix = "/".join([self.path, *range_dirs, f"{self.PREFIX}-{number:08d}"])
        if committed_writes := list(self._completed(f"{path_prefix}-*")):
            return self.scan(committed_writes)
        write = TableWrite(number, f"{path_prefix}-{uuid.uuid4().hex[:8]}")
        writer = df.select(*self.schema.names).write.partitionBy(*partition_by)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        self._store(writer, write.folder)
        return self.scan([write])

    def _store(self, writer: DataFrameWriter, folder: str) -> None:
        writer.parquet(folder)


class VersionedTable(_NumberedFolderTable):
    """A table where each write is a full snapshot that supersedes the previous one."""

    PREFIX = "version"

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        version: int | None = None,
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        return self._write_once(df, version, partition_by)

    def read(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        return self.scan(islice(self.writes(), 1))

    def superseded(self) -> list[str]:
        """List the directories of superseded versions for a retention job to delete."""
        return [write.folder for write in islice(self.writes(), 1, None)]


class AppendTable(_NumberedFolderTable):
    """An append-only table where each write adds a batch of rows."""

    PREFIX = "batch"
    SHELVES = (10_000, 100)

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``df`` and return the written rows. Idempotent for a given ``batch_id``."""
        return self._write_once(df, batch_id)

    def read(self) -> DataFrame:
        """Read the rows from all committed writes."""
        return self.scan(self.writes())


class StreamableTable(AppendTable):
    """An append-only table that can be used as a streaming source.

    The file stream source ignores ``_SUCCESS``, so each write goes to a staging directory that is
    renamed on completion.
    """

    def stream(self) -> DataFrame:
        """Stream the rows from all existing and future writes. The table need not exist yet."""
        pattern = "/".join(
            [self.path, *["from-*"] * len(self.SHELVES), f"{self.PREFIX}-*"]
        )
        return files.stream(self.spark, pattern, self.schema)

    def _store(self, writer: DataFrameWriter, folder: str) -> None:
        staging_dir = "/unfinished-".join(folder.rsplit("/", 1))
        writer.parquet(staging_dir)
        files.rename(self.spark, staging_dir, folder)


def save(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path`` and return the written rows."""
    return VersionedTable(df.sparkSession, path, df.schema).replace(df, partition_by)


def read_saved(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the versioned table, append table or plain Parquet at ``path``, which must exist."""
    for table in (
        VersionedTable(spark, path, schema),
        AppendTable(spark, path, schema),
    ):
        if any(table.writes()):
            return table.read()
    return files.read(spark, [path], schema)
