"""Read and write a tokenized corpus as flat binary files that a trainer can memory-map.

The corpus is a single stream of token ids, ordered by ``doc_id`` and split into shards. All numbers
are little-endian, and the files have no headers.

=====================  ===========================================================================
``<shard>.tokens``     Token ids, as uint16 if the vocabulary fits and uint32 otherwise
``<shard>.offsets``    Each document's start offset in the shard, plus the final end offset, uint64
``<shard>.doc_ids``    Non-null document ids, int64. Documents with null ids come first in a shard
``manifest``           Parquet, one row per shard. ``base`` is the token count of preceding shards
=====================  ===========================================================================

Each task attempt writes to unique file names, and only files in the manifest belong to the corpus.
Orphaned files from lost executors, speculative tasks and failed jobs are therefore never read.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm import arrays
from skyledger.llm.tokenizer import ID_TYPE, encoder
from skyledger.session import materialize, shuffle_partitions
from skyledger.sources.files import exists

DOCUMENTS_PER_SHARD = 500_000

_SHARD = "shard int, name string, id_bytes int, n_documents long, n_without_id long, n_tokens long"
_DOCUMENT = "doc_id long, start long, n_tokens long, ids binary"
_IDS_PER_BATCH = 1 << 20


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    n_shards: int | None = None,
) -> None:
    """Encode each text with the ``tokenizer`` file, append ``end_id``, and write the corpus.

    ``folder`` must not already contain a corpus, and must be accessible to both Spark and Arrow on
    every executor. At most ``n_shards`` shards are written. The default is one per shuffle
    partition, increased as needed to limit each shard (and task) to about ``DOCUMENTS_PER_SHARD``.

    Null or empty text encodes to just ``end_id``, and long texts are not truncated. Every row is
    written, with null ids first and ties on id broken by text hash. Large groups of duplicate rows
    span multiple shards. Other columns are ignored. Empty input produces an empty corpus.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds a corpus already")
    df = docs.select(
        F.col("doc_id").cast("long"), arrays.sanitize_text("text").alias("text")
    )
    n_shards = n_shards or max(
        shuffle_partitions(spark), docs.count() // DOCUMENTS_PER_SHARD + 1
    )
    # Salt with the source partition id. Unlike a random salt, it is stable across task retries.
    sort_keys = F.col("doc_id"), F.xxhash64("text"), F.col("origin")
    partitioned = df.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        n_shards, *sort_keys
    )
    write = partial(_write_shard, folder=folder, tokenizer=tokenizer, end_id=end_id)
    shards = materialize(
        partitioned.sortWithinPartitions(*sort_keys).mapInArrow(write, _SHARD), "shards"
    )
    # An unpartitioned window is safe here because there is only one row per shard.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    base_offset = F.coalesce(F.sum("n_tokens").over(preceding_shards), F.lit(0))
    shards.withColumn("base", base_offset).write.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    Files on a mounted file system are memory-mapped. Remote files are fetched with range reads.
    """
    shards = spark.read.schema(f"{_SHARD}, base long").parquet(f"{folder}/manifest")
    partitioned = shards.repartition(shuffle_partitions(spark))
    return partitioned.mapInArrow(partial(_read_shards, folder=folder), _DOCUMENT)


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    batches = arrays.split_text_batches(batches)
    if (first_batch := next(batches, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
    id_bytes = 2 if max(encoder(tokenizer).n_ids - 1, end_id) < 1 << 16 else 4
    n_documents = n_without_id = n_tokens = 0
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    with ExitStack() as stack:
        tokens_file, offsets_file, doc_ids_file = (
            stack.enter_context(
                filesystem.open_output_stream(f"{path}/{name}.{extension}")
            )
            for extension in ("tokens", "offsets", "doc_ids")
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            ids, batch_offsets = encoder(tokenizer).encode(batch["text"], end_id)
            tokens_file.write(ids.astype(f"<u{id_bytes}"))
            offsets_file.write((batch_offsets[1:] + n_tokens).astype("<u8"))
            doc_ids_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_documents += len(batch)
            n_without_id += batch["doc_id"].null_count
            n_tokens += len(ids)
    yield pa.record_batch(
        {
            "shard": np.int32([shard_id]),
            "name": [name],
            "id_bytes": np.int32([id_bytes]),
            "n_documents": [n_documents],
            "n_without_id": [n_without_id],
            "n_tokens": [n_tokens],
        }
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            yield from _read_shard(shard, f"{folder}/{shard['name']}")


def _read_shard(shard: dict, path_prefix: str) -> Iterator[pa.RecordBatch]:
    with _open(f"{path_prefix}.offsets") as offsets_file, _open(
        f"{path_prefix}.doc_ids"
    ) as doc_ids_file:
        offsets = np.frombuffer(offsets_file.read_buffer(), "<u8").astype(np.int64)
        non_null_ids = pa.array(np.frombuffer(doc_ids_file.read_buffer(), "<i8"))
        doc_ids = pa.concat_arrays(
            [pa.nulls(shard["n_without_id"], pa.int64()), non_null_ids]
        )
    id_bytes = shard["id_bytes"]
    with _open(f"{path_prefix}.tokens") as tokens_file:
        for doc_slice in arrays.slices(np.diff(offsets), _IDS_PER_BATCH):
            bounds = offsets[doc_slice.start : doc_slice.stop + 1]
            ids = np.frombuffer(
                tokens_file.read_buffer((bounds[-1] - bounds[0]) * id_bytes),
                f"<u{id_bytes}",
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[doc_slice],
                    "start": bounds[:-1] + shard["base"],
                    "n_tokens": np.diff(bounds),
                    "ids": arrays.to_binary(ids.astype(ID_TYPE), bounds - bounds[0]),
                }
            )


def _open(location: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(location)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    return pa.memory_map(path) if is_local else filesystem.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow file system and path."""
    scheme = urlsplit(location).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), location.removeprefix("file://").removeprefix(
            "file:"
        )
    return fs.FileSystem.from_uri(f"s3{location[3:]}" if scheme == "s3a" else location)
