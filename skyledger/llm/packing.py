"""Pack documents into training sequences, splitting only those longer than one sequence.

Chunks are hash-partitioned into groups of bounded size. Each group is packed with best fit and
improved by the local search in ``bins``. Sequences that are still underfull are then repartitioned
and searched again, so that chunks from different groups can be combined.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import arrays, bins
from skyledger.llm.joins import lookup
from skyledger.llm.tokenizer import encoder
from skyledger.session import materialize

GROUP_SIZE = 16_384

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SIZE_COLUMNS = ("doc_id", "piece", "length")
_PLACEMENT_SCHEMA = ", ".join(
    f"{name} long"
    for name in ("number", *_SIZE_COLUMNS, "sequence_id", "offset", "fill")
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (the zero-based chunk index), ``start`` (the offset within the
    document), ``length`` and ``ids``. Only a document's first chunk can be shorter than
    ``capacity``. A null or empty text produces just ``end_id``. Each row is chunked independently,
    even if its id is null or duplicated.
    """
    chunk_fn = partial(
        _chunk_batches, tokenizer=tokenizer, end_id=end_id, capacity=capacity
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), arrays.sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(chunk_fn, _CHUNK_SCHEMA)


def pack(
    chunks: DataFrame,
    capacity: int = 2048,
    group_size: int = GROUP_SIZE,
    regroupings: int = 1,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Each chunk needs ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. The search
    uses only these columns, for about ``group_size`` chunks at a time. Every row is placed exactly
    once, including duplicates. Ties in length are broken by ``doc_id`` and ``piece``, so with
    distinct ids the result does not depend on partitioning. Empty input returns no rows.
    """
    row_id = F.monotonically_increasing_id().alias("number")
    row = F.struct("*").alias("row")
    indexed = materialize(
        chunks.drop("sequence_id", "offset").select(row_id, *_SIZE_COLUMNS, row),
        "pieces",
    )

    def run_packing_round(
        items: DataFrame, group_hash: Column, round_index: int
    ) -> DataFrame:
        def pack_group(group: pa.Table) -> pa.Table:
            first_sequence_id = (
                group["group"][0].as_py() * (regroupings + 1) + round_index
            ) << 32
            return _place(group, capacity, first_sequence_id)

        assigned = items.withColumn(
            "group", F.pmod(group_hash, F.lit(items.count() // group_size + 1))
        )
        return materialize(
            assigned.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA),
            "sequences",
        )

    placements = run_packing_round(
        _with_group_hash(indexed.drop("row")), F.col("lot"), round_index=0
    )
    for round_index in range(1, regroupings + 1):
        full = placements.filter(f"fill = {capacity}")
        underfull = placements.filter(f"fill < {capacity}")
        placements = full.union(
            run_packing_round(underfull, F.xxhash64("sequence_id"), round_index)
        )
    return indexed.join(placements.hint("merge"), "number").select(
        "row.*", "sequence_id", "offset"
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Build each sequence's ``ids`` and ``documents`` from packed chunks that include ``ids``."""
    chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    )
    by_sequence = packed.groupBy("sequence_id").agg(chunks.alias("parts"))
    return by_sequence.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("parts", lambda chunk: chunk.dropFields("ids")).alias("documents"),
    )


def _with_group_hash(items: DataFrame) -> DataFrame:
    """Add ``lot``, the hash that determines a chunk's group. Duplicate keys are hashed per row."""
    items = items.withColumns(
        {name: F.col(name).cast("long") for name in _SIZE_COLUMNS}
    )
    keyed = items.withColumn("name", F.xxhash64("doc_id", "piece"))
    with_counts = lookup(
        keyed, keyed.groupBy("name").count().filter("count > 1"), ["name"]
    )
    group_hash = F.when(F.isnull("count"), F.col("name")).otherwise(
        F.xxhash64("number")
    )
    return with_counts.withColumn("lot", group_hash)


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches):
        token_ids, doc_offsets = encoder(tokenizer).encode(batch["text"], end_id)
        n_chunks = (np.diff(doc_offsets) + capacity - 1) // capacity
        doc_idx = arrays.parent_indices(n_chunks)
        chunk_idx = arrays.ranges(np.zeros_like(n_chunks), n_chunks)
        chunk_offsets = np.concatenate(
            [
                [0],
                doc_offsets[doc_idx + 1]
                - (n_chunks[doc_idx] - 1 - chunk_idx) * capacity,
            ]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": np.int32(chunk_idx),
                "start": chunk_offsets[:-1] - doc_offsets[doc_idx],
                "length": np.diff(chunk_offsets),
                "ids": arrays.to_binary(token_ids, chunk_offsets),
            }
        )


def _place(group: pa.Table, capacity: int, first_sequence_id: int) -> pa.Table:
    """Pack one group by local search, starting from its existing sequences or else best fit."""
    group = group.sort_by([(name, "ascending") for name in _SIZE_COLUMNS])
    lengths = group["length"].to_pylist()
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"The length of every piece must lie between 1 and {capacity}")
    is_packed = "sequence_id" in group.column_names
    initial_bins = (
        _get_current_bins(group) if is_packed else bins.best_fit(lengths, capacity)
    )
    packed_bins = bins.local_search(initial_bins, lengths, capacity)

    ordered = group.take(
        [item for bin_items in packed_bins for item in sorted(bin_items)]
    )
    bin_sizes = np.array([len(bin_items) for bin_items in packed_bins])
    bin_idx = arrays.parent_indices(bin_sizes)
    chunk_offsets = arrays.sizes_to_offsets(ordered["length"].to_numpy())
    bin_offsets = chunk_offsets[arrays.sizes_to_offsets(bin_sizes)]
    placements = {
        "sequence_id": first_sequence_id + bin_idx,
        "offset": chunk_offsets[:-1] - bin_offsets[bin_idx],
        "fill": np.diff(bin_offsets)[bin_idx],
    }
    return pa.table(
        {name: ordered[name] for name in ("number", *_SIZE_COLUMNS)} | placements
    )


def _get_current_bins(group: pa.Table) -> list[bins.Bin]:
    by_sequence = {}
    for item, sequence_id in enumerate(group["sequence_id"].to_pylist()):
        by_sequence.setdefault(sequence_id, []).append(item)
    return list(by_sequence.values())
