"""Near-duplicate document detection using SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, some
segment differs in at most one bit. That segment's values are equal once this bit is replaced by a
wildcard, so an equi-join on all single-wildcard variants finds every near-duplicate pair.

The join has no hot keys: fingerprints are deduplicated and variants are built from distinct segment
values, so at most two values share a variant. The fingerprints for each pair of matching values are
compared in tiles, and redundant edges are dropped within the task.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import arrays, graphs
from skyledger.llm.joins import ROW_KEY, wrap_with_row_key, lookup, row_key_columns
from skyledger.llm.words import LOWER_NON_WHITESPACE, Words
from skyledger.session import materialize

BITS = 64
SEED = 42
TILE_SIZE = 512

_PAIRS_PER_BATCH = 1 << 20
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Repeated shingles count each time.
    Text shorter than ``shingle_words`` is a single shingle. Null or blank text has fingerprint 0.
    """
    return arrays.map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are connected components, with edges between fingerprints within Hamming distance
    ``max_distance``. Texts are hashed in full, and all null or blank texts share one group. Rows
    with null or duplicate ids are grouped by text like any other, and a group with only null ids
    has a null ``component_id``. Empty input returns no rows.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` group, with all its columns.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text,
    then arbitrarily.

    Rows to drop are selected using keys only. Texts are aggregated only when a retained row has
    duplicates, and the rest are shuffled only if the keys to drop are too many to broadcast.
    """
    by_key = _with_representatives(docs, shingle_words, max_distance).groupBy(*ROW_KEY)
    key_stats = by_key.agg(
        F.every(F.col("leader") == _rank()).alias("leads"), F.count("*").alias("n")
    )
    duplicate_keys = materialize(
        key_stats.filter("NOT leads OR n > 1"), "simhash-losses"
    )
    unique_rows = lookup(
        wrap_with_row_key(docs), duplicate_keys.select(*ROW_KEY), ROW_KEY, "left_anti"
    )
    tied_keys = duplicate_keys.filter("leads").select(*ROW_KEY)
    if tied_keys.isEmpty():
        return unique_rows.select("row.*")
    deduplicated = lookup(
        wrap_with_row_key(docs), tied_keys, ROW_KEY, "left_semi"
    ).dropDuplicates(ROW_KEY)
    return unique_rows.union(deduplicated).select("row.*")


def links(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``(node, other)`` edges between distinct fingerprints.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must lie between 0 and {BITS - 1}")
    segments = fingerprints.select(
        "fingerprint", F.inline(_segments(max_distance // 2 + 1))
    )
    tiles = materialize(_build_tiles(segments, tile_size), "simhash-tiles")
    value_counts = tiles.groupBy("low_bit", "high_bit", "value").agg(
        F.sum(F.size("prints")).alias("n")
    )
    left = tiles.select("low_bit", "value", "tile", "prints")
    right = left.toDF("low_bit", "other_value", "other_tile", "other_prints")
    tile_pairs = (
        _candidate_value_pairs(materialize(value_counts, "simhash-values"))
        .join(left, ["low_bit", "value"])
        .join(right, ["low_bit", "other_value"])
        .filter("value != other_value OR tile <= other_tile")
        .select("prints", "other_prints")
    )
    verify = partial(_verify_candidates, max_distance=max_distance)
    return tile_pairs.hint("rebalance").mapInArrow(verify, graphs.EDGE_SCHEMA)


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, key, fingerprint and ``leader`` (its representative's ``_rank``)."""
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    hashed_docs = materialize(
        docs.select("doc_id", *row_key_columns(), fingerprint_col), "simhash"
    )
    fingerprints = hashed_docs.groupBy("fingerprint").agg(
        F.min(_rank()).alias("best"), F.count("*").alias("n")
    )
    fingerprints = materialize(fingerprints, "simhash-classes")
    components = graphs.connected_components(links(fingerprints, max_distance)).toDF(
        "fingerprint", "root"
    )
    duplicates = fingerprints.join(components, "fingerprint", "left").filter(
        "n > 1 OR root IS NOT NULL"
    )
    duplicates = materialize(
        duplicates.withColumn("root", F.coalesce("root", "fingerprint")), "simhash"
    )
    representatives = lookup(
        duplicates,
        duplicates.groupBy("root").agg(F.min("best").alias("leader")),
        ["root"],
    )
    joined = lookup(
        hashed_docs, representatives.select("fingerprint", "leader"), ["fingerprint"]
    )
    return joined.withColumn("leader", F.coalesce("leader", _rank()))


def _rank() -> Column:
    return F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "row_tag")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(texts, LOWER_NON_WHITESPACE)
    text_indices, starts, lengths = words.shingles(shingle_words)
    hashes = map(xxhash.xxh64_intdigest, words.runs(starts, lengths), repeat(SEED))
    hash_bytes = (
        np.fromiter(hashes, np.uint64, len(starts)).view(np.uint8).reshape(-1, 8)
    )
    # Per-text byte histograms take 8 passes, whereas counting individual bits would take 64.
    offsets = text_indices * 256
    histograms = [
        np.bincount(offsets + byte_values, minlength=len(texts) * 256)
        for byte_values in hash_bytes.T
    ]
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    majority = bit_counts * 2 > np.bincount(text_indices, minlength=len(texts))[:, None]
    return pa.array(np.packbits(majority, axis=1).view(np.int64).ravel())


def _segments(n_segments: int) -> Column:
    """Return each segment's bit range and the fingerprint masked to that range."""
    segments = []
    for start, end in pairwise(BITS * i // n_segments for i in range(n_segments + 1)):
        mask = F.shiftleft(
            F.shiftrightunsigned(F.lit(-1).cast("long"), BITS - (end - start)), start
        )
        value = F.col("fingerprint").bitwiseAND(mask).alias("value")
        bit_range = F.lit(start).alias("low_bit"), F.lit(end - 1).alias("high_bit")
        segments.append(F.struct(*bit_range, value))
    return F.array(*segments)


def _build_tiles(segments: DataFrame, tile_size: int) -> DataFrame:
    """Group fingerprints by segment value into arrays of up to roughly ``tile_size`` elements."""
    keys = ["low_bit", "high_bit", "value"]
    tile_counts = segments.groupBy(*keys).agg(
        F.ceil(F.count("*") / tile_size).alias("n_tiles")
    )
    joined = lookup(segments, tile_counts.filter("n_tiles > 1"), keys)
    tile = F.pmod(F.xxhash64("fingerprint"), F.coalesce("n_tiles", F.lit(1))).alias(
        "tile"
    )
    return joined.groupBy(*keys, tile).agg(
        F.collect_list("fingerprint").alias("prints")
    )


def _candidate_value_pairs(value_counts: DataFrame) -> DataFrame:
    """Return value pairs one bit apart, plus self-pairs for values with multiple fingerprints."""
    wildcards = value_counts.select(
        "*", F.explode(F.sequence("low_bit", "high_bit")).alias("wildcard")
    )
    variant = F.expr("value & ~shiftleft(1L, wildcard)").alias("variant")
    with_zero, with_one = (
        wildcards.filter(condition).select("low_bit", "wildcard", variant)
        for condition in ("getbit(value, wildcard) = 0", "getbit(value, wildcard) = 1")
    )
    one_bit_apart = with_zero.join(
        with_one.hint("merge"), with_zero.columns
    ).selectExpr(
        "low_bit",
        "variant AS value",
        "variant | shiftleft(1L, wildcard) AS other_value",
    )
    return one_bit_apart.union(
        value_counts.filter("n > 1").select("low_bit", "value", "value")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_left, n_right = (
            column.value_lengths().to_numpy().astype(int) for column in batch.columns
        )
        for chunk in arrays.slices(n_left * n_right, _PAIRS_PER_BATCH):
            left, right = (
                column.flatten().to_numpy() for column in batch[chunk].columns
            )
            pair_indices = arrays.parent_indices(n_left[chunk])
            n_candidates = n_right[chunk][pair_indices]
            src = np.repeat(left, n_candidates)
            dst = right[
                arrays.ranges(
                    arrays.sizes_to_offsets(n_right[chunk])[pair_indices], n_candidates
                )
            ]
            is_match = np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
            yield graphs.to_star_edges(src[is_match], dst[is_match])
