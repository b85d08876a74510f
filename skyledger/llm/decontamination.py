"""Benchmark decontamination with a broadcast hash set of the test items' word n-grams.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Every
window of a document is looked up by hash, and each hit is verified against the item's words, so
hash collisions cannot cause false positives.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import arrays, spans
from skyledger.llm.joins import ROW_KEY, wrap_with_row_key, lookup, row_key_columns
from skyledger.llm.words import LOWER_ALPHANUMERIC, RollingHash, Words, without_runs
from skyledger.session import materialize

# An index is about eight times the size of its items' text.
SHARD_BYTES = 8 << 20

_OVERLAP_SCHEMA = (
    "n_words long, hits array<struct<start: int, end: int>>, item_ids array<string>"
)
_ARRAY_FIELDS = ("hits", "item_ids")
_SLOTS_PER_WINDOW = 16


class WindowIndex:
    """An index of benchmark n-gram windows, sorted by hash, with an occupied-slot prefilter."""

    def __init__(self, items: pa.Table, window_words: int):
        self._item_ids = items["item_id"].to_pylist()
        self._words = Words.of(items["text"].combine_chunks(), LOWER_ALPHANUMERIC)
        _, starts, lengths = self._words.shingles(window_words)
        hashes = RollingHash(self._words).of(starts, lengths)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._firsts = np.int32(starts[order])
        self._lengths = np.int32(lengths[order])
        self._distinct_lengths = np.unique(lengths).tolist()
        slot_bits = (len(hashes) * _SLOTS_PER_WINDOW + 1).bit_length()
        self._to_slot = np.uint64(64 - slot_bits)
        self._occupied = np.zeros(1 << slot_bits, bool)
        self._occupied[hashes >> self._to_slot] = True

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count, matched word spans and matching item ids."""
        words = Words.of(texts, LOWER_ALPHANUMERIC)
        rolling_hash = RollingHash(words)
        starts = []
        ends = []
        item_ids = [set() for _ in range(len(texts))]
        for length in self._distinct_lengths:
            for positions, matched_ids in self._hits(
                words, rolling_hash.of_all(length), length
            ):
                starts.extend(positions)
                ends.extend(position + length for position in positions)
                for text_idx in set(words.text_of(positions).tolist()):
                    item_ids[text_idx] |= matched_ids
        is_hit = words.covered(np.array(starts, np.int64), np.array(ends, np.int64))
        id_lists = pa.array(
            [list(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        )
        return arrays.to_struct(
            n_words=words.counts, hits=words.stretches(is_hit), item_ids=id_lists
        )

    def _hits(
        self, words: Words, hashes: np.ndarray, length: int
    ) -> Iterator[tuple[list, set]]:
        """Yield the positions and item ids of each matched window of ``length`` words."""
        positions = np.flatnonzero(
            self._occupied[(hashes >> self._to_slot).view(np.int64)]
        )
        entries = np.searchsorted(self._hashes, hashes[positions])
        positions = positions[
            self._hashes.take(entries, mode="clip") == hashes[positions]
        ]
        positions = positions[
            positions + length <= words.bounds[words.text_of(positions) + 1]
        ]
        positions_by_window = defaultdict(list)
        for position, window in zip(positions.tolist(), words.runs(positions, length)):
            positions_by_window[window].append(position)
        for window, occurrences in positions_by_window.items():
            if item_ids := self._items_with(window, hashes[occurrences[0]]):
                yield occurrences, item_ids

    def _items_with(self, window: bytes, window_hash: np.uint64) -> set[str | None]:
        entries = slice(
            *(
                self._hashes.searchsorted(window_hash, side)
                for side in ("left", "right")
            )
        )
        starts = self._firsts[entries]
        is_match = [
            ngram == window
            for ngram in self._words.runs(starts, self._lengths[entries])
        ]
        return {
            self._item_ids[item_idx]
            for item_idx in self._words.text_of(starts[is_match])
        }


def with_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add each row's ``overlap`` with the benchmark items ``(item_id, text)``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    A document word is a hit if it lies within a matching window. ``overlap`` is a struct of
    ``n_words``, ``n_hit``, ``hits`` (spans of word positions), ``item_ids`` (sorted strings) and
    ``contaminated``, which is true if hits exist and cover at least ``min_hit_percent`` of words.

    A benchmark with more than ``shard_bytes`` of text is broadcast in shards of about that size,
    with one scan of the documents per shard. Below that size, documents are not shuffled.

    A null or empty text, in either table, has no words. Each row is evaluated independently and in
    full, regardless of its length or id. Duplicate item ids are listed once, and items with a null
    id match but are not listed. An empty benchmark matches nothing, and empty input gives no rows.
    """
    first_shard, *other_shards = _shard_benchmark(benchmark, shard_bytes)
    df = wrap_with_row_key(docs.drop("overlap")).withColumn(
        "found", _scan_shard(first_shard, window_words, "row.text")
    )
    if other_shards:
        df = lookup(df, _hits(docs, other_shards, window_words), ROW_KEY)
        hits, item_ids = (
            F.concat(f"found.{name}", F.coalesce(name, F.array()))
            for name in _ARRAY_FIELDS
        )
        merged = F.col("found").withField("hits", spans.merge_overlapping(hits))
        df = df.withColumn(
            "found", merged.withField("item_ids", F.array_distinct(item_ids))
        )

    n_hit = F.aggregate(
        "found.hits",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    is_contaminated = (n_hit > 0) & (
        n_hit * 100 >= F.col("found.n_words") * min_hit_percent
    )
    overlap = F.struct(
        "found.n_words",
        n_hit.alias("n_hit"),
        "found.hits",
        F.sort_array("found.item_ids").alias("item_ids"),
        is_contaminated.alias("contaminated"),
    )
    return df.select("row.*", overlap.alias("overlap"))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, cut_spans: bool = False, **options: int
) -> DataFrame:
    """Return the uncontaminated documents unchanged. See ``with_overlap`` for the matching rules.

    With ``cut_spans``, keep every document and remove its matched spans instead. A text without
    hits is left unchanged, even if null.
    """
    wrapped = docs.select(F.struct("*").alias("document"), "doc_id", "text")
    scored = with_overlap(wrapped, benchmark, **options)
    if not cut_spans:
        return scored.filter(~F.col("overlap.contaminated")).select("document.*")
    remove_spans = partial(without_runs, alphabet=LOWER_ALPHANUMERIC)
    cleaned = scored.withColumn(
        "rest", arrays.map_texts(remove_spans, "string", "text", "overlap.hits")
    )
    text = F.when(F.col("overlap.n_hit") > 0, F.col("rest")).otherwise(F.col("text"))
    return cleaned.select(
        F.col("document").withField("text", text).alias("clean")
    ).select("clean.*")


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    columns = F.col("item_id").cast("string"), arrays.sanitize_text("text").alias(
        "text"
    )
    items = benchmark.select(*columns).distinct()
    n_bytes = items.select(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_shards = (n_bytes or 0) // shard_bytes + 1
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    return [items.filter(shard_id == i) for i in range(n_shards)]


def _scan_shard(shard: DataFrame, window_words: int, text_col: str) -> Column:
    index = shard.sparkSession.sparkContext.broadcast(
        WindowIndex(shard.toArrow(), window_words)
    )
    return arrays.map_texts(
        lambda texts: index.value.scan(texts), _OVERLAP_SCHEMA, text_col
    )


def _hits(docs: DataFrame, shards: list[DataFrame], window_words: int) -> DataFrame:
    """Return ``hits`` and ``item_ids`` for matching documents, scanning one shard at a time."""

    def materialize_hits(shard: DataFrame) -> DataFrame:
        scanned = docs.select(
            *row_key_columns(), _scan_shard(shard, window_words, "text").alias("found")
        )
        return materialize(scanned.filter("size(found.hits) > 0"), "benchmark-hits")

    aggs = [
        F.flatten(F.collect_set(f"found.{name}")).alias(name) for name in _ARRAY_FIELDS
    ]
    return (
        reduce(DataFrame.union, map(materialize_hits, shards))
        .groupBy(*ROW_KEY)
        .agg(*aggs)
    )
