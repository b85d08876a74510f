"""Exact substring deduplication using a seed-and-extend algorithm.

1. **Seed.** For each window of ``min_words`` words, select the n-gram of ``anchor_words`` words
   with the smallest hash as its anchor, or minimizer (Schleimer, Wilkerson and Aiken, "Winnowing",
   2003). Identical windows select the same anchor, and adjacent windows usually do. Documents are
   joined on these anchors, and any anchor that occurs more than once is a seed.
2. **Extend.** Group the occurrences of each seed with their surrounding context. Extend them all
   left and right one word at a time, splitting them into equivalence classes where they differ.
   This compares the actual words and avoids generating candidate pairs.
3. **Merge.** Merge matches of at least ``min_words`` into maximal duplicate spans per document.

A hot anchor, with too many occurrences for one task, is instead expanded map-side into the windows
that selected it. These are counted by 128-bit digest with a map-side combine. They are treated as
duplicates unless they occur exactly once, which avoids a skewed join back to the counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import arrays
from skyledger.llm.joins import ROW_KEY, row_key_columns
from skyledger.llm.words import NON_WHITESPACE, RollingHash, Words, without_runs
from skyledger.session import materialize

MAX_GROUP = 500

_KEY_SCHEMA = "row_id long, row_tag long"
_MINIMIZER_SCHEMA = f"{_KEY_SCHEMA}, start int, anchor long, n_windows int, lead int"
_CONTEXT_SCHEMA = f"{_KEY_SCHEMA}, start int, anchor long, lead int, context binary"
_WINDOW_SCHEMA = f"{_KEY_SCHEMA}, start int, high long, low long"
_MATCH_SCHEMA = f"{_KEY_SCHEMA}, start int, n_windows int"
_RESULT_SCHEMA = "n_words long, n_removed long, repeats array<struct<start: int, end: int>>, text string"
_ADDED_COLUMNS = ("n_words", "n_removed", "repeats")

_POSITION_MASK = np.uint64(0xFFFFFFFF)


def remove_repeats(
    docs: DataFrame,
    min_words: int = 35,
    anchor_words: int = 12,
    max_group: int = MAX_GROUP,
) -> DataFrame:
    """Remove every span of ``min_words`` words that occurs more than once in the corpus.

    All occurrences are removed, including those within a single document. Words are split on ASCII
    whitespace and compared exactly. All rows and columns are kept, and ``n_words``, ``n_removed``
    and ``repeats`` (the maximal removed spans, as word positions) are added or overwritten. The
    spans are removed from ``text``, but whitespace outside them is kept to preserve paragraphs.
    ``anchor_words`` and ``max_group`` only affect performance.

    Null or empty text has no words and is returned empty. Long texts are not truncated. Each row
    counts as a separate occurrence, even if it is a duplicate or has a null id. Empty input returns
    no rows. Drop unneeded columns before calling, since dropping them later costs a second shuffle.
    """
    finder, docs = _RepeatFinder(min_words, anchor_words), docs.drop(*_ADDED_COLUMNS)
    other_columns = F.struct("*").dropFields("text").alias("others")
    texts = docs.select(
        other_columns, *row_key_columns(), arrays.sanitize_text("text").alias("text")
    )
    seeds = _find_seeds(
        texts.drop("others").mapInArrow(finder.anchors, _MINIMIZER_SCHEMA), max_group
    )

    # Shuffle the texts once. The three joins below reuse this exchange.
    partitioned = texts.repartition(*ROW_KEY)

    def join_seeds(seed_column: str) -> DataFrame:
        doc_seeds = seeds.filter(F.size(seed_column) > 0).select(
            *ROW_KEY, F.col(seed_column).alias("seeds")
        )
        return partitioned.join(doc_seeds.hint("merge"), ROW_KEY)

    contexts = join_seeds("ordinary").mapInArrow(finder.contexts, _CONTEXT_SCHEMA)
    grouped = contexts.repartition("anchor").sortWithinPartitions("anchor")
    hot_candidates = seeds.select(*ROW_KEY, F.inline("crowded")).drop("lead")
    matches = grouped.mapInArrow(finder.extend, _MATCH_SCHEMA).unionByName(
        hot_candidates
    )
    unique_windows = _find_unique_windows(
        join_seeds("crowded").mapInArrow(finder.windows, _WINDOW_SCHEMA)
    )
    doc_matches = (
        matches.unionByName(unique_windows, allowMissingColumns=True)
        .groupBy(*ROW_KEY)
        .agg(
            F.expr(
                "collect_set(struct(start, n_windows)) FILTER (WHERE start IS NOT NULL) AS matches"
            ),
            F.collect_list("unique").alias("unique"),
        )
    )

    match_columns = [F.coalesce(name, F.array()) for name in ("matches", "unique")]
    result = arrays.map_texts(
        finder.remove, _RESULT_SCHEMA, "text", *match_columns
    ).alias("result")
    cleaned = partitioned.join(doc_matches.hint("merge"), ROW_KEY, "left").select(
        "others", result
    )
    original_columns = [
        F.col("result" if n == "text" else "others")[n].alias(n) for n in docs.columns
    ]
    return cleaned.select(
        *original_columns, *(f"result.{name}" for name in _ADDED_COLUMNS)
    )


def _find_seeds(minimizers: DataFrame, max_group: int) -> DataFrame:
    """Collect each document's seeds, split into ``ordinary`` and ``crowded`` (hot) anchors."""
    counts = minimizers.groupBy("anchor").count().filter("count > 1")
    # Materialize so this side also reads directly from a shuffle, letting AQE split hot anchors.
    repeated_anchors = materialize(
        counts.selectExpr("anchor", f"count > {max_group} AS crowded"), "anchors"
    )
    seed = "struct(start, n_windows, lead)"
    per_document = (
        minimizers.join(repeated_anchors.hint("merge"), "anchor")
        .groupBy(*ROW_KEY)
        .agg(
            F.expr(f"collect_set({seed}) FILTER (WHERE NOT crowded) AS ordinary"),
            F.expr(f"collect_set({seed}) FILTER (WHERE crowded) AS crowded"),
        )
    )
    return materialize(per_document, "seeds")


def _find_unique_windows(windows: DataFrame) -> DataFrame:
    """Return the row key and start position of each window whose digest occurs exactly once."""
    position_columns = [F.any_value(name).alias(name) for name in (*ROW_KEY, "start")]
    counts = windows.groupBy("high", "low").agg(
        F.count("*").alias("count"), *position_columns
    )
    return counts.filter("count = 1").select(*ROW_KEY, F.col("start").alias("unique"))


@dataclass(frozen=True)
class _RepeatFinder:
    """Executor-side steps of the seed-and-extend algorithm."""

    min_words: int
    anchor_words: int

    def __post_init__(self):
        if not 0 < self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must lie between 1 and min_words")

    @property
    def reach(self) -> int:
        """The number of words needed to extend an anchor to ``min_words``."""
        return self.min_words - self.anchor_words

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each anchor at offset ``lead`` from the ``start`` of its ``n_windows`` windows."""
        for batch in arrays.split_text_batches(batches):
            words = Words.of(batch["text"], NON_WHITESPACE)
            hashes = RollingHash(words).of_all(self.anchor_words)
            window_starts = words.windows(self.min_words)
            anchor_starts = _leftmost_minima(hashes, self.reach + 1)[window_starts]
            changes = np.flatnonzero(np.diff(anchor_starts, prepend=-1))
            minimizers = {
                "anchor": hashes[anchor_starts[changes]].view(np.int64),
                "n_windows": np.int32(np.diff(changes, append=len(anchor_starts))),
                "lead": np.int32(anchor_starts[changes] - window_starts[changes]),
            }
            yield _build_position_batch(
                batch, words, window_starts[changes], minimizers
            )

    def contexts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each seed with its context: the words of all windows that selected it."""
        for batch, words, starts, n_windows, anchor_offsets in _iter_seed_batches(
            batches
        ):
            anchors = map(
                xxhash.xxh3_64_intdigest,
                words.runs(starts + anchor_offsets, self.anchor_words),
            )
            spans = words.runs(starts, n_windows - 1 + self.min_words)
            contexts = {
                "anchor": np.fromiter(anchors, np.uint64).view(np.int64),
                "lead": anchor_offsets,
                "context": pa.array(spans, pa.binary()),
            }
            yield _build_position_batch(batch, words, starts, contexts)

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the 128-bit digest of each window that selected a seed."""
        for batch, words, starts, n_windows, _ in _iter_seed_batches(batches):
            window_starts = arrays.ranges(starts, n_windows)
            digests = b"".join(
                map(xxhash.xxh3_128_digest, words.runs(window_starts, self.min_words))
            )
            high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            yield _build_position_batch(
                batch, words, window_starts, {"high": high, "low": low}
            )

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the windows each context shares with another. Input must be sorted by anchor."""
        for batch in _rebatch_by_anchor(batches):
            max_left, max_right = self._extensions(batch)
            start = batch["start"].to_numpy() + batch["lead"].to_numpy() - max_left
            match = {"start": start, "n_windows": max_left + max_right - self.reach + 1}
            key = {name: batch[name] for name in ROW_KEY}
            yield pa.record_batch(key | match).filter(max_left >= 0)

    def remove(
        self, texts: pa.Array, matches: pa.Array, unique_starts: pa.Array
    ) -> pa.Array:
        """Remove the words covered by matched windows, skipping windows known to be unique."""
        words = Words.of(texts, NON_WHITESPACE)
        starts, n_windows = (field.to_numpy() for field in matches.flatten().flatten())
        starts = starts + _doc_word_offsets(words, matches)
        is_repeat = words.covered(starts, starts + n_windows)
        is_repeat[
            unique_starts.flatten().to_numpy() + _doc_word_offsets(words, unique_starts)
        ] = False
        repeat_starts = np.flatnonzero(is_repeat)
        is_removed = words.covered(repeat_starts, repeat_starts + self.min_words)
        spans = words.stretches(is_removed)
        return arrays.to_struct(
            n_words=words.counts,
            n_removed=np.diff(arrays.sizes_to_offsets(is_removed)[words.bounds]),
            repeats=spans,
            text=without_runs(texts, spans, NON_WHITESPACE),
        )

    def _extensions(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return how far ``min_words`` matches extend left and right of each anchor, or -1."""
        words = Words.of(batch["context"], NON_WHITESPACE)
        word_ids, vocabulary = words.vocabulary()
        anchor_starts = words.bounds[:-1] + batch["lead"].to_numpy()
        # Give each occurrence a unique sentinel so that positions outside its context never match.
        sentinels = len(vocabulary) + np.arange(len(batch))

        def refine_at_offset(classes: np.ndarray, offset: int) -> np.ndarray:
            indices = anchor_starts + offset
            in_bounds = (indices >= words.bounds[:-1]) & (indices < words.bounds[1:])
            return arrays.refine_classes(
                classes,
                np.where(in_bounds, word_ids.take(indices, mode="clip"), sentinels),
            )

        anchor_classes = reduce(
            refine_at_offset, range(self.anchor_words), np.zeros(len(batch), np.int64)
        )
        left_classes = accumulate(
            range(-1, -self.reach - 1, -1), refine_at_offset, initial=anchor_classes
        )
        right_classes = [
            *accumulate(
                range(self.anchor_words, self.min_words),
                refine_at_offset,
                initial=anchor_classes,
            )
        ]

        max_left, max_right = np.full((2, len(batch)), -1, np.int32)
        for n_left, left in enumerate(left_classes):
            classes = arrays.refine_classes(left, right_classes[self.reach - n_left])
            matched = np.bincount(classes)[classes] > 1
            max_left[matched] = n_left
            max_right[matched & (max_right < 0)] = self.reach - n_left
        return max_left, max_right


def _leftmost_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window, comparing high bits only."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, window_size - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & _POSITION_MASK).view(np.int64)


def _build_position_batch(
    batch: pa.RecordBatch, words: Words, word_indices: np.ndarray, columns: dict
) -> pa.RecordBatch:
    """Prepend each word's row key and document-relative ``start`` position to ``columns``."""
    row_indices = words.text_of(word_indices)
    key = {name: batch[name].take(row_indices) for name in ROW_KEY}
    return pa.record_batch(
        key | {"start": np.int32(word_indices - words.bounds[row_indices])} | columns
    )


def _doc_word_offsets(words: Words, lists: pa.Array) -> np.ndarray:
    """Repeat each document's first word index once per element of its list in ``lists``."""
    return np.repeat(words.bounds[:-1], lists.value_lengths().to_numpy())


def _iter_seed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each batch with its words and its seeds' starts, window counts and anchor offsets."""
    for batch in arrays.split_text_batches(batches):
        words = Words.of(batch["text"], NON_WHITESPACE)
        starts, n_windows, anchor_offsets = (
            field.to_numpy() for field in batch["seeds"].flatten().flatten()
        )
        yield batch, words, starts + _doc_word_offsets(
            words, batch["seeds"]
        ), n_windows, anchor_offsets


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``anchor`` so that no anchor is split across batches."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        anchors = rows["anchor"].to_numpy()
        last_group_start = int(anchors.searchsorted(anchors[-1]))
        buffered = [rows[last_group_start:]]
        if last_group_start:
            yield rows[:last_group_start]
    yield from buffered
