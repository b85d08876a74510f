"""Vectorized word splitting, with a layout that makes any span of words a single byte slice."""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa
import xxhash

from skyledger.llm import arrays

_SPACE = ord(" ")
_ASCII = {chr(code) for code in range(128)}

# The rolling hash works with any odd multiplier. This one is 2^64 divided by the golden ratio.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def _build_translation_table(separators: set[str]) -> bytes:
    return bytes(_SPACE if chr(code) in separators else code for code in range(256))


# An alphabet is a translation table that normalizes bytes and maps word separators to spaces.
NON_WHITESPACE = _build_translation_table(set(whitespace))
LOWER_NON_WHITESPACE = NON_WHITESPACE.lower()
LOWER_ALPHANUMERIC = _build_translation_table(
    _ASCII - set(ascii_letters + digits)
).lower()
LOWER_ALPHABETIC = _build_translation_table(_ASCII - set(ascii_letters)).lower()


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in ``data`` with one trailing space each.

    Words are indexed across the whole batch, and word ``i`` begins at byte ``starts[i]``. Text
    ``t`` contains the words from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: bytes) -> "Words":
        """Split ``texts`` into words. The input must not contain nulls."""
        raw, raw_offsets = arrays.to_bytes(texts)
        normalized = _normalize_bytes(raw, raw_offsets, alphabet)
        in_word = normalized != _SPACE
        ends_word = np.roll(in_word, 1) & ~in_word
        data = normalized[in_word | ends_word]
        starts = np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1])
        bounds = np.searchsorted(
            np.flatnonzero(ends_word), raw_offsets + np.arange(len(raw_offsets))
        )
        return cls(data.tobytes(), starts, bounds)

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def runs(
        self, span_starts: np.ndarray, lengths: np.ndarray | int
    ) -> Iterator[bytes]:
        """Return the bytes of each span of one or more words, joined by single spaces."""
        byte_starts = self.starts[span_starts]
        byte_ends = self.starts[span_starts + lengths] - 1
        return map(
            self.data.__getitem__,
            map(slice, memoryview(byte_starts), memoryview(byte_ends)),
        )

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of each window of ``length`` words that fits within one text."""
        return arrays.ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start word index and length of each shingle.

        A text with at least one but fewer than ``length`` words produces a single shingle.
        """
        lengths = np.minimum(self.counts, length)
        n_shingles = np.where(lengths > 0, self.counts - lengths + 1, 0)
        text_indices = arrays.parent_indices(n_shingles)
        return (
            text_indices,
            arrays.ranges(self.bounds[:-1], n_shingles),
            lengths[text_indices],
        )

    def vocabulary(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's id and the dictionary."""
        words = arrays.to_binary(np.frombuffer(self.data, np.uint8), self.starts)
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def covered(self, span_starts: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by the given spans, which may overlap."""
        size = len(self) + 1
        deltas = np.bincount(span_starts, minlength=size) - np.bincount(
            span_ends, minlength=size
        )
        return np.cumsum(deltas[:-1]) > 0

    def stretches(self, mask: np.ndarray) -> pa.ListArray:
        """Convert a word mask to maximal spans per text, as ``start`` and exclusive ``end``."""
        continues = np.concatenate([[False], mask[:-1] & mask[1:], [False]])[
            : len(self) + 1
        ]
        continues[self.bounds] = False
        span_starts = np.flatnonzero(mask & ~continues[:-1])
        span_ends = np.flatnonzero(mask & ~continues[1:]) + 1
        base = self.bounds[self.text_of(span_starts)]
        spans = arrays.to_struct(
            start=np.int32(span_starts - base), end=np.int32(span_ends - base)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(span_starts, self.bounds), spans
        )


def without_runs(texts: pa.Array, runs: pa.ListArray, alphabet: bytes) -> pa.Array:
    """Remove the word spans in ``runs`` from each text. Spans must be sorted and non-overlapping.

    Each span is removed from the first byte of its first word to the last byte of its last word.
    All other bytes are preserved, including the surrounding separators.
    """
    raw, offsets = arrays.to_bytes(texts)
    in_word = _normalize_bytes(raw, offsets, alphabet) != _SPACE
    byte_starts, byte_ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    )
    n_spans = runs.value_lengths().to_numpy()
    text_indices = arrays.parent_indices(n_spans)
    word_offsets = np.searchsorted(byte_starts, offsets[text_indices] + text_indices)
    span_starts, span_ends = (
        field.to_numpy() + word_offsets for field in runs.flatten().flatten()
    )

    byte_ranges = (
        np.column_stack([byte_starts[span_starts], byte_ends[span_ends - 1]])
        - text_indices[:, None]
    )
    sizes = np.diff(byte_ranges.ravel(), prepend=0, append=len(raw))
    retained_bytes = raw[np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)]
    cumulative_removed = arrays.sizes_to_offsets(sizes[1::2])[
        arrays.sizes_to_offsets(n_spans)
    ]
    return arrays.to_binary(retained_bytes, offsets - cumulative_removed).cast(
        pa.string()
    )


def _normalize_bytes(
    raw: np.ndarray, offsets: np.ndarray, alphabet: bytes
) -> np.ndarray:
    """Append a space to each text and translate the bytes using ``alphabet``."""
    return np.frombuffer(
        np.insert(raw, offsets[1:], _SPACE).tobytes().translate(alphabet), np.uint8
    )


class RollingHash:
    """Computes a 64-bit hash of any word span in constant time. Equal spans have equal hashes."""

    def __init__(self, words: Words):
        word_ids, vocabulary = words.vocabulary()
        word_bytes = vocabulary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(vocabulary)
        )
        terms = hashes[word_ids] * np.full(len(words), _BASE, np.uint64).cumprod()
        self._sums = np.concatenate([np.zeros(1, np.uint64), terms.cumsum()])
        self._shifts = np.full(len(words), _INVERSE_BASE, np.uint64).cumprod()

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash the spans with the given start indices and lengths."""
        return (self._sums[starts + lengths] - self._sums[starts]) * self._shifts[
            starts
        ]

    def of_all(self, length: int) -> np.ndarray:
        """Hash every span of ``length`` words, including spans that cross text boundaries."""
        n_spans = max(len(self._sums) - length, 0)
        return (self._sums[length:] - self._sums[:n_spans]) * self._shifts[:n_spans]
