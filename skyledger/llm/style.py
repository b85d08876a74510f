"""Language-agnostic document features that distinguish prose from boilerplate, markup and spam."""

from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa

from skyledger.llm import arrays
from skyledger.llm.words import LOWER_NON_WHITESPACE, Words

FEATURES = (
    "capitals",
    "digits",
    "symbols",
    "sentence_marks",
    "line_breaks",
    "words_ending_in_symbol",
    "words_starting_with_symbol",
    "overlong_words",
    "stutters",
    "commonest_word",
    "repeated_trigrams",
    "shortness",
)

_SENTENCE_PUNCTUATION = ".,"
_PROSE_PUNCTUATION = ".,;:'\"()-"
_SYMBOLS = "".join(char for char in punctuation if char not in _PROSE_PUNCTUATION)
_IS_SYMBOL = np.isin(np.arange(256), list(_SYMBOLS.encode()))
_OVERLONG_BYTES = 30

# Smoothing terms added to each denominator, so very short texts don't get extreme ratios by chance.
_PRIOR_WORDS = 3
_PRIOR_BYTES = 20


def features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Each value is the square root of a ratio in [0, 1]."""
    ratios = _byte_ratios(texts) | _word_ratios(Words.of(texts, LOWER_NON_WHITESPACE))
    return np.sqrt(np.column_stack([ratios[name] for name in FEATURES])).astype(
        np.float32
    )


def _byte_ratios(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = arrays.to_bytes(texts)
    sizes = np.diff(offsets)
    byte_counts = np.bincount(
        arrays.parent_indices(sizes) * 256 + data, minlength=len(texts) * 256
    )

    def count(characters: str) -> np.ndarray:
        return byte_counts.reshape(-1, 256)[:, list(characters.encode())].sum(axis=1)

    total_bytes = sizes + _PRIOR_BYTES
    total_letters = count(ascii_uppercase + ascii_lowercase) + _PRIOR_BYTES
    return {
        "capitals": count(ascii_uppercase) / total_letters,
        "digits": count(digits) / total_bytes,
        "symbols": count(_SYMBOLS) / total_bytes,
        "sentence_marks": count(_SENTENCE_PUNCTUATION) / total_bytes,
        "line_breaks": count("\n") / total_bytes,
    }


def _word_ratios(words: Words) -> dict[str, np.ndarray]:
    data = np.frombuffer(words.data, np.uint8)
    text_indices = arrays.parent_indices(words.counts)
    total_words = words.counts + _PRIOR_WORDS

    def ratio(selection: np.ndarray) -> np.ndarray:
        return (
            np.bincount(text_indices[selection], minlength=len(total_words))
            / total_words
        )

    word_ids = words.vocabulary()[0]
    text_word_ids = arrays.refine_classes(text_indices, word_ids)
    max_repeats = np.zeros(len(total_words), np.int64)
    np.maximum.at(
        max_repeats, text_indices, np.bincount(text_word_ids)[text_word_ids] - 1
    )
    bigram_starts = words.windows(2)
    trigram_starts = words.windows(3)
    bigram_ids = arrays.refine_classes(
        text_word_ids[trigram_starts], word_ids[trigram_starts + 1]
    )
    trigram_ids = arrays.refine_classes(bigram_ids, word_ids[trigram_starts + 2])
    is_repeat = np.diff(np.maximum.accumulate(trigram_ids), prepend=-1) == 0
    return {
        "words_ending_in_symbol": ratio(_IS_SYMBOL[data[words.starts[1:] - 2]]),
        "words_starting_with_symbol": ratio(_IS_SYMBOL[data[words.starts[:-1]]]),
        "overlong_words": ratio(np.diff(words.starts) > _OVERLONG_BYTES),
        "stutters": ratio(
            bigram_starts[word_ids[bigram_starts] == word_ids[bigram_starts + 1]]
        ),
        "commonest_word": max_repeats / total_words,
        "repeated_trigrams": ratio(trigram_starts[is_repeat]),
        "shortness": _PRIOR_WORDS / total_words,
    }
