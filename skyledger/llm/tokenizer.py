"""Encode text using a Hugging Face ``tokenizers`` file."""

import os
import re
from collections.abc import Iterable
from functools import lru_cache, partial
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from skyledger.llm import arrays

# DataFrames store token ids as one binary value of packed little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 256

# Possible UTF-8 lead bytes of whitespace, including ASCII control characters.
_WHITESPACE_LEAD_BYTES = {*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3}


def get_tokenizer_path(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> str:
    """Return a tokenizer path, by default in ``$TOKENIZER_DIR``. It must exist on executors too."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Produces the same token ids as ``tokenizers`` on full texts, without adding special tokens.

    Plain byte-level BPE never merges across word boundaries. For these tokenizers, texts are split
    into words and the ids are cached, so frequent words are encoded once. This is much faster.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._by_word = _is_plain_byte_level(self._tokenizer)
        self._remembered = self._learn(pa.array([], pa.binary()))
        # Added tokens are matched before pre-tokenization, so never split in or next to one.
        added_tokens = [
            str(token).encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._starts_word = ~_byte_mask(
            _WHITESPACE_LEAD_BYTES | {token[0] for token in added_tokens}
        )
        self._is_letter = _byte_mask(ascii_letters.encode())
        self._is_mark = _byte_mask(set(punctuation.encode()).difference(*added_tokens))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, appending ``end_id`` to each text."""
        ids, offsets = (
            self._encode_words(texts) if self._by_word else self._ask(texts.to_pylist())
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ask(self, texts: Iterable, **options: bool) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False, **options
        )
        ids = [np.array(encode([text])[0].ids, ID_TYPE) for text in texts]
        return np.concatenate([np.empty(0, ID_TYPE), *ids]), arrays.sizes_to_offsets(
            list(map(len, ids))
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = arrays.to_bytes(texts)
        word_offsets = self._cuts(data, text_offsets)
        words = arrays.to_binary(data, word_offsets).dictionary_encode()

        cached_bytes, cached_offsets = arrays.to_bytes(self._recall(words.dictionary))
        cached_offsets = cached_offsets // ID_TYPE.itemsize
        word_ids = words.indices.to_numpy()
        sizes = np.diff(cached_offsets)[word_ids]
        ids = cached_bytes.view(ID_TYPE)[arrays.ranges(cached_offsets[word_ids], sizes)]
        return (
            ids,
            arrays.sizes_to_offsets(sizes)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split the texts into words.

        Splits fall before a word's leading space, on both sides of a newline that precedes a word,
        and between a letter and the punctuation that follows it.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        before_word = self._starts_word[data[1:]] & ~is_boundary[1:-1]
        newlines = before_word & (data[:-1] == ord("\n"))
        is_boundary[:-2] |= newlines | (before_word & (data[:-1] == ord(" ")))
        is_boundary[1:-1] |= newlines | (
            self._is_letter[data[:-1]] & self._is_mark[data[1:]]
        )
        return np.flatnonzero(is_boundary)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the packed token ids of distinct ``words``, encoding and caching any misses."""
        indices = pc.index_in(self._remembered["word"], value_set=words)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_entries = self._learn(words.take(misses))
        batch_entries = pa.concat_batches(
            [self._remembered.filter(indices.is_valid()), new_entries]
        )
        is_full = len(self._remembered) > _WORD_CACHE_SIZE
        self._remembered = (
            batch_entries
            if is_full
            else pa.concat_batches([self._remembered, new_entries])
        )
        # The cache is copied as it grows, and Arrow's allocator would otherwise retain old copies.
        pa.default_memory_pool().release_unused()
        return batch_entries["ids"].take(np.argsort(np.concatenate([hits, misses])))

    def _learn(self, words: pa.Array) -> pa.RecordBatch:
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        batches = (
            strings[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        ids, _ = self._ask(batches, is_pretokenized=True)
        byte_offsets = arrays.sizes_to_offsets(self._token_bytes[ids])
        token_offsets = np.searchsorted(byte_offsets, arrays.to_bytes(words)[1])
        return pa.record_batch(
            {"word": words, "ids": arrays.to_binary(ids, token_offsets)}
        )


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    # Spark allocates one core per task, so tokenizer threads would only cause contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


def _byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether tokens reproduce the text byte for byte and never cross word boundaries."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(getattr(model, name, None) for name in unsupported_options)
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            re.fullmatch("[!-~]+", token.content)
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
