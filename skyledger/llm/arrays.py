"""Helpers for running NumPy code over Arrow batches in slices of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20

# Per-row overhead added to the text size, so that a slice of empty texts is bounded too.
_ROW_BYTES = 256


def sanitize_text(text: Column | str) -> Column:
    """Coerce text to valid UTF-8 and replace null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF to whole texts, in slices of about ``SLICE_BYTES``."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = text_slices(columns[0])
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    # Marked nondeterministic so the optimizer won't re-evaluate the UDF for a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(
        sanitize_text(text), *extra_cols
    )


def split_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column."""
    for batch in batches:
        yield from (batch[chunk] for chunk in text_slices(batch["text"]))


def text_slices(texts: pa.Array) -> list[slice]:
    """Return consecutive slices of about ``SLICE_BYTES`` each, without splitting any text."""
    return slices(pc.binary_length(texts).to_numpy() + _ROW_BYTES, SLICE_BYTES)


def slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices, each of total size at most ``limit`` excluding its first item."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // limit, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each flattened element's parent index, given the sizes of the parent items."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def refine_classes(classes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Split classes by value, renumbering by first appearance. Both inputs must be below 2^31."""
    return pd.factorize(classes.astype(np.int64) << 32 | values)[0]


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of the items between consecutive ``offsets``."""
    byte_offsets = offsets.astype(np.int64) * items.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
