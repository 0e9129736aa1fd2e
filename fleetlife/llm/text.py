"""Text utilities: Spark expressions for word splitting and Arrow helpers for batch processing."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def split_words(text: Column | str) -> Column:
    """Split text into words, returning an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding per-element re-evaluation in higher-order functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def to_buffer_and_offsets(strings: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the contiguous data buffer and zero-based value offsets of a string or binary array."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_buffer_and_offsets(
    data: pa.Buffer | bytes, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a binary array without copying the data. Inverse of `to_buffer_and_offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TextBatch:
    """A batch of concatenated texts that supports vectorized slicing.

    Positions are code point offsets. Text `i` spans `bounds[i]` to `bounds[i + 1]`.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = to_buffer_and_offsets(texts)
        self._data = data.to_pybytes()
        self.joined = self._data.decode()
        self.code_points = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32)
        self._byte_at = np.flatnonzero(
            np.frombuffer(self._data + b" ", np.uint8) & 0xC0 != 0x80
        )
        self.bounds = np.searchsorted(self._byte_at, offsets)

    def pieces(self, positions: np.ndarray) -> pa.LargeBinaryArray:
        """Return the UTF-8 byte slices between consecutive positions."""
        return from_buffer_and_offsets(self._data, self._byte_at[positions])
