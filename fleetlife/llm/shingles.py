"""Word shingling and batched computation of pairwise set intersection sizes."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlife.errors import UsageError
from fleetlife.llm.text import sanitize_text

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Criteria for linking documents: Jaccard similarity of at least `threshold` on `width`-word shingles."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise UsageError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that rounding cannot exclude a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def reached(
        self, part: Column | np.ndarray, total: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether `part / total` is at least the threshold."""
        numerator, denominator = self.ratio
        return part * denominator >= total * numerator


def shingle_set(text: Column | str, width: int) -> Column:
    """Return the distinct `width`-word shingles of the ASCII-lowercased text as sorted 64-bit hashes.

    Text with fewer than `width` words yields a single shingle of all its words. Null or blank text yields none.
    """

    @F.arrow_udf("array<long>")
    def word_shingles(texts: pa.Array) -> pa.Array:
        sets = [_distinct_shingles(hashes, width) for hashes in _word_hashes(texts)]
        return pa.array(sets, pa.list_(pa.int64()))

    return word_shingles(sanitize_text(text))


def intersection_sizes(sets: pa.ListArray, mask: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes where `mask` is true, with 0 elsewhere."""
    sizes = np.zeros(mask.shape, np.int64)
    if mask.any():
        bitsets = _to_bitsets(sets)
        for row in np.flatnonzero(mask.any(axis=1)):
            sizes[row, mask[row]] = np.bitwise_count(
                bitsets[mask[row]] & bitsets[row]
            ).sum(axis=1)
    return sizes


def _to_bitsets(sets: pa.ListArray) -> np.ndarray:
    """Encode each set as a bitset row, with one bit per element that appears in at least two sets."""
    _, element_idx, counts = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    shared_mask = is_shared[element_idx]
    bit_idx = (np.cumsum(is_shared) - 1)[element_idx[shared_mask]].astype(np.uint64)
    bitsets = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    set_idx = np.repeat(np.arange(len(sets)), sets.value_lengths())[shared_mask]
    np.bitwise_or.at(bitsets, (set_idx, bit_idx // 64), np.uint64(1) << bit_idx % 64)
    return bitsets


def _word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(trimmed)
    encoded = words.values.cast(pa.large_binary()).dictionary_encode()
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
        encoded.indices.to_numpy()
    ]
    offsets = words.offsets.to_pylist()
    for start, end, n_bytes in zip(
        offsets, offsets[1:], pc.binary_length(trimmed).to_pylist()
    ):
        # Splitting an empty string produces one empty word, which must be skipped.
        yield hashes[start : end if n_bytes else start]


def _distinct_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    n_shingles = max(len(word_hashes) - width + 1, 1)
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        shingles = (
            shingles * _ODD_MULTIPLIER + word_hashes[offset : offset + n_shingles]
        )
    sorted_hashes = np.sort(shingles.view(np.int64))
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )
