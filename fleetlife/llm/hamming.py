"""Binary quantization of vectors, and multi-index hashing over a block of binary codes.

See Gong and Lazebnik, "Iterative Quantization", 2011, and Norouzi, Punjani and Fleet, "Fast Exact Search in
Hamming Space with Multi-Index Hashing", 2014.
"""

import math
from collections.abc import Iterator

import numpy as np

_ROTATION_STEPS = 30


def fit_rotation(centred: np.ndarray, n_bits: int, seed: int) -> np.ndarray:
    """Fit a matrix that projects centred vectors to `n_bits` dimensions, minimizing sign quantization error.

    The top principal components are rotated towards the vertices of the binary hypercube. If `n_bits` exceeds
    the input dimension, they are rotated into the higher-dimensional space.
    """
    _, components = np.linalg.eigh(centred.T @ centred)
    top_components = components[:, -n_bits:]
    projected = centred @ top_components
    rotation = _nearest_rotation(
        np.random.default_rng(seed).standard_normal((top_components.shape[1], n_bits))
    )
    for _ in range(_ROTATION_STEPS):
        rotation = _nearest_rotation(
            projected.T @ np.where(projected @ rotation > 0, 1.0, -1.0)
            + 1e-9 * rotation
        )
    return top_components @ rotation


def hamming_distances(codes: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each bit-packed row of `codes` to `query`."""
    return np.bitwise_count(codes.view(np.uint64) ^ query.view(np.uint64)).sum(
        axis=1, dtype=np.int32
    )


class MultiIndex:
    """Finds all codes within a Hamming radius of a query, using one hash table per code substring.

    If two codes differ in at most `radius` bits, then one of their `m` substrings differs in at most about
    `radius / m` bits. Probing each table within that radius of the query's substring gives no false negatives.
    """

    def __init__(self, codes: np.ndarray, radius: int) -> None:
        self._codes = codes
        self._radius = radius
        n_bits = 8 * codes.shape[1]
        # Aim for about one code per bucket to balance probe count against false positives.
        n_tables = math.ceil(n_bits / min(max(len(codes).bit_length() - 1, 4), 16))
        self._substrings = np.array_split(np.arange(n_bits), n_tables)
        self._table_size = 1 << len(self._substrings[0])

        buckets = self._buckets(codes).ravel()
        self._rows = (np.argsort(buckets, kind="stable") // n_tables).astype(np.int32)
        self._sizes = np.bincount(buckets, minlength=n_tables * self._table_size)
        self._ends = np.cumsum(self._sizes)

        # Choose per-table radii so that sum(table radius + 1) exceeds the search radius.
        flip_masks = [np.arange(1 << len(bits)) for bits in self._substrings]
        flip_masks = [
            masks[np.bitwise_count(masks) <= (radius - i) // n_tables]
            for i, masks in enumerate(flip_masks)
        ]
        self._flips = np.concatenate(flip_masks)
        self._flipped_table = np.repeat(np.arange(n_tables), list(map(len, flip_masks)))

    def search(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the indices of the rows within the radius of each query code."""
        for query, query_buckets in zip(queries, self._buckets(queries)):
            probe_buckets = query_buckets[self._flipped_table] ^ self._flips
            sizes = self._sizes[probe_buckets]
            entries = np.repeat(
                self._ends[probe_buckets] - np.cumsum(sizes), sizes
            ) + np.arange(sizes.sum())
            is_candidate = np.zeros(len(self._codes), bool)
            is_candidate[self._rows[entries]] = True
            candidates = np.flatnonzero(is_candidate)
            yield candidates[
                hamming_distances(self._codes[candidates], query) <= self._radius
            ]

    def _buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return the global bucket index for each code and table."""
        bits = np.unpackbits(codes, axis=1)
        keys = [
            bits[:, substring] @ (1 << np.arange(len(substring)))
            for substring in self._substrings
        ]
        return np.column_stack(keys) + self._table_size * np.arange(len(keys))


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
