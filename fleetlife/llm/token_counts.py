"""Map-side token counting with a two-tier lookup.

A text's token count is the sum of its pre-tokens' token counts. Counts for frequent pre-tokens come from
a compact broadcast hash table with vectorized probing; the rest are encoded once per worker and cached.
Neither texts nor per-pre-token rows are ever shuffled. The table only affects performance, never the
counts, so it can be reused for other corpora.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.llm.pretokens import (
    LibraryModel,
    PreTokenCache,
    PreTokenizer,
    read_tokenizer_definition,
)
from fleetlife.llm.runtime import WorkerSingleton, limit_arrow_batch_size
from fleetlife.llm.text import to_buffer_and_offsets, sanitize_text
from fleetlife.session import get_target_parallelism

# A key packs a pre-token's bytes followed by its length, so equal keys imply equal pre-tokens.
_KEY_BYTES = 16
_SUMMARY_SCHEMA = "pretoken array<binary>, n array<long>"


def find_frequent_pretokens(
    docs_df: DataFrame, text: str = "text", limit: int = 131_072
) -> list[bytes]:
    """Return up to `limit` short pre-tokens that are frequent in the corpus, or none for empty input.

    Each task reduces its texts to a single Misra-Gries summary of at most `limit` entries, and the summaries
    are merged by tree aggregation.
    """

    def count_pretokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        pretokenizer = PreTokenizer([])
        for batch in batches:
            unique_pretokens, indices, _ = pretokenizer.split(batch.column(0))
            counts = pa.table(
                {
                    "pretoken": unique_pretokens.cast(pa.binary()),
                    "n": np.bincount(indices),
                }
            )
            yield counts.filter(pc.less(pc.binary_length(unique_pretokens), _KEY_BYTES))

    def flatten_summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        return (
            pa.table({name: batch[name].flatten() for name in batch.column_names})
            for batch in batches
        )

    spark = docs_df.sparkSession
    limit_arrow_batch_size(spark)
    summaries_df = docs_df.select(sanitize_text(text)).mapInArrow(
        lambda batches: _summarize_counts(count_pretokens(batches), limit),
        _SUMMARY_SCHEMA,
    )
    for n_partitions in (math.isqrt(get_target_parallelism(spark)), 1):
        repartitioned_df = summaries_df.repartition(n_partitions)
        summaries_df = repartitioned_df.mapInArrow(
            lambda batches: _summarize_counts(flatten_summaries(batches), limit),
            _SUMMARY_SCHEMA,
        )
    return pc.list_flatten(
        summaries_df.select("pretoken").toArrow()["pretoken"]
    ).to_pylist()


class TokenCounter:
    """Token counter that matches the `tokenizers` library for a byte-level BPE tokenizer file.

    No special tokens are added, and any that appear in a text count as one token each. Null and empty texts
    have zero tokens. Rows are processed independently, so duplicates, extra columns and empty input need no
    special handling. Texts are never truncated. The broadcast uses at most 68 bytes per frequent pre-token.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_path: str,
        frequent_pretokens: Iterable[bytes] = (),
    ) -> None:
        definition = read_tokenizer_definition(tokenizer_path)
        model = LibraryModel(definition)
        token_counts = {
            pretoken: len(model.encode(pretoken))
            for pretoken in frequent_pretokens
            if 0 < len(pretoken) < _KEY_BYTES
        }
        self._counter = WorkerSingleton(
            spark, _BatchCounter, definition, *build_hash_table(token_counts)
        )

    def count(self, text: Column | str) -> Column:
        """Return the number of tokens in each text."""

        @F.arrow_udf("long")
        def count_tokens(texts: pa.Array) -> pa.Array:
            return pa.array(self._counter.get().count(texts))

        return count_tokens(sanitize_text(text))


def build_hash_table(token_counts: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Build the keys and values of a linear-probing hash table (load factor <= 0.5). Value 0 marks an empty slot."""
    n_slots = 1 << (2 * len(token_counts) - 1).bit_length()
    slot_keys = np.zeros((n_slots, 2), np.uint64)
    slot_values = np.zeros(n_slots, np.uint8)
    keys = _pack_keys(pa.array(list(token_counts), pa.large_binary()))
    for key, slot, n_tokens in zip(
        keys, _home_slots(keys, n_slots).tolist(), token_counts.values()
    ):
        while slot_values[slot]:
            slot = (slot + 1) % n_slots
        slot_keys[slot], slot_values[slot] = key, n_tokens
    return slot_keys, slot_values


def probe_hash_table(
    slot_keys: np.ndarray, slot_values: np.ndarray, pretokens: pa.Array
) -> np.ndarray:
    """Look up each pre-token in a table from `build_hash_table`, returning 0 on a miss."""
    keys = _pack_keys(pretokens)
    results = np.zeros(len(keys), np.int64)
    pending = np.arange(len(keys))
    slots = _home_slots(keys, len(slot_values))
    while len(pending):
        values = slot_values[slots]
        is_match = (slot_keys[slots] == keys[pending]).all(axis=1)
        results[pending[is_match]] = values[is_match]
        is_collision = ~is_match & (values > 0)
        pending = pending[is_collision]
        slots = (slots[is_collision] + 1) % len(slot_values)
    return results


class _BatchCounter:
    """Per-worker token counter that probes the broadcast hash table and falls back to a local cache."""

    def __init__(
        self, definition: str, slot_keys: np.ndarray, slot_values: np.ndarray
    ) -> None:
        model = LibraryModel(definition)
        self._pretokenizer = PreTokenizer(list(model.special_ids))
        self._table = slot_keys, slot_values
        self._cache = PreTokenCache(lambda pretoken: len(model.encode(pretoken)))

    def count(self, texts: pa.Array) -> np.ndarray:
        unique_pretokens, indices, offsets = self._pretokenizer.split(texts)
        token_counts = probe_hash_table(*self._table, unique_pretokens)
        miss_indices = np.flatnonzero(token_counts == 0)
        token_counts[miss_indices] = self._cache.of(unique_pretokens.take(miss_indices))
        return np.diff(np.append(0, np.cumsum(token_counts[indices]))[offsets])


def _pack_keys(pretokens: pa.Array) -> np.ndarray:
    """Pack each pre-token into two 64-bit words. Oversized pre-tokens get a key that never matches an entry."""
    data, offsets = to_buffer_and_offsets(pretokens)
    padded = np.frombuffer(data.to_pybytes() + bytes(_KEY_BYTES), np.uint8)
    sizes = np.minimum(np.diff(offsets), _KEY_BYTES)
    keys = sliding_window_view(padded, _KEY_BYTES)[offsets[:-1]] * (
        np.arange(_KEY_BYTES) < sizes[:, None]
    )
    keys[:, -1] = sizes
    return keys.view(np.uint64)


def _home_slots(keys: np.ndarray, n_slots: int) -> np.ndarray:
    golden_ratio = np.uint64(0x9E3779B97F4A7C15)
    hashes = (keys[:, 0] * golden_ratio + keys[:, 1]) * golden_ratio
    return (hashes >> np.uint64(65 - n_slots.bit_length())).astype(np.int64)


def _summarize_counts(
    count_tables: Iterable[pa.Table], limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row listing the heavy hitters in a stream of count tables, or nothing if the stream is empty."""
    buffer: list[pa.Table] = []
    for table in count_tables:
        buffer.append(table)
        if sum(map(len, buffer)) > 4 * limit:
            buffer = [_heavy_hitters(buffer, limit)]
    if buffer:
        summary = _heavy_hitters(buffer, limit)
        list_arrays = [
            pa.ListArray.from_arrays([0, len(summary)], column.combine_chunks())
            for column in summary.columns
        ]
        yield pa.record_batch(list_arrays, names=summary.column_names)


def _heavy_hitters(tables: list[pa.Table], limit: int) -> pa.Table:
    """Sum counts per pre-token, subtract the (`limit` + 1)-th largest, and keep those that remain positive."""
    totals = (
        pa.concat_tables(tables)
        .group_by("pretoken", use_threads=False)
        .aggregate([("n", "sum")])
    )
    counts = totals["n_sum"].to_numpy()
    threshold = (
        np.partition(counts, -limit - 1)[-limit - 1] if len(counts) > limit else 0
    )
    return pa.table({"pretoken": totals["pretoken"], "n": counts - threshold}).filter(
        counts > threshold
    )
