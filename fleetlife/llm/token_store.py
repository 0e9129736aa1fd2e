"""Parquet storage for token ids, optimized for selective reads.

`<path>/tokens` has one row per document, sorted by `doc_id` within and across files: `doc_id`, `shard` (the
file index), `offset` (the token offset within that shard), `n_tokens` and the array column `ids`.
`<path>/manifest` has one row per shard and is written last, so it also serves as a commit marker.

Because `doc_id` and `offset` are sorted, row group statistics and page indexes prune a filter on either to a
few pages, and a query that does not select `ids` reads very little data.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlife.errors import UsageError
from fleetlife.llm.joins import broadcast_if_small
from fleetlife.llm.pretokens import LibraryModel, TextEncoder, read_tokenizer_definition
from fleetlife.llm.runtime import WorkerSingleton, limit_arrow_batch_size
from fleetlife.llm.text import sanitize_text
from fleetlife.storage import require_input

_TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding and sizing. Dictionary encoding suits token ids; sorted columns always use delta encoding."""

    id_encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 128 << 10
    page_rows: int = 128

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the options for Spark's Parquet writer, which always writes page indexes."""
        if self.id_encoding not in ("dictionary", "delta"):
            raise UsageError(
                f"id_encoding must be dictionary or delta, not {self.id_encoding}"
            )
        return {
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": 1,
            # The v2 writer delta-encodes integer columns that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.id_encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Rows are large and vary in size, so check the page size frequently.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


class TokenStore:
    """Reader for a store written by `write_token_store`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        require_input(spark, f"{path}/manifest")
        self.manifest = spark.read.parquet(f"{path}/manifest")
        self._tokens = spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`."""
        return self._with_starts(self._tokens)

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the slice of each document that falls in the global token range [`start`, `stop`).

        The columns match those of `documents`. Only pages near the range are decoded.
        """
        overlapping_shards_df = self.manifest.filter(
            (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
        )
        shard_info = F.struct("shard", "start", "longest")
        first, last = overlapping_shards_df.agg(
            F.min(shard_info), F.max(shard_info)
        ).first()
        if first is None:
            return self.documents().limit(0)
        pushdown_filter = (
            F.col("shard").between(first.shard, last.shard)
            & (
                (F.col("shard") > first.shard)
                | (F.col("offset") > start - first.start - first.longest)
            )
            & ((F.col("shard") < last.shard) | (F.col("offset") < stop - last.start))
        )
        slice_start = F.greatest("start", F.lit(start))
        slice_length = (
            F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        )
        ids = F.slice(
            "ids",
            (slice_start - F.col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        overlapping_docs_df = self._with_starts(
            self._tokens.filter(pushdown_filter)
        ).filter(slice_length > 0)
        return overlapping_docs_df.select(
            "doc_id",
            slice_start.alias("start"),
            slice_length.alias("n_tokens"),
            ids.alias("ids"),
        )

    def _with_starts(self, tokens_df: DataFrame) -> DataFrame:
        shard_starts_df = broadcast_if_small(
            self.manifest.select("shard", "start"), self.manifest.count()
        )
        return tokens_df.join(shard_starts_df, "shard").selectExpr(
            "doc_id", "start + offset as start", "n_tokens", "ids"
        )


def write_token_store(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    n_shards: int | None = None,
    layout: StorageLayout = StorageLayout(),
) -> TokenStore:
    """Tokenize each `text` in full with the `tokenizers` library, append `end_id`, and write to a new path.

    Every row is written. A null or empty text is encoded as just `end_id`. Null `doc_id` values sort first,
    and ties on `doc_id` are broken by text. Other columns are ignored, and empty input produces an empty
    store. If `n_shards` is not set, Spark sizes the shards as it would any shuffle partitions.
    """
    spark = docs_df.sparkSession
    encoder = WorkerSingleton(
        spark, _build_library_encoder, read_tokenizer_definition(tokenizer_path)
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId()
        shard_offset = 0
        for batch in batches:
            ids, offsets = encoder.get().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            columns = {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(batch), shard_id, np.int32),
                "offset": shard_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.ListArray.from_arrays(offsets, ids),
            }
            shard_offset += len(ids)
            yield pa.record_batch(columns)

    # Shuffle texts rather than token ids so that sampling the range partition bounds does not trigger tokenization.
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    partitioned_df = (
        texts_df.repartitionByRange(n_shards, "doc_id")
        if n_shards
        else texts_df.repartitionByRange("doc_id")
    )
    tokens_df = partitioned_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        encode_shard, _TOKENS_SCHEMA
    )
    tokens_df.write.options(**layout.writer_options()).parquet(f"{path}/tokens")
    _build_manifest(
        spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")
    ).write.parquet(f"{path}/manifest")
    return TokenStore(spark, path)


def ids_checksum(spark: SparkSession, ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of a stored token id array, serialized as little-endian 32-bit integers."""
    limit_arrow_batch_size(spark)

    @F.arrow_udf("long")
    def ids_crc32(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<u4")
        offsets = id_lists.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in zip(offsets, offsets[1:])],
            pa.int64(),
        )

    return ids_crc32(ids)


def _build_library_encoder(definition: str) -> TextEncoder:
    model = LibraryModel(definition)
    return TextEncoder(model.encode, list(model.special_ids))


def _build_manifest(tokens_df: DataFrame) -> DataFrame:
    shard_stats_df = tokens_df.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
    )
    return shard_stats_df.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    )
