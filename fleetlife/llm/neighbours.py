"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing.

Each vector gets a learned binary code and is assigned to one block of bounded size. For each pair of query
and index blocks, substring tables retrieve all codes within a Hamming radius, and the candidates are
reranked using the original vectors. The radius is calibrated to a target recall against the brute-force
neighbours of a sample of indexed vectors. Results do not depend on the block partitioning.
"""

import math
from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.errors import UsageError
from fleetlife.llm.hamming import MultiIndex, hamming_distances, fit_rotation
from fleetlife.llm.joins import bounded_sample
from fleetlife.llm.runtime import limit_arrow_batch_size, checkpoint_and_cleanup
from fleetlife.llm.text import to_buffer_and_offsets
from fleetlife.operators.ordering import get_latest_records
from fleetlife.session import ConfigLimit

# Approximate number of vector components per block. The default fits 65,536 vectors of 64 dimensions.
BLOCK_COMPONENTS = ConfigLimit("spark.fleetlife.blockComponents", 1 << 22, least=1)
_MIN_BLOCK_ROWS = 1024

_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double, distance int"


class VectorIndex:
    """A nearest neighbour index over a DataFrame with `vec_id` and `embedding` columns.

    Rows with a null id are dropped, as are vectors that are null, empty or zero, contain null or non-finite
    values, or differ from the most common dimension. Duplicate ids keep the vector that sorts last. Other
    columns are ignored, and an empty index returns no results. Codes have `n_bits` bits, a multiple of 64,
    and are learned from at most `max_training_rows` vectors, sampled by id hash.
    """

    def __init__(
        self,
        vectors: DataFrame,
        n_bits: int = 128,
        max_training_rows: int = 10_000,
        seed: int = 42,
    ) -> None:
        if n_bits < 64 or n_bits % 64 or max_training_rows < 1:
            raise UsageError(
                "n_bits must be a positive multiple of 64, and max_training_rows at least 1"
            )
        limit_arrow_batch_size(vectors.sparkSession)
        self.n_bits = n_bits
        valid_vectors = checkpoint_and_cleanup(_filter_valid_vectors(vectors))
        dimension_counts = valid_vectors.groupBy(
            F.size("embedding").alias("length")
        ).count()
        self.dimension, self.n_rows = dimension_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        valid_vectors = valid_vectors.filter(F.size("embedding") == self.dimension)

        training_sample = (
            _sample(valid_vectors, max_training_rows).toArrow().sort_by("vec_id")
        )
        unit_vectors = _to_unit_vectors(
            training_sample["embedding"].combine_chunks(), self.dimension
        )
        self._centre = unit_vectors.sum(axis=0) / max(len(unit_vectors), 1)
        self._rotation = fit_rotation(unit_vectors - self._centre, n_bits, seed)
        self.rows = checkpoint_and_cleanup(
            valid_vectors.withColumn("code", self._code())
        )

    def search(
        self, queries: DataFrame, k: int, radius: int | None = None
    ) -> DataFrame:
        """Return each query's approximate top `k` neighbours: `query_id`, one-based `rank`, `vec_id` and `score`.

        Queries follow the same schema and validation rules as the index, and never match the row with their
        own id. The score is the double-precision cosine similarity of the original vectors, with ties broken
        by smallest id. `radius` defaults to the result of `radius_for_recall`. Queries with fewer than `k`
        results are retried with a larger radius until they have `k` or the index is exhausted.
        """
        if k < 1:
            raise UsageError("k must be at least 1")
        radius = self.radius_for_recall(k) if radius is None else radius
        return self._widening_search(self._prepared(queries), k, radius).drop(
            "distance"
        )

    def exact_search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the exact top `k` neighbours by brute force, with the same schema as `search`."""
        return self._nearest(self._prepared(queries), k, None).drop("distance")

    def radius_for_recall(
        self, k: int, target_recall: float = 0.97, n_samples: int = 256
    ) -> int:
        """Estimate the Hamming radius that achieves `target_recall` at `k`, using `n_samples` indexed vectors."""
        ground_truth = self._nearest(
            checkpoint_and_cleanup(_sample(self.rows, n_samples, seed=1)), k, None
        )
        return math.ceil(
            ground_truth.agg(F.percentile("distance", target_recall)).first()[0] or 0
        )

    def _code(self) -> Column:
        centre, rotation = self._centre, self._rotation

        @F.arrow_udf("binary")
        def compute_binary_code(embeddings: pa.Array) -> pa.Array:
            codes = np.packbits(
                (_to_unit_vectors(embeddings, len(centre)) - centre) @ rotation > 0,
                axis=1,
            )
            return pa.array(map(bytes, codes), pa.binary())

        return compute_binary_code("embedding")

    def _prepared(self, queries: DataFrame) -> DataFrame:
        valid_queries = _filter_valid_vectors(queries).filter(
            F.size("embedding") == self.dimension
        )
        return checkpoint_and_cleanup(valid_queries.withColumn("code", self._code()))

    def _widening_search(self, queries: DataFrame, k: int, radius: int) -> DataFrame:
        results = self._nearest(queries, k, radius)
        if radius >= self.n_bits:
            return results
        completed_ids = results.filter(F.col("rank") == k).select("query_id")
        pending_queries = checkpoint_and_cleanup(
            queries.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if pending_queries.isEmpty():
            return results
        next_radius = (
            max(2 * radius, self.n_bits // 8) if self.n_rows > k else self.n_bits
        )
        return results.join(completed_ids, "query_id", "left_semi").union(
            self._widening_search(pending_queries, k, next_radius)
        )

    def _nearest(self, queries: DataFrame, k: int, radius: int | None) -> DataFrame:
        """Return each query's top `k` rows within `radius` (unbounded if None), with their Hamming `distance`."""
        block_rows = max(BLOCK_COMPONENTS.of(queries) // self.dimension, 1)
        n_cores = queries.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(
            math.ceil(self.n_rows / block_rows),
            min(n_cores, self.n_rows // _MIN_BLOCK_ROWS),
            1,
        )
        n_query_blocks = max(math.ceil(queries.count() / block_rows), 1)

        def group_by_block_pair(
            df: DataFrame,
            hash_column: str,
            n_buckets: int,
            replica_column: str,
            n_replicas: int,
        ) -> DataFrame:
            block_exprs = (
                f"int(pmod(xxhash64(vec_id), {n_buckets})) as {hash_column}",
                f"explode(sequence(0, {n_replicas - 1})) as {replica_column}",
            )
            pair_id = F.expr(f"query_block * {n_blocks} + block").alias("cell")
            replicated = df.selectExpr("*", *block_exprs).select(
                "vec_id", "embedding", "code", pair_id
            )
            return replicated.repartition(
                2 * n_blocks * n_query_blocks, "cell"
            ).groupBy("cell")

        def search_block_pair(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
            return _search_block(query_block, index_block, k, radius)

        query_groups = group_by_block_pair(
            queries, "query_block", n_query_blocks, "block", n_blocks
        )
        index_groups = group_by_block_pair(
            self.rows, "block", n_blocks, "query_block", n_query_blocks
        )
        candidates = query_groups.cogroup(index_groups).applyInArrow(
            search_block_pair, _SEARCH_RESULT_SCHEMA
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        ranked = candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "distance"
        )
        return checkpoint_and_cleanup(ranked.filter(F.col("rank") <= k))


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of `exact_search` pairs that `search` found, or 1 if there are none."""
    hits = ground_truth.join(
        results.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    n_found, n_true = hits.agg(F.count("hit"), F.count("*")).first()
    return n_found / n_true if n_true else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        "vec_id is not null and forall(embedding, x -> abs(x) < double('inf')) and exists(embedding, x -> x != 0)"
    )
    return get_latest_records(valid_vectors, ["vec_id"], "embedding")


def _sample(vectors: DataFrame, n_rows: int, seed: int = 0) -> DataFrame:
    hashed_ids = vectors.select(
        "vec_id", F.xxhash64(F.lit(seed), "vec_id").alias("lot")
    )
    return vectors.join(
        bounded_sample(hashed_ids, "lot", n_rows), "vec_id", "left_semi"
    )


def _search_block(
    queries: pa.Table, index_block: pa.Table, k: int, radius: int | None
) -> pa.Table:
    results = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0),
            np.empty(0, np.int32),
        )
    ]
    if len(queries) and len(index_block):
        ids, vectors, norms, codes = _to_numpy_arrays(index_block)
        query_arrays = _to_numpy_arrays(queries)
        candidates: Iterable[np.ndarray] = (
            repeat(np.arange(len(ids)))
            if radius is None
            else MultiIndex(codes, radius).search(query_arrays[-1])
        )
        for query_id, vector, norm, code, rows in zip(*query_arrays, candidates):
            rows = rows[ids[rows] != query_id]
            # Unlike a matrix product, this sums every row in the same order, so equal vectors get identical scores.
            scores = (vectors[rows] * vector).sum(axis=1) / (norms[rows] * norm)
            top_k_with_ties = np.flatnonzero(
                scores >= (np.partition(scores, -k)[-k] if len(rows) > k else -np.inf)
            )
            top_k = top_k_with_ties[
                np.lexsort((ids[rows[top_k_with_ties]], -scores[top_k_with_ties]))[:k]
            ]
            rows = rows[top_k]
            results.append(
                (
                    np.full(len(rows), query_id),
                    ids[rows],
                    scores[top_k],
                    hamming_distances(codes[rows], code),
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))),
        ["query_id", "vec_id", "score", "distance"],
    )


def _to_numpy_arrays(
    table: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, scaled vectors, norms and binary codes as NumPy arrays."""
    vectors = _to_scaled_matrix(
        table["embedding"].combine_chunks(), len(table["embedding"][0])
    )
    codes = np.frombuffer(
        to_buffer_and_offsets(table["code"].combine_chunks())[0], np.uint8
    ).reshape(len(table), -1)
    return table["vec_id"].to_numpy(), vectors, np.linalg.norm(vectors, axis=1), codes


def _to_scaled_matrix(embeddings: pa.ListArray, dimension: int) -> np.ndarray:
    """Convert to float64 and scale each vector by a power of two, which keeps squares finite without rounding."""
    vectors = embeddings.flatten().to_numpy().astype(np.float64).reshape(-1, dimension)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(embeddings: pa.ListArray, dimension: int) -> np.ndarray:
    vectors = _to_scaled_matrix(embeddings, dimension)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
