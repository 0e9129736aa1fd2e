"""Sharding by balanced label propagation, using only DataFrame operations.

Linked documents start in random shards. In each round, every linked document finds the shard with the most
of its neighbours, and moves are applied in descending order of gain, up to the shard quotas (Ugander and
Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs", 2013). Unlinked documents do not
affect the edge cut, so they are assigned last and fill every shard exactly to capacity.

If nearly all documents are linked, shards have no spare capacity and documents can only move through swaps
that benefit both. The result is then a local optimum, whose edge cut can be far larger than the global optimum.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.errors import UsageError
from fleetlife.llm.affinity import GroupAffinity, LinkAffinity
from fleetlife.llm.joins import HOT_KEY_ROWS, broadcast_if_small
from fleetlife.llm.runtime import checkpoint_and_cleanup, written
from fleetlife.operators.ordering import number_rows

# Target rows per task, for id tables and for aggregated counts that every upstream task contributes to.
_IDS_PER_TASK = 1_000_000
_COUNTS_PER_TASK = 10_000


def assign_shards(
    docs: DataFrame,
    affinity: LinkAffinity | GroupAffinity,
    n_shards: int,
    max_rounds: int = 12,
) -> DataFrame:
    """Assign each `doc_id` a zero-based `shard` and a contiguous, zero-based `slot` within that shard.

    Shard row counts differ by at most one, so a group larger than a shard is split.
    Iteration stops when no move is possible or after `max_rounds`. Ties are broken by id for determinism.
    Null ids are dropped, repeated ids are deduplicated, and empty input produces an empty result.
    """
    if n_shards < 1:
        raise UsageError("n_shards must be at least 1")
    nodes = checkpoint_and_cleanup(_rank_nodes_randomly(docs, affinity.linked_ids))
    n_documents = nodes.count()
    capacities = _ShardCapacities(n_shards, n_documents)
    n_tasks = max(
        docs.sparkSession.sparkContext.defaultParallelism, n_documents // _IDS_PER_TASK
    )

    assignments = nodes.filter("is_linked").select(
        "doc_id", (F.col("rank") % n_shards).cast("int").alias("shard")
    )
    for _ in range(max_rounds):
        free_capacity = broadcast_if_small(
            checkpoint_and_cleanup(capacities.room(assignments)), n_shards
        )
        moves = _select_moves(
            checkpoint_and_cleanup(affinity.wishes(assignments, free_capacity)),
            free_capacity,
            n_shards,
        )
        if moves is None:
            break
        updated = assignments.join(moves, "doc_id", "left").selectExpr(
            "doc_id", "nvl(target, shard) as shard"
        )
        assignments = written(updated.coalesce(n_tasks))

    linked = number_rows(assignments, ["shard"], "doc_id", "place").selectExpr(
        "doc_id", "shard", "place - 1 as slot"
    )
    return linked.union(capacities.fill(nodes.filter("not is_linked"), assignments))


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write the assigned documents to new partition directories `<path>/shard=<n>`, sorted by slot.

    Existing `shard` and `slot` columns in `docs` are replaced. Large shards are written by multiple tasks.
    """
    sharded_docs = docs.drop("shard", "slot").join(
        assignments.select("doc_id", "shard", "slot"), "doc_id"
    )
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


class _ShardCapacities:
    """Per-shard capacities: documents are divided evenly, with the remainder going to the first shards."""

    def __init__(self, n_shards: int, n_documents: int) -> None:
        self._n_shards = n_shards
        self._share, self._n_larger = divmod(n_documents, n_shards)

    def room(self, assignments: DataFrame) -> DataFrame:
        """Return the current `load` and free capacity (`room`) of each `shard`."""
        all_shards = assignments.sparkSession.range(self._n_shards).selectExpr(
            "int(id) as shard", "0 as n"
        )
        loads = (
            assignments.selectExpr("shard", "1 as n")
            .union(all_shards)
            .groupBy("shard")
            .agg(F.sum("n").alias("load"))
        )
        free_capacity = F.expr(f"{self._share}L + int(shard < {self._n_larger}) - load")
        return _limit_partitions(loads, self._n_shards).withColumn(
            "room", free_capacity
        )

    def fill(self, ranked_docs: DataFrame, assignments: DataFrame) -> DataFrame:
        """Fill each shard's free capacity with the next contiguous range of ranked documents."""
        first_rank = F.sum("room").over(Window.orderBy("shard")) - F.col("room")
        ranges = (
            self.room(assignments).filter("room > 0").withColumn("first", first_rank)
        )
        # Bin the ranks to turn the range join into an equi-join. No range exceeds the bin size, so each spans at most two.
        bin_size = self._share + 1
        ranges = ranges.withColumn(
            "cell",
            F.expr(
                f"explode(sequence(first div {bin_size}, (first + room - 1) div {bin_size}))"
            ),
        )
        ranges = broadcast_if_small(ranges, 2 * self._n_shards)
        matched = ranked_docs.withColumn("cell", F.expr(f"rank div {bin_size}")).join(
            ranges, "cell"
        )
        in_range = matched.filter("rank >= first and rank < first + room")
        return in_range.selectExpr("doc_id", "shard", "load + rank - first as slot")


def _limit_partitions(counts: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce a bounded aggregate into as few partitions as needed. With one partition, windows avoid a shuffle."""
    return counts.coalesce(max_rows // _COUNTS_PER_TASK + 1)


def _rank_nodes_randomly(docs: DataFrame, linked_ids: DataFrame) -> DataFrame:
    """Return `doc_id`, `is_linked` and a zero-based pseudo-random `rank` within each `is_linked` group."""
    all_ids = (
        docs.selectExpr("doc_id", "false as is_link")
        .dropna()
        .union(linked_ids.selectExpr("doc_id", "true"))
    )
    nodes = all_ids.groupBy("doc_id").agg(
        F.expr("any(not is_link) as known"), F.expr("any(is_link) as is_linked")
    )
    # xxhash64 is collision-free on a single integer, so this ordering has no ties.
    known_nodes = nodes.filter("known").select(
        "doc_id", "is_linked", F.xxhash64("doc_id").alias("lot")
    )
    return number_rows(known_nodes, ["is_linked"], "lot", "place").selectExpr(
        "doc_id", "is_linked", "place - 1 as rank"
    )


def _select_moves(
    move_requests: DataFrame, free_capacity: DataFrame, n_shards: int
) -> DataFrame | None:
    """Return the `doc_id` and `target` of this round's moves, or None if no request can be granted.

    Two neighbours moving simultaneously would just swap shards. To prevent this, each round moves either the
    documents that follow a smaller id or the rest, whichever direction allows more moves.
    """
    quotas = checkpoint_and_cleanup(
        _compute_move_quotas(
            move_requests, free_capacity.selectExpr("shard as target", "room"), n_shards
        )
    )
    totals = quotas.groupBy("follows").agg(
        F.sum("quota").alias("granted"),
        F.sum("demand").alias("wished"),
        F.max("demand").alias("longest_queue"),
    )
    direction = max(
        _limit_partitions(totals, 2).collect(),
        key=lambda row: (row.granted, row.follows),
        default=None,
    )
    if direction is None or direction.granted == 0:
        return None
    moves = move_requests.filter(F.col("follows") == direction.follows)
    if direction.granted < direction.wished:
        active_quotas = broadcast_if_small(
            quotas.filter(F.col("follows") == direction.follows), n_shards**2
        )
        moves = (
            _with_queue_position(moves, direction.longest_queue)
            .join(active_quotas, ["shard", "target"])
            .filter("place <= quota")
        )
    return moves.select("doc_id", "target")


def _with_queue_position(moves: DataFrame, max_queue_length: int) -> DataFrame:
    """Add `place`, each move's priority rank within its (`shard`, `target`) pair.

    Falls back to range-partitioned numbering when a pair has too many rows for one task.
    """
    if max_queue_length > HOT_KEY_ROWS.of(moves):
        return number_rows(moves, ["shard", "target"], "priority", "place")
    return moves.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("shard", "target").orderBy("priority")),
    )


def _compute_move_quotas(
    move_requests: DataFrame, free_capacity: DataFrame, n_shards: int
) -> DataFrame:
    """Compute the move quota per (`shard`, `target`) pair: mutual swaps plus a share of the target's free capacity."""
    pairs = move_requests.groupBy("follows", "shard", "target").agg(
        F.count("*").alias("demand")
    )
    pairs = _limit_partitions(pairs, 2 * n_shards**2)
    pair_window = Window.partitionBy(
        "follows", F.least("shard", "target"), F.greatest("shard", "target")
    )
    swaps = F.least("demand", F.sum("demand").over(pair_window) - F.col("demand"))
    pairs = pairs.withColumn("swaps", swaps).withColumn(
        "excess", F.col("demand") - F.col("swaps")
    )
    reserved = F.sum("excess").over(
        Window.partitionBy("follows", "target").orderBy("shard")
    ) - F.col("excess")
    extra_moves = F.least("excess", F.greatest(F.col("room") - reserved, F.lit(0)))
    quota = (F.col("swaps") + extra_moves).alias("quota")
    return pairs.join(free_capacity, "target").select(
        "follows", "shard", "target", "demand", quota
    )
