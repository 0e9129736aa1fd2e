"""Document affinities, used to co-locate related documents in the same shard.

Both affinity classes expose `linked_ids`. Given a shard assignment for those ids, `wishes` returns proposed
moves: one row per document to move from its `shard` to a `target`. Moves are applied in ascending `priority`
order, and only moves with the same `follows` value may be applied together.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.llm.joins import salted_join
from fleetlife.llm.runtime import checkpoint_and_cleanup


class LinkAffinity:
    """Affinity from undirected (`doc_id`, `other_id`) edges. Duplicates and null or unknown ids are ignored."""

    def __init__(self, pairs: DataFrame) -> None:
        valid_pairs = pairs.select("doc_id", "other_id").filter("doc_id != other_id")
        edges = valid_pairs.selectExpr(
            "inline(array((doc_id, other_id), (other_id as doc_id, doc_id as other_id)))"
        )
        self._edges = checkpoint_and_cleanup(edges.distinct())
        self.linked_ids = self._edges.select("doc_id")

    def wishes(self, assignments: DataFrame, free_capacity: DataFrame) -> DataFrame:
        """Propose moving each document to the shard with the most neighbours, if it has more than the current one.

        Capacity is ignored. `follows` is true if a neighbour in the target shard has a smaller id.
        """
        neighbours = salted_join(
            self._edges, assignments.toDF("other_id", "target"), "other_id", "doc_id"
        )
        counts = neighbours.groupBy("doc_id", "target").agg(
            F.count("*").alias("n"), F.min("other_id").alias("leader")
        )
        by_document = counts.join(assignments, "doc_id").groupBy("doc_id", "shard")
        best_targets = by_document.agg(
            F.expr("min((-n as loss, leader, target)) as best"),
            F.expr("sum(if(target = shard, n, 0)) as n_here"),
        )
        return best_targets.filter("best.loss + n_here < 0").selectExpr(
            "doc_id",
            "shard",
            "best.target",
            "best.leader < doc_id as follows",
            "(best.loss + n_here as loss, best.leader, doc_id) as priority",
        )


class GroupAffinity:
    """Affinity between all documents with the same non-null `group`. An id with several values uses the maximum.

    Edges are never materialized: neighbour counts are derived from each group's member count per shard.
    """

    def __init__(self, docs: DataFrame, group: Column | str) -> None:
        doc_groups = docs.select("doc_id", group).toDF("doc_id", "group").dropna()
        doc_groups = doc_groups.groupBy("doc_id").agg(F.max("group").alias("group"))
        sizes = doc_groups.groupBy("group").agg(
            F.min("doc_id").alias("leader"), F.count("*").alias("n_members")
        )
        members = salted_join(
            doc_groups,
            checkpoint_and_cleanup(sizes.filter("n_members > 1")),
            "group",
            "doc_id",
            count="n_members",
        )
        self._members = checkpoint_and_cleanup(members.drop("group"))
        self.linked_ids = self._members.select("doc_id")

    def wishes(self, assignments: DataFrame, free_capacity: DataFrame) -> DataFrame:
        """Propose moving group members to the shards with the most neighbours, subject to free capacity.

        Members in the same shard have the same neighbours, so the target is chosen once per `part` (group, shard).
        """
        members = checkpoint_and_cleanup(
            self._members.join(assignments, "doc_id")
        ).withColumn("part", F.struct("leader", "shard"))
        parts = members.groupBy("part", "leader", "shard", "n_members").agg(
            F.count("*").alias("n_here")
        )
        parts_to_move = _with_destination(parts.join(free_capacity, "shard")).filter(
            "destination.shard != shard"
        )
        moves = checkpoint_and_cleanup(
            parts_to_move.select("part", "n_here", "destination")
        )
        return salted_join(
            members.select("doc_id", "part"), moves, "part", "doc_id", count="n_here"
        ).selectExpr(
            "doc_id",
            "part.shard",
            "destination.shard as target",
            "true as follows",
            "(n_here - 1 - destination.n_here as loss, part.leader, doc_id) as priority",
        )


def _with_destination(parts: DataFrame) -> DataFrame:
    """Add a `destination` to each (group, shard) part. Window partitions hold at most one row per shard.

    Each group's shards are ranked by member count, with those that can fit the whole group first. The top
    shards needed to hold the group are its home shards, and their free capacity is allocated to the other
    parts. Lower-ranked home shards are filled first, because their own members also target the top-ranked
    one, and a swap may allow that move even when it is full.
    """
    group_window = Window.partitionBy("leader")
    capacity = F.col("n_here") + F.col("room")
    rank_window = group_window.orderBy(
        capacity < F.col("n_members"), F.desc("n_here"), F.xxhash64("part"), "shard"
    )
    current_shard = F.struct("shard", "n_here")
    ranked = parts.withColumns(
        {
            "rank": F.row_number().over(rank_window),
            "first_home": F.first(current_shard).over(rank_window),
            "is_home": F.sum(capacity).over(rank_window) - capacity
            < F.col("n_members"),
        }
    )
    # Match the other parts' members to free slots in the home shards by cumulative offset.
    n_slots = F.expr("if(is_home, room, n_here)")
    offset = (
        F.sum(n_slots).over(
            Window.partitionBy("leader", "is_home").orderBy(F.desc("rank"))
        )
        - n_slots
    )
    available_home = F.when(F.expr("is_home and room > 0"), current_shard)
    matched_home = F.last(available_home, ignorenulls=True).over(
        group_window.orderBy("position", F.desc("is_home"))
    )
    destination = F.when(F.col("is_home"), F.col("first_home")).otherwise(matched_home)
    return ranked.withColumn("position", offset).withColumn("destination", destination)
