"""Tiled pairwise comparison of shingle sets, where a tile is a pair of blocks of bounded size.

A family is a deduplicated shingle set from `fleetlife.llm.jaccard`: a row of `set_id`, `n_copies`, `size`,
`shingles`, `prefix`, `group_id` and `anchor`. Each tile emits one row per linked family rather than per pair:
`set_id`, `local_root` (the smallest id reachable within the tile) and `n_links` (the number of linked copies).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.joins import salted_join
from fleetlife.llm.runtime import checkpoint_and_cleanup
from fleetlife.llm.shingles import Similarity, intersection_sizes
from fleetlife.session import ConfigLimit, get_target_parallelism

# Approximate number of sets per block, with each set weighted by ceil(shingle count / 1,024).
BLOCK_SETS = ConfigLimit("spark.fleetlife.blockSets", 512, least=1)
_SHINGLES_PER_UNIT = 1024


def count_blocks(families: DataFrame, key: str) -> DataFrame:
    """Return the family count (`n_families`) and required block count (`n_blocks`) for each value of `key`."""
    units = F.sum(F.ceil(F.col("size") / _SHINGLES_PER_UNIT))
    n_blocks = F.least(F.ceil(units / BLOCK_SETS.of(families)), F.count("*"))
    return families.groupBy(key).agg(
        F.count("*").alias("n_families"), n_blocks.alias("n_blocks")
    )


def find_prefix_links(families: DataFrame, similarity: Similarity) -> DataFrame:
    """Find all links by prefix filtering, each in exactly one tile.

    Links within an anchor whose families are marked `is_connected` are skipped.
    """
    routes = (
        _candidate_routes(families, similarity)
        .groupBy("group_id", "n_sets", "home")
        .agg(F.collect_set("away").alias("tour"))
    )
    # Read each family once and replicate it only when shuffling to the tiles.
    routed = salted_join(
        families, checkpoint_and_cleanup(routes), "group_id", "set_id", count="n_sets"
    )
    tile_assignments = routed.withColumn("away", F.explode("tour")).selectExpr(
        "*",
        "array(home.anchor, pmod(xxhash64(set_id), home.n_blocks)) as block",
        "explode(transform(sequence(0L, away.n_blocks - 1), part -> array(away.anchor, part))) as other",
    )
    return _verified(tile_assignments, similarity)


def find_dense_cluster_links(families: DataFrame, similarity: Similarity) -> DataFrame:
    """Find enough links to connect most of each dense near-duplicate cluster, using at most two tiles per family.

    Near duplicates usually share their minimum and maximum shingle hashes. Buckets on either hash that exceed one
    block are hash-partitioned into blocks. The two partitionings overlap, which connects the blocks.
    """
    min_max_shingles = F.array_distinct(
        F.array(F.array_min("shingles"), F.array_max("shingles"))
    )
    bucketed = families.withColumn("end", F.explode(min_max_shingles))
    large_buckets = checkpoint_and_cleanup(
        count_blocks(bucketed, "end").filter("n_blocks > 1")
    )
    block = F.array("end", F.pmod(F.xxhash64("end", "set_id"), "n_blocks"))
    candidates = salted_join(
        bucketed, large_buckets, "end", "set_id", count="n_families"
    )
    return _verified(
        candidates.withColumns({"block": block, "other": block}), similarity
    )


def _candidate_routes(families: DataFrame, similarity: Similarity) -> DataFrame:
    """Return `group_id`, `n_sets`, the group's own anchor (`home`) and each anchor with candidate matches (`away`).

    Each anchor is a struct of its value and block count. The result may contain duplicate rows.
    """
    groups = families.groupBy(
        "group_id", "size", "prefix", "anchor", "is_connected"
    ).agg(F.count("*").alias("n_sets"))
    anchored = salted_join(
        groups,
        count_blocks(families, "anchor"),
        "anchor",
        "group_id",
        count="n_families",
    )
    anchored = checkpoint_and_cleanup(
        anchored.withColumn("home", F.struct("anchor", "n_blocks"))
    )
    postings = anchored.select(
        "group_id",
        "size",
        "n_sets",
        "is_connected",
        "home",
        F.explode("prefix").alias("shingle"),
    )
    inverted_index = postings.groupBy("shingle", F.col("home").alias("away")).agg(
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.sum("n_sets").alias("n_away"),
    )
    is_candidate = (
        similarity.reached(F.col("size"), F.col("smallest"))
        & similarity.reached(F.col("largest"), F.col("size"))
        & F.expr("home != away or n_away > 1 and not is_connected")
    )
    prefix_matches = salted_join(postings, inverted_index, "shingle", "group_id")
    return prefix_matches.filter(is_candidate).select(
        "group_id", "n_sets", "home", "away"
    )


def _verified(tile_assignments: DataFrame, similarity: Similarity) -> DataFrame:
    """Repartition families by their (`block`, `other`) tile and verify the candidate pairs in each tile."""

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, similarity)

    columns = "set_id", "n_copies", "size", "shingles", "prefix", "group_id"
    tiles = tile_assignments.selectExpr(
        *columns, "sort_array(array(block, other)) as tile", "block < other as is_left"
    )
    by_tile = tiles.repartition(
        get_target_parallelism(tile_assignments.sparkSession), "tile"
    ).groupBy("tile")
    return by_tile.applyInArrow(verify, "set_id long, local_root long, n_links long")


def _verify_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    sizes = tile["size"].to_numpy()
    _, first_idx, group_idx = np.unique(
        tile["group_id"].to_numpy(), return_index=True, return_inverse=True
    )

    # Filter group pairs by size, then by prefix overlap.
    size_mask = similarity.reached(sizes[first_idx, None], sizes[first_idx])
    prefix_mask = (
        intersection_sizes(
            tile["prefix"].take(first_idx).combine_chunks(),
            np.triu(size_mask & size_mask.T, 1),
        )
        > 0
    )
    group_pairs = prefix_mask | prefix_mask.T | np.eye(len(first_idx), dtype=bool)

    # Expand group pairs into member pairs. A tile of two distinct blocks compares only cross-block pairs.
    pairs = np.triu(group_pairs[np.ix_(group_idx, group_idx)], 1)
    left_block, right_block = tile["tile"][0].as_py()
    if left_block != right_block:
        is_left = tile["is_left"].to_numpy()
        pairs &= is_left[:, None] != is_left
    overlaps = intersection_sizes(tile["shingles"].combine_chunks(), pairs)
    links = pairs & similarity.reached(overlaps, sizes[:, None] + sizes - overlaps)
    links |= links.T

    ids = tile["set_id"].to_numpy().astype(np.int64)
    result = {
        "set_id": ids,
        "local_root": _local_roots(ids, links),
        "n_links": links @ tile["n_copies"].to_numpy(),
    }
    return pa.table(result).filter(links.any(axis=1))


def _local_roots(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest id in each set's connected component, using breadth-first search."""
    roots = ids.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(ids):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
