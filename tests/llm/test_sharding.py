"""Tests that shards are balanced, slots are contiguous, and label propagation co-locates linked documents."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from fleetlife.llm.affinity import GroupAffinity, LinkAffinity
from fleetlife.llm.sharding import assign_shards, write_shards
from tests.llm.support import FORCE_DISTRIBUTED_CONF
from tests.support import make_df, session_settings, to_sorted_tuples


def validate_shard_assignments(
    assignments: list[tuple], doc_ids: set[int], n_shards: int
) -> dict[int, int]:
    assert [doc_id for doc_id, _, _ in assignments] == sorted(doc_ids)
    slots = [
        sorted(
            slot for _, assigned_shard, slot in assignments if assigned_shard == shard
        )
        for shard in range(n_shards)
    ]
    counts = list(map(len, slots))
    assert sum(counts) == len(doc_ids) and max(counts) - min(counts) <= 1
    assert slots == [list(range(count)) for count in counts]
    return {doc_id: shard for doc_id, shard, _ in assignments}


def test_colocates_groups_and_ignores_duplicate_and_null_ids(spark):
    rows = [(i * 10**12, f"g{i % 23}" if i < 80 else None) for i in range(403)]
    docs = make_df(
        spark, "doc_id long, shard string", [*rows, *rows[:50], (None, "g1")]
    )
    assignments = to_sorted_tuples(assign_shards(docs, GroupAffinity(docs, "shard"), 5))
    shard_by_doc = validate_shard_assignments(
        assignments, {doc_id for doc_id, _ in rows}, 5
    )
    shards_by_group = defaultdict(set)
    for doc_id, group in rows[:80]:
        shards_by_group[group].add(shard_by_doc[doc_id])
    assert {len(shards) for shards in shards_by_group.values()} == {1}


def test_skewed_group_fills_shard_regardless_of_execution_plan(spark):
    docs = make_df(
        spark,
        "doc_id long, text string",
        [(i, "same" if i % 3 == 0 else str(i)) for i in range(240)],
    )
    assignments = to_sorted_tuples(assign_shards(docs, GroupAffinity(docs, "text"), 8))
    shard_by_doc = validate_shard_assignments(assignments, set(range(240)), 8)
    assert max(Counter(shard_by_doc[i] for i in range(0, 240, 3)).values()) == 30
    assert len({shard_by_doc[i] for i in range(0, 240, 3)}) == 3
    with session_settings(spark, FORCE_DISTRIBUTED_CONF):
        assert (
            to_sorted_tuples(
                assign_shards(docs.repartition(3), GroupAffinity(docs, "text"), 8)
            )
            == assignments
        )


def test_oversized_group_spans_few_shards_without_splitting_small_groups(spark):
    group_by_doc = {
        i: -1 if i < 1_000 else i // 3 if i < 1_600 else None for i in range(3_000)
    }
    docs = make_df(spark, "doc_id long, part long", list(group_by_doc.items()))
    shard_by_doc = validate_shard_assignments(
        to_sorted_tuples(assign_shards(docs, GroupAffinity(docs, "part"), 20)),
        set(group_by_doc),
        20,
    )
    shard_counts = Counter(
        group for group, _ in {(group_by_doc[i], shard_by_doc[i]) for i in range(1_600)}
    )
    # The large group needs 7 empty shards, or 9 if each also holds an even share of the small groups.
    assert shard_counts.pop(-1) <= 9
    assert set(shard_counts.values()) == {1}


def test_swaps_colocate_most_pairs_when_every_document_has_a_duplicate(spark):
    docs = spark.range(2_000).selectExpr("id as doc_id", "id div 2 as text")
    shard_by_doc = validate_shard_assignments(
        to_sorted_tuples(assign_shards(docs, GroupAffinity(docs, "text"), 4)),
        set(range(2_000)),
        4,
    )
    assert sum(shard_by_doc[i] == shard_by_doc[i + 1] for i in range(0, 2_000, 2)) > 850


def test_swaps_reduce_edge_cut_when_all_shards_are_full(spark):
    rng = random.Random(9)
    edges = [
        (a, b)
        for a in range(120)
        for b in range(a)
        if rng.random() < (0.5 if a % 4 == b % 4 else 0.01)
    ]
    affinity = LinkAffinity(
        make_df(
            spark, "doc_id long, other_id long", [*edges, (1, 1), (2, None), (3, 777)]
        )
    )

    def count_cut_edges(max_rounds: int) -> int:
        assignments = to_sorted_tuples(
            assign_shards(spark.range(120).toDF("doc_id"), affinity, 4, max_rounds)
        )
        shard_by_doc = validate_shard_assignments(assignments, set(range(120)), 4)
        return sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges)

    # Swaps converge to a local optimum, so compare with the random initial assignment, not the planted communities.
    assert count_cut_edges(6) < 2 / 3 * count_cut_edges(0)


def test_write_shards_orders_rows_by_slot(spark, tmp_path):
    docs = make_df(
        spark,
        "doc_id long, text string, slot string",
        [(i, None if i == 2 else "t", "x") for i in range(7)],
    )
    assignments = assign_shards(
        docs, LinkAffinity(make_df(spark, "doc_id long, other_id long", [])), 3
    )
    write_shards(docs, assignments, str(tmp_path / "out"))
    files = sorted((tmp_path / "out").glob("shard=*/*.parquet"))
    written_ids = [
        doc_id
        for file in files
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    assert (
        written_ids
        == [
            doc_id
            for _, _, doc_id in to_sorted_tuples(assignments, "shard", "slot", "doc_id")
        ]
        and len(written_ids) == 7
    )
