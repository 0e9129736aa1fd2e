"""Tests that the grouped prefix-filter join finds exactly the same pairs as a brute-force comparison."""

import random

import pytest

from fleetlife.errors import UsageError
from fleetlife.llm import tiles
from fleetlife.llm.components import connected_components
from fleetlife.llm.jaccard import (
    drop_near_duplicates,
    find_duplicate_clusters,
    find_similar_documents,
)
from fleetlife.llm.shingles import Similarity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    FORCE_DISTRIBUTED_CONF,
    brute_force_components,
    apply_random_edits,
    generate_words,
)
from tests.support import make_df, session_settings, to_sorted_tuples


def make_templated_texts(prefix: str, n_unique: int) -> list[list[str]]:
    """Build texts from a shared 42-word template plus `n_unique` words each. The first text is duplicated."""
    template = [f"{prefix}{i}" for i in range(42)]
    return [
        template + [f"{prefix}-{variant}-{i}" for i in range(n_unique)]
        for variant in (0, 0, 1, 2, 3)
    ]


def make_near_duplicate_texts() -> dict[int, str | None]:
    """Build exact and near duplicates, a sliding-window chain, shared passages, and pairs at and just below 90%."""
    rng = random.Random(6)
    base, passage, chain_words = (generate_words(rng, n) for n in (120, 150, 200))
    numbered_words = [f"n{i}" for i in range(50)]
    word_lists = [
        *[base] * 30,
        *(
            apply_random_edits(rng, base, rng.randrange(1, 6))[
                : rng.randrange(114, 125)
            ]
            for _ in range(80)
        ),
        *(chain_words[start : start + 100] for start in range(0, 60, 4)),
        *(passage + generate_words(rng, rng.randrange(30)) for _ in range(40)),
        *(rng.choices("abc", k=rng.randrange(1, 9)) for _ in range(60)),
        *(generate_words(rng, 60) for _ in range(20)),
        numbered_words[:22],
        numbered_words[:20],
        numbered_words[29:],
        numbered_words[31:],
        # Groups whose variants match at 90%, do not match, or are connected only through the bare template.
        *make_templated_texts("close", 1),
        *make_templated_texts("loose", 4),
        *make_templated_texts("bridged", 4),
        make_templated_texts("bridged", 0)[0],
    ]
    texts = [
        *map(" ".join, word_lists),
        "\t".join(base).upper(),
        *EDGE_CASE_TEXTS * 2,
        EDGE_CASE_TEXTS[-1] + " end",
        "école école",
    ]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize(
    "width, percent, settings",
    [
        (3, 90, FORCE_DISTRIBUTED_CONF),
        (5, 80, {}),
        (1, 45, FORCE_DISTRIBUTED_CONF),
        (2, 100, {}),
    ],
)
def test_components_and_degrees_match_brute_force(spark, width, percent, settings):
    texts = make_near_duplicate_texts()
    docs_df = make_df(spark, "doc_id long, text string", list(texts.items()))
    with session_settings(spark, settings):
        actual = to_sorted_tuples(
            find_similar_documents(docs_df, Similarity(width, percent / 100))
        )
    assert actual == brute_force_components(texts, width, percent)


def test_clusters_match_brute_force_when_large_groups_are_connected_first(spark):
    texts = make_near_duplicate_texts()
    docs_df = make_df(spark, "doc_id long, text string", list(texts.items()))
    with session_settings(spark, FORCE_DISTRIBUTED_CONF):
        actual = to_sorted_tuples(find_duplicate_clusters(docs_df, Similarity(3, 0.8)))
    assert actual == [row[:3] for row in brute_force_components(texts, 3, 80)]


@pytest.fixture
def tile_loads(monkeypatch) -> list[int]:
    """Record the input row count of each tile verification call."""
    row_counts, original_verify = [], tiles._verified

    def verify_spy(tile_rows_df, similarity):
        row_counts.append(tile_rows_df.count())
        return original_verify(tile_rows_df, similarity)

    monkeypatch.setattr(tiles, "_verified", verify_spy)
    return row_counts


def test_counts_numbered_duplicates_without_pairwise_comparison(spark, tile_loads):
    text = " ".join(generate_words(random.Random(1), 60))
    docs_df = make_df(
        spark, "doc_id long, text string", [(i, f"{text} {i}") for i in range(3_000)]
    )
    assert set(
        to_sorted_tuples(find_similar_documents(docs_df), "component_id", "n_links")
    ) == {(0, 2_999)}
    assert sum(tile_loads) == 0


def test_cluster_spanning_sixty_blocks_needs_few_tiles_per_document(spark, tile_loads):
    rng = random.Random(2)
    base = generate_words(rng, 300)
    docs_df = make_df(
        spark,
        "doc_id long, text string",
        [(i, " ".join(apply_random_edits(rng, base, 2))) for i in range(3_000)],
    )
    with session_settings(spark, {tiles.BLOCK_SETS.key: "50"}):
        assert (
            to_sorted_tuples(find_duplicate_clusters(docs_df), "component_id")
            == [(0,)] * 3_000
        )
    assert sum(tile_loads) < 10 * 3_000


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text, other_text = (
        " ".join(generate_words(random.Random(seed), 60)) for seed in (7, 8)
    )
    rows = [
        (None, text, "no id"),
        (2, "a " + other_text, "the lesser text of one id"),
        (2, "z " + text, "stays"),
        (3, text, "near copy"),
        (4, None, "stays"),
        (5, None, None),
        (6, other_text, "stays once"),
        (6, other_text, "stays once"),
    ]
    docs_df = make_df(spark, "doc_id long, text string, row string", rows).selectExpr(
        "*", "row as `component.id`"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text", "row") == [
        rows[2],
        rows[4],
        rows[5],
        rows[6],
    ]


def test_labels_long_chains_and_large_stars_with_min_id(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(999, i) for i in range(100, 200)]
    result_df = connected_components(
        make_df(
            spark, "a long, b long", [*chain, *chain, *star, (500, 500), (None, 600)]
        )
    )
    assert to_sorted_tuples(result_df) == [
        *((i, 0) for i in range(1, 41)),
        *((i, 100) for i in range(101, 200)),
        (999, 100),
    ]


def test_chain_needing_many_iterations_converges_to_one_component(spark):
    result_df = connected_components(
        spark.range(3_000).selectExpr("id as a", "id + 1 as b")
    )
    assert to_sorted_tuples(result_df) == [(i, 0) for i in range(1, 3_001)]


@pytest.mark.parametrize("width, threshold", [(0, 0.5), (3, 0), (3, 1.1)])
def test_rejects_invalid_similarity_parameters(width, threshold):
    with pytest.raises(UsageError):
        Similarity(width, threshold)
