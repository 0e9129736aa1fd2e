"""Tests that multi-index hashing returns exactly the codes within a Hamming radius and search meets its recall target."""

import numpy as np
import pytest

from fleetlife.llm.hamming import MultiIndex, fit_rotation
from fleetlife.llm.neighbours import VectorIndex, recall
from fleetlife.llm.queries import nearest_neighbours
from tests.llm.support import FORCE_DISTRIBUTED_CONF
from tests.support import make_df, read_rows, session_settings, to_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> dict[tuple[int, int], float]:
    normalized = {
        vec_id: np.array(vector) / np.linalg.norm(vector)
        for vec_id, vector in vectors.items()
    }
    return {
        (query_id, vec_id): -neg_cosine
        for query_id in query_ids
        for neg_cosine, vec_id in sorted(
            (-normalized[query_id] @ normalized[i], i)
            for i in normalized
            if i != query_id
        )[:k]
    }


@pytest.mark.parametrize("n_rows", [1, 40, 3_000])
@pytest.mark.parametrize("radius", [0, 1, 11, 12, 37, 60, 128, 200])
def test_multi_index_returns_exactly_the_codes_within_radius(n_rows, radius):
    rng = np.random.default_rng(n_rows)
    bits = (rng.random((n_rows, 128)) < rng.random((n_rows, 1)) ** 2) ^ (
        rng.random(128) < 0.5
    )
    codes = np.packbits(bits, axis=1)
    for query, matches in zip(bits, MultiIndex(codes, radius).search(codes[:20])):
        assert (
            matches.tolist()
            == np.flatnonzero((bits != query).sum(axis=1) <= radius).tolist()
        )


def test_learned_rotation_is_orthogonal_and_outperforms_random_baseline():
    rng = np.random.default_rng(11)
    centred = rng.standard_normal((12, 64))[
        rng.integers(12, size=600)
    ] + 0.3 * rng.standard_normal((600, 64))
    learned = fit_rotation(centred, 64, seed=0)
    baseline = np.linalg.qr(rng.standard_normal((64, 64)))[0]
    np.testing.assert_allclose(learned.T @ learned, np.eye(64), atol=1e-9)
    assert np.abs(centred @ learned).sum() > 1.1 * np.abs(centred @ baseline).sum()


def test_sample_search_has_exact_scores_and_at_least_90_percent_recall(
    spark, sample_tables
):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_rows(sample_tables, "embeddings")
    }
    query_ids = sorted(vec_id for vec_id in vectors if vec_id % 50 == 0)
    actual = to_sorted_tuples(nearest_neighbours(spark, sample_tables))
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    cosines = brute_force_knn(vectors, query_ids, len(vectors))
    exact_top_k = brute_force_knn(vectors, query_ids, 5)
    assert [row[3] for row in actual] == pytest.approx(
        [cosines[row[0], row[2]] for row in actual], abs=1e-12
    )
    assert sum((row[0], row[2]) in exact_top_k for row in actual) >= 0.9 * len(
        exact_top_k
    )


def test_search_on_skewed_clusters_is_independent_of_block_size(spark):
    rng = np.random.default_rng(12)
    points = rng.standard_normal((20, 16))[
        rng.integers(20, size=300)
    ] + 0.2 * rng.standard_normal((300, 16))
    points[::3] = points[0]
    vectors_df = make_df(spark, VECTORS_SCHEMA, list(enumerate(points.tolist())))
    index = VectorIndex(vectors_df, max_training_rows=100)
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    radius = index.radius_for_recall(4)
    result_df = index.search(queries_df, 4, radius)
    assert (
        radius < index.n_bits / 4
        and recall(result_df, index.exact_search(queries_df, 4)) >= 0.9
    )
    assert to_sorted_tuples(result_df.filter("query_id = 15"), "rank", "vec_id") == [
        (1, 0),
        (2, 3),
        (3, 6),
        (4, 9),
    ]
    with session_settings(spark, FORCE_DISTRIBUTED_CONF):
        assert to_sorted_tuples(
            index.search(queries_df, 4, radius)
        ) == to_sorted_tuples(result_df)


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1e300, 0.0]),
        (2, [3e-300, 4e-300]),
        (2, [0.0, 1.0]),
        (0, [1.0, 0.0]),
    ]
    vectors_df = make_df(
        spark,
        VECTORS_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
    )
    result_df = VectorIndex(vectors_df.selectExpr("*", "1 as code")).search(
        vectors_df.filter("vec_id not in (1, 2)"), 5, radius=0
    )
    assert to_sorted_tuples(result_df) == [
        (0, 1, 2, pytest.approx(0.6)),
        (0, 2, 1, -1.0),
    ]
