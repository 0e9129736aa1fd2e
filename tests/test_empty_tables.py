"""Tests that queries succeed on empty tables: fixed-size reports keep their row counts and the rest return no rows."""

import pytest

from fleetlife.queries import exploration, scoring
from fleetlife.queries.registry import discover_queries
from tests.support import read_rows, prefetch_query_results, write_tables

FIXED_ROW_COUNTS = {
    exploration.approx_sensor_quantiles: 42,
    exploration.constant_sensor_audit: 21,
    exploration.fleet_profile_report: 3 + 8 + 21 + 21 + 441,
    exploration.lifetime_summary: 1,
    exploration.rul_cap_sweep: 6,
    exploration.sensor_correlation_matrix: 441,
    exploration.sensor_redundancy_groups: 21,
    exploration.sensor_rul_correlation: 21,
    exploration.sensor_variance_ranking: 21,
    exploration.train_test_drift: 17,
    exploration.window_size_sweep: 42,
    scoring.staged_boost_error: 61,
}


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory, tiny_tables):
    data_dir = write_tables(
        tmp_path_factory.mktemp("empty"),
        model_nodes=read_rows(tiny_tables, "model_nodes"),
    )
    return prefetch_query_results(request, spark, data_dir)


@pytest.mark.parametrize("query", discover_queries().values(), ids=discover_queries())
def test_query_row_count_on_empty_tables(empty_results, query):
    assert empty_results[query].result().num_rows == FIXED_ROW_COUNTS.get(query, 0)
