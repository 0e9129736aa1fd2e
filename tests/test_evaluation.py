import numpy as np
import pytest

from fleetlife.operators.evaluation import (
    regression_metrics,
    best_and_worst,
    bootstrap_rmse,
    cap_rul_and_prediction,
    parity_series,
)
from fleetlife.queries.forecasts import rmse_bootstrap_interval
from fleetlife.queries.forecasts_sql import EVALUATION_PAIRS
from tests.support import make_df, run_sql, to_sorted_tuples

PAIRS_SCHEMA = "unit long, rul long, prediction double"
ROWS = [
    (1, 10, 12),
    (2, 50, 48),
    (3, 130, 140),
    (4, 100, 80),
    (5, None, 900),
    (6, 900, None),
]


@pytest.mark.parametrize(
    ("cap", "metrics", "best"),
    [(None, (4, 11.269428, 8.5, 0.940059), 1), (125, (4, 10.099505, 6.0, 0.948477), 3)],
)
def test_metrics_and_best_worst_cases_ignore_pairs_with_nulls(
    spark, cap, metrics, best
):
    pairs = cap_rul_and_prediction(make_df(spark, PAIRS_SCHEMA, ROWS), cap)
    assert to_sorted_tuples(regression_metrics(pairs)) == [pytest.approx(metrics)]
    assert to_sorted_tuples(best_and_worst(pairs), "case_kind", "unit") == [
        ("best", best),
        ("worst", 4),
    ]


def test_cap_preserves_nulls_and_negative_values(spark):
    pairs = make_df(spark, PAIRS_SCHEMA, [(1, None, -3), (2, 126, None)])
    assert to_sorted_tuples(cap_rul_and_prediction(pairs, 125)) == [
        (1, None, -3),
        (2, 125, None),
    ]


@pytest.mark.parametrize(
    ("rows", "r2"),
    [
        ([], None),
        ([(1, 5, 5)], None),
        ([(1, 5, 5), (2, 5, 5)], 1),
        ([(1, 5, 5), (2, 5, 6)], 0),
    ],
)
def test_r2_without_target_variance(spark, rows, r2):
    assert regression_metrics(make_df(spark, PAIRS_SCHEMA, rows)).first().r2 == r2


def test_parity_series_is_indexed_in_unit_order(spark):
    series = parity_series(make_df(spark, PAIRS_SCHEMA, ROWS[::-1]))
    assert to_sorted_tuples(series, "unit", "position_no", "line_end") == [
        (unit, unit - 1, 140) for unit in (1, 2, 3, 4)
    ]


def assert_close_to_reference_bootstrap(errors, n_scored, rmse, ci_lower, ci_upper):
    assert (n_scored, rmse) == (len(errors), pytest.approx(np.sqrt(np.mean(errors**2))))
    assert errors.min() - 1e-9 <= ci_lower <= ci_upper <= errors.max() + 1e-9
    if n_scored >= 100:
        rng = np.random.default_rng(0)
        resampled_rmses = [
            np.sqrt(np.mean(rng.choice(errors, n_scored) ** 2)) for _ in range(5000)
        ]
        expected_ci = np.percentile(resampled_rmses, [2.5, 97.5])
        assert (ci_lower, ci_upper) == pytest.approx(
            expected_ci, abs=0.1 * (expected_ci[1] - expected_ci[0])
        )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_bootstrap_intervals_of_logged_runs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pairs = run_sql(data_dir, EVALUATION_PAIRS).to_pandas()
    intervals = to_sorted_tuples(rmse_bootstrap_interval(spark, data_dir))
    assert [run_id for run_id, *_ in intervals] == sorted(set(pairs.run_id))
    for run_id, *interval in intervals:
        errors = (pairs.prediction - pairs.rul)[pairs.run_id == run_id].abs().to_numpy()
        assert_close_to_reference_bootstrap(errors, *interval)


def test_bootstrap_interval_with_many_machines_per_bucket(spark):
    errors = np.random.default_rng(1).exponential(20, 20_000)
    pairs = make_df(
        spark, PAIRS_SCHEMA, [(unit, 0, error) for unit, error in enumerate(errors)]
    )
    assert_close_to_reference_bootstrap(errors, *bootstrap_rmse(pairs).first())
