"""Evaluate a log of estimates made by multiple estimators ("runs") for in-service machines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.functions.expressions import (
    bias,
    clip_upper,
    mae,
    rmse,
    root_mean_square,
)
from fleetlife.operators.columns import (
    drop_incomplete_rows,
    missing_as_null,
    with_summary,
)
from fleetlife.operators.evaluation import (
    AccuracyGoals,
    regression_metrics,
    compare_to_goals,
    compare_to_prior,
    cap_rul_and_prediction,
)
from fleetlife.operators.histories import last_cycles
from fleetlife.operators.labels import label_service_cycles
from fleetlife.operators.segments import join_across_machines, join_per_machine
from fleetlife.schema import RUL_CAP


def get_latest_estimates(forecast_log: DataFrame) -> DataFrame:
    """Return the latest estimate per run, unit and cycle. An invalid estimate still supersedes earlier ones."""
    keys = [
        name
        for name in forecast_log.columns
        if name not in ("forecast_id", "prediction")
    ]
    latest = forecast_log.groupBy(*keys).agg(
        F.max_by("prediction", "forecast_id").alias("prediction")
    )
    return missing_as_null(latest, ["prediction"])


def evaluation_points(in_service: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return the points to evaluate: the last `cycle_no` of each machine whose true `rul` is known."""
    return last_cycles(in_service, "cycle_no").join(
        ground_truth.filter("rul is not null"), "unit"
    )


def join_with_truth(
    forecast_log: DataFrame, eval_points: DataFrame, runs: DataFrame
) -> DataFrame:
    """Join valid latest estimates to labels at the evaluation points, capping both at the run's `rul_cap`.

    Estimates for other cycles make up most of the log, so they are filtered out before aggregation.
    """
    joined = join_per_machine(
        forecast_log, eval_points.withColumnRenamed("cycle_no", "last_cycle")
    )
    pairs = drop_incomplete_rows(
        get_latest_estimates(joined.filter("cycle_no = last_cycle")), ["prediction"]
    )
    with_caps = join_across_machines(
        pairs, runs.select("run_id", "rul_cap"), ["run_id"]
    )
    return cap_rul_and_prediction(with_caps, F.col("rul_cap")).select(
        "run_id", "unit", "rul", "prediction", "rul_cap"
    )


def _metrics_for_all_runs(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    return runs.join(regression_metrics(pairs, ["run_id"]), "run_id", "left").fillna(
        0, "n_scored"
    )


def run_metrics(pairs: DataFrame, runs: DataFrame, in_service: DataFrame) -> DataFrame:
    """Compute accuracy metrics and the number of unscored in-service machines for each run."""
    fleet_size = in_service.agg(F.count_distinct("unit").alias("n_units"))
    return with_summary(_metrics_for_all_runs(pairs, runs), fleet_size).selectExpr(
        "run_id", "n_scored", "n_units - n_scored as n_unscored", "rmse", "mae", "r2"
    )


def compare_runs_to_goals(
    pairs: DataFrame, runs: DataFrame, goals: AccuracyGoals = AccuracyGoals()
) -> DataFrame:
    """Compare each run to the accuracy goals and to its prior run, if it has one."""
    metrics = _metrics_for_all_runs(pairs, runs)
    prior_metrics = metrics.selectExpr(
        "run_id as prior_id", "rmse as prior_rmse", "rul_cap as prior_cap"
    )
    comparison = compare_to_prior(
        metrics.join(prior_metrics, F.expr("prior_run_id = prior_id"), "left")
    )
    return compare_to_goals(comparison, goals).selectExpr(
        "run_id",
        "rmse",
        "r2",
        "meets_rmse",
        "meets_r2",
        "prior_rmse",
        "improvement",
        "if(prior_id is null, null, caps_differ) as caps_differ",
    )


def compare_runs_pairwise(pairs: DataFrame) -> DataFrame:
    """Compare each pair of runs on the machines that both scored, using the lower of their caps.

    A machine has at most one row per run, so the self-join scales linearly with fleet size.
    """
    left, right = (
        pairs.selectExpr(
            "unit",
            f"run_id as run_{side}",
            f"rul_cap as cap_{side}",
            f"rul as rul_{side}",
            f"prediction as prediction_{side}",
        )
        for side in "ab"
    )
    cap = F.least("cap_a", "cap_b")
    error_a, error_b = (
        F.abs(clip_upper(f"prediction_{side}", cap) - clip_upper(f"rul_{side}", cap))
        for side in "ab"
    )
    return (
        left.join(right, "unit")
        .filter("run_a < run_b")
        .groupBy("run_a", "run_b", cap.alias("common_cap"))
        .agg(
            F.count("*").alias("n_units"),
            root_mean_square(error_a).alias("rmse_a"),
            root_mean_square(error_b).alias("rmse_b"),
            F.count_if(error_a < error_b).alias("wins_a"),
            F.count_if(error_b < error_a).alias("wins_b"),
        )
    )


def error_by_horizon(
    forecast_log: DataFrame,
    in_service: DataFrame,
    ground_truth: DataFrame,
    band_cycles: int = 25,
    cap: int = RUL_CAP,
) -> DataFrame:
    """Compute bias, MAE and RMSE across all logged cycles, grouped by run and band of true RUL."""
    labels = label_service_cycles(in_service, ground_truth)
    pairs = drop_incomplete_rows(
        get_latest_estimates(forecast_log).join(labels, ["unit", "cycle_no"]),
        ["rul", "prediction"],
    )
    return (
        cap_rul_and_prediction(pairs, cap)
        .groupBy("run_id", F.expr(f"rul - pmod(rul, {band_cycles}) as band_start"))
        .agg(
            F.count("*").alias("n_forecasts"),
            bias().alias("bias"),
            mae().alias("mae"),
            rmse().alias("rmse"),
        )
    )
