"""Prediction accuracy metrics. Inputs contain `unit`, `rul` and `prediction`; `by` identifies the estimator."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.functions.expressions import (
    absolute_error,
    clip_upper,
    mae,
    prediction_error,
    r2,
    rmse,
)
from fleetlife.operators.columns import drop_incomplete_rows, with_summary
from fleetlife.operators.ordering import number_rows
from fleetlife.operators.segments import join_across_machines

_PAIR_COLUMNS = ("rul", "prediction")

# Poisson(1) CDF, truncated where it becomes indistinguishable from 1 at 32-bit resolution.
_POISSON_CDF = tuple(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
)


@dataclass(frozen=True)
class AccuracyGoals:
    """Accuracy thresholds that a model is expected to beat."""

    max_rmse: float = 25.0
    min_r2: float = 0.6


def cap_rul_and_prediction(df: DataFrame, cap: Column | int | None) -> DataFrame:
    """Clip `rul` and `prediction` to the upper bound `cap`. Negative predictions are unchanged."""
    return df.withColumns({name: clip_upper(name, cap) for name in _PAIR_COLUMNS})


def regression_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `rmse`, `mae` and `r2` over the `n_scored` rows that have both a label and a prediction."""
    return df.groupBy(*by).agg(
        F.count(prediction_error()).alias("n_scored"),
        rmse().alias("rmse"),
        mae().alias("mae"),
        r2().alias("r2"),
    )


def compare_to_goals(
    metrics: DataFrame, goals: AccuracyGoals = AccuracyGoals()
) -> DataFrame:
    """Add each goal and a flag for whether it is met. The flag is null if the metric is null."""
    return metrics.withColumns(
        {
            "rmse_goal": F.lit(goals.max_rmse),
            "meets_rmse": F.col("rmse") < goals.max_rmse,
            "r2_goal": F.lit(goals.min_r2),
            "meets_r2": F.col("r2") > goals.min_r2,
        }
    )


def compare_to_prior(metrics: DataFrame) -> DataFrame:
    """Add `improvement` and `caps_differ`, derived from `rmse`, `rul_cap`, `prior_rmse` and `prior_cap`.

    Capping can only reduce errors, so `improvement` is not meaningful when the caps differ.
    """
    return metrics.selectExpr(
        "*",
        "prior_rmse - rmse as improvement",
        "rul_cap is distinct from prior_cap as caps_differ",
    )


def parity_series(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return parity plot data, indexed by `position_no` in unit order, with the identity line's endpoint."""
    pairs = drop_incomplete_rows(df, _PAIR_COLUMNS).select(*by, "unit", *_PAIR_COLUMNS)
    numbered = number_rows(pairs, by, "unit", "place")
    line_ends = numbered.groupBy(*by).agg(
        F.max(F.greatest(*_PAIR_COLUMNS)).alias("line_end")
    )
    series = numbered.select(
        *by,
        "unit",
        F.expr("place - 1 as position_no"),
        *_PAIR_COLUMNS,
        absolute_error().alias("abs_error"),
    )
    return (
        join_across_machines(series, line_ends, by)
        if by
        else with_summary(series, line_ends)
    )


def best_and_worst(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the machines with the lowest and highest absolute error, breaking ties by lowest unit."""
    pairs = drop_incomplete_rows(df, _PAIR_COLUMNS).withColumn(
        "abs_error", absolute_error()
    )
    case_exprs = (
        f"min_by(struct('{kind}' as case_kind, unit, rul, prediction, abs_error), struct({sort_key}, unit))"
        for kind, sort_key in (("best", "abs_error"), ("worst", "-abs_error"))
    )
    extremes = pairs.groupBy(*by).agg(F.array(*map(F.expr, case_exprs)).alias("cases"))
    return extremes.select(*by, F.inline(F.array_compact("cases")))


def bootstrap_rmse(
    df: DataFrame,
    by: Sequence[str] = (),
    confidence: float = 0.95,
    n_resamples: int = 4000,
    n_buckets: int = 1024,
    seed: int = 42,
) -> DataFrame:
    """Compute the exact `rmse` and a percentile bootstrap confidence interval from `rmse_lo` to `rmse_hi`.

    Uses the bucketed Poisson bootstrap (Chamandy et al., 2012): machines are aggregated into hash
    buckets, and each resample gives every bucket a Poisson(1) weight. All label/prediction pairs
    contribute, but the resampling cost is independent of fleet size.
    """
    bucket = F.pmod(F.xxhash64("unit", F.lit(seed)), F.lit(n_buckets))
    bucket_totals = (
        drop_incomplete_rows(df, _PAIR_COLUMNS)
        .groupBy(*by, bucket.alias("bucket"))
        .agg(
            F.count("*").alias("n"),
            F.sum(prediction_error() * prediction_error()).alias("squares"),
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    # Resample 0 gives every bucket weight 1, so the same aggregation also yields the exact metrics.
    weight_sql = " + ".join(
        f"int(draw >= {round(probability * 2**32)}L)" for probability in _POISSON_CDF
    )
    resamples = (
        bucket_totals.selectExpr(
            "*", f"explode(sequence(0, {n_resamples})) as resample"
        )
        .selectExpr(
            "*", f"shiftrightunsigned(xxhash64(bucket, resample, {seed}), 32) as draw"
        )
        .selectExpr("*", f"if(resample = 0, 1, {weight_sql}) as times")
        .groupBy(*by, "resample")
        .agg(F.expr("sum(times * n) as n"), F.expr("sum(times * squares) as squares"))
        .withColumn("rmse", F.expr("sqrt(try_divide(squares, n))"))
    )
    return resamples.groupBy(*by).agg(
        F.expr("max(n) filter (where resample = 0) as n_scored"),
        F.expr("max(rmse) filter (where resample = 0) as rmse"),
        F.expr(
            f"percentile(rmse, {(1 - confidence) / 2}D) filter (where resample > 0) as rmse_lo"
        ),
        F.expr(
            f"percentile(rmse, {(1 + confidence) / 2}D) filter (where resample > 0) as rmse_hi"
        ),
    )


def alert_quality(
    df: DataFrame, by: Sequence[str] = (), horizons: Sequence[int] = (15, 30, 60)
) -> DataFrame:
    """Compute precision and recall for the alert "predicted to fail within `horizon` cycles".

    A false negative means an in-service failure and a false positive needless downtime; RMSE captures neither.
    """
    return (
        drop_incomplete_rows(df, _PAIR_COLUMNS)
        .withColumn("horizon", F.explode(F.lit(list(horizons))))
        .groupBy(*by, "horizon")
        .agg(
            F.expr("count_if(rul <= horizon and prediction <= horizon) as n_caught"),
            F.expr("count_if(rul <= horizon and prediction > horizon) as n_missed"),
            F.expr(
                "count_if(rul > horizon and prediction <= horizon) as n_false_alarms"
            ),
        )
        .selectExpr(
            "*",
            "try_divide(n_caught, n_caught + n_false_alarms) as alert_precision",
            "try_divide(n_caught, n_caught + n_missed) as alert_recall",
        )
    )
