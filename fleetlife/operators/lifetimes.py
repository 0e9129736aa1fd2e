"""Machine lifetime analysis: summary statistics, survival curve and age-based RUL estimates.

Machines are first counted by age, so the ordered steps process one row per age regardless of fleet size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.operators.histories import last_cycles
from fleetlife.operators.ordering import running_totals
from fleetlife.operators.segments import join_across_machines


def _machines_by_age(failed: DataFrame, in_service: DataFrame) -> DataFrame:
    failure_ages = last_cycles(failed, "age").withColumn("has_failed", F.lit(True))
    censored_ages = last_cycles(in_service, "age").withColumn(
        "has_failed", F.lit(False)
    )
    count_exprs = (
        F.count("*").alias("n_machines"),
        F.count_if("has_failed").alias("n_failed"),
    )
    return failure_ages.union(censored_ages).groupBy("age").agg(*count_exprs)


def lifetime_summary(failed: DataFrame) -> DataFrame:
    """Summarise lifetimes: count, mean, sample stddev, min, max and exact, linearly interpolated quartiles."""
    counts = last_cycles(failed, "life").groupBy("life").agg(F.count("*").alias("n"))
    cumulative = running_totals(
        counts.withColumn("lived", F.expr("double(life) * n")),
        [],
        "life",
        ["n", "lived"],
    )

    def percentile_expr(percent: int) -> Column:
        rank_sql = f"{percent / 100}D * (total_n - 1)"
        lower, upper = (
            f"min(life) filter (where running_n > {round_fn}({rank_sql}))"
            for round_fn in ("floor", "ceil")
        )
        return F.expr(
            f"{lower} + ({upper} - {lower}) * max({rank_sql} % 1) as p{percent}"
        )

    return cumulative.agg(
        F.expr("coalesce(sum(n), 0) as n_units"),
        F.expr("sum(lived) / sum(n) as mean_life"),
        F.expr(
            "sqrt(try_divide(sum(n * pow(life - total_lived / total_n, 2)), sum(n) - 1)) as std_life"
        ),
        F.min("life").alias("min_life"),
        *map(percentile_expr, (25, 50, 75)),
        F.max("life").alias("max_life"),
    )


def survival_curve(failed: DataFrame, in_service: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival probability at each observed failure age."""
    at_risk = (
        running_totals(_machines_by_age(failed, in_service), [], "age", ["n_machines"])
        .filter("n_failed > 0")
        .selectExpr(
            "age",
            "total_n_machines - running_n_machines + n_machines as n_at_risk",
            "n_failed",
        )
    )
    # All at-risk machines can fail only at the highest age, so coalescing ln(0) affects no later product.
    log_factors = at_risk.withColumn(
        "log_share", F.expr("coalesce(ln((n_at_risk - n_failed) / n_at_risk), 0)")
    )
    return running_totals(log_factors, [], "age", ["log_share"]).selectExpr(
        *at_risk.columns,
        "if(n_failed = n_at_risk, 0, exp(running_log_share)) as survival",
    )


def estimate_from_age(failed: DataFrame, in_service: DataFrame) -> DataFrame:
    """Estimate each in-service machine's RUL as the mean residual life of failed machines that reached its age."""
    age_counts = _machines_by_age(failed, in_service)
    lifetime_totals = age_counts.withColumn(
        "lived", F.expr("cast(age as decimal(19, 0)) * n_failed")
    )
    peer_totals = running_totals(
        lifetime_totals, [], "age", ["n_failed", "lived"]
    ).selectExpr(
        "age",
        "total_n_failed - running_n_failed + n_failed as n_peers",
        "total_lived - running_lived + lived as peers_lived",
    )
    total_rul_sql = "double(peers_lived - cast(age as decimal(19, 0)) * n_peers)"
    machines = join_across_machines(
        last_cycles(in_service, "age"), peer_totals, ["age"]
    )
    return machines.selectExpr(
        "unit", "age", "n_peers", f"try_divide({total_rul_sql}, n_peers) as prediction"
    )
