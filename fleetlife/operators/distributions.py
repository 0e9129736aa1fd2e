"""Data profiling: a preview, the remaining useful life (RUL) distribution, sensor quantiles and feature drift."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.functions.expressions import name_at
from fleetlife.operators.columns import (
    missing_as_null,
    stack_columns,
    append_null_row,
    with_summary,
)
from fleetlife.operators.histories import last_cycles
from fleetlife.operators.labels import remaining_cycles, label_stored_rows
from fleetlife.operators.ordering import running_totals, get_top_n
from fleetlife.schema import RAW_FEATURES, SENSORS
from fleetlife.storage import materialize

HISTOGRAM_BINS = 30

# Beyond this many bandwidths from its centre, the Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39


def table_shape(failed_df: DataFrame) -> DataFrame:
    """Return the exact row, column and machine counts of the labelled table, including its added `rul` column."""
    return failed_df.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(failed_df.columns) + 1).alias("n_columns"),
        F.count_distinct("unit").alias("n_units"),
    )


def labelled_preview(failed_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first `n` stored rows by unit and cycle, with a row number and `rul`."""
    preview_df = missing_as_null(
        get_top_n(failed_df, n, ["unit", "cycle_no"], "position_no")
    )
    joined_df = last_cycles(failed_df).join(F.broadcast(preview_df), "unit")
    return joined_df.select(
        "position_no", *failed_df.columns, remaining_cycles().alias("rul")
    )


def rul_frequencies(failed_df: DataFrame) -> DataFrame:
    """Count stored rows (`n_rows`) per uncapped `rul`. This is the only input the histogram and density need."""
    return materialize(
        label_stored_rows(failed_df).groupBy("rul").agg(F.count("*").alias("n_rows"))
    )


def rul_histogram(frequencies_df: DataFrame, n_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count rows in equal-width bins `lo <= rul < hi`, including empty bins. The last bin includes its `hi`."""
    margin_sql = "if(min(rul) = max(rul), 0.5D, 0D)"
    range_df = frequencies_df.selectExpr(
        f"min(rul) - {margin_sql} as start", f"max(rul) + {margin_sql} as stop"
    )
    lower_edges_sql = f"transform(sequence(0, {n_bins - 1}), i -> start + i * ((stop - start) / {n_bins}))"
    edges_df = range_df.selectExpr(f"array_append({lower_edges_sql}, stop) as edges")

    # Estimate the bin by division, then compare against the edges to correct rounding errors at bin boundaries.
    estimated_bin_sql = f"least(int((rul - edges[0]) / (edges[{n_bins}] - edges[0]) * {n_bins}), {n_bins - 1})"
    corrected_bin_sql = f"guess - int(rul < edges[guess]) + int(guess < {n_bins - 1} and rul >= edges[guess + 1])"
    binned_df = with_summary(frequencies_df, edges_df).withColumn(
        "guess", F.expr(estimated_bin_sql)
    )
    all_bins_df = frequencies_df.sparkSession.range(n_bins, numPartitions=1).selectExpr(
        "int(id)", "0L"
    )
    bin_counts_df = binned_df.selectExpr(
        f"{corrected_bin_sql} as bin_no", "n_rows"
    ).union(all_bins_df)
    return (
        with_summary(
            bin_counts_df.groupBy("bin_no").agg(F.sum("n_rows").alias("n_rows")),
            edges_df,
        )
        .selectExpr(
            "bin_no", "edges[bin_no] as lo", "edges[bin_no + 1] as hi", "n_rows"
        )
        .filter("lo is not null")
    )


def rul_density(
    frequencies_df: DataFrame, n_points: int = 200, n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth, both as a density and scaled to a histogram with `n_bins` bins.

    Returns no rows unless `rul` has at least two distinct values.
    """
    mean_df = frequencies_df.selectExpr(
        "sum(double(rul) * n_rows) / sum(n_rows) as mean"
    )
    stddev = "sqrt(try_divide(sum(n_rows * pow(rul - mean, 2)), sum(n_rows) - 1))"
    summary_df = with_summary(frequencies_df, mean_df).selectExpr(
        "sum(n_rows)", "min(rul)", "max(rul)", stddev
    )
    n, start, stop, stddev = summary_df.first()
    grid_df = frequencies_df.sparkSession.range(n_points, numPartitions=1).selectExpr(
        "int(id) as point_no"
    )
    if start == stop:
        return grid_df.selectExpr(
            "point_no", "0D as x", "0D as density", "0D as scaled_count"
        ).limit(0)

    bandwidth = stddev * n**-0.2
    step = (stop - start) / (n_points - 1)
    x = F.when(
        F.col("point_no") < n_points - 1, start + F.col("point_no") * step
    ).otherwise(stop)
    nearest_point = F.round((F.col("rul") - start) / step).cast("int")
    radius = math.ceil(_KERNEL_CUTOFF * bandwidth / step)
    support_points = F.sequence(
        F.greatest(nearest_point - radius, F.lit(0)),
        F.least(nearest_point + radius, F.lit(n_points - 1)),
    )
    distance = (x - F.col("rul")) / bandwidth
    mass = F.col("n_rows") * F.exp(distance * distance / -2)
    return (
        frequencies_df.withColumn("point_no", F.explode(support_points))
        .select("point_no", mass.alias("mass"))
        .union(grid_df.withColumn("mass", F.lit(0.0)))
        .groupBy("point_no")
        .agg((F.sum("mass") / (n * bandwidth * math.sqrt(math.tau))).alias("density"))
        .select("point_no", x.alias("x"), "density")
        .withColumn("scaled_count", F.col("density") * (n * (stop - start) / n_bins))
    )


def approximate_quantiles(
    cycles_df: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    sensors: Sequence[str] = SENSORS,
    sketch_size: int = 8000,
) -> DataFrame:
    """Compute each sensor's exact count, min and max, plus quantiles `p01`, ... from a mergeable KLL sketch.

    Each quantile is an observed reading. At the default sketch size, the normalized rank error is below
    0.04% with 99% confidence.
    """
    ranks_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles_sql = f"if(n_values > 0, kll_sketch_get_quantile_double(sketch, array({ranks_sql})), null)"
    return (
        stack_columns(append_null_row(cycles_df), sensors)
        .groupBy("column_no")
        .agg(
            F.count("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.kll_sketch_agg_double("value", sketch_size).alias("sketch"),
        )
        .withColumn("quantiles", F.expr(quantiles_sql))
        .select(
            name_at(sensors, "column_no").alias("sensor"),
            "n_values",
            "min_value",
            *(
                F.expr(f"quantiles[{i}] as p{percentile:02d}")
                for i, percentile in enumerate(percentiles)
            ),
            "max_value",
        )
    )


def feature_drift(
    train_df: DataFrame, test_df: DataFrame, feature_cols: Sequence[str] = RAW_FEATURES
) -> DataFrame:
    """Compute each feature's train and test counts and means, and the exact Kolmogorov-Smirnov statistic `ks`."""
    combined_df = train_df.selectExpr(*feature_cols, "true as in_train").union(
        test_df.selectExpr(*feature_cols, "false")
    )
    value_counts_df = (
        stack_columns(append_null_row(combined_df), feature_cols, keep=["in_train"])
        .groupBy("column_no", "value")
        .agg(
            F.expr("count(value) filter (where in_train) as train"),
            F.expr("count(value) filter (where not in_train) as test"),
        )
    )
    cdf_diff_sql = "abs(try_divide(running_train, total_train) - try_divide(running_test, total_test))"
    return (
        running_totals(value_counts_df, ["column_no"], "value", ["train", "test"])
        .groupBy(name_at(feature_cols, "column_no").alias("feature"))
        .agg(
            F.sum("train").alias("n_train"),
            F.sum("test").alias("n_test"),
            F.expr("try_divide(sum(value * train), sum(train)) as train_mean"),
            F.expr("try_divide(sum(value * test), sum(test)) as test_mean"),
            F.expr(f"max({cdf_diff_sql}) as ks"),
        )
    )
