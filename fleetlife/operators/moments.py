"""Single-pass means, variances and co-moments for every pair of columns.

Each task reduces its Arrow batches to partial sums by matrix multiplication, and Spark merges the results.
Equivalent SQL aggregates would update several hundred aggregation buffers for every row.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.functions.arrays import to_arrow_array, arrow_to_matrix, unpack_to_matrix
from fleetlife.functions.expressions import pack_columns
from fleetlife.operators.columns import (
    drop_incomplete_rows,
    missing_as_null,
    append_null_row,
)

_PER_SIDE_STATS = ("mean", "squares", "low", "high")
_TASK_COLUMNS = (
    "n",
    "products",
    *(f"{name}_{side}" for name in _PER_SIDE_STATS for side in "ab"),
)


def _pairwise_extreme(values: np.ndarray, reducer: np.ufunc) -> np.ndarray:
    """Return, at (a, b), the min or max of column a where b is non-null. Complete rows count for every b."""
    is_complete = ~np.isnan(values).any(axis=0)
    incomplete = values[:, ~is_complete]
    complete_extremes = reducer.reduce(values[:, is_complete], axis=1, initial=np.nan)
    incomplete_extremes = [
        reducer.reduce(incomplete[:, ~np.isnan(column)], axis=1, initial=np.nan)
        for column in incomplete
    ]
    return reducer(complete_extremes, incomplete_extremes).T


def _task_moments(
    batches: Iterator[pa.RecordBatch], n_cols: int
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's moments. Matrix entry (a, b) describes column a where both a and b are non-null."""
    n, sums, squares, products = np.zeros((4, n_cols, n_cols))
    mins, maxs = np.full((2, n_cols, n_cols), np.nan)
    # Centre the values to avoid catastrophic cancellation when the mean is large and the variance small.
    centre = np.full((n_cols, 1), np.nan)
    for batch in batches:
        values = unpack_to_matrix(batch[0], n_cols)
        is_valid = ~np.isnan(values)
        for col_idx in np.flatnonzero(np.isnan(centre[:, 0]) & is_valid.any(axis=1)):
            centre[col_idx] = np.median(values[col_idx, is_valid[col_idx]])
        centred = np.where(is_valid, values - centre, 0.0)
        mask = is_valid.astype(np.float64)
        n += mask @ mask.T
        sums += centred @ mask.T
        squares += (centred * centred) @ mask.T
        products += centred @ centred.T
        mins = np.fmin(mins, _pairwise_extreme(values, np.fmin))
        maxs = np.fmax(maxs, _pairwise_extreme(values, np.fmax))

    mean_offset = sums / np.where(n > 0, n, np.nan)
    per_side_stats = (centre + mean_offset, squares - sums * mean_offset, mins, maxs)
    matrices = (
        n,
        products - sums * mean_offset.T,
        *(m for matrix in per_side_stats for m in (matrix, matrix.T)),
    )
    columns = [
        to_arrow_array(matrix.ravel())
        for matrix in (*np.indices(n.shape, dtype=np.int32), *matrices)
    ]
    yield pa.record_batch(columns, names=["a", "b", *_TASK_COLUMNS])


def pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `mean_a`, population `covariance` and Pearson `correlation` for the columns at indices `a` and `b`,
    over the `n` rows where both are non-null. The correlation is null if either is constant over those rows.
    """
    packed = append_null_row(missing_as_null(df, columns)).select(
        pack_columns(columns).alias("readings")
    )
    schema = ", ".join(
        ["a int", "b int", *(f"{name} double" for name in _TASK_COLUMNS)]
    )
    n_cols = len(columns)
    partial_moments = packed.mapInArrow(
        lambda batches: _task_moments(batches, n_cols), schema
    )

    def pooled_sum_sql(within_col: str, x: str, y: str) -> str:
        between_sql = f"sum(n * d_{x} * d_{y}) - try_divide(sum(n * d_{x}) * sum(n * d_{y}), sum(n))"
        return f"sum({within_col}) + {between_sql} as {within_col}"

    pair_window = Window.partitionBy("a", "b")
    offsets = {
        f"d_{side}": F.col(f"mean_{side}") - F.min(f"mean_{side}").over(pair_window)
        for side in "ab"
    }
    agg_exprs = (
        "bigint(sum(n)) as n",
        "min(mean_a) + try_divide(sum(n * d_a), sum(n)) as mean_a",
        "min(low_a) < max(high_a) and min(low_b) < max(high_b) as both_vary",
        pooled_sum_sql("squares_a", "a", "a"),
        pooled_sum_sql("squares_b", "b", "b"),
        pooled_sum_sql("products", "a", "b"),
    )
    return (
        partial_moments.withColumns(offsets)
        .groupBy("a", "b")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "a",
            "b",
            "n",
            "mean_a",
            "if(both_vary, products / n, 0) as covariance",
            "if(both_vary, if(a = b, 1, try_divide(products, sqrt(squares_a * squares_b))), null) as correlation",
        )
    )


@dataclass(frozen=True)
class JointMoments:
    """Sufficient statistics for least squares and PCA. Constant columns have zero standard deviation."""

    n_rows: int
    means: np.ndarray
    deviations: np.ndarray
    correlations: np.ndarray


def joint_moments(df: DataFrame, columns: Sequence[str]) -> JointMoments:
    """Compute moments over rows with no missing `columns`. Collects one row per column pair to the driver."""
    complete_rows = drop_incomplete_rows(missing_as_null(df, columns), columns)
    pairs = (
        pairwise_moments(complete_rows, columns)
        .toArrow()
        .sort_by([("a", "ascending"), ("b", "ascending")])
    )
    stats = arrow_to_matrix(
        pairs[name] for name in ("mean_a", "covariance", "correlation")
    )
    means, covariances, correlations = np.nan_to_num(stats).reshape(
        3, len(columns), len(columns)
    )
    return JointMoments(
        pairs["n"][0].as_py(),
        means.diagonal(),
        np.sqrt(covariances.diagonal()),
        correlations,
    )
