"""Scalar and aggregate expressions shared by the operators.

Expressions built once per reading column are written as SQL strings: each takes a single JVM call,
whereas the Column API takes dozens.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null (Spark orders NaN above infinity)."""
    return F.expr(f"if(abs({col_name}) < double('Infinity'), {col_name}, null)")


def pack_columns(col_names: Sequence[str]) -> Column:
    """Pack columns into one array of doubles, which transfers to `mapInArrow` twice as fast."""
    return F.expr(f"cast(array({', '.join(col_names)}) as array<double>)")


def count_nulls(col_names: Sequence[str]) -> Column:
    """Count the nulls across the given columns in each row."""
    return F.expr(" + ".join(f"int({col_name} is null)" for col_name in col_names))


def all_not_null(col_names: Sequence[str]) -> Column:
    """Return whether all of the given columns are non-null."""
    return count_nulls(col_names) == 0


def clip_upper(col_name: str, cap: Column | int | None) -> Column:
    """Clip a column to an upper bound. Unlike `least`, this preserves nulls. A null cap is a no-op."""
    value = F.col(col_name)
    return value if cap is None else F.when(value > cap, cap).otherwise(value)


def prediction_error() -> Column:
    """Return `prediction - rul`, which is positive when a machine fails sooner than predicted."""
    return F.expr("prediction - rul")


def absolute_error() -> Column:
    """Return the absolute prediction error."""
    return F.abs(prediction_error())


def utc_date(col_name: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({col_name}) / 86400)))")


def name_at(names: Sequence[str], index_col: str) -> Column:
    """Look up the entry of `names` at the zero-based index in `index_col`."""
    quoted = ", ".join(f"'{name}'" for name in names)
    return F.expr(f"array({quoted})[{index_col}]")


def is_non_constant(col_name: str) -> Column:
    """Aggregate: whether the values differ. Exact, unlike a variance check, which has rounding error."""
    return F.expr(f"min({col_name}) < max({col_name})")


def pearson(x: str, y: str) -> Column:
    """Aggregate: Pearson correlation over non-null pairs, or null if either column is constant over them.

    Spark's built-in `corr` raises on a constant column in ANSI mode.
    """
    non_null_filter = f"filter (where {x} is not null and {y} is not null)"
    is_defined = " and ".join(
        f"min({name}) {non_null_filter} < max({name}) {non_null_filter}"
        for name in (x, y)
    )
    denominator = f"sqrt(regr_sxx({y}, {x})) * sqrt(regr_syy({y}, {x}))"
    return F.expr(
        f"if({is_defined}, try_divide(regr_sxy({y}, {x}), {denominator}), null)"
    )


def root_mean_square(value: Column) -> Column:
    """Aggregate: the square root of the mean of the squared values."""
    return F.sqrt(F.avg(value * value))


def rmse() -> Column:
    """Aggregate: root mean squared error over rows with non-null `rul` and `prediction`."""
    return root_mean_square(prediction_error())


def mae() -> Column:
    """Aggregate: mean absolute error over rows with non-null `rul` and `prediction`."""
    return F.avg(absolute_error())


def bias() -> Column:
    """Aggregate: mean signed error over rows with non-null `rul` and `prediction`."""
    return F.avg(prediction_error())


def r2() -> Column:
    """Aggregate: coefficient of determination.

    Null for fewer than two rows. Constant labels have zero variance, so a perfect fit scores 1 and any other 0.
    """
    label = F.expr("if(prediction is null, null, rul)")
    mse = F.avg(prediction_error() * prediction_error())
    return (
        F.when(F.count(label) < 2, None)
        .when(F.min(label) == F.max(label), (mse == 0).cast("double"))
        .otherwise(1 - F.try_divide(mse, F.var_pop(label)))
    )
