"""Helpers for selecting, cleaning and reshaping the columns of wide tables."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.functions.expressions import finite_or_null
from fleetlife.schema import EXCLUDED_SENSORS, UNIT_KEY, READINGS, SENSORS


def missing_as_null(df: DataFrame, columns: Sequence[str] = READINGS) -> DataFrame:
    """Replace NaN and infinite values with null, the only missing value that Spark's aggregates skip."""
    return df.withColumns({name: finite_or_null(name) for name in columns})


def select_readings(
    cycles_df: DataFrame, columns: Sequence[str] = SENSORS, by: Sequence[str] = UNIT_KEY
) -> DataFrame:
    """Select the key columns and the given readings (all sensors by default), with missing values as null."""
    return missing_as_null(cycles_df.selectExpr(*by, "cycle_no", *columns), columns)


def drop_excluded_sensors(
    cycles_df: DataFrame, excluded_sensors: Sequence[str] = EXCLUDED_SENSORS
) -> DataFrame:
    """Drop a fixed list of sensor columns. `audits.audit_constant_sensors` validates that list against the data."""
    return cycles_df.drop(*excluded_sensors)


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of the given columns."""
    return df.dropna(subset=list(columns))


def assemble_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add the MLlib vector column `features`, in the given column order and with NaN for missing values."""
    assembler = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features", handleInvalid="keep"
    )
    return assembler.transform(df)


def stack_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` to long format: the `keep` columns, a zero-based `column_no` and a nullable `value`.

    Aggregating in long format generates only a few small functions in codegen, regardless of the number of
    columns, and still benefits from partial aggregation before the shuffle.
    """
    long_df = df.selectExpr(
        *keep, f"posexplode(array({', '.join(columns)})) as (column_no, value)"
    )
    return missing_as_null(long_df, ["value"])


def append_null_row(df: DataFrame) -> DataFrame:
    """Append a row of nulls so that per-column aggregates report every column even when the input is empty."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).drop("id"), allowMissingColumns=True
    )


def with_summary(df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row using a scalar subquery."""
    summary_struct = summary_df.select(F.struct(*summary_df.columns)).scalar()
    return df.withColumn("summary", summary_struct).selectExpr(*df.columns, "summary.*")
