"""Builders for model training and scoring datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetlife.operators.columns import (
    drop_incomplete_rows,
    drop_excluded_sensors,
    missing_as_null,
)
from fleetlife.operators.labels import remaining_cycles, label_cycles, with_capped_rul
from fleetlife.operators.rolling import latest_features, rolling_features
from fleetlife.schema import (
    DEFAULT_FEATURES,
    SELECTED_SENSORS,
    UNIT_KEY,
    RUL_CAP,
    SETTINGS,
    FeatureSpec,
    get_sensors_excluding,
)


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the two DataFrames, adding a leading `split` column set to 'train' or 'test'."""
    return train_df.selectExpr("'train' as split", "*").unionByName(
        test_df.selectExpr("'test' as split", "*")
    )


def build_raw_training_set(
    failed_df: DataFrame, sensors: Sequence[str] = SELECTED_SENSORS
) -> DataFrame:
    """Return the settings, sensors and `rul` for every distinct cycle of failed machines, including incomplete ones."""
    feature_cols = (*SETTINGS, *sensors)
    readings_df = missing_as_null(
        drop_excluded_sensors(failed_df, get_sensors_excluding(sensors)), feature_cols
    )
    return label_cycles(readings_df).select("unit", "cycle_no", *feature_cols, "rul")


def build_training_set(
    failed_df: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURES,
    rul_cap: int | None = RUL_CAP,
    by: Sequence[str] = UNIT_KEY,
) -> DataFrame:
    """Return the cycles of failed machines that have all features in `spec.names`, with `rul` and `rul_capped`.

    Labels are based on the history before any rows are dropped, and share a single shuffle with the features.
    """
    return label_features(rolling_features(failed_df, spec, by), spec, rul_cap)


def label_features(
    features_df: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURES,
    rul_cap: int | None = RUL_CAP,
) -> DataFrame:
    """Produce the output of `build_training_set` from precomputed rolling features of failed machines."""
    complete_df = drop_incomplete_rows(features_df, spec.names)
    return with_capped_rul(
        complete_df.withColumn("rul", remaining_cycles()).drop("last_cycle"), rul_cap
    )


def build_capped_training_set(
    failed_df: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURES,
    rul_cap: int | None = RUL_CAP,
) -> DataFrame:
    """Return the output of `build_training_set` with only the capped label, renamed to `rul` for evaluation."""
    return (
        build_training_set(failed_df, spec, rul_cap)
        .drop("rul")
        .withColumnRenamed("rul_capped", "rul")
    )


def build_scoring_set(
    in_service_df: DataFrame,
    truth_df: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURES,
    rul_cap: int | None = RUL_CAP,
    by: Sequence[str] = UNIT_KEY,
) -> DataFrame:
    """Return one row per in-service machine with the training set's columns; labels are null without ground truth."""
    latest_df = latest_features(in_service_df, spec, by)
    return with_capped_rul(
        latest_df.join(truth_df.select(*by, "rul"), list(by), "left"), rul_cap
    )
