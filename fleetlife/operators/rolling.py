"""Rolling mean and standard deviation of each machine's sensor readings.

Spark partitions and sorts the histories; the window statistics are computed on Arrow batches. Spark's
window operator re-aggregates the entire sliding frame for every row, outside whole-stage codegen,
which is an order of magnitude slower for 14 sensors and a 30-row window.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fleetlife.functions.arrays import to_arrow_array, unpack_to_matrix
from fleetlife.functions.expressions import all_not_null, pack_columns
from fleetlife.functions.windows import before_last_full_window, sliding_mean_and_std
from fleetlife.operators.columns import select_readings
from fleetlife.operators.histories import last_valid_values
from fleetlife.operators.segments import (
    SEGMENT_COLUMNS,
    last_distinct_cycles,
    split_histories,
)
from fleetlife.schema import DEFAULT_FEATURES, UNIT_KEY, FeatureSpec


def rolling_features(
    cycles: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURES,
    by: Sequence[str] = UNIT_KEY,
) -> DataFrame:
    """Compute the features for every distinct cycle, along with the machine's `last_cycle`.

    Windows are row-based, so they span gaps in the cycles. The mean and standard deviation are null if
    any reading in the window is missing.
    """
    return compute_segment_features(build_feature_segments(cycles, spec, by), spec, by)


def latest_features(
    cycles: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURES,
    by: Sequence[str] = UNIT_KEY,
) -> DataFrame:
    """Return one row per machine with its highest `cycle_no` and each feature's last non-null value."""
    readings = select_readings(cycles, spec.inputs, by)
    can_skip = _precedes_full_window(spec, by, all_not_null(spec.inputs))
    segments = split_histories(readings, by, spec.window - 1, skip=can_skip)
    return last_valid_values(
        compute_segment_features(segments, spec, by, only_ends=True), spec.names, by
    )


def window_features(
    windows: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURES,
    by: Sequence[str] = UNIT_KEY,
) -> DataFrame:
    """Compute the features for each machine's last cycle, given only its last `spec.window` rows.

    Results are bit-identical to `rolling_features`, so a model takes the same tree splits as in training.
    """
    cycle_window = Window.partitionBy(*by).orderBy("cycle_no")
    is_last = F.lead("cycle_no").over(cycle_window).isNull()
    segment_cols = {
        "segment": F.lit(0),
        "position": F.row_number().over(cycle_window),
        "is_context": ~is_last,
    }
    return compute_segment_features(
        windows.select(*by, "cycle_no", *spec.inputs).withColumns(segment_cols),
        spec,
        by,
    )


def get_last_windows(
    cycles: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURES,
    by: Sequence[str] = UNIT_KEY,
) -> DataFrame:
    """Return each machine's last `spec.window` distinct cycles. Rows known to be older are not shuffled."""
    readings = select_readings(cycles, spec.inputs, by)
    return last_distinct_cycles(
        readings, spec.window, by, skip=_precedes_full_window(spec, by, F.lit(True))
    )


def build_feature_segments(
    cycles: DataFrame, spec: FeatureSpec, by: Sequence[str] = UNIT_KEY
) -> DataFrame:
    """Split the readings that `spec` requires into segments with enough context rows for its window."""
    return split_histories(
        select_readings(cycles, spec.inputs, by), by, context_rows=spec.window - 1
    )


def compute_segment_features(
    segments: DataFrame,
    spec: FeatureSpec,
    by: Sequence[str] = UNIT_KEY,
    *,
    only_ends: bool = False
) -> DataFrame:
    """Replace the readings in `split_histories` output with features, and drop the context rows.

    With `only_ends`, keep only the rows that may contain a feature's last non-null value.
    """
    carried_fields = [
        field
        for field in segments.schema
        if field.name not in (*spec.inputs, *SEGMENT_COLUMNS)
    ]
    schema = StructType(
        [*carried_fields, *(StructField(name, DoubleType()) for name in spec.names)]
    )
    carried_cols = [field.name for field in carried_fields]
    sorted_segments = segments.sortWithinPartitions(*by, "segment", "cycle_no")
    packed = sorted_segments.select(
        *carried_cols,
        "position",
        "is_context",
        pack_columns(spec.inputs).alias("readings")
    )
    return packed.mapInArrow(
        partial(
            _compute_rolling_batches,
            spec=spec,
            carried=carried_cols,
            only_ends=only_ends,
        ),
        schema,
    )


def _precedes_full_window(
    spec: FeatureSpec, by: Sequence[str], is_complete_expr: Column
) -> Column:
    """Flag rows that are followed, in the same batch, by a full window of complete, consecutive cycles.

    No other row can fall inside such a window, so it determines all features and earlier rows can be skipped.
    If the table is stored in machine and cycle order, only the end of each history is shuffled.
    """

    @F.arrow_udf("boolean")
    def precedes_window(*columns: pa.Array) -> pa.Array:
        cycle, is_complete, *keys = (
            column.to_numpy(zero_copy_only=False) for column in columns
        )
        is_new_machine = np.append(
            True, np.any([key[1:] != key[:-1] for key in keys], axis=0)
        )
        return pa.array(
            before_last_full_window(cycle, is_complete, is_new_machine, spec.window)
        )

    return precedes_window.asNondeterministic()("cycle_no", is_complete_expr, *by)


def _compute_rolling_batches(
    batches: Iterator[pa.RecordBatch],
    spec: FeatureSpec,
    carried: list[str],
    only_ends: bool,
) -> Iterator[pa.RecordBatch]:
    """Compute features over a sorted partition, buffering one batch and the preceding `spec.window - 1` rows."""
    lookback = np.full((len(spec.sensors), spec.window - 1), np.nan)
    for batch in batches:
        settings, sensors = np.split(
            unpack_to_matrix(batch["readings"], len(spec.inputs)), [len(spec.settings)]
        )
        sensors = np.hstack([lookback, sensors])
        lookback = sensors[:, batch.num_rows :]
        position = batch["position"].to_numpy()
        features = list(settings)
        for sensor in sensors:
            statistics = sliding_mean_and_std(sensor, spec.window)
            features += [
                np.where(position >= spec.window, values, np.nan)
                for values in statistics
            ]

        keep_mask = ~batch["is_context"].to_numpy(zero_copy_only=False)
        if only_ends:
            is_missing = np.isnan(features)
            keep_mask[:-1] &= (position[1:] == 1) | (
                is_missing[:, 1:] & ~is_missing[:, :-1]
            ).any(axis=0)
        columns = [
            *batch.select(carried).filter(keep_mask).columns,
            *(to_arrow_array(f[keep_mask]) for f in features),
        ]
        yield pa.record_batch(columns, names=[*carried, *spec.names])
