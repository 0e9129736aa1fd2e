"""Data quality checks on histories, sensors and ground truth, to run before relying on a model."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.functions.expressions import all_not_null, name_at
from fleetlife.operators.columns import select_readings, stack_columns, append_null_row
from fleetlife.operators.histories import last_cycles
from fleetlife.operators.segments import (
    SEGMENT_COLUMNS,
    rows_since,
    segment_window,
    split_histories,
)
from fleetlife.schema import (
    DEFAULT_FEATURES,
    EXCLUDED_SENSORS,
    UNIT_KEY,
    SENSORS,
    FeatureSpec,
)


def audit_history_quality(
    cycles_df: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURES,
    by: Sequence[str] = UNIT_KEY,
) -> DataFrame:
    """Report duplicates, gaps, incomplete cycles and cycles with all rolling features for each machine.

    Only two flags per row are shuffled, not the readings.
    """
    flags_df = select_readings(cycles_df, spec.inputs, by).select(
        *by,
        "cycle_no",
        all_not_null(spec.sensors).alias("has_sensors"),
        all_not_null(spec.inputs).alias("is_complete"),
    )
    consecutive_valid_rows = F.coalesce(
        rows_since(~F.col("has_sensors"), by), "position"
    )
    checked_df = split_histories(
        flags_df, by, context_rows=spec.window - 1
    ).withColumns(
        {
            "gap": F.col("cycle_no") - F.lag("cycle_no").over(segment_window(by)) - 1,
            "is_usable": F.col("is_complete") & (consecutive_valid_rows >= spec.window),
        }
    )
    metrics_df = (
        checked_df.filter("not is_context")
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_cycles"),
            F.min("cycle_no").alias("first_cycle"),
            F.max("cycle_no").alias("last_cycle"),
            F.expr("coalesce(max(gap), 0) as longest_gap"),
            F.expr("count_if(not is_complete) as n_incomplete"),
            F.count_if("is_usable").alias("n_usable"),
        )
    )
    return (
        cycles_df.groupBy(*by)
        .agg(F.count("*").alias("n_rows"))
        .join(metrics_df, list(by))
    )


def audit_constant_sensors(
    cycles_df: DataFrame,
    sensors: Sequence[str] = SENSORS,
    excluded_sensors: Sequence[str] = EXCLUDED_SENSORS,
) -> DataFrame:
    """Report how close each sensor is to constant, and whether that is consistent with the exclusion list."""
    long_df = stack_columns(append_null_row(cycles_df), sensors)
    frequencies_df = long_df.groupBy("column_no", "value").agg(
        F.count("value").alias("n")
    )
    return (
        frequencies_df.groupBy(name_at(sensors, "column_no").alias("sensor"))
        .agg(
            F.sum("n").alias("n_values"),
            F.count("value").alias("n_distinct"),
            F.expr("min_by(value, struct(-n, value)) as top_value"),
            F.expr("try_divide(max(n), sum(n)) as top_share"),
        )
        .withColumn("is_constant", F.col("n_distinct") <= 1)
        .withColumn("is_excluded", F.col("sensor").isin(list(excluded_sensors)))
        .withColumn("list_agrees", F.expr("is_constant = is_excluded"))
    )


def audit_sensor_faults(
    cycles_df: DataFrame,
    deviations: Mapping[str, float | None],
    min_stuck_rows: int = 10,
    spike_threshold: float = 5.0,
) -> DataFrame:
    """Return the machine and sensor pairs that have stuck readings or spikes.

    `n_stuck` counts cycles that end a run of `min_stuck_rows` identical readings. `n_spikes` counts readings
    above both neighbours, or below both, by more than `spike_threshold` times the sensor's `deviations` entry.
    """
    sensors = list(deviations)
    window = segment_window()
    segments_df = split_histories(
        select_readings(cycles_df, sensors), context_rows=max(min_stuck_rows - 1, 2)
    )
    lagged_df = segments_df.select(
        "unit", "cycle_no", *SEGMENT_COLUMNS, F.struct(*sensors).alias("third")
    ).withColumns(
        {"second": F.lag("third").over(window), "first": F.lag("third", 2).over(window)}
    )

    def build_spike_condition(sensor: str) -> str:
        """Build the SQL spike predicate, using the reading's distance outside the range spanned by its neighbours."""
        if deviations[sensor] is None:
            return "false"
        before, reading, after = (
            f"{row}.{sensor}" for row in ("first", "second", "third")
        )
        distance_sql = (
            f"abs({reading} - ({before} + {after}) / 2) - abs({before} - {after}) / 2"
        )
        return f"{distance_sql} > double('{spike_threshold * deviations[sensor]}')"

    # Use one bit per sensor so that a single sliding window aggregate detects runs for all sensors.
    repeat_mask = _to_bitmask(f"third.{sensor} = second.{sensor}" for sensor in sensors)
    run_window = window.rowsBetween(2 - min_stuck_rows, Window.currentRow)
    return (
        lagged_df.withColumns(
            {
                "repeats": repeat_mask,
                "spikes": _to_bitmask(map(build_spike_condition, sensors)),
            }
        )
        .withColumn("stuck", F.bit_and("repeats").over(run_window))
        .filter("not is_context and stuck | spikes != 0")
        .select("*", F.posexplode(F.lit(sensors)).alias("bit", "sensor"))
        .groupBy("unit", "sensor")
        .agg(
            F.expr("sum(getbit(stuck, bit)) as n_stuck"),
            F.expr("sum(getbit(spikes, bit)) as n_spikes"),
        )
        .filter("n_stuck + n_spikes > 0")
    )


def _to_bitmask(conditions: Iterable[str]) -> Column:
    """Pack up to 63 SQL conditions into a bitmask, with the first as the least significant bit."""
    return F.expr(
        " + ".join(
            f"if({condition}, {1 << bit}L, 0)"
            for bit, condition in enumerate(conditions)
        )
    )


def audit_truth_alignment(in_service_df: DataFrame, truth_df: DataFrame) -> DataFrame:
    """Full outer join in-service machines to the ground truth on `unit`, classifying mismatches in `status`."""
    status = (
        F.when(F.isnull("last_cycle"), "no_history")
        .when(F.isnull("has_truth"), "no_truth")
        .when(F.isnull("rul"), "null_truth")
        .otherwise("matched")
    )
    return (
        last_cycles(in_service_df)
        .join(truth_df.withColumn("has_truth", F.lit(True)), "unit", "full")
        .select(
            "unit",
            "last_cycle",
            "rul",
            F.expr("last_cycle + rul as lifetime"),
            status.alias("status"),
        )
    )
