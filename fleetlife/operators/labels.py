"""Remaining useful life (RUL) labels. They use cycle numbers, not row counts, so gaps do not reduce them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.functions.expressions import clip_upper
from fleetlife.operators.histories import last_cycles
from fleetlife.operators.ordering import number_rows
from fleetlife.operators.segments import (
    SEGMENT_COLUMNS,
    join_per_machine,
    split_histories,
)
from fleetlife.schema import UNIT_KEY, RUL_CAP


def remaining_cycles() -> Column:
    """Return the RUL expression for a failed machine: cycles until `last_cycle`, or 0 at failure."""
    return F.expr("last_cycle - cycle_no")


def label_cycles(failed: DataFrame, by: Sequence[str] = UNIT_KEY) -> DataFrame:
    """Label each distinct cycle of failed machines with its `rul` and the machine's `lifetime`."""
    return label_segments(split_histories(failed, by))


def label_segments(segments: DataFrame) -> DataFrame:
    """Like `label_cycles`, but for the output of `split_histories`, with or without context rows."""
    cycles = segments.filter("not is_context").drop(*SEGMENT_COLUMNS)
    return cycles.withColumn("rul", remaining_cycles()).withColumnRenamed(
        "last_cycle", "lifetime"
    )


def label_stored_rows(failed: DataFrame, by: Sequence[str] = UNIT_KEY) -> DataFrame:
    """Add `rul` to every stored row of failed machines, including duplicates."""
    joined = join_per_machine(failed, last_cycles(failed, by=by), by)
    return joined.withColumn("rul", remaining_cycles()).drop("last_cycle")


def label_service_cycles(in_service: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Label each distinct in-service cycle with its true `rul`, counting back from the machine's last cycle."""
    last_cycle_labels = last_cycles(in_service).join(ground_truth, "unit", "left")
    cycles = join_per_machine(
        in_service.select("unit", "cycle_no").distinct(), last_cycle_labels
    )
    return cycles.withColumn("rul", F.col("rul") + remaining_cycles())


def with_capped_rul(df: DataFrame, cap: int | None = RUL_CAP) -> DataFrame:
    """Add `rul_capped`, the piecewise-linear label that is constant during early life."""
    return df.withColumn("rul_capped", clip_upper("rul", cap))


def truth_by_position(in_service: DataFrame, numbered_truth: DataFrame) -> DataFrame:
    """Match the k-th smallest unit of each `set_id` to the k-th value in that set's ground truth file.

    Position is a safe join key only if the unit and value counts match; otherwise `rul` is null for
    the whole set. `numbered_truth` stores each value's position in its `unit` column.
    """
    units = last_cycles(in_service, by=("set_id", "unit"))
    labels = numbered_truth.withColumnRenamed("unit", "position_no")
    return (
        number_rows(units, ["set_id"], "unit", "position_no")
        .join(
            labels.groupBy("set_id").agg(F.count("*").alias("n_values")),
            "set_id",
            "left",
        )
        .join(labels, ["set_id", "position_no"], "left")
        .withColumn("counts_agree", F.expr("group_size <=> n_values"))
        .withColumn("rul", F.expr("if(counts_agree, rul, null)"))
        .select("set_id", "unit", "position_no", "last_cycle", "counts_agree", "rul")
    )
