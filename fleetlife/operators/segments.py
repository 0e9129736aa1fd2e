"""Skew-aware partitioning and joins that bound how much of one machine's history a task processes.

Most machines have a few hundred cycles, but a test rig or a heavily duplicated row can account for a third
of a table. Normal histories are not split. Oversized ones are split into segments by cycle number, and each
segment includes the preceding rows as context, so row-based windows give the same results as they would
over the full history. In both cases the readings are shuffled once.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlife.operators.histories import deduplicate_cycles, last_rows
from fleetlife.schema import UNIT_KEY
from fleetlife.session import BROADCAST_ROWS, SEGMENT_CYCLES, get_target_parallelism
from fleetlife.storage import materialize

SEGMENT_COLUMNS = ("segment", "position", "is_context")

# Split at most this many of the largest histories to bound the size of the broadcast table. Any other
# history then holds at most 1/50,000 of the table, and is processed unsplit with the same result.
_MAX_SPLIT_HISTORIES = 50_000


def segment_window(by: Sequence[str] = UNIT_KEY) -> WindowSpec:
    """Return the window spec that matches the partitioning and sort order of `split_histories` output."""
    return Window.partitionBy(*by, "segment").orderBy("cycle_no")


def rows_since(condition: Column, by: Sequence[str] = UNIT_KEY) -> Column:
    """Count rows since `condition` was last true in the segment: 0 if true on this row, null if not yet true."""
    running_window = segment_window(by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.col("position") - F.max(F.when(condition, F.col("position"))).over(
        running_window
    )


def split_histories(
    cycles: DataFrame,
    by: Sequence[str] = UNIT_KEY,
    context_rows: int = 0,
    skip: Column | None = None,
) -> DataFrame:
    """Return deduplicated cycles plus context rows, partitioned by segment and sorted by cycle.

    Adds the machine's `last_cycle` and `SEGMENT_COLUMNS`: the `segment`, the row's 1-based `position` in it,
    and `is_context`, which flags up to `context_rows` rows copied from earlier segments for callers to drop
    afterwards. Rows matching `skip` are filtered out before the shuffle.
    """
    filtered = cycles if skip is None else cycles.filter(~skip)
    oversized = _find_oversized_histories(cycles, by)
    segmented = (
        _split_into_segments(cycles, filtered, oversized, by, context_rows)
        if oversized.num_rows
        else _as_single_segment(filtered)
    )
    ordered_window = segment_window(by)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = segmented.withColumns(
        {
            "last_cycle": F.coalesce("last_cycle", F.max("cycle_no").over(full_window)),
            "position": F.dense_rank().over(ordered_window),
            "previous_cycle": F.lag("cycle_no").over(ordered_window),
        }
    )
    return ranked.filter("previous_cycle is distinct from cycle_no").drop(
        "previous_cycle"
    )


def last_distinct_cycles(
    cycles: DataFrame, n: int, by: Sequence[str] = UNIT_KEY, skip: Column | None = None
) -> DataFrame:
    """Return each machine's last `n` cycles after deduplication. See `split_histories` for `skip`."""
    return last_rows(
        split_histories(cycles, by, skip=skip).select(*cycles.columns), n, by
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], salt: Column
) -> DataFrame:
    """Inner join a potentially skewed DataFrame with a narrow lookup table that has one row per join key.

    The lookup table is materialized, counted, and broadcast if it is small enough. Otherwise the join is
    salted with `salt` to distribute hot keys across partitions.
    """
    lookup = materialize(lookup)
    if lookup.count() <= BROADCAST_ROWS.of(df):
        return df.join(F.broadcast(lookup), list(on))
    salted = df.withColumn("salt", salt)
    salted_lookup = salted.select(*on, "salt").distinct().join(lookup, list(on))
    return salted.join(salted_lookup, [*on, "salt"]).drop("salt")


def join_per_machine(
    df: DataFrame, lookup: DataFrame, by: Sequence[str] = UNIT_KEY
) -> DataFrame:
    """Apply `join_lookup` with one lookup row per machine, salted by segment. `df` must have `cycle_no`."""
    return join_lookup(df, lookup, by, _segment_of(df))


def join_across_machines(
    machines: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Apply `join_lookup` on a join key shared by many machines, salted by the `unit` column of `machines`."""
    return join_lookup(
        machines,
        lookup,
        on,
        F.pmod(F.xxhash64("unit"), get_target_parallelism(machines.sparkSession)),
    )


def _segment_of(df: DataFrame) -> Column:
    return F.expr(f"cycle_no div {SEGMENT_CYCLES.of(df)}")


def _find_oversized_histories(cycles: DataFrame, by: Sequence[str]) -> pa.Table:
    """Find machines whose row count exceeds the segment size, scanning only the key columns."""
    sizes = cycles.groupBy(*by).agg(
        F.count("*").alias("n_rows"), F.max("cycle_no").alias("last_cycle")
    )
    largest = sizes.filter(F.col("n_rows") > SEGMENT_CYCLES.of(cycles)).orderBy(
        F.desc("n_rows")
    )
    return largest.limit(_MAX_SPLIT_HISTORIES).drop("n_rows").toArrow()


def _as_single_segment(cycles: DataFrame) -> DataFrame:
    return cycles.selectExpr(
        "*", "bigint(null) as last_cycle", "0L as segment", "false as is_context"
    )


def _split_into_segments(
    cycles: DataFrame,
    filtered: DataFrame,
    oversized: pa.Table,
    by: Sequence[str],
    context_rows: int,
) -> DataFrame:
    oversized_df = F.broadcast(cycles.sparkSession.createDataFrame(oversized))
    units = oversized["unit"].to_pylist()
    # Redundant with the joins below, but a range predicate can be pushed down to skip other machines' files.
    in_range = F.col("unit").between(min(units), max(units))
    keys = (
        cycles.filter(in_range)
        .join(oversized_df, list(by), "left_semi")
        .withColumn("segment", _segment_of(cycles))
    )

    n_segments, max_segment_rows = (
        keys.groupBy(*by, "segment").count().agg(F.count("*"), F.max("count")).first()
    )
    if max_segment_rows > 2 * SEGMENT_CYCLES.of(cycles):
        # Only heavy duplication makes a segment this large, so map-side deduplication is worth the extra shuffle.
        cycles = filtered = deduplicate_cycles(filtered, by)

    segmented = filtered.join(oversized_df, list(by), "left").withColumns(
        {
            "segment": F.when(F.isnull("last_cycle"), 0).otherwise(_segment_of(cycles)),
            "is_context": F.lit(False),
        }
    )
    if not context_rows:
        return segmented
    context_keys = _context_cycles(keys, n_segments, by, context_rows)
    if n_segments * context_rows <= BROADCAST_ROWS.of(cycles):
        context_keys = F.broadcast(context_keys)
    context = (
        cycles.filter(in_range)
        .join(context_keys, [*by, "cycle_no"])
        .withColumn("is_context", F.lit(True))
    )
    return segmented.unionByName(context, allowMissingColumns=True)


def _context_cycles(
    keys: DataFrame, n_segments: int, by: Sequence[str], n: int
) -> DataFrame:
    """Return the `n` cycle numbers preceding each segment. With gaps, these can span up to `n` segments."""
    last_n_cycles = F.slice(F.sort_array(F.collect_set("cycle_no"), asc=False), 1, n)
    tails = (
        keys.groupBy(*by, "segment")
        .agg(last_n_cycles.alias("tail"))
        .withColumnRenamed("segment", "cycle_no")
    )
    # Treat a machine's sequence of segments as a history, and split it recursively if it is still too long.
    tails = (
        split_histories(tails, by, n)
        if n_segments > SEGMENT_CYCLES.of(keys)
        else _as_single_segment(tails)
    )
    preceding_tails = F.collect_list("tail").over(
        segment_window(by).rowsBetween(-n, -1)
    )
    with_context = tails.withColumn(
        "borrowed", F.slice(F.flatten(F.reverse(preceding_tails)), 1, n)
    ).filter("not is_context")
    return with_context.selectExpr(
        *by, "cycle_no as segment", "explode(borrowed) as lent"
    ).toDF(*by, "segment", "cycle_no")
