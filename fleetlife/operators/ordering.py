"""Row numbers and running totals over groups of any size.

A window over a whole group runs in a single task. Instead, rows are range-partitioned, each partition is
summed independently, and only the subtotals, one per partition and group, are accumulated in order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.storage import materialize


def running_totals(
    df: DataFrame, by: Sequence[str], order: str, value_cols: Sequence[str]
) -> DataFrame:
    """For each value column, add the inclusive cumulative sum `running_<col>` and the group's `total_<col>`.

    `order` must be unique within a group; the `by` and value columns must not contain nulls.
    """
    # Range boundaries are sampled, so checkpoint to ensure both branches see the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*by, order).withColumn("range_no", F.spark_partition_id())
    )
    group_window = Window.partitionBy(*by).orderBy("range_no")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = partitioned.groupBy(*by, "range_no").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = subtotals.select(
        *by,
        "range_no",
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"running_{name}"
            )
            for name in value_cols
        ),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in value_cols),
    )
    local_window = (
        Window.partitionBy(*by, "range_no")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        f"running_{name}": F.col(f"running_{name}") + F.sum(name).over(local_window)
        for name in value_cols
    }
    return (
        partitioned.join(offsets, [*by, "range_no"])
        .withColumns(running_sums)
        .drop("range_no")
    )


def number_rows(
    df: DataFrame, by: Sequence[str], order: str, output_col: str
) -> DataFrame:
    """Add the 1-based row number within each group as `output_col`, along with `group_size`."""
    numbered = running_totals(df.withColumn("one", F.lit(1)), by, order, ["one"]).drop(
        "one"
    )
    return numbered.withColumnsRenamed(
        {"running_one": output_col, "total_one": "group_size"}
    )


def get_top_n(
    df: DataFrame, n: int, order: Sequence[Column | str], output_col: str = "rank_no"
) -> DataFrame:
    """Return the first `n` rows by `order`, ranked from 1. Each task emits only its local top `n`."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order)))
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the latest record per key, sorting by the `order` columns descending with nulls last.

    Spark also applies the limit before the shuffle, so each task shuffles at most one row per key.
    """
    recency = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    )
    return df.withColumn("recency", recency).filter("recency = 1").drop("recency")
