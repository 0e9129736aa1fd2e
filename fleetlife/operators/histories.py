"""Query the end of each machine's history: its last cycle, latest rows and last non-null values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.schema import UNIT_KEY


def deduplicate_cycles(cycles: DataFrame, by: Sequence[str] = UNIT_KEY) -> DataFrame:
    """Return one row per machine and cycle. Rows that share this key are assumed to be exact duplicates.

    Taking `max` of each column therefore preserves its value, with half the shuffle state of `dropDuplicates`.
    """
    keys = [*by, "cycle_no"]
    agg_exprs = [
        F.expr(f"max({name}) as {name}") for name in cycles.columns if name not in keys
    ]
    return cycles.groupBy(*keys).agg(*agg_exprs) if agg_exprs else cycles.distinct()


def last_cycles(
    cycles: DataFrame, output_col: str = "last_cycle", by: Sequence[str] = UNIT_KEY
) -> DataFrame:
    """Return each machine's highest cycle: its lifetime if it has failed, or its age if it is in service."""
    return cycles.groupBy(*by).agg(F.max("cycle_no").alias(output_col))


def rows_at_last_cycle(cycles: DataFrame, by: Sequence[str] = UNIT_KEY) -> DataFrame:
    """Return the full rows at each machine's highest cycle, including duplicates.

    Each task shuffles only its own latest rows, salted by partition ID so heavy duplication does not cause skew.
    """
    recency = F.rank().over(Window.partitionBy(*by, "task").orderBy(F.desc("cycle_no")))
    candidates = (
        cycles.withColumn("task", F.spark_partition_id())
        .withColumn("recency", recency)
        .filter("recency = 1")
    )
    return candidates.join(
        last_cycles(cycles, "cycle_no", by), [*by, "cycle_no"], "left_semi"
    ).drop("task", "recency")


def last_rows(cycles: DataFrame, n: int = 1, by: Sequence[str] = UNIT_KEY) -> DataFrame:
    """Return each machine's latest `n` rows by cycle. Each task shuffles at most `n` rows per machine."""
    recency = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("cycle_no")))
    return (
        cycles.withColumn("recency", recency)
        .filter(F.col("recency") <= n)
        .drop("recency")
    )


def last_valid_values(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = UNIT_KEY,
    order: str = "cycle_no",
) -> DataFrame:
    """Return each machine's highest `cycle_no` and each column's last non-null value by the SQL expression `order`.

    Values are forward-filled without limit, so a result row can combine values from different cycles.
    """
    agg_exprs = (
        F.expr(f"max_by({name}, if({name} is null, null, {order})) as {name}")
        for name in columns
    )
    return df.groupBy(*by).agg(F.max("cycle_no").alias("cycle_no"), *agg_exprs)
