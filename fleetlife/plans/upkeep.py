"""Table maintenance: daily feed loads, compaction and retention."""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.functions.expressions import utc_date
from fleetlife.operators.feed import VALID_MESSAGE, valid_messages
from fleetlife.sources.outputs import JobOutput
from fleetlife.sources.upserts import UpsertRule, UpsertTable
from fleetlife.storage import create_temp_dir


class CompactionResult(NamedTuple):
    """Per-table file, byte and row counts before and after (`report`), and undeleted obsolete paths (`left`)."""

    report: DataFrame
    left: list[str]


def compact_output(
    spark: SparkSession, location: str, retain: int = 1
) -> CompactionResult:
    """Compact an upsert table to its current rows, and delete files the last `retain` versions do not need.

    The output of a rerun job needs no compaction, so only its old versions are deleted. Concurrent loads are
    allowed. If interrupted, the current rows stay readable and a rerun completes the work.

    A process deletes only files it wrote. Obsolete paths written by other processes are returned for the
    location's owner to delete; after that, reading the Parquet files directly returns each current row once.
    """
    table = UpsertTable(spark, location)
    table.output.required_versions()
    stats_before = _collect_table_stats(table.output)
    if table.exists():
        table.compact()
    undeleted_paths = table.output.discard_obsolete(retain)
    stats_after = _collect_table_stats(table.output)
    columns = [
        f"{metric}_{phase}"
        for phase in ("before", "after")
        for metric in ("files", "bytes", "rows")
    ]
    rows = [
        {"table": name, **dict(zip(columns, stats + stats_after.get(name, (0, 0, 0))))}
        for name, stats in stats_before.items()
    ]
    return CompactionResult(
        spark.createDataFrame(pa.Table.from_pylist(rows)), undeleted_paths
    )


def load_daily_and_compact(feed: DataFrame, location: str) -> DataFrame:
    """Upsert valid messages into a new table, one batch per UTC day received, then compact the table.

    Returns, per `load_day`, the distinct message count broken down into invalid, kept and removed, plus the
    distinct units among the kept messages. Kept messages are counted by reading the remaining files directly.
    """
    spark = feed.sparkSession
    with_load_day = feed.dropDuplicates(["msg_id"]).withColumn(
        "load_day", utc_date("received_at")
    )
    staging_path = f"{create_temp_dir(spark, 'inbox')}/messages"
    with_load_day.hint("rebalance", "load_day").write.partitionBy("load_day").parquet(
        staging_path
    )
    messages = spark.read.schema(with_load_day.schema).parquet(staging_path)

    table = UpsertTable(
        spark, location, UpsertRule(["unit", "cycle_no"], newest_by="msg_id")
    )
    valid = valid_messages(messages)
    table.upsert(valid.limit(0))
    for (day,) in sorted(messages.select("load_day").distinct().collect()):
        table.upsert(valid.filter(F.col("load_day") == day), settled=False)
    compact_output(spark, location)

    stored_by_day = spark.read.parquet(f"{location}/rows").groupBy("load_day")
    retained_counts = stored_by_day.agg(
        F.count("*").alias("n_kept"), F.count_distinct("unit").alias("n_units")
    )
    n_invalid = F.expr(f"count_if(({VALID_MESSAGE}) is not true) as n_invalid")
    message_counts = messages.groupBy("load_day").agg(
        F.count("*").alias("n_messages"), n_invalid
    )
    counts = message_counts.join(retained_counts, "load_day", "left").fillna(0)
    return counts.selectExpr(
        *message_counts.columns,
        "n_kept",
        "n_messages - n_invalid - n_kept as n_removed",
        "n_units",
    )


def _collect_table_stats(output: JobOutput) -> dict[str, tuple[int, int, int]]:
    """Return each table's file, byte and row counts across all versions."""
    stats = {}
    for table in output.tables():
        table_path = f"{output.location}/{table}"
        options = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}
        files = output.spark.read.load(table_path, "binaryFile", **options)
        n_files, n_bytes = files.agg(F.count("*"), F.sum("length")).first()
        n_rows = (
            output.spark.read.parquet(table_path, **options).count() if n_files else 0
        )
        stats[table] = n_files, n_bytes or 0, n_rows
    return stats
