"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from operator import call
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


class ConfigLimit(NamedTuple):
    """A size limit set through the Spark config `key`. Limits affect execution plans, never results."""

    key: str
    default: int
    least: int = 0

    def of(self, df: DataFrame) -> int:
        """Return the limit for the DataFrame's session."""
        return self.in_session(df.sparkSession)

    def in_session(self, spark: SparkSession) -> int:
        """Return the session's configured value or the default, with `least` as the lower bound."""
        return max(self.least, int(spark.conf.get(self.key, str(self.default))))


# Histories with more rows than this are split into segments of this many cycles.
SEGMENT_CYCLES = ConfigLimit("spark.fleetlife.segmentCycles", 32_768, least=2)
# Broadcast threshold in rows for tables with a few key columns. The default is about 100 MB.
BROADCAST_ROWS = ConfigLimit("spark.fleetlife.broadcastRows", 2_000_000)
# Bucket count for new tables used for streaming unit lookups. Aim for a few thousand units per bucket.
TABLE_BUCKETS = ConfigLimit("spark.fleetlife.tableBuckets", 32, least=1)
# Maximum total training rows across concurrent fold or group fits, since MLlib caches each fit's input.
FIT_ROWS = ConfigLimit("spark.fleetlife.fitRows", 16_000_000)

# Each action uses a driver thread, and each fit also holds its model in driver memory.
MAX_CONCURRENT_ACTIONS = 32

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. If `master` is omitted, use the one from `spark-submit`."""
    builder = SparkSession.builder.appName("fleetlife").config(
        map={**_SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a partition count for compute-heavy stages whose small partitions Spark would otherwise coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run independent actions concurrently, so that small final stages don't leave the cluster idle.

    Results are awaited in input order. Once a failure is observed, actions that have not started are cancelled.
    """
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_ACTIONS)) as pool:
        return list(
            pool.map(
                call, [inheritable_thread_target(spark)(action) for action in actions]
            )
        )
