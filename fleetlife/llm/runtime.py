"""Utilities for limiting the memory and disk usage of text processing jobs."""

import threading
from collections.abc import Callable
from typing import Any, Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession

from fleetlife.storage import get_checkpoint_size, materialize, create_temp_dir

T = TypeVar("T")

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_TASK_BYTES = 8 << 20
_settings_lock = threading.Lock()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 2 MB, unless the session already sets a limit.

    Text operators use about 20x the batch size in memory, which is too much at Spark's 64 MB default. The
    setting is not restored because plans execute lazily, after the operators that built them have returned.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "2m")


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage and clean up its upstream shuffle files.

    Small files are coalesced on read, as in a Parquet scan, as long as every core still gets a task.
    """
    conf = df.sparkSession.conf
    with _settings_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            # Spark captures this setting when the DataFrame is created.
            df_with_cleanup = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    checkpointed = materialize(df_with_cleanup)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return checkpointed.coalesce(
        max(n_cores, get_checkpoint_size(checkpointed) // _MIN_TASK_BYTES)
    )


def written(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and read it back, resetting plan statistics between iterations.

    A checkpoint inherits its plan's size estimate, and joins multiply these estimates. After a few iterations the
    estimate has millions of digits and query planning stalls. Reading from Parquet resets it to the file size.
    """
    path = f"{create_temp_dir(df.sparkSession, 'round')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WorkerSingleton(Generic[T]):
    """An object built lazily from broadcast arguments, once per Python worker, and reused across tasks.

    The arguments must be plain data of bounded size.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., T], *arguments: Any
    ) -> None:
        limit_arrow_batch_size(spark)
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        """Return this worker's instance, creating it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]
