"""Shared storage utilities: checkpointing, caching and Hadoop file system operations."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from fleetlife.errors import InputError, UsageError

# Paths registered by `create_file` and `register_owned_dir`. `remove_if_owned` may only delete these.
_owned_paths: set[str] = set()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise UsageError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fleetlife-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def get_checkpoint_size(checkpointed_df: DataFrame) -> int:
    """Return the checkpoint size in bytes of a DataFrame returned by `materialize`."""
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    return get_dir_size(checkpointed_df.sparkSession, checkpoint_path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def latest_cached() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function for iterative algorithms that eagerly caches a DataFrame and unpersists the previous one."""
    cached_dfs: list[DataFrame] = []

    def cache(df: DataFrame) -> DataFrame:
        cached_dfs.append(df.persist())
        df.select().write.format("noop").mode("append").save()
        if len(cached_dfs) > 1:
            cached_dfs.pop(0).unpersist()
        return df

    try:
        yield cache
    finally:
        for df in cached_dfs:
            df.unpersist()


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory under the checkpoint directory. It is deleted when the application exits."""
    location = f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return location


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the path or glob pattern matches at least one file or directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return bool(file_system.globStatus(path))


def require_input(spark: SparkSession, location: str) -> None:
    """Raise `InputError` if the location does not exist."""
    if not exists(spark, location):
        raise InputError(f"input not found: {location}")


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a single file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def list_names(spark: SparkSession, directory: str) -> Iterator[str]:
    """Lazily yield a directory's entry names in descending order, or nothing if it does not exist."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{directory}/*")
    return (
        status.getPath().getName()
        for status in reversed(file_system.globStatus(pattern))
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def get_dir_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    return file_system.getContentSummary(path).getLength()


def create_file(spark: SparkSession, location: str, text: str = "") -> None:
    """Create a small text file. Raises `FileExistsError` if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    try:
        stream = file_system.create(path, False)
    except Py4JJavaError as error:
        if file_system.exists(path):
            raise FileExistsError(location) from error
        raise
    with closing(stream):
        stream.write(text.encode())
    _owned_paths.add(location)


def read_file(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file."""
    require_input(spark, location)
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def register_owned_dir(spark: SparkSession, location: str) -> str:
    """Register and return a directory this process is about to create. Raises `FileExistsError` if it exists."""
    if exists(spark, location):
        raise FileExistsError(location)
    _owned_paths.add(location)
    return location


def remove_if_owned(spark: SparkSession, location: str) -> bool:
    """Delete a file or directory only if this process created it. Return whether it was deleted."""
    if location not in _owned_paths:
        return False
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.delete(path, True)
    _owned_paths.discard(location)
    return True


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
