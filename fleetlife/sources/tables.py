"""Batch and streaming Parquet readers with schema enforcement."""

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlife.errors import InputError
from fleetlife.storage import is_file, list_names, require_input


def conform_to_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select the schema's columns and cast them to their declared types. Raises `InputError` if any are missing."""
    actual_columns = set(df.columns)
    if missing_columns := [name for name in schema.names if name not in actual_columns]:
        raise InputError(
            f"{source_name} lacks the columns {', '.join(missing_columns)}"
        )
    return df.selectExpr(
        *(f"cast({f.name} as {f.dataType.simpleString()}) as {f.name}" for f in schema)
    )


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory and conform it to the schema."""
    require_input(spark, location)
    try:
        raw_df = spark.read.parquet(location)
    except (AnalysisException, Py4JJavaError) as error:
        raise InputError(f"{location} cannot be read as Parquet") from error
    return conform_to_schema(raw_df, schema, location)


def read_stream(
    spark: SparkSession,
    location: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream.

    Existing files are validated first, because a streaming read fills missing columns with nulls.
    """
    require_input(spark, location)
    is_single_file = is_file(spark, location)
    if is_single_file or any(
        not name.startswith(("_", ".")) for name in list_names(spark, location)
    ):
        read_table(spark, location, schema)
    if is_single_file:
        # The file source only accepts directories and globs, so `feed.parquet` becomes `{feed.parquet}`.
        location = re.sub(r"[^/]+$", r"{\g<0>}", location)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location)
