"""Helpers for building small test tables and comparing results."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlife.queries.catalog import TABLE_SCHEMAS
from fleetlife.session import BROADCAST_ROWS, SEGMENT_CYCLES

# Force small tables through the large-table code paths: segmented histories, many partitions and no broadcasts.
SMALL_PARTITIONS_CONF = {
    SEGMENT_CYCLES.key: "40",
    BROADCAST_ROWS.key: "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
    "spark.sql.files.maxPartitionBytes": "32k",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Sequence[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_arrow_table(
    schema: StructType, rows: Sequence[Sequence | Mapping]
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_rows(
    path: Path, schema: StructType, rows: Sequence[Sequence | Mapping]
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path, row_group_size=200)
    return str(path)


def write_tables(data_dir: Path, **tables: Sequence[Sequence | Mapping]) -> str:
    """Write every fleet table to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def write_files(data_dir: Path, contents: Mapping[str, str]) -> None:
    for name, content in contents.items():
        (data_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (data_dir / name).write_bytes(content.encode())


def format_telemetry_text(cycles: Sequence[Mapping]) -> str:
    """Format cycles as the contents of a headerless telemetry file."""

    def format_value(value: float | None) -> str:
        return str(value) if value is not None and np.isfinite(value) else "NaN"

    return "".join(
        " ".join(map(format_value, cycle.values())) + "  \n" for cycle in cycles
    )


def read_rows(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_pandas(data_dir: str, table: str) -> pd.DataFrame:
    """Read a table into pandas, representing missing and infinite values as NaN."""
    return pd.read_parquet(f"{data_dir}/{table}.parquet").replace(
        [np.inf, -np.inf], np.nan
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = df.select(*columns or df.columns).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def prefetch_query_results(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> dict[Callable, Future]:
    """Concurrently run the `query` parameter of every selected test that uses the calling fixture.

    Spark's query planning dominates the runtime on small tables, so this takes half as long as running sequentially.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    queries = [test.callspec.params["query"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in queries
        }


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order. Floats use a tolerance, and NaN is distinct from null."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.type.id == expected_col.type.id, name
        if pa.types.is_floating(actual_col.type):
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
