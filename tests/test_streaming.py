"""Tests for streaming jobs with out-of-order input, multiple micro-batches and restarts."""

import re
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from fleetlife.operators.histories import last_rows
from fleetlife.operators.scoring import score_cycles, with_prediction
from fleetlife.queries.catalog import TABLE_SCHEMAS, Catalog
from fleetlife.schema import DEFAULT_FEATURES
from fleetlife.streaming.boards import (
    DailyDriftJob,
    FailureLifetimesJob,
    LastReadingsJob,
    RunMetricsJob,
)
from tests.support import to_sorted_tuples, write_rows

BASE_TIMESTAMP = datetime(2025, 3, 3, tzinfo=UTC)


class FileStreamSource(Catalog):
    """A catalog of input directories that tests write to in order to feed file streams."""

    def __init__(self, spark, data_dir):
        super().__init__(spark, str(data_dir))
        self.root, self.n_files = data_dir, 0

    def deliver(self, table, rows):
        """Write rows to a hidden file, then rename it so that a running stream never reads a partial file."""
        self.n_files += 1
        staging_path = self.root / f"{table}.parquet" / "_arriving"
        write_rows(staging_path, TABLE_SCHEMAS[table], rows)
        staging_path.rename(staging_path.with_name(f"{self.n_files}.parquet"))


def make_last_readings_job(source, catalog, output_path):
    return LastReadingsJob(source.stream("cycle_feed"), output_path)


def make_daily_drift_job(source, catalog, output_path):
    return DailyDriftJob(
        source.stream("cycle_feed"), catalog["train_cycles"], output_path
    )


def make_failure_lifetimes_job(source, catalog, output_path):
    streams = (source.stream("failure_notices"), source.stream("cycle_feed"))
    return FailureLifetimesJob(*streams, catalog["test_cycles"], output_path)


def make_run_metrics_job(source, catalog, output_path):
    static_tables = (
        catalog["forecast_runs"],
        catalog["test_cycles"],
        catalog["test_truth"],
    )
    return RunMetricsJob(source.stream("forecast_log"), *static_tables, output_path)


def run_uncommitted_batch(job):
    """Run a micro-batch that writes its tables but fails before committing, so that it is replayed on restart."""
    original_apply = job.apply

    def apply_then_fail(batch):
        original_apply(batch)
        raise RuntimeError("stopped on purpose")

    job.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.catch_up()


def test_run_is_removed_from_metrics_when_its_only_prediction_is_updated_to_null(
    spark, awkward_tables, tmp_path
):
    source = FileStreamSource(spark, tmp_path)
    catalog = Catalog(spark, awkward_tables)
    output_path = str(tmp_path / "output")
    source.deliver("forecast_log", [(1, 1, 1, 150, 23.0), (2, 2, 1, 150, 16.0)])
    assert to_sorted_tuples(
        make_run_metrics_job(source, catalog, output_path).catch_up()
    ) == [(1, 1, 3, 3, 3), (2, 1, 4, 4, -4)]
    source.deliver("forecast_log", [(3, 1, 1, 150, None)])
    assert to_sorted_tuples(
        make_run_metrics_job(source, catalog, output_path).catch_up()
    ) == [(2, 1, 4, 4, -4)]
