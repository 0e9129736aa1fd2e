"""Queries that parse and ingest raw text files."""

from pyspark.sql import DataFrame, SparkSession

from fleetlife.operators.labels import truth_by_position
from fleetlife.plans.text_sets import ingest_sets
from fleetlife.queries.catalog import Catalog
from fleetlife.sources.outputs import JobOutput
from fleetlife.sources.text import (
    check_telemetry,
    parse_telemetry,
    parse_truth,
    rejected,
)
from fleetlife.storage import create_temp_dir


def read_telemetry_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse valid telemetry lines into 26 typed columns and write malformed lines to a quarantine table."""
    lines = Catalog(spark, sf_dir)["telemetry_lines"]
    with JobOutput(spark, create_temp_dir(spark, "telemetry")).publish() as version:
        version.write("quarantine", rejected(check_telemetry(lines)))
    return parse_telemetry(lines)


def read_rul_truth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each dataset's ground-truth file, using each value's position as its unit number."""
    return parse_truth(Catalog(spark, sf_dir)["rul_lines"], ["set_id"])


def align_truth_by_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join test units to ground-truth RUL by position. RUL is null if a dataset's unit and label counts differ."""
    test_lines = Catalog(spark, sf_dir)["telemetry_lines"].filter("file_kind = 'test'")
    return truth_by_position(parse_telemetry(test_lines), read_rul_truth(spark, sf_dir))


def ingest_text_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all raw datasets into typed tables and return a line count reconciliation for each file."""
    return ingest_sets(
        spark, Catalog(spark, sf_dir).delivery(), create_temp_dir(spark, "ingest")
    )
