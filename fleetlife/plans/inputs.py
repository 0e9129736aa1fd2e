"""Load the three inputs of a modelling job from Parquet tables or headerless text files."""

from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.errors import InputError
from fleetlife.operators.labels import truth_by_position
from fleetlife.operators.ordering import get_latest_records
from fleetlife.schema import CYCLES_SCHEMA, TRUTH_SCHEMA
from fleetlife.sources.outputs import OutputVersion
from fleetlife.sources.tables import read_table
from fleetlife.sources.text import read_telemetry_files, read_truth_file

FileFormat = Literal["parquet", "text"]


@dataclass(frozen=True)
class FleetInputs:
    """Paths to the failed histories, the in-service histories, and the in-service ground-truth RUL."""

    train: str
    test: str
    truth: str
    file_format: FileFormat = "parquet"


class Fleet(NamedTuple):
    """The loaded inputs. `failed` and `in_service` use `CYCLES_SCHEMA`; `truth` uses `TRUTH_SCHEMA`."""

    failed: DataFrame
    in_service: DataFrame
    truth: DataFrame


def load_fleet(
    spark: SparkSession, inputs: FleetInputs, version: OutputVersion
) -> Fleet:
    """Read and validate the inputs. Text is parsed once into `version`, with invalid lines in `quarantine`."""
    if inputs.file_format == "text":
        return _load_text(spark, inputs, version)
    return Fleet(
        read_table(spark, inputs.train, CYCLES_SCHEMA),
        read_table(spark, inputs.test, CYCLES_SCHEMA),
        read_table(spark, inputs.truth, TRUTH_SCHEMA),
    )


def _load_text(
    spark: SparkSession, inputs: FleetInputs, version: OutputVersion
) -> Fleet:
    train, invalid_train = read_telemetry_files(spark, inputs.train)
    test, invalid_test = read_telemetry_files(spark, inputs.test)
    truth_values, invalid_truth = read_truth_file(spark, inputs.truth)
    train, test = (
        get_latest_records(lines, ["unit", "cycle_no"], "file", "line_no")
        for lines in (train, test)
    )
    stored = version.write_all(
        train_cycles=train.select(*CYCLES_SCHEMA.names),
        test_cycles=test.select(*CYCLES_SCHEMA.names),
        quarantine=invalid_train.union(invalid_test).union(invalid_truth),
    )
    with_set_id = (
        table.withColumn("set_id", F.lit(0))
        for table in (stored["test_cycles"], truth_values)
    )
    truth = version.write(
        "test_truth",
        truth_by_position(*with_set_id).select("unit", "rul", "counts_agree"),
    )
    if not truth.filter("not counts_agree").isEmpty():
        raise InputError(
            f"{inputs.truth} does not hold exactly one value for each unit of {inputs.test}"
        )
    return Fleet(
        stored["train_cycles"], stored["test_cycles"], truth.select(*TRUTH_SCHEMA.names)
    )
