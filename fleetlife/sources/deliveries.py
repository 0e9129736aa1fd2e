"""Sources for raw datasets. Each dataset has its own units and one train, test and ground-truth text file."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.errors import InputError
from fleetlife.schema import TELEMETRY_LINES_SCHEMA, TRUTH_LINES_SCHEMA
from fleetlife.sources.tables import read_table
from fleetlife.sources.text import read_lines

FILE_KINDS = ("train", "test", "truth")


@dataclass(frozen=True)
class LineTableSource:
    """Datasets stored in two Parquet tables, with one row per text line."""

    telemetry: str
    truth: str

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read all lines with columns `set_id`, `file_kind`, `line_no` and `line_text`."""
        truth_lines = read_table(spark, self.truth, TRUTH_LINES_SCHEMA).withColumn(
            "file_kind", F.lit("truth")
        )
        return read_table(spark, self.telemetry, TELEMETRY_LINES_SCHEMA).unionByName(
            truth_lines
        )


@dataclass(frozen=True)
class TextFolderSource:
    """Datasets stored at or below `location`, in directories whose names end in the dataset ID, such as `set_12`.

    File names must start with `train`, `test`, `rul` or `truth` (case-insensitive). Other files are ignored.
    """

    location: str

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read all lines with columns `set_id`, `file_kind`, `line_no` and `line_text`."""
        prefix = F.lower(
            F.regexp_extract("file", r"(?i)/(train|test|truth|rul)[^/]*$", 1)
        )
        key_columns = {
            "set_id": F.regexp_extract(
                "file", r"(?:%20|[^%0-9])([0-9]+)/[^/]+$", 1
            ).try_cast("long"),
            "file_kind": F.when(prefix == "rul", "truth").otherwise(prefix),
        }
        lines = (
            read_lines(spark, self.location)
            .withColumns(key_columns)
            .filter("file_kind != ''")
        )
        grouped_files = lines.filter("line_no = 1").groupBy("set_id", "file_kind")
        file_counts = grouped_files.agg(
            F.count("*").alias("n"), F.min("file").alias("file")
        )
        if invalid_row := file_counts.filter("set_id is null or n > 1").first():
            raise InputError(
                f"{invalid_row.file} must be the only {invalid_row.file_kind} file of a numbered folder"
            )
        return lines.select(*TELEMETRY_LINES_SCHEMA.names)


DeliverySource = LineTableSource | TextFolderSource
