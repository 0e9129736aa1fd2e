"""Catalog of fleet tables stored in one directory as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from fleetlife import schema
from fleetlife.plans.inputs import FleetInputs
from fleetlife.sources.deliveries import LineTableSource
from fleetlife.sources.models import RulModel, fetch_model_nodes
from fleetlife.sources.tables import read_stream, read_table

TABLE_SCHEMAS = {
    "train_cycles": schema.CYCLES_SCHEMA,
    "test_cycles": schema.CYCLES_SCHEMA,
    "test_truth": schema.TRUTH_SCHEMA,
    "telemetry_lines": schema.TELEMETRY_LINES_SCHEMA,
    "rul_lines": schema.TRUTH_LINES_SCHEMA,
    "cycle_feed": schema.FEED_SCHEMA,
    "failure_notices": schema.FAILURE_NOTICES_SCHEMA,
    "forecast_log": schema.FORECAST_LOG_SCHEMA,
    "forecast_runs": schema.FORECAST_RUNS_SCHEMA,
    "model_nodes": schema.MODEL_NODES_SCHEMA,
}


class Catalog:
    """Reads the tables in a directory by name, using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(
                self.spark, self.path(name), TABLE_SCHEMAS[name]
            )
        return self._opened[name]

    def stream(self, name: str) -> DataFrame:
        """Read a table's files as a streaming DataFrame."""
        return read_stream(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def fleet_inputs(self) -> FleetInputs:
        """Return the input paths for the modelling jobs."""
        return FleetInputs(
            self.path("train_cycles"), self.path("test_cycles"), self.path("test_truth")
        )

    def delivery(self) -> LineTableSource:
        """Return the source for the delivered text datasets."""
        return LineTableSource(self.path("telemetry_lines"), self.path("rul_lines"))

    def boosted_model(self, name: str = "boost_window") -> RulModel:
        """Load a stored model with the default rolling features and RUL cap."""
        return RulModel(
            fetch_model_nodes(self["model_nodes"], name),
            schema.DEFAULT_FEATURES,
            schema.RUL_CAP,
            name,
        )
