"""Profiling job: compute descriptive statistics for failed machine histories before modelling."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fleetlife.operators import distributions, sensors
from fleetlife.operators.lifetimes import lifetime_summary
from fleetlife.plans.inputs import FileFormat
from fleetlife.schema import CYCLES_SCHEMA
from fleetlife.session import run_concurrently
from fleetlife.sources.outputs import JobOutput
from fleetlife.sources.tables import read_table
from fleetlife.sources.text import read_telemetry_files

# Map each report item to its source column in a single-row summary table.
_SHAPE_ITEMS = {"rows": "n_rows", "columns": "n_columns", "units": "n_units"}
_LIFETIME_ITEMS = {
    "count": "n_units",
    "mean": "mean_life",
    "std": "std_life",
    "min": "min_life",
    "p25": "p25",
    "p50": "p50",
    "p75": "p75",
    "max": "max_life",
}


def run_profile(
    spark: SparkSession,
    train_path: str,
    output_path: str,
    file_format: FileFormat = "parquet",
    n_bins: int = distributions.HISTOGRAM_BINS,
) -> DataFrame:
    """Profile all stored rows of the failed machines, including duplicates.

    Publishes `preview`, `shape`, `lifetimes`, `variances`, `rul_correlations`, `sensor_correlations`,
    `histogram` and `density`. Returns the statistics as one table of `section`, `item` and `stat_value`.
    """
    with JobOutput(spark, output_path).publish() as version:
        if file_format == "text":
            parsed, invalid_lines = read_telemetry_files(spark, train_path)
            stored = version.write_all(
                train_cycles=parsed.select(*CYCLES_SCHEMA.names),
                quarantine=invalid_lines,
            )
            failed = stored["train_cycles"]
        else:
            failed = read_table(spark, train_path, CYCLES_SCHEMA)

        def profile_machines() -> dict[str, DataFrame]:
            return version.write_all(
                preview=distributions.labelled_preview(failed).orderBy("position_no"),
                shape=distributions.table_shape(failed),
                lifetimes=lifetime_summary(failed),
            )

        def profile_sensors() -> dict[str, DataFrame]:
            return version.write_all(
                variances=sensors.variance_ranking(failed),
                rul_correlations=sensors.rul_correlation_ranking(failed),
                sensor_correlations=sensors.correlation_matrix(failed),
            )

        def profile_labels() -> dict[str, DataFrame]:
            frequencies = distributions.rul_frequencies(failed)
            return version.write_all(
                histogram=distributions.rul_histogram(frequencies, n_bins),
                density=distributions.rul_density(frequencies, n_bins=n_bins),
            )

        machine_tables, sensor_tables, label_tables = run_concurrently(
            spark, profile_machines, profile_sensors, profile_labels
        )
    return _build_report(machine_tables | sensor_tables | label_tables)


def _build_report(tables: dict[str, DataFrame]) -> DataFrame:
    def build_stack_expr(items: dict[str, str]) -> str:
        stack_args = ", ".join(
            f"'{item}', double({column})" for item, column in items.items()
        )
        return f"stack({len(items)}, {stack_args})"

    sections = [
        tables["shape"].selectExpr("'shape'", build_stack_expr(_SHAPE_ITEMS)),
        tables["lifetimes"].selectExpr("'lifetime'", build_stack_expr(_LIFETIME_ITEMS)),
        tables["variances"].selectExpr("'variance'", "sensor", "variance"),
        tables["rul_correlations"].selectExpr("'rul_corr'", "sensor", "correlation"),
        tables["sensor_correlations"].selectExpr(
            "'sensor_corr'", "sensor_a || ':' || sensor_b", "correlation"
        ),
        tables["histogram"].selectExpr(
            "'histogram'", "string(bin_no)", "double(n_rows)"
        ),
    ]
    return reduce(DataFrame.union, sections).toDF("section", "item", "stat_value")
